"""Narrow views of the monthly snapshots, written as Parquet partitioned by period.

Downstream jobs that touch only locations, apps or connections read these
views instead of the wide nested snapshot; partitioning by period keeps
month filters as partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators.views import elements, locations
from reachlens.plans.apps import app_catalog_from
from reachlens.plans.common import tables
from reachlens.sources.sinks import for_partitioned_write, output_dir, write_parquet


def _write_view(df: DataFrame, name: str, out: str | None) -> DataFrame:
    spark = df.sparkSession
    path = f"{output_dir(spark, name, out)}/view"
    write_parquet(for_partitioned_write(df, "period"), path, partition_by=["period"])
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def flatten_locations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per gps or maxmind element of every snapshot row, coordinates widened to double."""
    t = tables(spark, root)
    return _write_view(locations(t.months()), "flatten_locations", out)


def flatten_apps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per app element and catalogue row of its bundle (unlisted bundles keep one row, NULL labels)."""
    t = tables(spark, root)
    e = elements(t.months(), "app", ("bundle", "asn", "brq_count", "last_seen"))
    labels = app_catalog_from(t.app_master, t.app_levels, t.app_lifestages, distinct=False).select(
        "bundle", "app_l1_name", "app_l2_name", "app_l3_name", "lifestage_name", "lifestage_type")
    view = e.join(labels, "bundle", "left").select(
        "ifa", "period", "bundle", "asn", "brq_count", "last_seen", "app_l1_name", "app_l2_name", "app_l3_name",
        "lifestage_name", "lifestage_type")
    return _write_view(view, "flatten_apps", out)


def flatten_connections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per connection element with carriers, line types and request count, unchanged."""
    t = tables(spark, root)
    view = elements(t.months(), "connection", ("req_carrier_name", "mm_carrier_name", "req_con_type_desc",
                                                "mm_con_type_desc", "brq_count"))
    return _write_view(view.select("ifa", "period", "req_carrier_name", "mm_carrier_name", "req_con_type_desc",
                                   "mm_con_type_desc", F.col("brq_count")), "flatten_connections", out)
