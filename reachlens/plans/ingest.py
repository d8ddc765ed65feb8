"""Ingestion of deliveries and catalogues: validate, deduplicate, quarantine, write typed tables.

Each raw row is checked once; rows failing a check go to a quarantine table
with the name of the first failed check, the rest become a typed table.
Writes use dynamic partition overwrite, so re-ingesting one delivery
replaces that delivery only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.ids import valid_id
from reachlens.functions.text import norm_name
from reachlens.functions.timeparts import parse_local
from reachlens.operators.joins import LEVEL_CODE_LENGTHS, taxonomy_names
from reachlens.plans.common import tables
from reachlens.sources.sinks import output_dir, stage_by_period
from reachlens.sources.tables import read_geofence_hits

HIT_COLUMNS = ("dev_ifa", "poi_id", "poi_name", "dev_lat", "dev_lon", "distance", "dev_carrier", "dev_platform",
               "dev_datetime_local", "batch_date")


def check_hits(raw: DataFrame, poi: DataFrame) -> DataFrame:
    """Raw hits with ``failed_check`` (NULL when clean): invalid_id, bad_time, unknown_poi."""
    known = poi.select(F.col("unique_id").alias("poi_id"), F.lit(True).alias("_known")).distinct()
    j = raw.join(known, "poi_id", "left")
    failed = (F.when(~F.coalesce(valid_id("dev_ifa"), F.lit(False)), F.lit("invalid_id"))
              .when(parse_local("dev_datetime_local").isNull(), F.lit("bad_time"))
              .when(F.col("_known").isNull(), F.lit("unknown_poi")))
    return j.select(*HIT_COLUMNS, failed.alias("failed_check"))


def clean_hits(checked: DataFrame) -> DataFrame:
    """Typed hit rows from checked raw rows that passed; exact repeats appear once."""
    ok = checked.filter(F.col("failed_check").isNull()).select(*HIT_COLUMNS).distinct()
    seen = parse_local("dev_datetime_local")
    batch = F.try_to_date(F.col("batch_date"), "yyyy-MM-dd")
    return ok.select(
        F.col("dev_ifa").alias("ifa"), "poi_id", seen.alias("seen_local"), F.to_date(seen).alias("day"),
        "dev_lat", "dev_lon", "distance", norm_name("dev_carrier").alias("carrier"),
        F.lower(F.trim("dev_platform")).alias("platform"), batch.alias("batch_date"),
        (F.datediff(batch, F.to_date(seen)) > 1).alias("late"))


def geofence_hits_ingest(spark: SparkSession, root: str, hit_paths: Sequence[str] | None = None,
                         hit_format: str = "parquet", out: str | None = None) -> DataFrame:
    """Load geofence hit deliveries into a clean table by delivery date, quarantining bad rows.

    ``hit_paths`` lists delivery shards in ``hit_format`` (Parquet or header CSV; default: the hit
    table).  Returns the
    clean table read back from ``out``.
    """
    t = tables(spark, root)
    raw = read_geofence_hits(spark, hit_paths, hit_format, rename=False) if hit_paths else t.geofence_hits
    checked = check_hits(raw, t.poi_master)
    path = output_dir(spark, "geofence_hits_ingest", out)
    # A delivery sent again replaces its clean and its quarantined rows, also where none are left.
    deliveries = [r[0] for r in raw.select("batch_date").distinct().collect() if r[0] is not None]
    stage_by_period(checked.filter(F.col("failed_check").isNotNull()), f"{path}/quarantine", "batch_date", deliveries)
    clean = clean_hits(checked)
    stage_by_period(clean, f"{path}/clean", "batch_date", deliveries)
    back = spark.read.schema(clean.schema).parquet(f"{path}/clean")
    return back.select(*clean.columns)


def poi_dimension_from(poi: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Typed POI rows with ``bad_row`` telling whether the coordinates failed to parse."""
    lat = F.trim("latitude").try_cast("double")
    lon = F.trim("longitude").try_cast("double")
    names = taxonomy_names(taxonomy)
    j = poi.join(names, "level_id", "left")
    codes = [F.substring("level_id", 1, n).alias(f"l{i + 1}_code") for i, n in enumerate(LEVEL_CODE_LENGTHS)]
    return j.select(
        "unique_id", F.trim("name").alias("name"), lat.alias("latitude"), lon.alias("longitude"),
        F.trim("radius").try_cast("double").alias("radius"), "geohash9", *codes,
        "l1_name", "l2_name", "l3_name", "l4_name", (lat.isNull() | lon.isNull()).alias("bad_row"))


def poi_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the typed POI dimension (Parquet) with codes and names at four levels; bad rows quarantined."""
    t = tables(spark, root)
    dim = poi_dimension_from(t.poi_master, t.poi_taxonomy)
    path = output_dir(spark, "poi_dimension", out)
    bad = t.poi_master.join(dim.filter("bad_row").select("unique_id"), "unique_id", "left_semi")
    bad.withColumn("failed_check", F.lit("bad_coordinates")).write.mode("overwrite").parquet(f"{path}/quarantine")
    good = dim.filter(~F.col("bad_row")).drop("bad_row")
    good.write.mode("overwrite").parquet(f"{path}/dimension")
    return spark.read.schema(good.schema).parquet(f"{path}/dimension").select(*good.columns)
