"""Months from days: an additive roll-up of daily snapshots per device and app, carrier or location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators.sets import union_all
from reachlens.plans.common import tables, valid_snap
from reachlens.sources.sinks import output_dir, read_if_there, stage_by_period

# Kind of item: the array that holds it and the field that names it.
ITEMS = {"app": ("app", "bundle"), "carrier": ("connection", "req_carrier_name"), "location": ("gps", "geohash")}
ROLLUP = "ifa string, kind string, item string, requests long, first_seen timestamp, last_seen timestamp, ndays long, month string"


def monthly_items(days: DataFrame) -> DataFrame:
    """Requests, first and last sighting and active days per device, month, kind and item of daily snapshots.

    Exact repeats of a row, told by a digest of all its columns, count once.
    Elements add up per day first and then per month, so a device's busiest app
    is a few rows in the second step, and days are counted without a distinct count.
    """
    fields = ("brq_count", "first_seen", "last_seen")
    arrays = [F.arrays_zip(F.col(f"{array}.{item}").alias("item"), *[F.col(f"{array}.{f}").alias(f) for f in fields]).alias(kind)
              for kind, (array, item) in ITEMS.items()]
    row = F.sha2(F.to_json(F.struct(*days.columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}), 256).alias("row")
    rows = valid_snap(days).select("ifa", "period", *arrays, row).dropDuplicates(["row"])
    seen = union_all([rows.select("ifa", "period", F.lit(kind).alias("kind"), F.inline(kind)) for kind in ITEMS])
    daily = (seen.filter(F.col("item").isNotNull()).groupBy("ifa", "period", "kind", "item")
             .agg(F.sum(F.coalesce("brq_count", F.lit(0))).alias("requests"), F.min("first_seen").alias("first_seen"),
                  F.max("last_seen").alias("last_seen")))
    return (daily.groupBy("ifa", F.substring("period", 1, 6).alias("month"), "kind", "item")
            .agg(F.sum("requests").alias("requests"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"), F.count("*").alias("ndays")))


def monthly_rollup(spark: SparkSession, root: str, months: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    """The roll-up of ``months`` (yyyyMM, by default all), stored by month under ``out``, together with the months stored before.

    Running a month again replaces that month alone; one that has no rows any
    more loses its earlier ones.
    """
    days = tables(spark, root).days()
    if months is not None:
        days = days.filter(F.substring("period", 1, 6).isin(*months))
    path = f"{output_dir(spark, 'monthly_rollup', out)}/months"
    stage_by_period(monthly_items(days), path, "month", months or ())
    return read_if_there(spark, path, ROLLUP).select("ifa", "month", "kind", "item", "requests", "first_seen", "last_seen", "ndays")
