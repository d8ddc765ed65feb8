"""Whether devices keep using the apps they have started to use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.plans.apps import device_bundles
from reachlens.plans.common import tables


def app_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per app and month of first use: how many of these devices use the app in each later month.

    Every month up to the latest snapshot has a row, with 0 where no device is
    left.  A device holds one set of months per app, bounded by the calendar.
    """
    t = tables(spark, root)
    months = t.months().filter(F.col("period").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z"))
    number = (F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 5, 2).cast("int") - 1).alias("month")
    used = (device_bundles(months, keep=("ifa", "period")).select("ifa", "bundle", number)
            .groupBy("bundle", "ifa").agg(F.collect_set("month").alias("months"), F.min("month").alias("first")))
    counts = (used.select("bundle", "first", F.explode("months").alias("month")).groupBy("bundle", "first", "month")
              .agg(F.count("*").alias("n")).groupBy("bundle", "first")
              .agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("used")))
    latest = months.select(number).agg(F.max("month").alias("latest"))
    cohort = F.format_string("%04d%02d", F.expr("first DIV 12").cast("int"), F.col("first") % 12 + 1)
    return (counts.join(F.broadcast(latest)).withColumn("month", F.explode(F.sequence("first", "latest")))
            .select("bundle", cohort.alias("cohort"), (F.col("month") - F.col("first")).alias("months_after"),
                    F.col("used")[F.col("first")].alias("size"), F.coalesce(F.col("used")[F.col("month")], F.lit(0)).alias("retained")))
