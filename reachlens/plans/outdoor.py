"""Outdoor advertising: which location cells to book so that they reach the most devices together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators.joins import restrict_to
from reachlens.plans.common import gps_cells, tables
from reachlens.sources.sinks import output_dir

PLAN = "pick int, cell string, added long, total long"


def greedy_cover(sets: DataFrame, k: int) -> list[tuple[int, str, int, int]]:
    """Up to ``k`` picks (pick, cell, added, total) from ``sets`` (one array ``cells`` per device).

    Each pick counts what every cell would add to the picks before it, in one
    scan and one small aggregation; devices reached already are filtered out by
    their own row, so no set of devices is joined, kept or sent anywhere.
    """
    picks: list[tuple[int, str, int, int]] = []
    while len(picks) < k:
        left = sets
        if picks:
            left = sets.filter(~F.arrays_overlap("cells", F.array(*[F.lit(p[1]) for p in picks])))
        best = (left.select(F.explode("cells").alias("cell")).groupBy("cell").count()
                .orderBy(F.desc("count"), "cell").limit(1).collect())
        if not best:
            break
        added = best[0]["count"]
        picks.append((len(picks) + 1, best[0]["cell"], added, added + (picks[-1][3] if picks else 0)))
    return picks


def outdoor_site_plan(spark: SparkSession, root: str, k: int = 10, periods: Sequence[str] | None = None,
                      audience: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Sites chosen one by one, each the 7-character cell that adds the most devices not yet reached.

    Cells lie in the administrative areas of the catalogue.  ``audience`` (``ifa``)
    limits the devices that count.  A device's cells are one row, bounded by
    the area that the catalogue covers, for the all-zero id too.
    """
    t = tables(spark, root)
    areas = t.area_cells.select(F.col("geohash").alias("area")).distinct()
    seen = gps_cells(t.months(periods), 7, ("ifa",)).withColumn("area", F.substring("cell", 1, 6))
    seen = restrict_to(seen.distinct(), areas, "area")
    if audience is not None:
        seen = restrict_to(seen, audience)
    path = f"{output_dir(spark, 'outdoor_site_plan', out)}/device_cells"
    seen.groupBy("ifa").agg(F.collect_set("cell").alias("cells")).select("cells").write.mode("overwrite").parquet(path)
    return spark.createDataFrame(greedy_cover(spark.read.schema("cells array<string>").parquet(path), k), PLAN)
