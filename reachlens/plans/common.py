"""Building blocks shared by the analyses: audiences and sightings from raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachlens.functions.ids import valid_id
from reachlens.operators.joins import cell_of
from reachlens.operators.sets import audience
from reachlens.operators.views import elements
from reachlens.sources.tables import Tables


def tables(spark: SparkSession, root: str | Tables) -> Tables:
    """The tables a job reads: those of a warehouse folder, or a ``Tables`` that the caller set up."""
    return root if isinstance(root, Tables) else Tables(spark, root)


def hit_audience(hits: DataFrame) -> DataFrame:
    """Distinct valid device ids of geofence hits, as ``ifa``."""
    return hits.filter(valid_id("dev_ifa")).select(F.col("dev_ifa").alias("ifa")).distinct()


def profiled_audience(t: Tables) -> DataFrame:
    """The audience that the caller chose, or else every device with a geofence hit."""
    return hit_audience(t.geofence_hits) if t.audience is None else audience(t.audience)


def valid_snap(snap: DataFrame) -> DataFrame:
    return snap.filter(valid_id("ifa"))


def gps_cells(snap: DataFrame, precision: int, keep: Sequence[str] = ("ifa", "period"),
              source: str = "gps") -> DataFrame:
    """(keep..., cell) of location elements with a geohash, for valid ids; repeats are kept.

    Callers match these sightings against a small cell catalogue first (a
    broadcast join, no shuffle) and de-duplicate afterwards, so only sightings
    that matched a place or area are shuffled, already collapsed map-side.
    """
    e = elements(valid_snap(snap), source, ("geohash",), keep)
    return e.filter(F.col("geohash").isNotNull()).select(*keep, cell_of("geohash", precision).alias("cell"))


def poi_cells(poi: DataFrame, precision: int) -> DataFrame:
    """(unique_id, level_id, name, cell) of POIs whose geohash9 reaches the precision."""
    return (poi.select("unique_id", "level_id", "name", cell_of("geohash9", precision).alias("cell"))
            .filter(F.length("cell") == precision))


def literal_frame(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small parameter table (schedules, zone lists) built from job arguments."""
    return spark.createDataFrame(rows, schema)


def period_grid(df: DataFrame, periods: Sequence[str]) -> DataFrame:
    """``df`` repeated once per period (a bounded dimension grid)."""
    return df.withColumn("period", F.explode(F.array(*[F.lit(p) for p in periods])))
