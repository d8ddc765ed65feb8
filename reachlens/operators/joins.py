"""Join operators: audience restriction, geohash-cell matching, taxonomy lookups.

Fact-side inputs are reduced to distinct keys before they meet a dimension, so
repeated rows and a hot device id never fan out through a join.  Dimensions
here (POI catalogue, taxonomy, app catalogue, area cells) have a fixed size;
Spark broadcasts them when their estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
otherwise, and adaptive execution re-plans with the real sizes at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of a taxonomy code that make its level-1..4 code.
LEVEL_CODE_LENGTHS = (3, 6, 9, 13)


def restrict_to(df: DataFrame, aud: DataFrame, key: str = "ifa") -> DataFrame:
    """Rows of ``df`` whose key is in the audience (semi join; no fan-out)."""
    return df.join(aud.select(key), key, "left_semi")


def exclude_from(df: DataFrame, aud: DataFrame, key: str = "ifa") -> DataFrame:
    """Rows of ``df`` whose key is not in the audience (anti join)."""
    return df.join(aud.select(key), key, "left_anti")


def join_inner(a: DataFrame, b: DataFrame, key: str | Sequence[str]) -> DataFrame:
    return a.join(b, key, "inner")


def enrich_left(fact: DataFrame, dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Add dimension attributes; unmatched fact rows keep NULLs."""
    return fact.join(dim, key, "left")


def join_full(a: DataFrame, b: DataFrame, key: str | Sequence[str]) -> DataFrame:
    return a.join(b, key, "full")


def join_many(tables: Sequence[DataFrame], key: str | Sequence[str]) -> DataFrame:
    """Inner-join several tables on one key after removing repeated rows of each."""
    return reduce(lambda a, b: a.join(b, key, "inner"), [t.distinct() for t in tables]).distinct()


def level_codes(level_id: str = "level_id", levels: Sequence[int] = (1, 2, 3, 4)):
    """Array of (level, code) structs: a taxonomy code cut to each level's length."""
    return F.array(*[
        F.struct(F.lit(lv).alias("level"),
                 F.substring(F.col(level_id), 1, LEVEL_CODE_LENGTHS[lv - 1]).alias("code"))
        for lv in levels])


def taxonomy_names(taxonomy: DataFrame) -> DataFrame:
    """One row per taxonomy ``level_id`` with the smallest name at each level.

    Repeated taxonomy rows collapse; when copies disagree the smallest name wins.
    """
    return taxonomy.groupBy("level_id").agg(
        *[F.min(f"l{i}_name").alias(f"l{i}_name") for i in range(1, 5)])


def poi_levels(poi: DataFrame, taxonomy: DataFrame, levels: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """One row per (POI, level): ``unique_id``, ``level``, ``code`` and the level's ``name``."""
    names = taxonomy_names(taxonomy)
    exploded = poi.select("unique_id", "level_id", F.inline(level_codes("level_id", levels)))
    joined = exploded.join(names, "level_id", "left")
    name = F.col("l1_name")
    for i in range(2, 5):
        name = F.when(F.col("level") == i, F.col(f"l{i}_name")).otherwise(name)
    return joined.select("unique_id", "level_id", "level", "code", name.alias("name"))


def code_names(poi: DataFrame, taxonomy: DataFrame, levels: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """One row per (level, code) of any POI with the smallest name its POIs map to."""
    return (poi_levels(poi, taxonomy, levels).groupBy("level", "code")
            .agg(F.min("name").alias("name")))


def cell_of(geohash_col: str, precision: int):
    """The first ``precision`` characters of a geohash (NULL stays NULL)."""
    if precision < 1:
        raise ValueError("precision must be positive")
    return F.substring(F.col(geohash_col), 1, precision)


def cell_join(points: DataFrame, places: DataFrame, precision: int,
              point_hash: str = "geohash", place_hash: str = "geohash9") -> DataFrame:
    """Match points and places on an equal geohash prefix; neighbouring cells do not match.

    Both sides are cut to ``precision`` characters and equi-joined on the cell.
    NULL hashes, and hashes shorter than the precision on the place side, match
    nothing.
    """
    pts = points.withColumn("cell", cell_of(point_hash, precision)).filter(F.col("cell").isNotNull())
    plc = (places.withColumn("cell", cell_of(place_hash, precision))
           .filter(F.length("cell") == precision))
    return pts.join(plc, "cell", "inner")
