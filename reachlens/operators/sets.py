"""Audience set operations and audience building.

An audience is a one-column frame of distinct, valid device ids (``ifa``).
Combining many audiences is done in one pass: each input is tagged, the tags
are unioned, and a single ``groupBy('ifa')`` computes membership flags, rather
than chaining one join per audience.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions.ids import valid_id


def audience(df: DataFrame, id_col: str = "ifa") -> DataFrame:
    """Distinct valid ids of a frame, as column ``ifa``."""
    return df.filter(valid_id(id_col)).select(F.col(id_col).alias("ifa")).distinct()


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def audience_union(auds: Sequence[DataFrame]) -> DataFrame:
    return union_all([a.select("ifa") for a in auds]).distinct()


def audience_intersect(auds: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.select("ifa").intersect(b.select("ifa")), auds)


def audience_except(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.select("ifa").distinct().join(b.select("ifa"), "ifa", "left_anti")


def membership(auds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per id in any audience with a boolean column per audience name."""
    tagged = union_all([a.select("ifa", F.lit(name).alias("_tag")) for name, a in auds.items()])
    return tagged.groupBy("ifa").agg(
        *[F.bool_or(F.col("_tag") == name).alias(name) for name in auds])


def build_segment(all_of: Mapping[str, DataFrame], any_of: Mapping[str, DataFrame] | None = None,
                  none_of: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Ids in every ``all_of`` set, in at least one ``any_of`` set (if any), in no ``none_of`` set.

    Each criterion may be met by a different row of a different table; the
    sets are tagged, unioned and resolved with one aggregation per id.
    """
    any_of, none_of = dict(any_of or {}), dict(none_of or {})
    if not all_of and not any_of:
        raise ValueError("a segment needs at least one all_of or any_of criterion")
    parts = []
    for kind, sets in (("all", all_of), ("any", any_of), ("none", none_of)):
        for i, (name, a) in enumerate(sets.items()):
            parts.append(a.select("ifa", F.lit(kind).alias("_kind"), F.lit(f"{kind}:{name}").alias("_tag")))
    tagged = union_all(parts).distinct()
    flags = tagged.groupBy("ifa").agg(
        F.count_distinct(F.when(F.col("_kind") == "all", F.col("_tag"))).alias("_all"),
        F.bool_or(F.col("_kind") == "any").alias("_any"),
        F.bool_or(F.col("_kind") == "none").alias("_none"))
    cond = (F.col("_all") == len(all_of)) & ~F.col("_none")
    if any_of:
        cond = cond & F.col("_any")
    return flags.filter(cond).select("ifa")
