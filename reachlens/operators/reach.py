"""Reach (distinct devices) and ranking operators.

Reach never adds up across groups, so every figure is recounted from ids.
Distinct counts run as a two-level aggregation: rows first collapse to
distinct (group, id) pairs map-side, which also collapses a hot id such as the
all-zero id before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def reach_by(df: DataFrame, dims: Sequence[str | Column], id_col: str = "ifa",
             name: str = "reach") -> DataFrame:
    """Distinct ``id_col`` per combination of ``dims``; NULL is a group of its own."""
    return df.groupBy(*dims).agg(F.count_distinct(id_col).alias(name))


def audience_size(df: DataFrame, id_col: str = "ifa") -> DataFrame:
    """One row with the number of distinct non-NULL ids."""
    return df.agg(F.count_distinct(id_col).alias("devices"))


def row_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*keys).count()


def measure_stats(df: DataFrame, col: str) -> DataFrame:
    """Overall min, max, mean and sum of one measure in a single pass."""
    c = F.col(col)
    return df.agg(F.min(c).alias("min"), F.max(c).alias("max"), F.avg(c).alias("mean"),
                  F.sum(c).alias("sum"))


def grouped_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    c = F.col(col)
    return df.groupBy(*keys).agg(F.sum(c).alias("sum"), F.min(c).alias("min"), F.max(c).alias("max"))


def top_k(df: DataFrame, measure: str, key: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows of highest ``measure``, ties by ``key`` ascending, ranked 1..k.

    Planned as a take-ordered (per-partition top-k, then a merge of k rows per
    partition), so no full sort of the input happens.
    """
    top = df.orderBy(F.desc(measure), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc(measure), F.asc(key))
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], measure: str, key: str, n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows of highest ``measure`` inside each group, ties by ``key``."""
    w = Window.partitionBy(*group).orderBy(F.desc(measure), F.asc(key))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def top_n_where(df: DataFrame, ranked: Column, group: Sequence[str], measure: str, key: str, n: int,
                rank_col: str = "rank") -> DataFrame:
    """Of rows where ``ranked`` holds, the ``n`` of highest ``measure`` per group; all other rows stay, unranked.

    Rows must be unique by ``group`` and ``key``.  A row that is not ranked is
    its own window group, so one pass serves both kinds and each task keeps at
    most ``n`` rows of a group before the shuffle.
    """
    if n < 1:
        raise ValueError("n must be positive")
    w = Window.partitionBy(*group, F.when(~ranked, F.struct(key))).orderBy(F.desc(measure), F.asc(key))
    top = df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)
    return top.withColumn(rank_col, F.when(ranked, F.col(rank_col)))


def argmax_per_group(df: DataFrame, group: Sequence[str], measure: str) -> DataFrame:
    """Rows holding their group's maximum of ``measure``; ties all stay."""
    best = F.max(measure).over(Window.partitionBy(*group))
    return df.withColumn("_best", best).filter(F.col(measure) == F.col("_best")).drop("_best")


def distinct_per_key(df: DataFrame, key: str, col: str, at_least: int = 1,
                     name: str = "n") -> DataFrame:
    """Distinct values of ``col`` per ``key``, keeping keys with at least ``at_least``."""
    return (df.groupBy(key).agg(F.count_distinct(col).alias(name))
            .filter(F.col(name) >= at_least))


def collect_distinct(df: DataFrame, key: str, col: str, name: str = "values") -> DataFrame:
    """Sorted set of values per key (for bounded per-key sets only)."""
    return df.groupBy(key).agg(F.array_sort(F.collect_set(col)).alias(name))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int], width: float) -> DataFrame:
    """Per group, the smallest ``value`` that at least the given percentage of its rows do not exceed.

    ``percents`` maps output columns to percentages.  Values are counted in
    bins of ``width`` first; only the bins that hold an answer are then looked
    into, so no task holds the values of a whole group.  ``df`` is read twice.
    """
    binned = df.withColumn("_bin", F.floor(F.col(value) / width))
    w = Window.partitionBy(*keys)
    counts = (binned.groupBy(*keys, "_bin").agg(F.count("*").alias("_n")).withColumn("_total", F.sum("_n").over(w))
              .withColumn("_end", F.sum("_n").over(w.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0))))
    wanted = F.inline(F.array(*[F.struct(F.lit(name).alias("_name"), F.lit(p).alias("_percent")) for name, p in percents.items()]))
    places = (counts.select("*", wanted).withColumn("_place", F.expr("(_percent * _total + 99) DIV 100"))
              .filter("_place <= _end AND _place > _end - _n").select(*keys, "_bin", "_name", (F.expr("_place - _end + _n")).alias("_place")))
    inside = binned.join(places, [*keys, "_bin"]).groupBy(*keys, "_name", "_place", value).agg(F.count("*").alias("_n"))
    reached = F.sum("_n").over(Window.partitionBy(*keys, "_name").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return (inside.withColumn("_end", reached).filter("_end >= _place").groupBy(*keys)
            .agg(*[F.min(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in percents]))
