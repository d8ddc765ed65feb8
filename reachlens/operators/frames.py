"""General frame operations used across the analyses.

These keep the conventions of the data explicit: names may hold dots or
spaces, exclusion lists drop NULLs too, 'null' texts count as missing, the
first matching rule of a recode wins, and every cast is ANSI-safe.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.ids import as_col
from reachlens.functions.text import MISSING_TEXTS
from reachlens.functions.timeparts import DEFAULT_UTC_OFFSET, local_hour, offset_seconds


def quoted(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col(f"`{name.replace('`', '``')}`")


def project(df: DataFrame, keep: Sequence[str | int] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None, constants: Mapping[str, Any] | None = None) -> DataFrame:
    """Select by name or position, drop, rename and add literal columns, in that order."""
    cols = df.columns
    if keep is not None:
        names = [cols[k] if isinstance(k, int) else k for k in keep]
        df = df.select(*[quoted(n) for n in names])
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    for name, value in (constants or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df


def explode_field(df: DataFrame, path: str, name: str, keep: Sequence[str]) -> DataFrame:
    """One row per value of an array field path such as ``gps.geohash``, with parent columns kept."""
    return df.select(*keep, F.explode(F.col(path)).alias(name))


def explode_nested(df: DataFrame, outer: str, inner: str, keep: Sequence[str], name: str = "value") -> DataFrame:
    """Two-level explode: the elements of ``outer``, then the values of their array field ``inner``."""
    first = df.select(*keep, F.explode(F.col(outer)).alias("_outer"))
    return first.select(*keep, F.explode(F.col(f"_outer.{inner}")).alias(name))


def filter_members(df: DataFrame, col: str, include: Iterable[Any] | None = None,
                   exclude: Iterable[Any] | None = None) -> DataFrame:
    """Keep values in ``include`` and drop values in ``exclude``; exclusion drops NULLs as well."""
    c = F.col(col)
    if include is not None:
        df = df.filter(c.isin(*list(include)))
    if exclude is not None:
        df = df.filter(c.isNotNull() & ~c.isin(*list(exclude)))
    return df


def filter_text(df: DataFrame, col: str, prefix: str | None = None, suffix: str | None = None,
                contains: str | None = None, negate: bool = False) -> DataFrame:
    """Literal (not pattern) text tests combined with AND; ``negate`` keeps the rows failing them."""
    c = F.col(col)
    cond = F.lit(True)
    if prefix is not None:
        cond = cond & c.startswith(prefix)
    if suffix is not None:
        cond = cond & c.endswith(suffix)
    if contains is not None:
        cond = cond & c.contains(contains)
    cond = F.coalesce(cond, F.lit(False))
    return df.filter(~cond if negate else cond)


def drop_missing(df: DataFrame, cols: Sequence[str], sentinels: Sequence[str] = MISSING_TEXTS) -> DataFrame:
    """Drop rows where any column is NULL or, for text columns, one of the ``sentinels`` in any case."""
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    low = [s.lower() for s in sentinels]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if c in text_cols and low:
            cond = cond & ~F.lower(F.trim(F.col(c))).isin(*low)
    return df.filter(cond)


def fill_missing(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace NULLs of chosen columns by labels."""
    return df.fillna(dict(values))


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or distinct values of chosen columns."""
    return (df.select(*cols) if cols else df).distinct()


def sample_rows(df: DataFrame, fraction: float, seed: int = 42, key: str | None = None) -> DataFrame:
    """Rows kept with probability ``fraction``; with ``key`` the choice is a hash of the key, so it repeats."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    u = (F.xxhash64(F.col(key), F.lit(seed)).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return df.filter(u < F.lit(fraction))


def recode(c: str | Column, mapping: Sequence[tuple[Column | Any, Any]], default: Any = None) -> Column:
    """Map values to labels: ``mapping`` is (condition or value, label) pairs, the first match wins."""
    c = as_col(c)
    out = None
    for cond, label in mapping:
        test = cond if isinstance(cond, Column) else (c == F.lit(cond))
        out = F.when(test, F.lit(label)) if out is None else out.when(test, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def time_parts(df: DataFrame, ts: str, offset: str = DEFAULT_UTC_OFFSET, prefix: str = "") -> DataFrame:
    """Local hour, date, day of month, month and year of a UTC instant on a clock at ``offset``.

    Computed from epoch seconds, so the session time zone does not matter.
    """
    days = F.floor((F.unix_seconds(F.col(ts)) + F.lit(offset_seconds(offset))) / 86400).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return df.select("*", local_hour(ts, offset).alias(f"{prefix}hour"), day.alias(f"{prefix}date"),
                     F.dayofmonth(day).alias(f"{prefix}day"), F.month(day).alias(f"{prefix}month"),
                     F.year(day).alias(f"{prefix}year"))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns to numbers; malformed values become NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def coordinate_pair(lat: str | Column, lon: str | Column) -> Column:
    """A (lat, lon) struct of doubles, the typed form of a 'lat,lon' text pair."""
    return F.struct(as_col(lat).cast("double").alias("lat"), as_col(lon).cast("double").alias("lon"))


def split_pair(text: str | Column) -> Column:
    """Parse 'lat,lon' text into a (lat, lon) struct; malformed parts become NULL."""
    parts = F.split(as_col(text), ",")
    return F.struct(F.trim(parts[0]).try_cast("double").alias("lat"),
                    F.trim(F.get(parts, 1)).try_cast("double").alias("lon"))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """Division that gives NULL for a zero divisor under ANSI mode."""
    return F.try_divide(as_col(a), as_col(b))
