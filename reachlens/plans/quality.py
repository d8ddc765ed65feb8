"""Data quality and activity over time: period counts, value and NULL profiles, daily reach, hours.

Profiles and counts are plain aggregations per period: tasks first add up their
own rows, so what is shuffled follows the number of periods and fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StringType, StructType

from reachlens.functions.ids import valid_id
from reachlens.functions.timeparts import local_hour, period_day
from reachlens.operators.reach import reach_by
from reachlens.operators.sets import union_all
from reachlens.operators.views import elements
from reachlens.plans.common import gps_cells, tables, valid_snap
from reachlens.sources.schemas import DEVICE_MONTHS
from reachlens.sources.sinks import output_dir, read_csv, stage_by_period, staged_periods, write_csv
from reachlens.sources.tables import present_periods


def period_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows (every row, repeats included) and distinct valid devices per monthly snapshot."""
    t = tables(spark, root)
    return t.months().groupBy("period").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.when(valid_id("ifa"), F.col("ifa"))).alias("devices"))


DEFAULT_PROFILE_FIELDS = ("device.device_vendor", "device.platform", "device.device_category", "user.gender")


def value_profile(spark: SparkSession, root: str, fields: Sequence[str] = DEFAULT_PROFILE_FIELDS,
                  periods: Sequence[str] | None = None) -> DataFrame:
    """Reach of each stored value (NULL included) of chosen handset and user fields, in one aggregation."""
    t = tables(spark, root)
    rows = valid_snap(t.months(periods))
    pairs = rows.select("ifa", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])))
    return reach_by(pairs, ["field", "value"])


def _counts(name: str, c: Column, dtype: DataType, total: Column, empties: Column | None = None) -> Column:
    """The profile of one field as a struct of aggregates; ``total`` counts its rows or elements."""
    text = F.count_if(F.lower(F.trim(c)) == "null") if isinstance(dtype, StringType) else F.lit(0)
    nan = F.count_if(F.isnan(c)) if isinstance(dtype, (FloatType, DoubleType)) else F.lit(0)
    counts = {"total": total, "nulls": total - F.count(c), "null_text": text, "nan": nan,
              "empties": F.lit(0) if empties is None else empties}
    return F.struct(F.lit(name).alias("field"), *[v.cast("long").alias(k) for k, v in counts.items()])


def _profiled(rows: DataFrame, profiles: Sequence[Column]) -> DataFrame:
    return rows.groupBy("period").agg(F.array(*profiles).alias("profiles")).select("period", F.inline("profiles"))


def quality_profile(snap: DataFrame, schema: StructType = DEVICE_MONTHS) -> DataFrame:
    """(period, field, total, nulls, null_text, nan, empties) for every field of a snapshot.

    Row-level fields are counted in one aggregation per period, and the element
    fields of each array in one more, which reads only that array's columns.
    A row without elements still takes part, so every period lists every field.
    """
    row_profiles, parts = [], []
    rows = F.count("*")
    for f in schema.fields:
        if f.name == "period":
            continue
        if isinstance(f.dataType, StructType):
            row_profiles += [_counts(f"{f.name}.{x.name}", F.col(f"{f.name}.{x.name}"), x.dataType, rows)
                             for x in f.dataType.fields]
        elif isinstance(f.dataType, ArrayType):
            fields = f.dataType.elementType.fields
            # The values of one number field are as many as the elements, and cheaper to read than whole elements.
            sized = F.col(f"{f.name}.{next(x.name for x in fields if not isinstance(x.dataType, StringType))}")
            row_profiles.append(_counts(f.name, sized, f.dataType, rows, F.count_if(F.size(sized) == 0)))
            zipped = F.arrays_zip(*[F.col(f"{f.name}.{x.name}").alias(x.name) for x in fields])
            values = snap.select("period", F.posexplode_outer(zipped).alias("position", "element"))
            parts.append(_profiled(values, [
                _counts(f"{f.name}.{x.name}", F.col(f"element.{x.name}"), x.dataType, F.count("position"))
                for x in fields]))
        else:
            row_profiles.append(_counts(f.name, F.col(f.name), f.dataType, rows))
    return union_all([_profiled(snap, row_profiles), *parts])


QUALITY_SCHEMA = (
    "period string, field string, total bigint, nulls bigint, null_text bigint, nan bigint, empties bigint")


def snapshot_quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per period and field of the monthly snapshots: rows, NULLs, 'null' texts, NaNs and empty arrays, as CSV."""
    t = tables(spark, root)
    report = quality_profile(t.months())
    path = f"{output_dir(spark, 'snapshot_quality_report', out)}/report"
    write_csv(report, path, n_files=1)
    return read_csv(spark, path, QUALITY_SCHEMA)


def null_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Total, non-NULL, NULL and NaN counts per column of a flat frame, in one pass."""
    aggs = []
    for c in cols:
        dt = df.schema[c].dataType
        nan = F.count_if(F.isnan(c)) if isinstance(dt, (FloatType, DoubleType)) else F.lit(0).cast("long")
        aggs.append(F.struct(F.lit(c).alias("column"), F.count("*").alias("total"),
                             F.count(c).alias("non_null"), F.count_if(F.col(c).isNull()).alias("nulls"),
                             nan.alias("nan")))
    return df.agg(F.array(*aggs).alias("p")).select(F.inline("p"))


def summary_stats(df: DataFrame, cols: Sequence[str], percentiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, max and exact percentiles of numeric columns."""
    aggs = []
    for c in cols:
        aggs.append(F.struct(F.lit(c).alias("column"), F.count(c).alias("count"), F.avg(c).alias("mean"),
                             F.stddev_samp(c).alias("stddev"), F.min(c).cast("double").alias("min"),
                             F.max(c).cast("double").alias("max"),
                             F.percentile(c, list(percentiles)).alias("percentiles")))
    return df.agg(F.array(*aggs).alias("s")).select(F.inline("s"))


def daily_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices per day and device platform (as stored) from daily snapshots."""
    t = tables(spark, root)
    rows = valid_snap(t.days()).select("ifa", period_day("period").alias("day"),
                                       F.col("device.platform").alias("platform"))
    return reach_by(rows, ["day", "platform"])


def district_day_reach(days: DataFrame, area_cells: DataFrame) -> DataFrame:
    """(day, district, reach) from gps cells of daily snapshots matched to area cells."""
    cells = gps_cells(days, 6, keep=("ifa", "period"))
    areas = area_cells.select(F.col("geohash").alias("cell"), "district")
    return reach_by(cells.join(areas, "cell").select("ifa", "period", "district").distinct(),
                    ["period", "district"])


def staged_daily_reach(spark: SparkSession, root: str, days: Sequence[str] | None = None, resume: bool = False,
                       out: str | None = None, group_days: int = 7) -> DataFrame:
    """Daily reach per district, staged in one folder per day and merged.

    ``days`` (yyyyMMdd) re-runs just those days, replacing only their folders;
    with ``resume`` only days without staged rows are computed.  Days are
    committed in groups of ``group_days``, so a stop loses one group at most.  The merged result
    equals a single run over all days.
    """
    t = tables(spark, root)
    path = output_dir(spark, "staged_daily_reach", out)
    stage = f"{path}/days"
    snap = t.days(days)
    todo = present_periods(snap) if days is None else list(days)
    if resume:
        done = staged_periods(spark, stage)
        todo = [d for d in todo if d not in done]
    for i in range(0, len(todo), group_days):
        group = todo[i:i + group_days]
        stage_by_period(district_day_reach(t.days(group), t.area_cells), stage, "period", group)
    merged = spark.read.schema("district string, reach bigint, period string").parquet(stage)
    return merged.select(period_day("period").alias("day"), "district", "reach")


def hourly_activity(spark: SparkSession, root: str, source: str = "app", offset: str = "+06:00") -> DataFrame:
    """Summed requests per local hour from app or gps elements, each counted once, plus the total (hour NULL)."""
    if source not in ("app", "gps"):
        raise ValueError("source must be 'app' or 'gps'")
    t = tables(spark, root)
    e = elements(valid_snap(t.days()), source, ("last_seen", "brq_count"), ())
    e = e.filter(F.col("last_seen").isNotNull() & F.col("brq_count").isNotNull())
    hours = e.select(local_hour("last_seen", offset).alias("hour"), "brq_count")
    return hours.rollup("hour").agg(F.sum("brq_count").cast("long").alias("requests"))

