"""Writers for reports, audiences and staged partial results.

Outputs go to a shared folder: an explicit path, or a fresh folder under the
cluster's checkpoint directory (``spark.checkpoint.dir``).  Writers never clear
anything but the partitions they replace.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Header line of delivered id lists, as the ad platforms expect it.
AUDIENCE_HEADER = "Mobile Device ID"


# CSV that gives every text back as it was: outer blanks, quotes, line breaks, and empty text beside NULL.
EXACT_CSV = {"header": True, "escape": '"', "nullValue": r"\N", "multiLine": True,
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class ExportCheckError(RuntimeError):
    """A written export does not read back as the rows that went in."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return d.rstrip("/")


def output_dir(spark: SparkSession, name: str, out: str | None = None) -> str:
    """``out`` when given, else a new folder for ``name`` under the shared folder."""
    if out:
        return out.rstrip("/")
    return f"{shared_dir(spark)}/reachlens/{name}-{uuid.uuid4().hex[:12]}"


def write_csv(df: DataFrame, path: str, n_files: int | None = None, header: bool = True,
              mode: str = "overwrite") -> None:
    """Write a report as CSV; ``n_files`` sets the number of files (one shuffle)."""
    if n_files:
        df = df.repartition(n_files)
    df.write.mode(mode).options(**EXACT_CSV | {"header": header}).csv(path)


def for_partitioned_write(df: DataFrame, by: str) -> DataFrame:
    """Group rows by the output partition column without funnelling a value into one task.

    A plain ``repartition(by)`` sends every row of one period, day or carrier
    to a single task, which cannot hold a large day.  The rebalance hint lets
    adaptive execution split oversized partitions and merge small ones, so the
    write gets few files for small values and many tasks for large ones.
    """
    return df.hint("rebalance", by)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> None:
    w = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Read header CSV from a file, folder or glob with a declared schema."""
    return spark.read.schema(schema).options(**EXACT_CSV | {"header": header}).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV with inferred column types (an extra pass over the data)."""
    return spark.read.options(**EXACT_CSV | {"header": header}).option("inferSchema", True).csv(path)


AUDIENCE_CSV = StructType([StructField(AUDIENCE_HEADER, StringType())])


def read_audience(spark: SparkSession, path: str) -> DataFrame:
    """The ids of an exported CSV list, as ``ifa``."""
    return read_csv(spark, path, AUDIENCE_CSV).select(F.col(AUDIENCE_HEADER).alias("ifa"))


def export_audience(aud: DataFrame, path: str, n_files: int | None = None, expected: int | None = None) -> DataFrame:
    """Write distinct ids under the header 'Mobile Device ID' and verify the export.

    The distinct ids are first written as Parquet beside the export (one pass
    over the source, and a lineage cut: later steps read the written ids), then
    as ``n_files`` CSV files (by default as many as the staged ids' partitions, so a large
    audience is written by many tasks).  The CSV is read back and compared with the staged
    ids by row count (or with ``expected``) and by a sum of id hashes.  Returns the exported ids as
    ``ifa``.
    """
    spark = aud.sparkSession
    staged = f"{path}/_ids"
    aud.select("ifa").distinct().write.mode("overwrite").parquet(staged)
    ids = spark.read.parquet(staged)
    csv_path = f"{path}/csv"
    write_csv(ids.select(F.col("ifa").alias(AUDIENCE_HEADER)), csv_path, n_files=n_files)
    back = read_csv(spark, csv_path, AUDIENCE_CSV)
    def digest(df: DataFrame) -> Row:
        return df.toDF("id").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("h")).first()

    want, found = digest(ids), digest(back)
    got, expected = found["n"], want["n"] if expected is None else expected
    if got != expected or found["h"] != want["h"]:
        raise ExportCheckError(f"export at {csv_path} holds {got} ids, expected {expected}")
    return back.select(F.col(AUDIENCE_HEADER).alias("ifa"))


def export_split(df: DataFrame, by: str, path: str) -> DataFrame:
    """One id list per value of ``by`` (a folder ``by=value`` each), header 'Mobile Device ID'."""
    out = df.select(F.col(by), F.col("ifa").alias(AUDIENCE_HEADER)).distinct()
    (for_partitioned_write(out, by).write.mode("overwrite").partitionBy(by).options(**EXACT_CSV)
     .option("partitionOverwriteMode", "static").csv(path))
    schema = StructType([StructField(AUDIENCE_HEADER, StringType()), StructField(by, StringType())])
    back = df.sparkSession.read.schema(schema).options(**EXACT_CSV).csv(path)
    return back.select(F.col(by), F.col(AUDIENCE_HEADER).alias("ifa"))


def read_if_there(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet rows at ``path``, or none if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def staged_periods(spark: SparkSession, path: str, period_col: str = "period") -> list[str]:
    """The periods that have rows in a staged folder."""
    rows = read_if_there(spark, path, f"{period_col} string").select(period_col).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def stage_by_period(df: DataFrame, path: str, period_col: str = "period", periods: Sequence[str] = ()) -> None:
    """Write rows into one folder per period, replacing the periods present and those in ``periods``.

    Uses dynamic partition overwrite, so re-running one day rewrites that day
    alone and leaves every other staged day in place.  ``periods`` names what
    was computed: a period that now has no rows loses its earlier ones.  That
    happens last, so a run that stops on the way leaves each period with its
    old or its new rows.
    """
    before = set(periods) & set(staged_periods(df.sparkSession, path, period_col)) if periods else set()
    (for_partitioned_write(df, period_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(period_col).parquet(path))
    if before:
        # Folder names are text, whatever type the column has.
        found = {r[0] for r in df.select(F.col(period_col).cast("string")).distinct().collect()}
        for p in before - found:
            df.drop(period_col).limit(0).write.mode("overwrite").parquet(f"{path}/{period_col}={p}")
