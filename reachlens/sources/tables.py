"""Typed access to the input tables of a warehouse folder.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files, possibly partitioned by ``period``).
Every read uses the declared schema from :mod:`reachlens.sources.schemas`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachlens.sources.schemas import SCHEMAS
from reachlens.sources.sinks import read_audience, read_csv


class MissingPeriodError(ValueError):
    """A requested snapshot period has no rows."""


# The device id column of the tables that an audience restricts.
DEVICE_IDS = {"device_months": "ifa", "device_days": "ifa", "geofence_hits": "dev_ifa"}


class Tables:
    """Reads the tables of one warehouse folder with declared schemas.

    Every job takes a ``Tables`` in place of the folder's path.

    ``paths`` overrides where a table comes from: another Parquet path or list
    of paths, a header CSV (a path ending in ``.csv``), or a DataFrame such as
    the result of :func:`scan_snapshots`.

    ``audience`` limits snapshots and geofence hits to the devices of a frame
    with an ``ifa`` column, or of an exported id list (the path of its CSV).
    """

    def __init__(self, spark: SparkSession, root: str,
                 paths: Mapping[str, str | list[str] | DataFrame] | None = None,
                 audience: DataFrame | str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = dict(paths or {})
        self.audience = read_audience(spark, audience) if isinstance(audience, str) else audience

    def read(self, name: str) -> DataFrame:
        source = self.paths.get(name, f"{self.root}/{name}.parquet")
        if isinstance(source, DataFrame):
            df = source
        elif isinstance(source, str) and source.endswith(".csv"):
            df = read_csv(self.spark, source, SCHEMAS[name])
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(*([source] if isinstance(source, str) else source))
        if self.audience is None or name not in DEVICE_IDS:
            return df
        key = DEVICE_IDS[name]
        return df.join(self.audience.select(F.col("ifa").alias(key)), key, "left_semi")

    def snapshots(self, name: str, periods: Iterable[str] | None = None, check: bool = False) -> DataFrame:
        """Monthly or daily snapshot rows, limited to ``periods`` when given.

        The period filter is a plain predicate on the ``period`` column, so it
        prunes partitions of a period-partitioned dataset and is pushed into the
        Parquet scan otherwise.  With ``check`` a missing period raises
        :class:`MissingPeriodError` instead of silently giving no rows.
        """
        df = self.read(name)
        if periods is None:
            return df
        periods = [str(p) for p in periods]
        df = df.filter(F.col("period").isin(*periods))
        if check:
            require_periods(df, periods)
        return df

    def months(self, periods: Iterable[str] | None = None, check: bool = False) -> DataFrame:
        return self.snapshots("device_months", periods, check)

    def days(self, periods: Iterable[str] | None = None, check: bool = False) -> DataFrame:
        return self.snapshots("device_days", periods, check)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def scan_snapshots(spark: SparkSession, root: str, dataset: str, country: str, periods: Iterable[str],
                   folder: str = "{}") -> DataFrame:
    """Snapshots stored one folder per period: ``<root>/<dataset>/<monthly|daily>/<country>/<period>/``.

    A 6-digit period is monthly, an 8-digit one daily; all periods of one call
    must be of one kind.  The files carry no period column, so ``period`` is
    taken from each file's folder.  A period without a folder fails the read
    instead of being skipped.  ``folder`` is how a period's folder is named,
    such as ``period={}``.
    """
    periods = [str(p) for p in periods]
    kinds = {len(p) for p in periods}
    if not periods or not kinds <= {6, 8} or len(kinds) != 1:
        raise ValueError("periods must be all yyyyMM or all yyyyMMdd")
    daily = kinds == {8}
    name = "device_days" if daily else "device_months"
    base = f"{root.rstrip('/')}/{dataset}/{'daily' if daily else 'monthly'}/{country}"
    schema = StructType([f for f in SCHEMAS[name].fields if f.name != "period"])
    df = spark.read.schema(schema).parquet(*[f"{base}/{folder.format(p)}" for p in periods])
    period = F.regexp_extract(F.col("_metadata.file_path"), r"[/=]([0-9]{6}|[0-9]{8})/[^/]*$", 1)
    return df.withColumn("period", period).select(*SCHEMAS[name].fieldNames())


# Analysis names of geofence hit columns.
HIT_RENAMES = {"dev_ifa": "ifa", "dev_lat": "latitude", "dev_lon": "longitude",
               "dev_carrier": "carrier", "dev_platform": "platform"}


def read_geofence_hits(spark: SparkSession, paths: Iterable[str], fmt: str = "parquet",
                       rename: bool = True) -> DataFrame:
    """Stack hit delivery shards (Parquet, or CSV with a header) in one read with the declared schema.

    With ``rename`` the device columns get their analysis names (``ifa``,
    ``latitude``, ``longitude``, ``carrier``, ``platform``).
    """
    paths = list(paths)
    reader = spark.read.schema(SCHEMAS["geofence_hits"])
    if fmt == "parquet":
        df = reader.parquet(*paths)
    elif fmt == "csv":
        df = reader.option("header", True).csv(paths)
    else:
        raise ValueError("fmt must be 'parquet' or 'csv'")
    return df.withColumnsRenamed(HIT_RENAMES) if rename else df


def present_periods(df: DataFrame) -> list[str]:
    """Sorted distinct periods of a snapshot frame (a calendar-bounded list)."""
    return sorted(r[0] for r in df.select("period").distinct().collect() if r[0] is not None)


def require_periods(df: DataFrame, periods: Iterable[str]) -> None:
    """Fail when any of ``periods`` has no rows in ``df``."""
    wanted = set(periods)
    found = set(present_periods(df.filter(F.col("period").isin(*wanted))))
    missing = sorted(wanted - found)
    if missing:
        raise MissingPeriodError(f"no snapshot rows for period(s) {', '.join(missing)}")
