"""The snapshot NULL profile equals a plain Python count over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F
from reachlens.plans.quality import quality_profile
from reachlens.sources.schemas import DEVICE_MONTHS
from reachlens.sources.tables import Tables
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StringType, StructType


def _kind(v, dtype):
    text = isinstance(dtype, StringType) and v is not None and v.strip().lower() == "null"
    nan = isinstance(dtype, (FloatType, DoubleType)) and v is not None and math.isnan(v)
    return int(text), int(nan)


def brute_force(rows):
    out = defaultdict(lambda: [0, 0, 0, 0, 0])

    def add(period, name, v, dtype, empty=False):
        t, n = _kind(v, dtype)
        acc = out[(period, name)]
        acc[0] += 1
        acc[1] += v is None
        acc[2] += t
        acc[3] += n
        acc[4] += int(empty)

    for r in rows:
        for f in DEVICE_MONTHS.fields:
            if f.name == "period":
                continue
            v = r[f.name]
            if isinstance(f.dataType, StructType):
                for sf in f.dataType.fields:
                    add(r.period, f"{f.name}.{sf.name}", None if v is None else v[sf.name], sf.dataType)
            elif isinstance(f.dataType, ArrayType):
                add(r.period, f.name, v, f.dataType, v is not None and len(v) == 0)
                for e in v or []:
                    for ef in f.dataType.elementType.fields:
                        add(r.period, f"{f.name}.{ef.name}", e[ef.name], ef.dataType)
            else:
                add(r.period, f.name, v, f.dataType)
    return {k: tuple(v) for k, v in out.items()}


def test_profile_equals_brute_force(spark, odd):
    months = Tables(spark, odd).months()
    got = {(r.period, r.field): (r.total, r.nulls, r.null_text, r.nan, r.empties)
           for r in quality_profile(months).collect()}
    assert got == brute_force(months.collect())


def test_array_without_elements_still_lists_its_fields(spark):
    """One made-up row whose arrays are NULL or empty."""
    row = spark.createDataFrame([("a", "202401")], "ifa string, period string")
    snap = row.select(*[F.col(f.name) if f.name in row.columns else
                        F.from_json(F.lit("[]"), f.dataType).alias("app") if f.name == "app" else
                        F.lit(None).cast(f.dataType).alias(f.name) for f in DEVICE_MONTHS.fields])
    got = {r.field: (r.total, r.nulls, r.null_text, r.nan, r.empties) for r in quality_profile(snap).collect()}
    assert got["app"] == (1, 0, 0, 0, 1)
    assert got["gps"] == (1, 1, 0, 0, 0)
    assert got["gps.latitude"] == got["app.bundle"] == (0, 0, 0, 0, 0)
    assert len(got) == 59
