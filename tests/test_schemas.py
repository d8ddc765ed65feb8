"""Declared schemas match the files: a misspelt or retyped field would otherwise read as NULL."""

from __future__ import annotations

import pytest
from pyspark.sql.types import ArrayType, StructType

from reachlens.sources.schemas import SCHEMAS


def flatten(dt, prefix=""):
    """{path: simple type} of every leaf field, struct members and array elements included."""
    out = {}
    if isinstance(dt, StructType):
        for f in dt.fields:
            out.update(flatten(f.dataType, f"{prefix}{f.name}."))
    elif isinstance(dt, ArrayType):
        out.update(flatten(dt.elementType, f"{prefix}[]."))
    else:
        out[prefix.rstrip(".")] = dt.simpleString()
    return out


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_declared_schema_matches_files(spark, sf001, odd, name):
    for root in (sf001, odd):
        found = flatten(spark.read.parquet(f"{root}/{name}.parquet").schema)
        declared = flatten(SCHEMAS[name])
        assert declared == found, {k: (declared.get(k), found.get(k))
                                   for k in set(declared) | set(found) if declared.get(k) != found.get(k)}
