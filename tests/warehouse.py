"""Small made-up warehouse tables: rows give only the fields that matter, all others are NULL."""

from __future__ import annotations

import datetime as dt

from reachlens.sources.schemas import SCHEMAS
from reachlens.sources.tables import Tables


def made(spark, **rows: list[dict]) -> Tables:
    """The tables of a job, built from dictionaries."""
    return Tables(spark, "none", {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()})


def at(text: str) -> dt.datetime:
    """A UTC instant."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)
