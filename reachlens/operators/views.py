"""Narrow views over nested device snapshots.

A snapshot row holds whole arrays of connection, app and location elements.
Analyses need only a few element fields, so each view explodes one array with
``inline(arrays_zip(...))`` over just the fields asked for: the Parquet reader
then reads only those nested columns instead of whole structs.  NULL and empty
arrays give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions.ids import valid_id


def elements(snap: DataFrame, array: str, fields: Sequence[str],
             keep: Sequence[str | Column] = ("ifa", "period")) -> DataFrame:
    """One row per element of ``array`` with the ``keep`` columns and chosen element fields."""
    zipped = F.arrays_zip(*[F.col(f"{array}.{f}").alias(f) for f in fields])
    return snap.select(*keep, F.inline(zipped))


def field_array(array: str, field: str) -> Column:
    """The values of one element field of an array column (empty for a NULL array).

    Higher-order predicates over this field array, unlike ones over the whole
    struct array, let the Parquet reader skip every other element field.
    """
    return F.coalesce(F.col(f"{array}.{field}"), F.array())


def valid_rows(df: DataFrame, col: str = "ifa") -> DataFrame:
    """Rows whose device id is usable (see :func:`reachlens.functions.ids.valid_id`)."""
    return df.filter(valid_id(col))


def struct_fields(snap: DataFrame, struct: str, fields: Sequence[str],
                  keep: Sequence[str] = ("ifa", "period")) -> DataFrame:
    """Lift fields of a struct column (``device`` or ``user``) to top-level columns."""
    return snap.select(*keep, *[F.col(f"{struct}.{f}").alias(f) for f in fields])


LOCATION_FIELDS = ("geohash", "latitude", "longitude", "city", "state_name", "brq_count",
                   "first_seen", "last_seen")


def locations(snap: DataFrame, sources: Sequence[str] = ("gps", "maxmind")) -> DataFrame:
    """One row per gps or maxmind element, tagged with its ``source``."""
    parts = []
    for src in sources:
        e = elements(snap, src, LOCATION_FIELDS)
        parts.append(e.select(
            "ifa", "period", F.lit(src).alias("source"), "geohash",
            F.col("latitude").cast("double").alias("latitude"),
            F.col("longitude").cast("double").alias("longitude"),
            "city", "state_name", "brq_count", "first_seen", "last_seen"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CONNECTION_FIELDS = ("req_carrier_name", "mm_carrier_name", "req_con_type_desc", "mm_con_type_desc",
                     "brq_count")


def connections(snap: DataFrame) -> DataFrame:
    """One row per connection element with carrier, line type and request count."""
    return elements(snap, "connection", CONNECTION_FIELDS)


def apps(snap: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """One row per app element; with ``catalog`` (see ``app_catalog``) labelled per listing.

    An unlisted bundle keeps one row with NULL labels; a bundle listed twice
    gives two rows.  The catalogue is a fixed-size lookup, joined by bundle.
    """
    e = elements(snap, "app", ("bundle", "asn", "brq_count", "last_seen"))
    if catalog is None:
        return e
    labels = catalog.select("bundle", "app_l1_name", "app_l2_name", "app_l3_name",
                            "lifestage_name", "lifestage_type")
    return e.join(labels, "bundle", "left").select(
        "ifa", "period", "bundle", "asn", "brq_count", "last_seen", "app_l1_name", "app_l2_name",
        "app_l3_name", "lifestage_name", "lifestage_type")
