"""Device-id predicates shared by every audience job.

An advertising id is valid when it is not NULL, not empty and not the text
``null`` in any case.  Ids are compared exactly as stored; the all-zero id that
devices send when they hide their identity is kept and counts as one device.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The id sent by devices that opt out of tracking; it is one (very hot) key.
ZERO_ID = "00000000-0000-0000-0000-000000000000"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_id(c: str | Column = "ifa") -> Column:
    """True for a usable device id: not NULL, not empty, not 'null' in any case."""
    c = as_col(c)
    return c.isNotNull() & (F.length(c) > 0) & (F.lower(c) != F.lit("null"))
