"""Time expressions that do not depend on the session time zone.

Snapshots store UTC instants; reports use the local clock of the market.  The
local hour and day are computed from epoch seconds plus a fixed offset, so the
result is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachlens.functions.ids import as_col

# Local clock of the market the data describes.
DEFAULT_UTC_OFFSET = "+06:00"

_LOCAL_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def offset_seconds(offset: str) -> int:
    m = re.fullmatch(r"([+-])(\d{2}):(\d{2})", offset)
    if not m:
        raise ValueError(f"bad UTC offset {offset!r}, expected like '+06:00'")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def local_hour(ts: str | Column, offset: str = DEFAULT_UTC_OFFSET) -> Column:
    """Hour of day (0-23) of a UTC instant on a clock at ``offset``."""
    secs = F.unix_seconds(as_col(ts)) + F.lit(offset_seconds(offset))
    return F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int")


def hour_in_range(hour: Column, h1: int, h2: int) -> Column:
    """Inclusive hour range that wraps past midnight when h1 > h2."""
    if h1 <= h2:
        return hour.between(h1, h2)
    return (hour >= h1) | (hour <= h2)


def parse_local(text: str | Column) -> Column:
    """Wall-clock time from 'yyyy-MM-dd HH:mm:ss' text; NULL if malformed or not a real time."""
    t = as_col(text)

    def part(i: int, n: int) -> Column:
        return F.substring(t, i, n).try_cast("int")

    parsed = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                      part(18, 2).cast("decimal(16,6)"))
    return F.when(t.rlike(_LOCAL_TS_PATTERN) & (part(18, 2) < 60), parsed)


def local_day(text: str | Column) -> Column:
    """Date of a valid 'yyyy-MM-dd HH:mm:ss' wall-clock text; NULL otherwise."""
    return F.to_date(parse_local(text))


def period_day(period: str | Column) -> Column:
    """Date of a daily snapshot period 'yyyyMMdd'."""
    return F.to_date(as_col(period), "yyyyMMdd")
