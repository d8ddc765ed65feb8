"""Text clean-up expressions for names coming from device requests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachlens.functions.ids import as_col

# Texts that mean "no value" in place and carrier names.
MISSING_TEXTS = ("", "null")
# Carrier names that carry no carrier.
NO_CARRIER_TEXTS = ("", "null", "unknown")


def norm_name(c: str | Column, missing: Iterable[str] = MISSING_TEXTS) -> Column:
    """Trim and lower-case a name; NULL when the result is one of ``missing``."""
    v = F.lower(F.trim(as_col(c)))
    return F.when(~v.isin(*missing), v)


def carrier_name(c: str | Column, aliases: Mapping[str, str] | None = None) -> Column:
    """Normalised carrier name: trimmed, lower-case; NULL, '', 'null', 'unknown' are none.

    ``aliases`` maps normalised spellings to one canonical name, so that the
    IP-derived and request-declared spellings of a carrier can be merged.
    """
    v = norm_name(c, NO_CARRIER_TEXTS)
    if aliases:
        m = F.create_map(*[F.lit(x) for kv in aliases.items() for x in (kv[0].strip().lower(), kv[1])])
        v = F.coalesce(m[v], v)
    return v


def same_text(c: str | Column, value: str) -> Column:
    """Trimmed, case-insensitive equality with a literal."""
    return F.lower(F.trim(as_col(c))) == F.lit(value.strip().lower())


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the text starts with any of the prefixes (case kept)."""
    c = as_col(c)
    out = F.lit(False)
    for p in prefixes:
        out = out | c.startswith(p)
    return out
