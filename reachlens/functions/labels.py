"""Labelling rules: age bands, usage tiers, price classes, versions and years.

Every rule is a single ``CASE`` expression with branches of one type, so it is
safe under ANSI mode and evaluated inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachlens.functions.ids import as_col

# Age bands by inclusive lower edge; 1-17 is 'under 18', NULL or <= 0 is unknown.
AGE_BAND_EDGES = ((18, "18-24"), (25, "25-34"), (35, "35-49"), (50, "50+"))

# Fixed usage tiers by inclusive upper edge of the request count.
FIXED_TIER_CUTS = (50, 100, 150)
FIXED_TIER_LABELS = ("LOW", "MID", "HIGH", "ULTRA HIGH")

# Handset price grades and their affluence class.
PRICE_GRADE_CLASSES = {1: "high", 2: "mid", 3: "low"}

# Affluence tiers as written in reports.
AFFLUENCE_TIERS = ("Low", "Mid", "High", "Ultra High")


def age_band(age: str | Column, unknown: str | None = "unknown") -> Column:
    """Band of a numeric age: 'under 18', '18-24', '25-34', '35-49', '50+'."""
    a = as_col(age)
    out = F.when(a.isNull() | (a <= 0), F.lit(unknown))
    out = out.when(a < AGE_BAND_EDGES[0][0], F.lit("under 18"))
    for i, (lo, label) in enumerate(AGE_BAND_EDGES):
        hi = AGE_BAND_EDGES[i + 1][0] if i + 1 < len(AGE_BAND_EDGES) else None
        out = out.when(a < hi, F.lit(label)) if hi is not None else out.otherwise(F.lit(label))
    return out


def fixed_tier(x: str | Column, cuts: Sequence[int] = FIXED_TIER_CUTS,
               labels: Sequence[str] = FIXED_TIER_LABELS) -> Column:
    """Tier by inclusive upper edges; NULL stays NULL."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one label more than cuts")
    x = as_col(x)
    out = F.when(x.isNull(), F.lit(None).cast("string"))
    for cut, label in zip(cuts, labels):
        out = out.when(x <= cut, F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def relative_tier(x: Column, mean: Column, low: float, high: float, ultra: float) -> Column:
    """ULTRA HIGH above mean+ultra, HIGH from mean+high, LOW below mean-low, else MID."""
    return (F.when(x > mean + F.lit(ultra), F.lit("ULTRA HIGH"))
            .when(x >= mean + F.lit(high), F.lit("HIGH"))
            .when(x < mean - F.lit(low), F.lit("LOW"))
            .otherwise(F.lit("MID")))


def price_class(grade: str | Column) -> Column:
    g = as_col(grade)
    out = None
    for k, label in PRICE_GRADE_CLASSES.items():
        out = F.when(g == k, F.lit(label)) if out is None else out.when(g == k, F.lit(label))
    return out.otherwise(F.lit("unknown"))


def release_year(text: str | Column) -> Column:
    """Year from the first four characters of a release text when they are digits."""
    head = F.substring(as_col(text), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.try_cast("int"))


_VERSION = r"([0-9]+)(\.([0-9]+))?"


def os_major(os_text: str | Column) -> Column:
    """Major number of the first version in an OS text ('iOS14.4' gives 14)."""
    t = as_col(os_text)
    return F.when(t.rlike("[0-9]"), F.regexp_extract(t, _VERSION, 1).try_cast("int"))


def os_minor(os_text: str | Column) -> Column:
    """Minor number of the first version in an OS text; 0 when absent."""
    t = as_col(os_text)
    m = F.regexp_extract(t, _VERSION, 3)
    return F.when(t.rlike("[0-9]"), F.when(m == "", F.lit(0)).otherwise(m.try_cast("int")))


def os_name(os_text: str | Column) -> Column:
    """Text before the first digit, trimmed; NULL if nothing is left."""
    n = F.trim(F.regexp_extract(as_col(os_text), r"^([^0-9]*)", 1))
    return F.when(n != "", n)


def version_at_most(os_text: str | Column, major: int, minor: int = 0) -> Column:
    ma, mi = os_major(os_text), os_minor(os_text)
    return (ma < major) | ((ma == major) & (mi <= minor))


def version_at_least(os_text: str | Column, major: int, minor: int = 0) -> Column:
    ma, mi = os_major(os_text), os_minor(os_text)
    return (ma > major) | ((ma == major) & (mi >= minor))


def income_midpoint(text: str | Column) -> Column:
    """Midpoint of an income bracket: '$a - $b' gives (a+b)/2; 'Less than $a' and '$a or More' give a."""
    t = as_col(text)
    a = F.regexp_extract(t, r"^\$([0-9]+) - \$([0-9]+)$", 1)
    b = F.regexp_extract(t, r"^\$([0-9]+) - \$([0-9]+)$", 2)
    lt = F.regexp_extract(t, r"^Less than \$([0-9]+)$", 1)
    om = F.regexp_extract(t, r"^\$([0-9]+) or More$", 1)
    return (F.when(a != "", (a.try_cast("double") + b.try_cast("double")) / 2)
            .when(lt != "", lt.try_cast("double"))
            .when(om != "", om.try_cast("double")))

