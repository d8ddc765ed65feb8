"""Handsets: top devices, OS versions, release years, eSIM capability and price classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions.ids import valid_id
from reachlens.functions.labels import (os_major, os_minor, os_name, price_class, release_year,
                                        version_at_least, version_at_most)
from reachlens.functions.text import carrier_name, same_text
from reachlens.operators.joins import exclude_from, restrict_to
from reachlens.operators.reach import reach_by, top_k
from reachlens.operators.views import elements, field_array
from reachlens.plans.common import profiled_audience, tables, valid_snap
from reachlens.sources.sinks import export_split, output_dir

DEVICE_ATTRIBUTES = ("device_vendor", "device_model", "device_name", "device_category")


def top_devices(spark: SparkSession, root: str, attribute: str = "device_vendor", n: int = 10,
                category: str | None = None, periods: Sequence[str] | None = None) -> DataFrame:
    """Top handset vendors, models, names or categories by distinct devices."""
    if attribute not in DEVICE_ATTRIBUTES:
        raise ValueError(f"attribute must be one of {DEVICE_ATTRIBUTES}")
    t = tables(spark, root)
    rows = valid_snap(t.months(periods))
    if category:
        rows = rows.filter(same_text("device.device_category", category))
    v = F.trim(F.col(f"device.{attribute}"))
    vals = rows.select("ifa", v.alias("value")).filter(
        v.isNotNull() & (v != "") & (F.lower(v) != "null"))
    return top_k(reach_by(vals, ["value"]), "reach", "value", n).select("rank", "value", "reach")


def _is_apple(col: str = "device.device_vendor"):
    return same_text(col, "Apple")


def legacy_os_devices(spark: SparkSession, root: str, years: Sequence[int] = (2017, 2018, 2019),
                      max_major: int = 13, max_minor: int = 0, periods: Sequence[str] | None = None) -> DataFrame:
    """Apple phones of given release years still on an OS version at most max_major.max_minor."""
    t = tables(spark, root)
    os = F.col("device.major_os")
    rows = valid_snap(t.months(periods)).filter(
        _is_apple() & F.lower(os).startswith("ios")
        & release_year("device.device_year_of_release").isin(*years)
        & version_at_most(os, max_major, max_minor))
    return rows.select("ifa").distinct()


def _on_carrier(carriers: Sequence[str]):
    want = [c.strip().lower() for c in carriers]
    return F.exists(field_array("connection", "req_carrier_name"), lambda v: F.lower(F.trim(v)).isin(*want))


def new_devices(spark: SparkSession, root: str, current: str = "202406", years: Sequence[int] = (2022, 2023),
                carrier: str = "Tarang") -> DataFrame:
    """Devices on one carrier with a recent handset in the current month and no row in any earlier month."""
    t = tables(spark, root)
    months = t.months()
    now = valid_snap(months.filter(F.col("period") == current)).filter(
        release_year("device.device_year_of_release").isin(*years) & _on_carrier([carrier]))
    history = months.filter(F.col("period") < current).select("ifa").distinct()
    return exclude_from(now.select("ifa").distinct(), history)


def device_age_audience(spark: SparkSession, root: str, as_of_year: int = 2024, under: int = 4,
                        carriers: Sequence[str] | None = None, periods: Sequence[str] | None = None) -> DataFrame:
    """Devices whose handset was released fewer than ``under`` years before ``as_of_year``."""
    t = tables(spark, root)
    cond = (F.lit(as_of_year) - release_year("device.device_year_of_release")) < under
    if carriers:
        cond = cond & _on_carrier(carriers)
    return valid_snap(t.months(periods)).filter(cond).select("ifa").distinct()


def premium_devices(spark: SparkSession, root: str, min_price: float = 650) -> DataFrame:
    """Members of the geofence audience whose handset costs at least ``min_price``."""
    t = tables(spark, root)
    rich = t.device_prices.filter(F.col("price") >= min_price).select("ifa").distinct()
    return restrict_to(profiled_audience(t), rich)


def price_grade_affluence(spark: SparkSession, root: str) -> DataFrame:
    """Reach of the geofence audience per handset price class: high, mid, low or unknown."""
    t = tables(spark, root)
    aud = profiled_audience(t)
    classes = t.device_prices.select("ifa", price_class("pricegrade").alias("price_class")).distinct()
    labelled = aud.join(classes, "ifa", "left").select(
        "ifa", F.coalesce("price_class", F.lit("unknown")).alias("price_class"))
    return reach_by(labelled, ["price_class"])


def os_versions(spark: SparkSession, root: str) -> DataFrame:
    """Parsed OS name and (major, minor) version of every distinct OS text, with distinct devices."""
    t = tables(spark, root)
    rows = t.months().select("ifa", F.col("device.major_os").alias("major_os")).filter(
        F.col("major_os").isNotNull())
    counted = rows.groupBy("major_os").agg(F.count_distinct(F.when(valid_id("ifa"), F.col("ifa"))).alias("reach"))
    return counted.select("major_os", os_name("major_os").alias("os_name"), os_major("major_os").alias("major"),
                          os_minor("major_os").alias("minor"), "reach")


def esim_capable(months: DataFrame, models: Sequence[str] = (), min_version: int = 14) -> DataFrame:
    """(carrier, ifa) of eSIM-capable rows: recent Apple phones, or a listed model."""
    os = F.col("device.major_os")
    lower_os = F.lower(os)
    apple = (_is_apple() & ~(lower_os.startswith("ipados") | lower_os.startswith("android")
                             | lower_os.startswith("tv"))
             & F.coalesce(version_at_least(os, min_version, 0), F.lit(False)))
    cond = apple | F.col("device.device_model").isin(*models) if models else apple
    rows = valid_snap(months).filter(F.coalesce(cond, F.lit(False)))
    e = elements(rows, "connection", ("req_carrier_name",), ("ifa",))
    return (e.select(carrier_name("req_carrier_name").alias("carrier"), "ifa")
            .filter(F.col("carrier").isNotNull()).distinct())


def esim_audience_export(spark: SparkSession, root: str, periods: Sequence[str] | None = None,
                         models: Sequence[str] = (), min_version: int = 14, out: str | None = None) -> DataFrame:
    """eSIM-capable devices split by declared carrier, exported as one id list per carrier."""
    t = tables(spark, root)
    pairs = esim_capable(t.months(periods), models, min_version)
    return export_split(pairs, "carrier", f"{output_dir(spark, 'esim_audience_export', out)}/lists")

