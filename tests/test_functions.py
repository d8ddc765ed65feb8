"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from reachlens.functions.ids import valid_id
from reachlens.functions.labels import (age_band, fixed_tier, income_midpoint, os_major, os_minor, os_name,
                                        price_class, release_year, relative_tier)
from reachlens.functions.text import carrier_name, norm_name
from reachlens.functions.timeparts import hour_in_range, local_hour, parse_local


def test_valid_id(spark):
    # Made-up ids for the test, including the opt-out id and 'null' spellings.
    vals = ["00000000-0000-0000-0000-000000000000", "NULL", "null", "", None, " null", "abc"]
    df = spark.createDataFrame([(v,) for v in vals], "ifa string")
    got = [r[0] for r in df.select(F.coalesce(valid_id("ifa"), F.lit(False))).collect()]
    assert got == [True, False, False, False, False, True, True]


def test_names(spark):
    df = spark.createDataFrame([(" Tarang ",), ("Unknown",), ("null",), ("",), (None,), ("নদীপুর",)], "c string")
    assert [r[0] for r in df.select(carrier_name("c")).collect()] == ["tarang", None, None, None, None, "নদীপুর"]
    assert [r[0] for r in df.select(norm_name("c")).collect()] == ["tarang", "unknown", None, None, None, "নদীপুর"]


def test_age_band_edges(spark):
    ages = [None, -1, 0, 1, 17, 18, 24, 25, 34, 35, 49, 50, 99]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["unknown", "unknown", "unknown", "under 18", "under 18", "18-24", "18-24", "25-34", "25-34",
                   "35-49", "35-49", "50+", "50+"]


def test_tiers(spark):
    df = spark.createDataFrame([(None,), (0,), (50,), (51,), (100,), (150,), (151,)], "x long")
    assert [r[0] for r in df.select(fixed_tier("x")).collect()] == [
        None, "LOW", "LOW", "MID", "MID", "HIGH", "ULTRA HIGH"]
    rel = df.filter("x is not null").select(relative_tier(F.col("x"), F.lit(60.0), 10, 40, 90))
    assert [r[0] for r in rel.collect()] == ["LOW", "MID", "MID", "HIGH", "HIGH", "ULTRA HIGH"]


def test_versions_and_years(spark):
    oses = ["iOS 14.2", "iOS 9.3.5", "Android 11.0", "iOS14.4", "iOS", "iPadOS 15.1", None, "iOS 99999999999"]
    df = spark.createDataFrame([(o,) for o in oses], "os string")
    rows = df.select(os_name("os"), os_major("os"), os_minor("os")).collect()
    assert [tuple(r) for r in rows] == [("iOS", 14, 2), ("iOS", 9, 3), ("Android", 11, 0), ("iOS", 14, 4),
                                        ("iOS", None, None), ("iPadOS", 15, 1), (None, None, None),
                                        ("iOS", None, 0)]
    years = spark.createDataFrame([("2021",), ("2022-09",), ("unknown",), ("",), (None,), ("20x1",)], "y string")
    assert [r[0] for r in years.select(release_year("y")).collect()] == [2021, 2022, None, None, None, None]


def test_price_class_and_income(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (0,), (9,), (None,)], "g int")
    assert [r[0] for r in df.select(price_class("g")).collect()] == ["high", "mid", "low", "unknown", "unknown",
                                                                     "unknown"]
    inc = spark.createDataFrame([("$37500 - $49999",), ("Less than $12500",), ("$100000 or More",), ("n/a",),
                                 (None,)], "t string")
    assert [r[0] for r in inc.select(income_midpoint("t")).collect()] == [43749.5, 12500.0, 100000.0, None, None]


def test_local_time(spark):
    # Wall-clock texts made up for the test, including impossible dates and times.
    texts = ["2024-03-18 21:17:42", "2024-02-30 10:00:00", "2024/13/01 25:61", "2024-01-01 10:00:60", None,
             "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_local("t").cast("string")).collect()]
    assert got == ["2024-03-18 21:17:42", None, None, None, None, "2024-02-29 23:59:59"]
    ts = spark.createDataFrame([("2024-03-31 18:30:00",), ("2024-03-31 17:59:59",)], "s string").select(
        F.to_timestamp("s").alias("ts"))
    # The instants are 18:30 and 17:59:59 UTC: 00:30 next day and 23:59:59 at UTC+06:00,
    # whatever the session time zone is when the hour is computed.
    utc = [r[0] for r in ts.select(local_hour("ts")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [r[0] for r in ts.select(local_hour("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other == [0, 23]
    hours = spark.range(24).select(F.col("id").cast("int").alias("h"))
    wrap = [r[0] for r in hours.filter(hour_in_range(F.col("h"), 22, 2)).collect()]
    assert wrap == [0, 1, 2, 22, 23]
