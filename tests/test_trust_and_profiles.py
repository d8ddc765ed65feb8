"""Trust, trade areas, retention and profile reports on rows worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reachlens.operators.reach import exact_percentiles
from reachlens.plans import profiles, retention, visits
from reachlens.sources.schemas import SCHEMAS
from reachlens.sources.sinks import export_audience, write_csv
from warehouse import at, made


def point(when: str, lat: float, lon: float, geohash: str | None = None) -> dict:
    return {"last_seen": at(when), "latitude": float(lat), "longitude": float(lon), "geohash": geohash}


def test_percentiles_are_values_of_the_group(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [0, 0, 0, 0, 1, 2, 3, 4, 5, 60]] + [("b", 7.5)], "g string, v double")
    for width in (0.5, 10.0, 1000.0):
        rows = exact_percentiles(df, ["g"], "v", {"half": 50, "most": 90, "all": 100}, width).collect()
        assert {tuple(r) for r in rows} == {("a", 1.0, 5.0, 60.0), ("b", 7.5, 7.5, 7.5)}


def test_core_trade_area_ends_when_the_share_is_reached(spark):
    areas = [{"geohash": g, "district": "D", "thana": t} for g, t in (("aaaaaa", "A"), ("bbbbbb", "B"), ("cccccc", "C"))]
    homes = ["aaaaaa"] * 5 + ["bbbbbb"] * 3 + ["cccccc"] * 2
    days = [{"ifa": f"d{i}", "period": "20240301", "gps": [point("2024-03-01 23:59", 1, 1, f"{g}x"), point("2024-03-01 12:00", 1, 1, "cccccc")]}
            for i, g in enumerate(homes)]
    hits = [{"dev_ifa": f"d{i}", "poi_id": p} for i in range(10) for p in ("shop", "shop", "unlisted")] + [{"dev_ifa": "homeless", "poi_id": "shop"}]
    t = made(spark, area_cells=areas, device_days=days, geofence_hits=hits, poi_master=[{"unique_id": "shop"}])
    # 23:59 UTC is 05:59 local time, the last minute of the night.
    assert sorted(tuple(r) for r in visits.trade_area_report(spark, t).collect()) == [
        ("shop", "D", "A", 5, 0.5, True), ("shop", "D", "B", 3, 0.3, True), ("shop", "D", "C", 2, 0.2, False)]


def test_devices_that_pause_count_again(spark):
    def month(ifa: str, period: str, *bundles: str | None) -> dict:
        return {"ifa": ifa, "period": period, "app": [{"bundle": b} for b in bundles]}

    rows = [month("a", "202312", "x"), month("a", "202402", "x", "x"), month("b", "202312", "x"), month("c", "202401", "x", None),
            month("c", "202413", "x"), month("", "202403", "x")]
    found = retention.app_retention(spark, made(spark, device_months=rows)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("x", "202312", 0, 2, 2), ("x", "202312", 1, 2, 0), ("x", "202312", 2, 2, 1), ("x", "202312", 3, 2, 0),
        ("x", "202401", 0, 1, 1), ("x", "202401", 1, 1, 0), ("x", "202401", 2, 1, 0)]


def test_profile_of_a_delivered_list(spark, scratch):
    export_audience(spark.createDataFrame([("a",), ("b",), ("unseen",)], "ifa string"), f"{scratch}/list")
    rows = [{"ifa": i, "period": p, "device": {"device_vendor": "Acme"}, "app": [{"bundle": "x"}], "gps": [{"geohash": "aaaaaazz"}]}
            for i, p in (("a", "202401"), ("a", "202402"), ("b", "202401"), ("other", "202401"))]
    listed = [{"bundle": "x", "app_level_id": 1, "app_lifestage_id": s} for s in (7, 8)]
    t = made(spark, device_months=rows, app_master=listed, app_levels=[{"app_level_id": 1, "app_l1_name": "Games"}],
             app_lifestages=[{"app_lifestage_id": 7, "lifestage_name": "Student"}],
             area_cells=[{"geohash": "aaaaaa", "district": "D"}], demographics=[{"ifa": "a", "period": "202401", "gender": "F"}],
             device_affluence=[{"ifa": "b", "period": "202401", "final_affluence": "HIGH"}])
    report = profiles.audience_profile_report(spark, t, f"{scratch}/list/csv", out=f"{scratch}/report").collect()
    assert {tuple(r) for r in report} == {
        ("size", None, 3), ("vendor", "Acme", 2), ("app", "x", 2), ("app_l1", "Games", 2), ("lifestage", "Student", 2),
        ("district", "D", 2), ("gender", "F", 1), ("affluence", "high", 1)}


def test_market_report_of_stored_periods(spark, scratch):
    def stored(name: str, kind: str, period: str, rows: list[tuple[str, str]]) -> None:
        snap = [{"ifa": i, "period": period, "device": {"device_vendor": v}, "app": [{"bundle": "x", "asn": " Ex "}]} for i, v in rows]
        spark.createDataFrame(snap, SCHEMAS[name]).drop("period").write.parquet(f"{scratch}/ids/{kind}/QZ/{period}")

    stored("device_months", "monthly", "202401", [("a", "Acme"), ("a", " Acme"), ("b", "Bolt"), ("c", "null"), ("null", "Bolt")])
    stored("device_days", "daily", "20240102", [("a", "Bolt")])
    for name, row in {"app_master": {"bundle": "x", "app_lifestage_id": 7}, "app_lifestages": {"app_lifestage_id": 7, "lifestage_name": "Student"}}.items():
        write_csv(spark.createDataFrame([row], SCHEMAS[name]), f"{scratch}/{name}")

    def report(*periods: str) -> list:
        return profiles.period_market_report(spark, scratch, periods, f"{scratch}/app_master", f"{scratch}/app_lifestages",
                                             sections={"vendor": 1, "app": 5, "lifestage": 5}).select(F.struct("*")).collect()
    assert {tuple(r[0]) for r in report("202401", "20240102")} == {
        ("202401", "vendor", 1, "Acme", 1), ("202401", "app", 1, "Ex", 3), ("202401", "lifestage", 1, "Student", 3),
        ("20240102", "vendor", 1, "Bolt", 1), ("20240102", "app", 1, "Ex", 1), ("20240102", "lifestage", 1, "Student", 1)}
    with pytest.raises(AnalysisException):
        report("202401", "202402")


def test_market_report_shuffles_devices_once(spark, scratch):
    def month(ifa: str | None, *apps: tuple[str | None, str | None]) -> dict:
        return {"ifa": ifa, "device": None, "app": [{"bundle": b, "asn": a} for b, a in apps]}

    hidden = "00000000-0000-0000-0000-000000000000"
    rows = [month("a", ("x", "Ex"), ("x", "Ex"), ("y", " Ex")), month("a", ("x", "Ex")), month(hidden, ("y", "Why")), month(hidden, ("y", "Why")),
            month("b", ("unlisted", "Un"), (None, None), ("X", "")), month(None, ("x", "Ex")), month("", ("x", "Ex")), {"ifa": "c", "app": None}]
    for kind, name, period in (("monthly", "device_months", "202401"), ("daily", "device_days", "20240101")):
        spark.createDataFrame([r | {"period": period} for r in rows], SCHEMAS[name]).drop("period").write.parquet(f"{scratch}/ids/{kind}/QZ/{period}")
    listed = [{"bundle": b, "app_lifestage_id": s} for b, s in (("x", 1), ("x", 1), ("x", 2), ("y", 1), ("y", 3), ("y", None), (None, 1))]
    stages = [{"app_lifestage_id": i, "lifestage_name": n} for i, n in ((1, "Student"), (2, "Parent"), (3, None))]
    write_csv(spark.createDataFrame(listed, SCHEMAS["app_master"]), f"{scratch}/app_master")
    write_csv(spark.createDataFrame(stages, SCHEMAS["app_lifestages"]), f"{scratch}/app_lifestages")
    report = profiles.period_market_report(spark, scratch, ["202401", "20240101"], f"{scratch}/app_master", f"{scratch}/app_lifestages")
    assert {tuple(r) for r in report.collect()} == {(p, *r) for p in ("202401", "20240101") for r in [
        ("app", 1, "Ex", 1), ("app", 2, "Un", 1), ("app", 3, "Why", 1), ("lifestage", 1, "Student", 2), ("lifestage", 2, "Parent", 1)]}
    plan = report._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert len(re.findall(r"hashpartitioning\([^)]*ifa#", plan)) == 1
