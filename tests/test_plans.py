"""Plan shape: no Python evaluation, no Cartesian products, nested columns pruned at the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reachlens.plans import apps, audiences, carriers, devices, geo, quality, travel
from warehouse import made

JOBS = [geo.poi_footfall, geo.area_reach, geo.cell_activity, geo.hourly_poi_reach, geo.geofence_join,
        apps.app_category_reach, apps.top_apps, apps.lifestage_reach, carriers.carrier_share,
        carriers.wifi_cellular_overlap, carriers.churn_destinations, carriers.usage_tiers_relative,
        devices.top_devices, devices.legacy_os_devices, devices.new_devices, devices.device_age_audience,
        carriers.carrier_share_by_market, carriers.churn_audience_export, audiences.demographic_profile,
        audiences.build_segment, travel.same_day_travellers, travel.trip_frequency, quality.hourly_activity,
        quality.value_profile]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF", "mapPartitions")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_is_native_and_pruned(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__}: {word}"
    for schema in re.findall(r"ReadSchema: (struct<.*>)", plan):
        # The long user agent text and unrelated arrays are never read by these jobs.
        assert "user_agent" not in schema
        assert schema.count("array<") <= 2, schema


def test_period_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(carriers.carrier_share(spark, sf001, periods=["202401"]))
    assert re.search(r"PushedFilters: \[.*In\(period, \[202401\]\)", plan) or "EqualTo(period,202401)" in plan


@pytest.mark.parametrize(("job", "table", "scans"), [
    (travel.trip_frequency, "device_days", 1), (carriers.wifi_cellular_overlap, "device_months", 1),
    (apps.daypart_persona, "device_days", 2)], ids=lambda x: getattr(x, "__name__", str(x)))
def test_snapshots_are_not_scanned_again(spark, sf001, job, table, scans):
    assert len(re.findall(rf"Location: .*{table}", plan_of(job(spark, sf001)))) == scans


def test_poi_report_shuffles_sightings_but_not_their_codes(spark):
    # Made-up rows: repeated ids and sightings, the id of hidden devices, unusable ids, places without a cell, a repeated place.
    hidden = "00000000-0000-0000-0000-000000000000"
    seen = [("a", "202401", ["aaaaaa1", "aaaaaa2", "bbbbbb1"]), ("a", "202401", ["aaaaaa1", None]), ("a", "202402", ["bbbbbb1"]),
            (hidden, "202401", ["aaaaaa1"]), (hidden, "202401", ["aaaaaa1", "cccccc1"]), ("NULL", "202401", ["aaaaaa1"]),
            ("", "202401", ["aaaaaa1"]), (None, "202401", ["aaaaaa1"]), ("b", "202402", None), ("c", "202402", []), ("d", "202402", ["aaaaa"])]
    pois = [("p1", "FNB_01_01_001", "aaaaaa999"), ("p2", "FNB_01_01_002", "aaaaaa111"), ("p3", "FNB_01_02_001", "bbbbbb111"),
            ("p3", "FNB_01_02_001", "bbbbbb111"), ("p4", "RET_01_01_001", None), ("p5", "RET_01_01_001", "aaaaa"), ("p6", None, "aaaaaa111")]
    t = made(spark, device_months=[{"ifa": i, "period": p, "gps": g and [{"geohash": h} for h in g]} for i, p, g in seen],
             poi_master=[{"unique_id": i, "level_id": c, "geohash9": g} for i, c, g in pois], poi_taxonomy=[{"level_id": "FNB_01_01_001", "l1_name": "Food"}])
    report = geo.poi_category_reach(t.months(), t.poi_master, t.poi_taxonomy, ["202401", "202402"])
    rows = {(r["period"], r["code"]): r["reach"] for r in report.collect() if r["code"]}
    assert {k: n for k, n in rows.items() if n} == {
        ("202401", "FNB"): 2, ("202401", "FNB_01"): 2, ("202401", "FNB_01_01"): 2, ("202401", "FNB_01_01_001"): 2, ("202401", "FNB_01_01_002"): 2,
        ("202401", "FNB_01_02"): 1, ("202401", "FNB_01_02_001"): 1,
        ("202402", "FNB"): 1, ("202402", "FNB_01"): 1, ("202402", "FNB_01_02"): 1, ("202402", "FNB_01_02_001"): 1}
    assert len(rows) == 2 * 11
    assert not re.search(r"hashpartitioning\([^)]*code#[^)]*ifa#", plan_of(report))
