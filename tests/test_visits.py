"""Brand pairs, event audiences, commuter flows and monthly roll-ups against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reachlens.plans import outdoor, overlap, rollup, visits
from reachlens.plans.common import valid_snap
from reachlens.sources.sinks import read_audience
from reachlens.sources.tables import Tables
from warehouse import at, made

ZERO = "00000000-0000-0000-0000-000000000000"


def test_brand_pairs_by_hand(spark):
    poi = [{"unique_id": f"p{i}", "level_id": f"FNB_01_0{i}"} for i in (1, 2, 3, 4)]
    # Two categories of one brand name, a repeated taxonomy row, and a POI without a brand.
    tax = [{"level_id": "FNB_01_01", "l4_name": "Tea"}, {"level_id": "FNB_01_01", "l4_name": "Tea"},
           {"level_id": "FNB_01_02", "l4_name": "Tea"}, {"level_id": "FNB_01_03", "l4_name": "cake"}]
    hits = [("a", "p1"), ("a", "p2"), ("a", "p3"), ("a", "p3"), ("b", "p3"), (ZERO, "p2"), (ZERO, "p3"), ("c", "p4"),
            ("d", "p1"), ("null", "p1"), (None, "p3"), ("", "p3"), ("e", "unknown")]
    t = made(spark, poi_master=poi, poi_taxonomy=tax, geofence_hits=[{"dev_ifa": i, "poi_id": p} for i, p in hits])
    # Tea: a, zero, d.  cake: a, b, zero.  Both: a and zero, of four devices.
    assert [tuple(r) for r in visits.brand_cross_visits(spark, t).collect()] == [("Tea", "cake", 3, 3, 2, pytest.approx(8 / 9))]
    assert visits.brand_cross_visits(spark, t, category="RET").count() == 0


def test_event_attendance_by_hand(spark, scratch):
    poi = [{"unique_id": "v1", "name": "Hall", "geohash9": "wh0qb7abc"}, {"unique_id": "v2", "geohash9": None}]
    hits = [("a", "v1", "2024-03-29 23:59:59"), ("a", "v1", "2024-03-29 10:00:00"), ("a", "v2", "2024-03-29 10:00:00"),
            ("b", "v1", "2024-03-30 00:00:00"), ("c", "v1", "2024-03-29 25:00:00"), ("null", "v1", "2024-03-29 10:00:00")]
    days = [("a", "20240329", ["wh0qb7zzz", None]), ("d", "20240329", ["wh0qb7111"]), ("d", "20240329", ["wh0qb7111"]),
            ("b", "20240330", ["wh0qb7zzz"]), ("e", "20240329", ["wh0qb8zzz"]), ("f", "20240329", None)]
    t = made(spark, poi_master=poi,
             geofence_hits=[{"dev_ifa": i, "poi_id": p, "dev_datetime_local": x} for i, p, x in hits],
             device_days=[{"ifa": i, "period": p, "gps": g and [{"geohash": x} for x in g]} for i, p, g in days])
    date = dt.date(2024, 3, 29)
    schedule = spark.createDataFrame([("v1", date), ("v2", date), ("v1", date)], "poi_id string, date date")
    got = visits.event_audience_export(spark, t, schedule, out=scratch)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 2, 1, 2), ("d", 0, 1, 1)]
    assert sorted(r[0] for r in read_audience(spark, f"{scratch}/all_venues/csv").collect()) == ["a", "d"]
    assert [r[0] for r in read_audience(spark, f"{scratch}/venues/poi_id=v2").collect()] == ["a"]


def test_homes_and_workplaces_by_hand(spark):
    cells = [{"geohash": "aaaaaa", "thana": "North"}, {"geohash": "bbbbbb", "thana": "South"}]

    def day(ifa: str, *seen: tuple[str, str]) -> dict:
        return {"ifa": ifa, "period": "20240329", "gps": [{"geohash": c * 9, "last_seen": at(f"2024-03-29T{h}")} for c, h in seen]}
    # Local time is six hours ahead: 14:00 is 20:00, 23:59 is 05:59, 00:00 is 06:00, 03:00 is 09:00, 12:00 is 18:00.
    rows = [day("tie", ("b", "14:00"), ("a", "23:59"), ("b", "03:00")), day("day only", ("a", "03:00"), ("a", "00:00")),
            day("early", ("a", "14:00"), ("b", "00:00"), ("b", "00:01"), ("a", "11:59"), ("b", "12:00"), ("b", "12:01")),
            day("twice", ("a", "15:00"), ("b", "16:00"), ("b", "17:00"), ("b", "04:00"))]
    t = made(spark, area_cells=cells, device_days=[*rows, day("twice", ("a", "15:00")), day("twice", ("a", "15:00"))])
    assert sorted(tuple(r) for r in visits.home_work_flows(spark, t).collect()) == [
        ("North", "North", 1), ("North", "South", 1), ("South", "South", 1)]


def test_overlap_of_two_audiences_by_hand(spark):
    night, noon = at("2024-03-29T23:59"), at("2024-03-30T00:00")
    t = made(spark, app_levels=[{"app_level_id": 1, "app_l1_name": "Games", "app_l2_name": "Chess"}, {"app_level_id": 2, "app_l1_name": "Money", "app_l2_name": "Bank"}],
             app_master=[{"bundle": "x", "app_level_id": 1}, {"bundle": "y", "app_level_id": 2}, {"bundle": "y", "app_level_id": 1}],
             app_lifestages=[], area_cells=[{"geohash": c * 6, "district": d} for c, d in (("a", "North"), ("b", "South"))],
             device_months=[{"ifa": i, "period": "202403", "app": [{"bundle": b}]} for i, b in (("s1", "x"), ("s2", "y"), ("c1", "x"), ("other", "y"))],
             device_days=[{"ifa": "s1", "period": "20240330", "gps": [{"geohash": g * 9, "last_seen": x}
                                                                      for g, x in (("b", night), ("b", noon), ("b", noon), ("a", night))]}])
    seed, candidate = [spark.createDataFrame([(i,) for i in ids], "ifa string") for ids in (["s1", "s2", "s2", "null"], ["c1", "s1", "c2", "c3"])]
    got = {(r["section"], r["label"]): tuple(r)[2:] for r in overlap.audience_overlap_profile(spark, t, seed, candidate).collect()}
    assert got == {("app_l1", "Games"): (1.0, 0.5, 0.5), ("app_l1", "Money"): (0.5, 0.0, 0.5), ("app_l2", "Chess"): (1.0, 0.5, 0.5),
                   ("app_l2", "Bank"): (0.5, 0.0, 0.5), ("home_district", "North"): (0.5, 0.25, 1.0)}


def days_of(*rows: tuple) -> list[dict]:
    return [{"ifa": i, "period": p, "app": [{"bundle": b, "brq_count": n, "first_seen": s and at(s), "last_seen": s and at(s)}
                                            for b, n, s in apps]} for i, p, apps in rows]


def test_monthly_rollup_by_hand_and_one_month_again(spark, scratch):
    early, late = "2024-03-30T00:00:00.000001", "2024-03-31T00:00:00"
    first = ("a", "20240331", [("x", 5, late), ("x", None, None), (None, 7, late)])
    # The second row repeats the first; the third differs from it by a microsecond alone.
    march = days_of(first, first, ("a", "20240331", [("x", 5, "2024-03-31T00:00:00.000001"), ("x", None, None), (None, 7, late)]),
                    ("a", "20240330", [("x", 1, early)]), ("null", "20240330", [("x", 1, early)]))
    april = days_of(("a", "20240401", [("x", 2, None)]))
    rows = rollup.monthly_rollup(spark, made(spark, device_days=march + april), out=scratch).collect()
    got = {(r["ifa"], r["month"], r["kind"], r["item"]): (r["requests"], r["ndays"], r["first_seen"]) for r in rows}
    assert {k: v[:2] for k, v in got.items()} == {("a", "202403", "app", "x"): (11, 2), ("a", "202404", "app", "x"): (2, 1)}
    assert got["a", "202404", "app", "x"][2] is None
    again = rollup.monthly_rollup(spark, made(spark, device_days=days_of(("b", "20240302", [("y", 3, None)]))), ["202403"], out=scratch)
    assert sorted((r["ifa"], r["month"], r["requests"]) for r in again.collect()) == [("a", "202404", 2), ("b", "202403", 3)]
    gone = rollup.monthly_rollup(spark, made(spark, device_days=april), ["202403"], out=scratch)
    assert [(r["ifa"], r["month"]) for r in gone.collect()] == [("a", "202404")]


def test_rollup_keeps_all_requests(spark, odd):
    total = {r["kind"]: r["n"] for r in rollup.monthly_rollup(spark, odd).groupBy("kind").agg(F.sum("requests").alias("n")).collect()}
    rows = valid_snap(Tables(spark, odd).days()).distinct()
    for kind, (array, item) in rollup.ITEMS.items():
        kept = F.expr(f"filter({array}, e -> e.{item} IS NOT NULL)")
        assert rows.select(F.explode(kept).alias("e")).agg(F.sum("e.brq_count")).first()[0] == total[kind]


def best_plan(sets: dict[str, set], k: int) -> list[tuple]:
    """Greedy cover with plain sets: cell -> devices."""
    reached, picks = set(), []
    while len(picks) < k:
        added, cell = min((-len(s - reached), c) for c, s in sets.items())
        if not added:
            break
        reached |= sets[cell]
        picks.append((len(picks) + 1, cell, -added, len(reached)))
    return picks


@pytest.mark.parametrize("k", [3, 400])
def test_site_plan_equals_plain_sets(spark, sf001, k):
    t = Tables(spark, sf001)
    areas = {r["geohash"] for r in t.area_cells.collect()}
    sets: dict[str, set] = {}
    for r in t.months(["202402"]).select("ifa", "gps.geohash").collect():
        if r["ifa"] and r["ifa"].lower() != "null":
            for g in r["geohash"] or ():
                if g and g[:6] in areas:
                    sets.setdefault(g[:7], set()).add(r["ifa"])
    if k > 100:
        # All picks of a smaller audience, to the last device.
        few = sorted(set().union(*sets.values()))[:25]
        sets = {c: s & set(few) for c, s in sets.items()}
        got = outdoor.outdoor_site_plan(spark, t, k, ["202402"], spark.createDataFrame([(i,) for i in few], "ifa string"))
    else:
        got = outdoor.outdoor_site_plan(spark, t, k, ["202402"])
    assert [tuple(r) for r in got.collect()] == best_plan(sets, k)
