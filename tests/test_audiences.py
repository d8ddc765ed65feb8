"""Audience properties: sampling, set algebra, segments and travel windows."""

from __future__ import annotations

import math

from reachlens.operators.sets import build_segment, membership
from reachlens.plans import audiences, travel
from reachlens.sources.tables import Tables


def test_sample_is_repeatable_and_within_bounds(spark, sf001, odd):
    a = {r.ifa for r in audiences.sample_devices(spark, sf001, 0.3, 5).collect()}
    b = {r.ifa for r in audiences.sample_devices(spark, sf001, 0.3, 5).collect()}
    assert a == b
    ids = {r.ifa for r in spark.read.parquet(f"{sf001}/device_months.parquet").select("ifa").distinct().collect()
           if r.ifa and r.ifa.lower() != "null"}
    n, f = len(ids), 0.3
    assert abs(len(a) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    # The decision depends on the id alone: a sample of other data keeps the same shared ids.
    other = {r.ifa for r in audiences.sample_devices(spark, odd, 0.3, 5).collect()}
    odd_ids = {r.ifa for r in spark.read.parquet(f"{odd}/device_months.parquet").select("ifa").distinct().collect()}
    shared = ids & odd_ids
    assert a & shared == other & shared


def test_set_ops_inclusion_exclusion(spark, sf001):
    m = audiences.audience_set_ops(spark, sf001).collect()
    a = sum(r.in_a for r in m)
    b = sum(r.in_b for r in m)
    both = sum(r.in_a and r.in_b for r in m)
    assert len(m) == a + b - both
    assert len({r.ifa for r in m}) == len(m)


def test_segment_rules(spark):
    def s(ids):
        return spark.createDataFrame([(i,) for i in ids], "ifa string")

    out = build_segment({"x": s(["a", "b", "c"]), "y": s(["a", "b"])}, {"g": s(["a", "c"]), "h": s(["b"])},
                        {"n": s(["b"])})
    assert sorted(r.ifa for r in out.collect()) == ["a"]
    flags = {r.ifa: (r.p, r.q) for r in membership({"p": s(["a"]), "q": s(["a", "z"])}).collect()}
    assert flags == {"a": (True, True), "z": (None, True)} or flags == {"a": (True, True), "z": (False, True)}


def test_two_day_window_includes_same_day(spark, sf001):
    hub = "Nodipur Bus Terminal"
    spokes = travel._spokes(hub, "Bus Terminal")
    t = Tables(spark, sf001)
    visits = travel.place_visits(t.days(), t.poi_master, [hub, *spokes])
    same = {r.route: r.travellers for r in travel.hub_travellers(visits, hub, spokes, 1).collect()}
    window = {r.route: r.travellers for r in travel.window_travellers(spark, sf001).collect()}
    assert set(same) == set(window)
    assert all(window[k] >= same[k] for k in same)


def test_usage_audience_grains(spark, odd):
    from reachlens.plans import apps

    months = spark.read.parquet(f"{odd}/device_months.parquet").collect()
    cat = {r.bundle for r in apps.app_catalog(spark, odd).filter("app_l1_name = 'Games'").collect()}

    def brute(test):
        ok_use, ok_app = set(), set()
        for r in months:
            if not r.ifa or r.ifa.lower() == "null":
                continue
            if test(r):
                ok_use.add(r.ifa)
            if any(a.bundle in cat for a in (r.app or []) if a.bundle is not None):
                ok_app.add(r.ifa)
        return ok_use & ok_app

    gps40 = brute(lambda r: any(e.brq_count is not None and e.brq_count >= 40 for e in (r.gps or [])))
    got = {x.ifa for x in apps.usage_audience(spark, odd, threshold=40, grain="gps", op=">=").collect()}
    assert got == gps40 and got
    light = brute(lambda r: any(e.brq_count is not None and e.brq_count < 20 for e in (r.app or [])))
    got = {x.ifa for x in apps.usage_audience(spark, odd, threshold=20, grain="app", op="<").collect()}
    assert got == light and got


def test_area_breakdown_by_carrier(spark, odd):
    from collections import defaultdict

    from reachlens.plans import geo
    cells = {r.geohash: r.district for r in spark.read.parquet(f"{odd}/area_cells.parquet").collect()}
    areas, carriers = defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{odd}/device_months.parquet").collect():
        if not r.ifa or r.ifa.lower() == "null":
            continue
        for g in r.gps or []:
            if g.geohash and g.geohash[:6] in cells:
                areas[r.ifa].add(cells[g.geohash[:6]])
        for c in r.connection or []:
            name = (c.req_carrier_name or "").strip().lower()
            if name not in ("", "null", "unknown"):
                carriers[r.ifa].add(name)
    want = defaultdict(set)
    for ifa in areas:
        for a in areas[ifa]:
            for c in carriers.get(ifa, ()):
                want[(a, c)].add(ifa)
    got = {(r.area, r.value): r.reach for r in geo.area_breakdown(spark, odd, attribute="carrier").collect()}
    assert got == {k: len(v) for k, v in want.items()} and got


def test_reach_never_falls_as_cells_coarsen(spark, odd):
    from reachlens.plans import geo
    t = Tables(spark, odd)
    months = t.months()
    periods = sorted(r[0] for r in months.select("period").distinct().collect())
    by_precision = {}
    for p in (6, 7, 8):
        rows = geo.poi_category_reach(months, t.poi_master, t.poi_taxonomy, periods, p).collect()
        by_precision[p] = {(r.period, r.level, r.code): r.reach for r in rows}
    assert by_precision[6].keys() == by_precision[7].keys() == by_precision[8].keys()
    for k in by_precision[6]:
        assert by_precision[6][k] >= by_precision[7][k] >= by_precision[8][k]
    assert sum(by_precision[6].values()) > sum(by_precision[8].values())
    visitors = {p: {r.ifa for r in geo.poi_visitors(spark, odd, precision=p).collect()} for p in (6, 7, 8)}
    assert visitors[8] <= visitors[7] <= visitors[6]


def test_survey_crosstab_by_hand(spark):
    """Made-up answers: a repeated one, one with outer blanks, a missing one and one without a profile."""
    answers = spark.createDataFrame([("r1", "yes"), ("r1", "yes"), ("r2", " yes "), ("r2", None), ("r3", "no")],
                                    "respondent string, answer string")
    profiles = spark.createDataFrame([("r1", "F", 30), ("r2", "F", 31)], "respondent string, gender string, age int")
    rows = audiences.survey_crosstab(answers, profiles).collect()
    assert [(r.gender, r.answer, r.respondents) for r in rows] == [("F", "yes", 2)]
