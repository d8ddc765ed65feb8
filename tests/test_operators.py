"""Relational building blocks on small hand-built frames with repeats, NULLs and the opt-out id."""

from __future__ import annotations

from pyspark.sql import functions as F

from reachlens.functions.ids import ZERO_ID
from reachlens.operators import frames, joins, reach, views
from reachlens.plans.quality import null_profile, summary_stats
from reachlens.sources.sinks import read_csv_inferred


def test_views_and_explodes(spark):
    # Made-up device rows for the test, including the opt-out id, a NULL array and an empty one.
    snap = spark.createDataFrame(
        [(ZERO_ID, "202401", {"platform": "iOS"}, [{"g": "abc", "n": 1}, {"g": None, "n": 2}]),
         ("b", "202401", None, None), ("null", "202401", {"platform": "Android"}, [])],
        "ifa string, period string, device struct<platform:string>, gps array<struct<g:string, n:bigint>>")
    e = views.elements(snap, "gps", ("g", "n"))
    assert sorted((r.ifa, r.g, r.n) for r in e.collect() if r.g) == [(ZERO_ID, "abc", 1)]
    assert e.count() == 2
    assert [r.ifa for r in views.valid_rows(snap).collect()] == [ZERO_ID, "b"]
    assert [r.platform for r in views.struct_fields(snap, "device", ["platform"]).collect()] == ["iOS", None, "Android"]
    assert frames.explode_field(snap, "gps.g", "g", ["ifa"]).count() == 2
    nested = spark.createDataFrame([("a", [{"genre": ["x", "y"]}, {"genre": ["z"]}])],
                                   "ifa string, app array<struct<genre:array<string>>>")
    assert [r.value for r in frames.explode_nested(nested, "app", "genre", ["ifa"]).collect()] == ["x", "y", "z"]
    assert frames.dedupe(snap, ["period"]).count() == 1


def test_joins(spark):
    a = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "k string, x int")
    b = spark.createDataFrame([("b", 9), ("c", 8)], "k string, y int")
    assert joins.join_inner(a, b, "k").count() == 2
    assert joins.enrich_left(a, b, "k").filter("y is null").count() == 1
    assert joins.join_full(a, b, "k").count() == 4
    assert [tuple(r) for r in joins.join_many([a, b], "k").collect()] == [("b", 2, 9)]
    assert joins.restrict_to(a.withColumnRenamed("k", "ifa"), b.withColumnRenamed("k", "ifa")).count() == 2
    assert joins.exclude_from(a.withColumnRenamed("k", "ifa"), b.withColumnRenamed("k", "ifa")).count() == 1
    pts = spark.createDataFrame([("p", "wh0pnztrx"), ("q", "wh0pnzzzz"), ("r", None)], "id string, geohash string")
    places = spark.createDataFrame([("A", "wh0pnztrg"), ("B", "wh0p")], "uid string, geohash9 string")
    got = sorted((r.id, r.uid) for r in joins.cell_join(pts, places, 7).collect())
    assert got == [("p", "A")]
    assert sorted((r.id, r.uid) for r in joins.cell_join(pts, places, 6).collect()) == [("p", "A"), ("q", "A")]


def test_aggregates(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "x", 3), ("b", "y", None), (None, "y", 5)],
                               "ifa string, g string, v int")
    assert reach.audience_size(df).first()[0] == 2
    assert {r.g: r["count"] for r in reach.row_counts(df, ["g"]).collect()} == {"x": 2, "y": 2}
    m = reach.measure_stats(df, "v").first()
    assert (m["min"], m["max"], m["mean"], m["sum"]) == (1, 5, 3.0, 9)
    gs = {r.g: (r["sum"], r["min"], r["max"]) for r in reach.grouped_stats(df, ["g"], "v").collect()}
    assert gs == {"x": (4, 1, 3), "y": (5, 5, 5)}
    prof = {r.column: tuple(r)[1:] for r in null_profile(df.withColumn("d", F.lit(float("nan"))),
                                                         ["ifa", "v", "d"]).collect()}
    assert prof == {"ifa": (4, 3, 1, 0), "v": (4, 3, 1, 0), "d": (4, 4, 0, 4)}
    st = summary_stats(df, ["v"]).first()
    assert (st["count"], st["mean"], st["min"], st["max"]) == (3, 3.0, 1.0, 5.0)
    assert st["percentiles"] == [2.0, 3.0, 4.0]
    pair = df.select(frames.coordinate_pair(F.lit("23.5"), F.lit(90))).first()[0]
    assert (pair.lat, pair.lon) == (23.5, 90.0)


def test_inferred_csv(spark, scratch):
    spark.createDataFrame([(1, "a", 2.5)], "n int, s string, x double").write.option("header", True).csv(
        f"{scratch}/c")
    df = read_csv_inferred(spark, f"{scratch}/c")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "double"]
