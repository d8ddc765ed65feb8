"""General frame operations on small hand-built rows with odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reachlens.operators import frames
from reachlens.operators.reach import argmax_per_group, collect_distinct, distinct_per_key, top_k, top_n_per_group
from reachlens.operators.sets import audience_except, audience_intersect, audience_union
from reachlens.plans.geo import render_arrays


def test_project_with_odd_names(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "`a.b` int, `c d` string, e double")
    out = frames.project(df, keep=[0, "c d"], rename={"a.b": "ab"}, constants={"src": "x"})
    assert out.columns == ["ab", "c d", "src"]
    assert tuple(out.first()) == (1, "a", "x")


def test_member_and_text_filters(spark):
    df = spark.createDataFrame([("Nila Hub",), ("BUS TERMINAL",), (None,), ("Tara Stop",)], "n string")
    kept = frames.filter_members(df, "n", exclude=["Tara Stop"])
    assert sorted(r.n for r in kept.collect()) == ["BUS TERMINAL", "Nila Hub"]
    assert [r.n for r in frames.filter_text(df, "n", suffix="Hub").collect()] == ["Nila Hub"]
    assert sorted(r.n or "" for r in frames.filter_text(df, "n", contains="a", negate=True).collect()) == [
        "", "BUS TERMINAL"]


def test_missing_values(spark):
    df = spark.createDataFrame([("a", 1), ("NULL", 2), (" null ", 3), (None, 4), ("", 5), ("b", None)],
                               "s string, x int")
    assert [r.s for r in frames.drop_missing(df, ["s", "x"]).collect()] == ["a"]
    assert frames.fill_missing(df, {"s": "unknown"}).filter("s = 'unknown'").count() == 1


def test_recode_first_match_wins(spark):
    df = spark.createDataFrame([(1,), (5,), (9,), (None,)], "g int")
    col = frames.recode("g", [(F.col("g") < 6, "low"), (5, "five"), (9, "nine")], "other")
    assert [r[0] for r in df.select(col).collect()] == ["low", "low", "nine", "other"]


def test_time_parts_cross_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 18, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    r = frames.time_parts(df, "ts").first()
    assert (r.hour, r.date, r.day, r.month, r.year) == (0, dt.date(2024, 4, 1), 1, 4, 2024)


def test_casts_and_pairs(spark):
    df = spark.createDataFrame([("12", "23.7,90.3"), ("x", "bad"), (None, None)], "n string, p string")
    out = frames.cast_columns(df, {"n": "int"}).select("n", frames.split_pair("p").alias("pt")).collect()
    assert [(r.n, r.pt.lat, r.pt.lon) for r in out] == [(12, 23.7, 90.3), (None, None, None), (None, None, None)]
    assert df.select(frames.safe_divide(F.lit(1), F.lit(0))).first()[0] is None


def test_keyed_sample_repeats(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r.k for r in frames.sample_rows(df, 0.25, 3, key="k").collect()}
    b = {r.k for r in frames.sample_rows(df.repartition(7), 0.25, 3, key="k").collect()}
    assert a == b and 400 < len(a) < 600


def test_ranking_and_sets(spark):
    df = spark.createDataFrame([("x", "a", 3), ("x", "b", 3), ("x", "c", 1), ("y", "d", 2), (None, "e", 2)],
                               "g string, k string, m int")
    assert [tuple(r) for r in top_k(df, "m", "k", 2).select("rank", "k").collect()] == [(1, "a"), (2, "b")]
    per = {(r.g, r.rank): r.k for r in top_n_per_group(df, ["g"], "m", "k", 1).collect()}
    assert per == {("x", 1): "a", ("y", 1): "d", (None, 1): "e"}
    best = sorted((r.g or "", r.k) for r in argmax_per_group(df, ["g"], "m").collect())
    assert best == [("", "e"), ("x", "a"), ("x", "b"), ("y", "d")]
    assert {r.g: r.n for r in distinct_per_key(df, "g", "k", 2).collect()} == {"x": 3}
    assert collect_distinct(df.filter("g = 'x'"), "g", "k").first()["values"] == ["a", "b", "c"]
    def s(ids):
        return spark.createDataFrame([(i,) for i in ids], "ifa string")

    assert sorted(r.ifa for r in audience_union([s(["a", "b"]), s(["b", "c"])]).collect()) == ["a", "b", "c"]
    assert [r.ifa for r in audience_intersect([s(["a", "b"]), s(["b", "c"])]).collect()] == ["b"]
    assert [r.ifa for r in audience_except(s(["a", "b", "b"]), s(["b"])).collect()] == ["a"]


def test_render_arrays(spark):
    df = spark.createDataFrame([([1, 2],), ([],)], "a array<int>")
    assert [r.a for r in render_arrays(df, ["a"]).collect()] == ["[1,2]", "[]"]
