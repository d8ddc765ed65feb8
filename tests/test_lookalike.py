"""Look-alike scores: order, folds that never see their own devices, and the exported list."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reachlens.plans import lookalike
from reachlens.sources.sinks import read_audience, read_csv_inferred
from reachlens.sources.tables import Tables
from warehouse import made


def test_pairs_are_in_order_and_best_others_exported(spark, sf001, scratch):
    root = sf001.replace("sf0.01", "sf0.1")
    rows = lookalike.lookalike_audience(spark, root, out=scratch).collect()
    t = Tables(spark, root)
    rich = {r[0] for r in t.device_affluence.filter("lower(trim(final_affluence)) = 'ultra high'").select("ifa").collect()}
    ids = {r[0] for r in t.months().select("ifa").distinct().collect() if r[0] and r[0].lower() != "null"}
    assert {r["ifa"]: r["in_seed"] for r in rows} == {i: i in rich for i in ids}
    seed, others = [[r["score"] for r in rows if r["in_seed"] == x] for x in (True, False)]
    share = sum((a > b) + (a == b) / 2 for a in seed for b in others) / len(seed) / len(others)
    report = read_csv_inferred(spark, f"{scratch}/report").first()
    assert share >= 0.7
    assert report["ordered_pairs"] == pytest.approx(share, abs=1e-3)
    ranked = sorted((-r["score"], r["ifa"]) for r in rows if not r["in_seed"])
    best = {i for _, i in ranked[:len(seed)]}
    assert {r[0] for r in read_audience(spark, f"{scratch}/lookalikes/csv").collect()} == best


def test_a_fold_is_scored_without_its_own_labels(spark, odd):
    devices = lookalike.device_vectors(Tables(spark, odd).months(), 256).withColumn("fold", lookalike.fold_of(2))
    devices = devices.withColumn("in_seed", F.xxhash64("ifa") % 3 == 0).cache()
    turned = devices.withColumn("in_seed", F.when(F.col("fold") == 0, ~F.col("in_seed")).otherwise(F.col("in_seed")))
    own = devices.filter("fold = 0").select("ifa")
    one, other = [{r["ifa"]: r["score"] for r in lookalike.fold_scores(d, 2, 0.01).join(own, "ifa").collect()} for d in (devices, turned)]
    assert one == pytest.approx(other)
    assert len(set(one.values())) > 5


def test_no_seed_and_no_devices(spark, odd):
    none = spark.createDataFrame([], "ifa string")
    scores = lookalike.lookalike_audience(spark, odd, none, folds=2, size=256)
    assert {(r["in_seed"], r["score"]) for r in scores.collect()} == {(False, 0.0)}
    assert lookalike.lookalike_audience(spark, made(spark, device_months=[]), none).count() == 0


def test_ties_count_half():
    assert lookalike.ordered_pairs([(0, 0, 2), (5, 1, 2), (9, 1, 0)]) == (2 + 1 + 4) / 8
    assert lookalike.ordered_pairs([(0, 0, 2)]) is None
