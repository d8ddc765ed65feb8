"""Held-out accuracy of the trained operators, and their handling of odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reachlens.llm import license_scan, quality_classifier, toxicity
from reachlens.llm.words import slices

LABELS = "doc_id long, quality int, toxic int"


def test_quality_is_learned(spark, sf001, odd_docs):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_classifier.quality_scores(docs, labels).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9
    odd = quality_classifier.quality_scores(odd_docs.withColumn("x", F.lit("y")), labels).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    none = spark.createDataFrame([(1, None, None)], LABELS)
    assert {r["score"] for r in quality_classifier.quality_scores(odd_docs, none).collect()} == {0.5}
    assert quality_classifier.quality_scores(odd_docs.limit(0), labels).count() == 0


def made_up_texts(rng: np.random.Generator, n: int) -> tuple[list[str], np.ndarray]:
    """Made-up texts of random words; toxic ones hold forms of two invented insults."""
    texts, toxic = [], rng.random(n) < 0.5
    for bad in toxic:
        words = ["".join(rng.choice(list("aeiourstln"), 6)) for _ in range(rng.integers(10, 150))]
        if bad:
            for at in rng.integers(0, len(words), 3):
                words[at] = rng.choice(["grumbat", "zwockel"]) + "".join(rng.choice(list("aeist"), 2))
        texts.append(" ".join(words))
    return texts, toxic


def test_toxicity_is_learned_with_unseen_word_forms():
    texts, toxic = made_up_texts(np.random.default_rng(1), 700)
    model = toxicity.trained(pa.array(texts[:500]), toxic[:500])
    score = np.concatenate([toxicity.text_scores(model, t) for _, t in slices(pa.array(texts[500:]))])
    assert np.mean((score >= 0.5) == toxic[500:]) > 0.93


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    toxicity_model = toxicity.trained(pa.array([], pa.string()), np.zeros(0, bool))
    p = {k: rng.normal(0, 0.5, v.shape).astype(np.float32) for k, v in toxicity_model.items() if k != "E"}
    x = rng.normal(0, 1, (6, 4, toxicity.WIDTH)).astype(np.float32)
    valid = np.arange(6)[:, None] < np.array([6, 3, 1, 5])
    label = np.array([1, 0, 1, 0], np.float32)

    def loss() -> float:
        out = toxicity.logits(p, x @ p["Wf"] + p["bf"], x @ p["Wb"] + p["bb"], valid)[0].astype(float)
        return float(np.mean(np.log1p(np.exp(out)) - label * out))
    g, dx = toxicity.gradient(p, x, valid, label)
    for array, slope in [*((p[k], g[k]) for k in p), (x, dx)]:
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old = array[at]
        array[at] = old + 1e-2
        up = loss()
        array[at] = old - 1e-2
        down = loss()
        array[at] = old
        assert abs((up - down) / 2e-2 - slope[at]) < 0.03 * abs(slope[at]) + 1e-4


def test_toxicity_of_odd_rows(spark, odd_docs, odd_texts):
    none = spark.createDataFrame([(1, None, None)], LABELS)
    rows = toxicity.toxicity_scores(odd_docs, none).collect()
    assert len(rows) == len(odd_texts) and all(r["predicted"] == 0 and 0 <= r["score"] <= 1 for r in rows)
    assert all(r["score"] == 0 for r in rows if not (odd_texts[r["doc_id"] // 3] or "").strip())


def test_licence_notices_are_named(spark, odd_docs):
    text = "some opening words here\nLicensed under the Apache License, Version 2.0.\nand much more text follows"
    rows = [(1, text), (2, "Released under the MIT License."), (3, "driving licence under review, version 2"), (4, None),
            (5, "This work is licensed under the GNU General Public License, version 3."), (6, "the license of a poet"),
            (2, "Released under the MIT License.")]
    docs = odd_docs.select("doc_id", "text").withColumn("doc_id", F.col("doc_id") + 100)
    docs = docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string")).withColumn("family", F.lit("x"))
    found = license_scan.licence_paragraphs(docs).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [
        (1, 1, "apache"), (2, 0, "mit"), (2, 0, "mit"), (5, 0, "gpl")]
    assert license_scan.licence_paragraphs(docs.limit(0)).count() == 0


def test_short_and_wrapped_notices_are_found(spark, odd_docs):
    # Documents made up for the test; their notices license nothing.
    header = ("# This program is free software: you can redistribute it and/or modify\n"
              "# it under the terms of the GNU General Public License as published by\n# somebody in a quiet house")
    rows = [(1, "a river moves\nAll rights reserved.\nquiet light"), (2, header), (3, "a table reserved for all of them")]
    docs = odd_docs.select(F.col("doc_id") + 100, "text").unionByName(
        spark.createDataFrame(rows, "`(doc_id + 100)` long, text string")).toDF("doc_id", "text")
    found = license_scan.licence_paragraphs(docs).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [
        (1, 1, "proprietary"), (2, 0, "gpl"), (2, 1, "gpl")]


def test_background_comes_from_all_documents(spark):
    docs = spark.range(4000, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some line "), F.floor(F.col("id") / 1000)).alias("text"))
    rows = license_scan.background_rows(docs, 400, 4000).groupBy(F.element_at("grams", 3).alias("part")).count().collect()
    assert sorted(r["part"] for r in rows) == ["0", "1", "2", "3"] and all(60 < r["count"] < 140 for r in rows)


def test_toxicity_is_learned_where_all_labelled_texts_are_long(spark):
    rng = np.random.default_rng(6)
    texts, toxic = made_up_texts(rng, 1000)
    filler = made_up_texts(rng, 400)
    clean = " ".join(t for t, bad in zip(*filler) if not bad)[:9000]
    docs = spark.createDataFrame([(i, f"{clean} {t}") for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, None, int(b)) for i, b in enumerate(toxic)], LABELS)
    assert len(toxicity.training_texts(docs, labels, 100, 8000)) >= 150
    rows = toxicity.toxicity_scores(docs, labels).filter("held_out").collect()
    assert np.mean([r["predicted"] == toxic[r["doc_id"]] for r in rows]) > 0.9


def test_toxicity_of_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, None, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None, 1), (2, None, 0)], LABELS)
    rows = toxicity.toxicity_scores(docs, labels).collect()
    assert [r["doc_id"] for r in rows] == [1, 1, 2] and rows[0] == rows[1]
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_other_licences_are_unknown_and_short_forms_are_named(spark, odd_docs):
    # Notices as projects print them; none of these lines is in the list of known notices as it stands here.
    lines = {"Licensed under the Eclipse Public License, Version 2.0": "unknown", "Licensed under the Zope Public License, Version 2.1": "unknown",
             "The MIT License (MIT)": "mit", "MIT License": "mit", "// SPDX-License-Identifier: MIT": "mit",
             "# SPDX-License-Identifier: Apache-2.0": "apache", "SPDX-License-Identifier: EPL-2.0": "unknown",
             "Licensed under the ISC License.": "isc", "CC0 1.0 Universal": "creative commons",
             "This project is licensed under the Apache License, Version 2.0 (see below)": "apache",
             "licensed under the Mozilla Public License, v. 2.0": "mozilla", "a licence to fish in the public river": None}
    docs = odd_docs.select((F.col("doc_id") + 100).alias("doc_id"), "text").unionByName(
        spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    found = {r["doc_id"]: r["family"] for r in license_scan.licence_paragraphs(docs).collect()}
    assert {line: found.get(i) for i, line in enumerate(lines)} == lines
