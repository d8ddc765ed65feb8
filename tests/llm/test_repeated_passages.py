from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachlens.llm import repeated_passages as rp
from reachlens.llm.frames import documents


def plain_python(docs: list[tuple[int | None, str | None]]) -> list[tuple[int, int, int, bytes]]:
    """(n_bytes, n_removed, n_spans, kept) of each document, in the order given."""
    seen, out = set(), {}
    for i in sorted(range(len(docs)), key=lambda i: (docs[i][0] is None, docs[i][0] or 0)):
        t = (docs[i][1] or "").encode()
        gone = bytearray(len(t) + 1)
        for s in range(len(t) - 99):
            if (w := t[s:s + 100]) in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(w)
        out[i] = (len(t), sum(gone), sum(a > b for a, b in zip(gone, [0, *gone])), bytes(c for c, g in zip(t, gone) if not g))
    return [out[i] for i in range(len(docs))]


@pytest.fixture(scope="module")
def texts(odd_texts) -> list[str | None]:
    """Made-up texts that share passages of many lengths, periodic ones, and copies with a replaced letter."""
    rng = random.Random(8)
    letters = "".join(rng.choice("abcdefgh é\n") for _ in range(3000))
    cut = [letters[i:i + n] for i, n in ((rng.randrange(2900), rng.choice([60, 95, 99, 100, 101, 150, 400])) for _ in range(60))]
    own = ["".join(rng.choice("xyzÜ ") for _ in range(rng.randint(0, 120))) for _ in range(60)]
    changed = [letters[:k] + "#" + letters[k + 1:] for k in (5, 400, 401, 1500)]
    return [*odd_texts, *[a + b + c for a, b, c in zip(own, cut, own[1:] + own[:1])], letters, *changed, "ab" * 200, "0" * 700,
            letters, "abc" * 70 + "ab" * 90]


def results(df) -> dict:
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in df.collect()}


@pytest.mark.parametrize("slice_bytes", [1 << 20, 300])
def test_equals_plain_python(spark, texts, monkeypatch, slice_bytes):
    monkeypatch.setattr(rp, "SLICE_BYTES", slice_bytes)
    ids = random.Random(1).sample(range(5000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, kept string")
    got, want = results(rp.without_repeats(docs.repartition(4))), plain_python(list(zip(ids, texts)))
    assert got == dict(zip(ids, want))
    assert sum(w[1] > 0 for w in want) > 30


def test_keys_with_many_variants_are_compared_window_by_window(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("text_hash", F.xxhash64("text"))

    def covered(df) -> set:
        return {(r["doc_id"], i) for r in df.collect() for i in range(r["begin"], r["end"])}
    one, other = covered(rp.repeated_spans(frame, max_variants=1)), covered(rp.repeated_spans(frame, group_bytes=5000))
    assert one == other
    assert len(one) == sum(w[1] for w in plain_python(list(enumerate(texts))))


def test_missing_and_repeated_ids_and_empty_table(spark):
    rng = random.Random(2)
    a, b = ("".join(rng.choice("abcdef") for _ in range(150)) for _ in range(2))
    rows = [(3, a), (3, a), (None, a), (None, None), (1, b), (5, a[:99])]
    got = rp.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"], r["n_spans"]) for r in got) == [
        (0, 0, 0), (0, 150, 1), (1, 0, 0), (3, 0, 0), (3, 0, 0), (5, 0, 0)]
    assert rp.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_without_repeats_are_not_shuffled(spark):
    """Disk is taken for small numbers about each text, and for the few texts that lose something."""
    rng = np.random.default_rng(6)
    texts = [bytes(rng.integers(48, 112, 4000).astype(np.uint8)).decode() for _ in range(800)]
    docs = spark.createDataFrame([*enumerate(texts), (900, texts[3][:500] + texts[4][:500])], "doc_id long, text string")
    folders = [Path(d.getPath()) for d in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled() -> set[Path]:
        return {f for d in folders for f in d.glob("*/shuffle_*.data")}
    before = shuffled()
    rows = rp.without_repeats(docs).filter("n_removed > 0").select("doc_id", "n_removed", F.length("kept")).collect()
    assert [tuple(r) for r in rows] == [(900, 1000, 0)]
    assert sum(f.stat().st_size for f in shuffled() - before) < 0.5 * 4000 * len(texts)


def test_merging_sorts_the_suffixes_of_both_shards():
    rng = np.random.default_rng(4)
    data = rng.integers(97, 99, 2000).astype(np.uint8)
    size = np.full(10, 200)
    start = np.arange(10) * 200
    data[start + 199] = rp.END
    shards = [rp.transform(data, np.arange(2000), start[s], size[s]) for s in (slice(0, 4), slice(4, 10))]
    whole, differs = rp.merged(*shards)
    read = [np.roll(data[p // 200 * 200:][:200], -(p % 200))[:rp.LENGTH].tobytes() for p in whole.places]
    assert read == sorted(read)
    assert differs[1:].tolist() == [a != b for a, b in zip(read, read[1:])]


def test_query_equals_plain_python(spark, sf001):
    docs = [(r["doc_id"], r["text"]) for r in documents(spark, sf001).collect()]
    want = {i: (w[0], w[1], w[2], hashlib.sha256(w[3]).hexdigest()) for (i, _), w in zip(docs, plain_python(docs))}
    assert {r[0]: tuple(r[1:]) for r in rp.document_repeats(spark, sf001).collect()} == want
