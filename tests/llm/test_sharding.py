from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachlens.llm import sharding
from reachlens.llm.frames import documents


@pytest.mark.parametrize("shards, block_bytes, block_rows", [(1, 1 << 20, 1000), (8, 1 << 20, 1000), (7, 1 << 20, 3), (100, 50, 1000)])
def test_shards_have_exact_sizes_and_gapless_slots(odd_docs, odd_texts, monkeypatch, shards, block_bytes, block_rows):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    clash = odd_docs.withColumns({"shard": F.lit("x"), "part": F.lit(1), "count": F.lit(2)})
    rows = sharding.shuffled_into_shards(clash, shards, block_bytes=block_bytes).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in rows) == [(3 * i, t or "") for i, t in enumerate(odd_texts)]
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) <= set(range(shards))
    assert max(sizes.values()) - (min(sizes.values()) if len(sizes) == shards else 0) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_empty_table(odd_docs):
    assert sharding.shuffled_into_shards(odd_docs.limit(0), 8).count() == 0


def test_query_describes_the_documents_in_their_shards(spark, sf001):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in documents(spark, sf001).collect()}
    rows = sharding.document_shards(spark, sf001).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t) + 1, crc32(t)) for i, t in texts.items()}
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows) == len(texts)


def test_every_shard_is_equally_likely(spark):
    df = spark.range(12, numPartitions=3)
    seen = Counter()
    for seed in range(40):
        seen.update((r["id"], r["shard"]) for r in sharding.shuffled_into_shards(df, 2, seed=seed).collect())
    assert all(6 <= seen[i, 0] <= 34 for i in range(12))


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(1)
    for good, bad, draws in [(5, 7, 6), (1, 0, 1), (3, 9, 12), (400, 600, 300), (10 ** 11, 10 ** 12, 10 ** 6)]:
        k = np.array([sharding.hypergeometric(rng, good, bad, draws) for _ in range(3000)], dtype=float)
        n = good + bad
        mean, variance = draws * good / n, draws * good / n * bad / n * (n - draws) / max(n - 1, 1)
        assert k.min() >= max(0, draws - bad) and k.max() <= min(good, draws)
        assert abs(k.mean() - mean) <= 5 * (variance / 3000) ** 0.5 + 1e-9
        assert abs(k.var() - variance) <= 0.15 * variance + 1e-9
