"""Word hashing, benchmark decontamination and the similarity join against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reachlens.llm import components, decontaminate, jaccard_join, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


@pytest.mark.parametrize("max_bytes", [1, 300, 1 << 30])
def test_word_hashes_follow_the_words(odd_texts, max_bytes):
    column = pa.array([None, "x", *odd_texts])[2:]
    seen, rows = {}, 0
    for row, texts in words.slices(column, max_bytes=max_bytes):
        assert row == rows
        for i in range(len(texts)):
            own = texts.hashes[texts.first[i]:texts.first[i + 1]].tolist()
            want = lowered(odd_texts[row + i])
            assert len(own) == len(want)
            for w, h in zip(want, own):
                assert seen.setdefault(w, h) == h
        rows += len(texts)
    assert rows == len(odd_texts) and len(set(seen.values())) == len(seen)


def shingles(text: str | None, width: int = 5) -> frozenset:
    own = lowered(text)
    return frozenset(tuple(own[i:i + width]) for i in range(max(len(own) - width + 1, min(1, len(own)))))


def expected_groups(docs: list[tuple[int, str | None]], percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in docs}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(n: int) -> list[str]:
    """Made-up texts: families whose members differ by some replaced, cut or added words."""
    rng = random.Random(3)
    passage = [f"common{i}" for i in range(40)]
    out = []
    for family in range(6):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randint(40, 300))]
        for _ in range(n):
            text = [w if rng.random() > 0.015 * (family % 3 + 1) else f"new{rng.randrange(10 ** 6)}" for w in base]
            text = text[rng.randint(0, len(base) // 10):]
            out.append(" ".join(text + (passage if rng.random() < 0.3 else [])))
    return out


@pytest.mark.parametrize("task_tokens", [1_000_000, 2_000])
def test_similarity_groups_equal_all_pairs(spark, odd_texts, task_tokens):
    texts = [*odd_texts, *near_copies(12)]
    docs = [(1000 - i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("rep", F.lit("x"))
    rows = jaccard_join.similar_documents(df, task_tokens=task_tokens).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected_groups(docs)


def connected(edges: list[tuple[int, int]], n: int) -> list[int]:
    group = list(range(n))
    for a, b in edges:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    return group


def test_search_tasks_stay_small_in_a_large_family(spark, monkeypatch):
    rng = random.Random(4)
    # Each member holds most of 200 common shingles and some that nobody else has; many are too far apart for a link.
    tokens = [sorted(rng.sample(range(200), rng.randint(165, 200))) for _ in range(240)]
    sizes = [len(t) + rng.randint(0, 25) for t in tokens]
    common = [[len(set(a).intersection(b)) for b in tokens] for a in tokens]
    links = [(a, b) for a in range(240) for b in range(a) if 180 * common[a][b] >= 80 * (sizes[a] + sizes[b])]
    largest, search = [], jaccard_join.search_links

    def measured(members, percent):
        blocks = members.groupBy("zone", "block").agg(F.sum(F.size("tokens")).alias("n"))
        largest.append(blocks.agg(F.max("n")).first()[0])
        return search(members, percent)

    monkeypatch.setattr(jaccard_join, "search_links", measured)
    members = spark.createDataFrame([(i, sizes[i], t, 7) for i, t in enumerate(tokens)],
                                    "rep long, n long, tokens array<long>, zone long")
    found = jaccard_join.neighbourhood_links(members, 80, 6_000).collect()
    assert connected([(r["rep"], r["root"]) for r in found], 240) == connected(links, 240)
    assert 0 < max(largest) < 2 * 6_000


def test_one_document_of_each_group_stays(spark, odd_docs):
    rows = [(5, "a b c d e f"), (3, "A b c d e f"), (5, "a b c d e f"), (7, None), (None, "a b c d e f"), (8, "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"] or 0) for r in jaccard_join.one_of_each_group(df).collect()) == [0, 3, 7, 8]
    assert jaccard_join.similar_documents(odd_docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (300, 300), (20, 3)]
    roots = {r["id"]: r["root"] for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100), 300: 300}


def test_passages_are_found_despite_replaced_words(spark, odd_docs, odd_texts):
    rng = random.Random(9)
    items = [(i, " ".join(f"q{rng.randrange(500)}" for _ in range(n))) for i, n in enumerate([14, 30, 60, 8, 25])]
    items += [(90, None), (91, ""), (92, "two words")]
    held = defaultdict(set)
    docs = []
    for i in range(60):
        item, text = items[i % 5]
        own = text.upper().split() if i % 2 else text.split()
        if i >= 20:  # every tenth word replaced
            own = [w if k % 10 != i % 10 else "replaced" for k, w in enumerate(own)]
        docs.append((i, " ".join(["before"] * i + own + ["after"])))
        equal = sum(w != "replaced" for w in own)
        if i < 20 or equal >= 20:
            held[i].add(item)
    clean = [(1000 + i, t) for i, t in enumerate(odd_texts)] + [(2000, " ".join(items[2][1].split()[:11]))]
    df = spark.createDataFrame(docs + clean, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 200):
        found = decontaminate.benchmark_overlaps(df, bench, block_bytes=block_bytes).collect()
        got = {(r["doc_id"], r["item_id"]) for r in found}
        assert {(d, i) for d, own in held.items() for i in own} <= got
        assert all(d < 60 and i == d % 5 for d, i in got)
        rest = decontaminate.without_benchmark(df, bench, block_bytes=block_bytes)
        assert rest.columns == df.columns
        assert {r["doc_id"] for r in rest.collect()} == {d for d, _ in docs + clean} - {d for d, _ in got}
    assert decontaminate.benchmark_overlaps(df, bench.limit(0)).count() == 0
    assert decontaminate.benchmark_overlaps(df.limit(0), bench).count() == 0


def test_best_segment_stops_at_long_gaps():
    equal = np.array([1, 1, 1, 1, 0, 1, 1, 1, 1, 0, 0, 0, 1, 1], bool)
    start, end = decontaminate.best_segments(equal[None])
    assert (start[0], end[0]) == (0, 9)


@pytest.mark.parametrize("size", [14, 15, 16, 18])
def test_short_items_are_found_whichever_word_was_replaced(size):
    item = [f"q{i}" for i in range(size)]
    bench = decontaminate.indexed(pa.table({"item_id": [1], "text": [" ".join(item)]}))
    copies = [" ".join(["before", *item[:i], "replaced", *item[i + 1:], "after"]) for i in range(size)]
    for _, texts in words.slices(pa.array(copies)):
        found = decontaminate.overlaps(texts, bench, decontaminate.SEEDS, 13)
    assert sorted(hit[:4] for hit in found) == [(i, 0, size - 1, size) for i in range(size)]


def test_long_texts_of_repeated_words_are_compared():
    items = pa.table({"item_id": [1, 2], "text": ["0 " * 60, "x " + "0 1 " * 20 + "y"]})
    bench = decontaminate.indexed(items)
    for text, want in (("0 " * 40_000, {(0, 0, 60, 60)}), ("0 1 " * 20_000, {(0, 1, 40, 42)}), ("0 " * 12, set())):
        (_, texts), = words.slices(pa.array([text]))
        assert {hit[:4] for hit in decontaminate.overlaps(texts, bench, decontaminate.SEEDS, 13)} == want
