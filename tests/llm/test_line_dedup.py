from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reachlens.llm import line_dedup

SPACE = " \t\n\x0b\f\r"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def expected(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    holders = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("batches", [1, 9])
def test_equals_a_plain_count_of_holders(odd_docs, odd_texts, batches):
    want = expected([(i * 3, t) for i, t in enumerate(odd_texts)])
    rows = line_dedup.without_shared_lines(odd_docs, batches=batches).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in rows} == want
    assert sum(r["n_dropped"] for r in rows) > 3


def test_levels_are_merged_when_full(spark, odd_docs, scratch):
    runs = line_dedup.LineRuns(spark, scratch, fanout=2)
    keys = line_dedup.line_keys(odd_docs)
    for b in range(5):
        runs.add(keys.filter(F.col("doc_id") % 5 == b))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    merged = {r["key"]: (r["n_docs"], r["last_doc"]) for r in runs.shared(1).collect()}
    plain = keys.groupBy("key").agg(F.countDistinct("doc_id").alias("n"), F.max("doc_id").alias("last"))
    assert merged == {r["key"]: (r["n"], r["last"]) for r in plain.collect()}


def test_empty_table_repeats_and_missing_ids(spark, odd_docs):
    assert line_dedup.without_shared_lines(odd_docs.limit(0)).count() == 0
    line = "a line that is long enough to count"
    rows = [(1, line, "k"), (1, line, "k"), (2, line + "\nx", "k"), (None, line, "k")]
    df = line_dedup.without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, key string"))
    assert sorted((r["doc_id"] or 0, r["text"], r["key"]) for r in df.collect()) == [
        (0, line, "k"), (1, "", "k"), (1, "", "k"), (2, line + "\nx", "k")]
