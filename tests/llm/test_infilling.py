from __future__ import annotations

import hashlib
import re

import pytest

from reachlens.llm import infilling


def plain_python(doc_id: int | None, text: str | None) -> tuple:
    """(n, form, prefix_chars, middle_chars, output), step by step."""
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    i, j = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_plain_python_and_is_restored(spark, odd_texts):
    texts = [*odd_texts, "a <S> mark", "<<P", "P> S>< M", "😀 é́ x", "<", "x" * 3000]
    rows = [(i, t, "k") for i, t in enumerate(texts * 3)] + [(None, "no id here", "k"), (7, "repeated id", "k")]
    df = infilling.with_infilling(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    got = df.select("*", infilling.restored(df.output, df.form).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_python(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("text", ["ab, cd" * 50, "x" * 90, "1" * 90, "", "ab" * 40 + "." + "cd" * 40])
@pytest.mark.parametrize("stretch", [1, 7, 80])
def test_long_texts_are_matched_in_stretches(text, stretch):
    assert list(infilling.unit_ends(text, stretch)) == infilling.unit_ends(text)


def test_empty_table(spark):
    assert infilling.with_infilling(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_query_digests(spark, sf001):
    rows = infilling.document_infilling(spark, sf001).collect()
    texts = {r["doc_id"]: r["text"] for r in infilling.documents(spark, sf001).collect()}
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_python(r["doc_id"], texts[r["doc_id"]])
        assert r["output_sha256"] == hashlib.sha256(want[4].encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == want[:4]
