from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reachlens.llm import collocations, frames


def plain_python(docs: list[tuple[str | None, str | None]], min_count: int, top: int) -> set[tuple]:
    f, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in found.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple[str | None, str | None]]:
    """Made-up texts with set phrases, odd gaps and breaks, and words that share bytes with separators."""
    rng = random.Random(3)
    parts = ["New York", "of the", "in the middle of", "a b a b a b", "über", "straße", "x.y", "the\tend", "of  the", "É", "é",
             "river", "stone,", "light;", "no\nline", "a\x0bb", " ", "z\x1cz", "end?", "San Francisco Bay Area", "middle of"]
    langs = ["en", "de", None, "en"]
    return [(" ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))), rng.choice(langs)) for _ in range(150)] + [
        (None, "en"), ("", None), (" .;\n ", "fr"), ("one", "es")]


@pytest.mark.parametrize(("min_count", "top"), [(30, 2000), (5, 20), (1, 50)])
def test_equals_plain_python(spark, texts, monkeypatch, min_count, top):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 1000)
    docs = spark.createDataFrame([(*t, 1) for t in texts], "text string, lang string, n int").repartition(3)
    got = collocations.collocations(docs, min_count, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == plain_python(texts, min_count, top)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_query_equals_plain_python(spark, sf001):
    docs = [(r["text"], r["lang"]) for r in frames.documents(spark, sf001).collect()]
    assert {tuple(r) for r in collocations.document_collocations(spark, sf001).collect()} == plain_python(docs, 30, 2000)


def test_mask_keeps_all_its_hashes(spark):
    values = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 5000)
    mask = frames.hash_mask(spark.createDataFrame([(int(v),) for v in values[:1000]], "h long"), 1 << 20)
    passed = frames.in_mask(mask, values.view(np.uint64))
    assert passed[:1000].all()
    assert passed[1000:].mean() < 0.01
