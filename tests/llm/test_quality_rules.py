from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from reachlens.llm import quality_rules


def expected(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {j for i, w in enumerate(windows) if w in often for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_measures_equal_a_plain_count(odd_docs, odd_texts):
    rows = quality_rules.judged(odd_docs).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        want = expected(odd_texts[r["doc_id"] // 3])
        assert {k: r[k] for k in want} == want
        assert r["base_failed"] == (want["n_words"] < 50 or 2 * want["n_repeat_words"] > want["n_words"])
        assert r["text"] == odd_texts[r["doc_id"] // 3]


def test_a_bad_host_takes_its_weak_documents_along(spark):
    good = " ".join(f"word{i}" for i in range(60))
    weak = good + " " + "#" * 80
    rows = [(i, "poor", "weird short text") for i in range(80)] + [(100, "poor", weak), (101, "poor", good)]
    rows += [(200 + i, f"fine{i % 6}", good) for i in range(300)] + [(999, "fine0", weak), (1000, "new", "short")]
    rows += [(1001, "new", good)]
    df = quality_rules.judged(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    got = {r["doc_id"]: r for r in df.collect()}
    assert got[0]["host_verdict"] == "block" and not got[101]["kept"]
    assert got[999]["host_verdict"] == "trust" and got[999]["kept"] and got[200]["kept"]
    assert got[1001]["host_verdict"] != "block"


def test_empty_table_and_clashing_columns(odd_docs):
    assert quality_rules.judged(odd_docs.limit(0)).collect() == []
    clash = odd_docs.withColumns({"kept": F.lit("x"), "n_words": F.lit("x"), "verdict": F.lit(1), "rate": F.lit(2)})
    df = quality_rules.judged(clash)
    assert dict(df.dtypes)["kept"] == "boolean" and df.filter("verdict = 1 and rate = 2").count() == clash.count()
