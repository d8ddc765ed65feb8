from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from reachlens.llm import url_filter

URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "http://example.com/en", "x://example.com/en/",
        "http://a.b.example.com/en/1", "http://notexample.com/en/", "http://x.net/es/a?b", "http://x.net?/es/",
        "https://net/fr/#", "https://x.net/de/", "http://com", "http://com/", "ftp://é.com/é//://", "http://x.com#/en/",
        "http://m.www.example.com/en/é", "http://example.com//en/", "a://b://example.com/en/"]


def expected(url: str | None, rules: list[tuple[str, str]]) -> tuple[str, str, str | None, str]:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), r, v) for r, v in rules for h, _, p in [r.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_verdicts_equal_a_scan_of_all_rules(spark):
    rules = [*url_filter.RULES, ("xn--p1ai/", "block"), ("é.com/é/", "block")]
    df = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumn("rule", F.lit(3))
    rows = url_filter.judged_urls(df, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == {
        i: expected(u, rules) for i, u in enumerate(URLS)}


def test_equal_digests_are_told_apart():
    class Index(url_filter.RuleIndex):
        def __init__(self):
            self.digests = np.array([url_filter.digest("b/")] * 3, np.uint64)
            self.offsets, self.texts = [0, 2, 4, 6], np.frombuffer(b"a/b/c/", np.uint8)

    assert Index().find(["b/", "a/", "x/"]).tolist() == [1, -1, -1]


def test_empty_lists_and_tables(spark):
    none = spark.createDataFrame([], "rule string, verdict string")
    df = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [r["verdict"] for r in url_filter.judged_urls(df, none, otherwise="block").collect()] == ["block"]
    rules = spark.createDataFrame([("a.com/", "allow"), ("a.com/", "block"), (None, "block"), ("a.com", "allow")],
                                  "rule string, verdict string")
    assert [r["verdict"] for r in url_filter.judged_urls(df, rules).collect()] == ["block"]
    assert url_filter.judged_urls(df.limit(0), rules).count() == 0


def test_long_hosts_give_few_candidates():
    host = ".".join(["a"] * 50_000 + ["example", "com"])
    shapes = [(1, 1), (2, 4), (2, 1), (3, 1)]
    assert url_filter.candidates_of(host, "/en/x", shapes) == ["example.com/en/", "a.example.com/", "example.com/", "com/"]
    assert url_filter.candidates_of("com", "/", shapes) == ["com/"]
