"""URL rules in a sorted array of digests.

Rules such as ``example.com/en/`` are stored as 64-bit xxhash digests in
ascending order, beside the rules themselves.  Tasks memory-map the files, so a
list of any length costs them only the pages they touch.  For each URL every
host suffix and path prefix that could be a rule is hashed and found by binary
search; the stored rule confirms it, so equal digests of different strings do no
harm.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.frames import ascii_lower

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block")]


def digest(rule: str) -> int:
    return xxhash.xxh64_intdigest(rule.encode())


class RuleIndex:
    """The memory-mapped files of a rule list: digests, text offsets, verdicts and texts."""

    def __init__(self, path_of) -> None:
        self.digests = self._mapped(path_of("digests"), np.uint64)
        self.offsets = self._mapped(path_of("offsets"), np.int64)
        self.blocks = self._mapped(path_of("blocks"), np.uint8)
        self.texts = self._mapped(path_of("texts"), np.uint8)

    @staticmethod
    def _mapped(path: str, dtype: type) -> np.ndarray:
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)

    def find(self, candidates: list[str]) -> np.ndarray:
        """The position of each candidate in the list, or -1."""
        keys = np.array([digest(c) for c in candidates], np.uint64)
        at = np.searchsorted(self.digests, keys)
        out = np.full(len(keys), -1)
        for i in np.flatnonzero(at < len(self.digests)).tolist():
            place, wanted = int(at[i]), candidates[i].encode()
            while place < len(self.digests) and self.digests[place] == keys[i]:
                if bytes(self.texts[self.offsets[place]:self.offsets[place + 1]]) == wanted:
                    out[i] = place
                    break
                place += 1
        return out


def store_rules(rules: DataFrame) -> tuple[str, list[tuple[int, int]]]:
    """Write the rule list for the executors; returns its name and the shapes of its rules.

    A shape is how many labels a rule's host has, and how long its path is.

    Spark sorts the rules by digest and the driver streams them to disk, one
    partition at a time.  ``rules`` has ``rule`` (host and path, at least
    ``/``) and ``verdict`` (allow or block).  Of a rule listed twice, ``block``
    counts.  NULL rules and rules without a path are left out.
    """
    spark, name = rules.sparkSession, f"url-rules-{uuid.uuid4().hex[:12]}"
    folder = tempfile.mkdtemp(prefix="url-rules-")
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    known = (rules.filter(F.col("rule").contains("/")).select(F.concat(ascii_lower(host), path).alias("rule"), "verdict")
             .groupBy("rule").agg(F.max("verdict").alias("verdict")))
    labels = F.size(F.split(F.substring_index("rule", "/", 1), r"\."))
    shapes = [tuple(r) for r in known.select(labels, F.length("rule") - F.length(F.substring_index("rule", "/", 1))).distinct().collect()]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # Adding 2**63 makes the order of signed numbers that of the unsigned digests.
            keys = np.array([digest(r) for r in b.column("rule").to_pylist()], np.uint64) ^ np.uint64(1 << 63)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *b.columns], names=["key", "rule", "verdict"])

    ordered = known.mapInArrow(hashed, "key long, rule string, verdict string").orderBy("key", "rule")
    kinds = ("digests", "offsets", "blocks", "texts")
    files = {k: open(f"{folder}/{name}-{k}", "wb") for k in kinds}
    end = 0
    files["offsets"].write(np.int64(0).tobytes())
    for row in ordered.toLocalIterator():
        text = row["rule"].encode()
        end += len(text)
        files["digests"].write(np.uint64(row["key"] + (1 << 63)).tobytes())
        files["offsets"].write(np.int64(end).tobytes())
        files["blocks"].write(bytes([row["verdict"] == "block"]))
        files["texts"].write(text)
    for f in files.values():
        f.close()
        spark.sparkContext.addFile(f.name)
    return name, shapes


def candidates_of(host: str, path: str, shapes: list[tuple[int, int]]) -> list[str]:
    """Every rule of a known shape that would fit: the host or a parent domain, with a prefix of the path; longest first.

    Of equally long ones that with the longer host comes first.
    """
    most = max((n for n, _ in shapes), default=0)
    labels = host.rsplit(".", most)
    # What is left of a longer host comes first and belongs to no rule.
    own = len(labels) if len(labels) <= most else most
    hosts = {n: ".".join(labels[len(labels) - n:]) for n in {n for n, _ in shapes} if n <= own}
    fitting = sorted(((n, size) for n, size in shapes if n in hosts and size <= len(path)), reverse=True)
    return sorted((hosts[n] + path[:size] for n, size in fitting), key=len, reverse=True)


def judged_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each URL; columns of these names are replaced.

    The host lies between the first ``://`` and the next ``/``, ``?`` or ``#``,
    A-Z in lower case; the path goes on to ``?`` or ``#``.  Both are empty for
    NULL and for texts without ``://``.  A rule fits its host and all its
    subdomains if the path starts with the rule's path.  The longest fitting
    rule decides; without one the verdict is ``otherwise`` and rule is NULL.
    """
    name, shapes = store_rules(rules)
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = ascii_lower(F.regexp_extract("__rest", r"^[^/?#]*", 0))
    path = F.regexp_extract("__rest", r"^[^/?#]*([^?#]*)", 1)
    parts = pages.drop("host", "path", "rule", "verdict").withColumn("__rest", rest)
    parts = parts.withColumns({"host": host, "path": path}).drop("__rest")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(lambda kind: SparkFiles.get(f"{name}-{kind}"))
        for b in batches:
            options = [candidates_of(h, p, shapes) for h, p in
                       zip(b.column("host").to_pylist(), b.column("path").to_pylist())]
            found = index.find([c for o in options for c in o])
            rule, verdict, at = [], [], 0
            for o in options:
                hit = np.flatnonzero(found[at:at + len(o)] >= 0)
                rule.append(o[hit[0]] if len(hit) else None)
                verdict.append(("allow", "block")[index.blocks[found[at + hit[0]]]] if len(hit) else otherwise)
                at += len(o)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             names=[*b.schema.names, "rule", "verdict"])
    schema = parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}).schema
    return parts.mapInArrow(judge, schema)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judged_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
