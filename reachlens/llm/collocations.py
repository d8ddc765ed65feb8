"""Collocations: phrases of two to four words that stay together more than their parts let expect.

Every word starts one window: itself and the three words that follow it in its
piece of text, padded with NULL.  Only these longest windows are counted;
summing the counts over windows with the same beginning, which is what ROLLUP
does, gives the counts of all shorter phrases.

Most pairs of neighbouring words are too rare to be in any phrase.  First passes
count pairs, then triples of frequent pairs, by hash.  Windows end where one is
rare and are padded from there, so few distinct windows are left to shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.llm.frames import documents, hash_mask, in_mask, written
from reachlens.llm.words import Texts, mixed, ranges, slices, span_hashes, window_hashes

IS_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
IS_GAP = IS_BREAK | np.isin(np.arange(256), list(b" \t"))
WORDS = ["w1", "w2", "w3", "w4"]
SLICE_BYTES = 1 << 21


@dataclass
class Words:
    """The words of some texts: each with a blank after it in ``data``."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray
    owner: np.ndarray  # the text of each word
    hashes: np.ndarray  # of each word together with the language of its text
    joined: np.ndarray  # whether the next word follows in the same piece


def words(texts: Texts, lang: list[str]) -> Words:
    """The words of texts in the given languages."""
    data = np.insert(texts.data, texts.offsets[1:], 10)
    edges = np.flatnonzero(np.diff(~IS_GAP[data], prepend=False))
    start, end = edges[::2], edges[1::2]
    breaks = np.cumsum(IS_BREAK[data], dtype=np.int32)
    joined = np.append(breaks[start[1:]] == breaks[end[:-1] - 1], False) if len(start) else np.zeros(0, bool)
    tongue = {x: int.from_bytes(sha256(x.encode()).digest()[:8]) for x in set(lang)}
    first = np.searchsorted(start, texts.offsets + np.arange(len(texts.offsets)))
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    hashes = mixed(span_hashes(data, start, end) + np.array([tongue[x] for x in lang], np.uint64)[owner])
    data[end] = 32
    size = end - start
    return Words(data[ranges(start, size + 1)], np.cumsum(size + 1) - size - 1, size, owner, hashes, joined)


def followers(found: Words, masks: list[np.ndarray]) -> list[np.ndarray]:
    """Whether the next one, two, ... words belong to each word's window; ``masks`` has the frequent pairs, triples, ..."""
    out = []
    for k in range(1, len(WORDS)):
        on = found.joined if k == 1 else out[-1] & np.append(out[-1][1:], False)
        if k <= len(masks):
            gram = window_hashes(found.hashes, tuple(range(k + 1)))
            on = on & np.append(in_mask(masks[k - 1], gram), np.zeros(len(on) - len(gram), bool))
        out.append(on)
    return out


def frequent(texts: DataFrame, masks: list[np.ndarray], min_count: int) -> DataFrame:
    """The hashes of sequences one word longer than those in ``masks`` that occur ``min_count`` times in one language."""
    shared, k = texts.sparkSession.sparkContext.broadcast(masks), len(masks) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column("text"), max_bytes=SLICE_BYTES):
                found = words(part, batch.column("lang").slice(row, len(part)).to_pylist())
                gram = window_hashes(found.hashes, tuple(range(k + 1)))
                gram, n = np.unique(gram[followers(found, shared.value)[k - 1][:len(gram)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], names=["gram", "n"])
    return (texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_count).select("gram"))


def windows(texts: DataFrame, masks: list[np.ndarray]) -> DataFrame:
    """(lang, window, n): each word with those that follow it in its window; equal windows of a slice are one row."""
    shared = texts.sparkSession.sparkContext.broadcast(masks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in slices(batch.column("text"), max_bytes=SLICE_BYTES):
                lang = batch.column("lang").slice(row, len(part))
                found = words(part, lang.to_pylist())
                last = np.arange(len(found.start)) + np.sum(followers(found, shared.value), axis=0, dtype=np.int64)
                size = found.start[last] + found.size[last] - found.start
                window = pa.LargeStringArray.from_buffers(
                    len(size), pa.py_buffer(np.append(0, np.cumsum(size))), pa.py_buffer(found.data[ranges(found.start, size)]))
                counted = pa.table({"lang": lang.take(pa.array(found.owner)), "window": window}).group_by(["lang", "window"]).aggregate([([], "count_all")])
                yield from (counted.select(["lang", "window", "count_all"]).rename_columns(["lang", "window", "n"])
                            .cast(pa.schema([("lang", pa.string()), ("window", pa.string()), ("n", pa.int64())])).to_batches())
    return texts.mapInArrow(cut, "lang string, window string, n long")


def phrase_counts(texts: DataFrame, min_count: int) -> DataFrame:
    """(lang, words, phrase, f): phrases of one to four words that occur ``min_count`` times, and each language's total.

    The total has no words and an empty phrase.
    """
    masks: list[np.ndarray] = []
    for _ in range(2):
        masks.append(hash_mask(frequent(texts, masks, min_count)))
    word = F.split("window", " ")
    padded = windows(texts, masks).select("lang", "n", *[F.get(word, F.lit(i)).alias(name) for i, name in enumerate(WORDS)])
    longest = padded.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = longest.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("rolled"))
    # Of the columns that a row is grouped by, the last one must be a word and not padding.
    kept = (F.col("rolled") == 15) | ((F.col("f") >= min_count) & F.coalesce(
        *[F.when(F.col("rolled") == (1 << (3 - i)) - 1, F.col(name).isNotNull()) for i, name in enumerate(WORDS)]))
    return sums.filter(kept).select("lang", F.array_compact(F.array(*WORDS)).alias("words"),
                                    F.concat_ws(" ", *WORDS).alias("phrase"), "f")


def collocations(docs: DataFrame, min_count: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language in ``docs`` (text, lang, ...).

    Words are runs of characters other than blanks and tabs, A-Z in lower case;
    no phrase crosses one of ``.,;:!?`` or a line end.  ``a`` is how often a
    phrase occurs, overlaps included, and ``n`` the number of words of its
    language.  Each cut of a phrase into two parts that occur ``l`` and ``r``
    times gives floor(2,000,000 a / (l + r)); the lowest counts, at the first
    cut that has it.  A phrase goes if a longer one that contains it occurs at
    least ``covered_percent`` as often.  Every row counts, repeated ones too; a
    NULL text has no words, and texts without a language are taken as ``und``.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = written(phrase_counts(texts, min_count), "phrase_counts")
    known = counts.filter(F.size("words") > 0)
    found = known.filter(F.size("words") > 1)

    def parts(text: str, count: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(text), F.col("f").alias(count))

    cuts = (found.select("lang", "phrase", "words", F.col("f").alias("a"),
                         F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumns({"first": F.array_join(F.slice("words", 1, F.col("k")), " "),
                          "rest": F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")})
            .join(parts("first", "l"), ["lang", "first"]).join(parts("rest", "r"), ["lang", "rest"]))
    # Products may pass 64 bits, so they are taken in decimals.
    score = F.expr("CAST(a AS DECIMAL(38, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), "
                   "i -> array_join(slice(words, i, k), ' '))))")
    longer = (found.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    covered = F.expr(f"CAST(longer AS DECIMAL(38, 0)) * 100 >= CAST(a AS DECIMAL(38, 0)) * {covered_percent}")
    left = lowest.join(longer, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    totals = counts.filter(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return (left.withColumn("rank", rank).filter(F.col("rank") <= top).join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best collocations of each language of the documents."""
    return collocations(documents(spark, root))
