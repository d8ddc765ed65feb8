"""Finds benchmark passages in training texts, also where words were replaced.

Spaced seeds are fixed masks over a window of words: words at the open
positions of a mask are ignored, so a window still matches when a replaced word
falls there.  Masked windows of the benchmark are hashed and matched with those
of the texts; around each match the two texts are compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.frames import documents
from reachlens.llm.words import Texts, ranges, slices, window_hashes

# Each mask compares six words; 1 marks the compared positions.
SEEDS = ("111111", "11011011", "1101001011", "1010110011")
HITS = "doc_id long, item_id long, matched_words int, item_words int, doc_word long, item_word int"


@dataclass
class Benchmark:
    """The words of all items in one array, and the sorted masked windows that lead to them."""

    item_id: np.ndarray
    words: np.ndarray
    first: np.ndarray
    keys: list[np.ndarray]
    places: list[np.ndarray]
    seen: np.ndarray


def offsets_of(mask: str) -> tuple[int, ...]:
    return tuple(i for i, c in enumerate(mask) if c == "1")


def low_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(42)).astype(np.int64)


def indexed(items: pa.Table, masks: tuple[str, ...] = SEEDS) -> Benchmark:
    """The benchmark's items prepared for matching; items of fewer words than a mask match by the shorter masks only."""
    text = items["text"].combine_chunks()
    parts = [t for _, t in slices(text, max_bytes=1 << 40)]
    words = parts[0].hashes if parts else np.zeros(0, np.uint64)
    first = parts[0].first if parts else np.zeros(1, np.int64)
    owner = np.repeat(np.arange(len(text)), np.diff(first))
    keys, places, seen = [], [], np.zeros(1 << 22, bool)
    for mask in masks:
        at = offsets_of(mask)
        hashes = window_hashes(words, at)
        inside = np.flatnonzero(owner[:len(hashes)] == owner[at[-1]:]) if len(hashes) else np.zeros(0, np.int64)
        order = inside[np.argsort(hashes[inside], kind="stable")]
        keys.append(hashes[order])
        places.append(order)
        seen[low_bits(keys[-1])] = True
    return Benchmark(items["item_id"].to_numpy(), words, first, keys, places, seen)


def best_segments(equal: np.ndarray, penalty: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) for each row: the stretch with the most equal words, each unequal word costing ``penalty``."""
    score = np.zeros((len(equal), equal.shape[1] + 1), np.int32)
    np.cumsum(np.where(equal, 1, -penalty), axis=1, out=score[:, 1:])
    end = (score - np.minimum.accumulate(score, axis=1)).argmax(axis=1)
    score[np.arange(score.shape[1]) > end[:, None]] = np.iinfo(np.int32).max
    lowest = score == score.min(axis=1, keepdims=True)
    return equal.shape[1] - lowest[:, ::-1].argmax(axis=1), end


def whole_or_best(equal: np.ndarray, size: np.ndarray, percent: int = 80) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) for each row: from its first to its last equal word if they make up ``percent`` of an item, else the best segment.

    A best segment ends before a replaced word that only a few equal ones
    follow, which would cost a short item the words it needs to be found.
    """
    whole = 100 * equal.sum(axis=1) >= percent * size
    start, end = best_segments(equal)
    return (np.where(whole, equal.argmax(axis=1), start),
            np.where(whole, equal.shape[1] - equal[:, ::-1].argmax(axis=1), end))


def distinct_columns(rows: np.ndarray) -> np.ndarray:
    """The distinct columns in ascending order."""
    rows = rows[:, np.lexsort(rows[::-1])]
    return rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])[:rows.shape[1]]]


def blocks_of(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """The positions of ``sizes`` in runs that add up to about ``limit`` each."""
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1)


def alignments(texts: Texts, bench: Benchmark, masks: tuple[str, ...], limit: int = 1 << 21) -> np.ndarray:
    """Distinct (text, item, shift) columns: a masked window of the text equals one of the item, ``shift`` words before.

    A text of repeated words matches a repeated item at every place; matches are
    reduced to alignments in blocks of about ``limit``.
    """
    found = np.zeros((3, 0), np.int64)
    for mask, keys, places in zip(masks, bench.keys, bench.places):
        hashes = window_hashes(texts.hashes, offsets_of(mask))
        maybe = np.flatnonzero(bench.seen[low_bits(hashes)])
        low, high = (np.searchsorted(keys, hashes[maybe], side=s) for s in ("left", "right"))
        times = high - low
        for part in blocks_of(times, limit):
            at, place = np.repeat(maybe[part], times[part]), places[ranges(low[part], times[part])]
            item = np.searchsorted(bench.first, place, side="right") - 1
            found = distinct_columns(np.concatenate([found, [texts.owner[at], item, at - place]], axis=1))
    return found


def overlaps(texts: Texts, bench: Benchmark, masks: tuple[str, ...], min_words: int, limit: int = 1 << 20) -> list[tuple[int, ...]]:
    """(text, item, matched, item words, word in text, word in item) of each overlap of ``min_words`` equal words.

    Alignments of similar width are compared together, about ``limit`` words at a time.
    """
    text, item, shift = alignments(texts, bench, masks)
    start = np.maximum(bench.first[item], texts.first[text] - shift)
    width = np.minimum(bench.first[item + 1], texts.first[text + 1] - shift) - start
    size = bench.first[item + 1] - bench.first[item]
    first, matched = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
    scale = np.frexp(width)[1]
    for same in (np.flatnonzero(scale == s) for s in np.unique(scale)):
        for part in (same[b] for b in blocks_of(width[same], limit)):
            step = np.arange(width[part].max())
            inside = step < width[part, None]
            own = np.where(inside, start[part, None] + step, 0)
            equal = inside & (bench.words[own] == texts.hashes[np.where(inside, own + shift[part, None], 0)])
            a, b = whole_or_best(equal, size[part])
            first[part], matched[part] = start[part] + a, (equal & (step >= a[:, None]) & (step < b[:, None])).sum(axis=1)
    good = np.flatnonzero(matched >= np.minimum(min_words, size))
    good = good[np.lexsort((shift[good], -matched[good], item[good], text[good]))]
    pair = np.stack([text[good], item[good]])
    good = good[np.concatenate([[True], (pair[:, 1:] != pair[:, :-1]).any(axis=0)])[:len(good)]]
    return list(zip(*(x.tolist() for x in (text[good], item[good], matched[good], size[good],
                                           (first + shift)[good] - texts.first[text[good]], first[good] - bench.first[item[good]]))))


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """The benchmark in blocks of about ``block_bytes``, so that what is sent to the tasks stays bounded."""
    items = items.filter(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first()["n"]
    blocks = total // block_bytes + 1
    for b in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).toArrow()


def passes(spark: SparkSession, items: DataFrame, block_bytes: int, min_words: int,
           masks: tuple[str, ...]) -> Iterator[tuple[Callable[[Texts], list[tuple[int, ...]]], Broadcast]]:
    """For each block of the benchmark: a search that runs in tasks, and the block it was sent with."""
    for block in item_blocks(items, block_bytes):
        shared = spark.sparkContext.broadcast(vars(indexed(block, masks)))
        yield (lambda texts, shared=shared: overlaps(texts, Benchmark(**shared.value), masks, min_words)), shared


def benchmark_overlaps(docs: DataFrame, items: DataFrame, min_words: int = 13, masks: tuple[str, ...] = SEEDS,
                       block_bytes: int = 32 << 20) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    ``matched_words`` counts the equal words of their best common stretch, or of
    the whole item if the text holds most of it (A-Z in lower case, split at
    ASCII white space), ``doc_word`` and ``item_word`` say where it starts.  A pair is reported from ``min_words`` equal words on,
    or the whole item if that is shorter; items with fewer words than the
    shortest mask are never found.  NULL and empty texts share nothing.
    """
    found = None
    for search, shared in passes(docs.sparkSession, items, block_bytes, min_words, masks):
        def report(batches: Iterator[pa.RecordBatch], search=search, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id")
                for row, texts in slices(batch.column("text")):
                    for text, item, matched, size, at, start in search(texts):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([ids[row + text].as_py()], pa.int64()),
                             pa.array([int(shared.value["item_id"][item])], pa.int64()), pa.array([matched], pa.int32()),
                             pa.array([size], pa.int32()), pa.array([at], pa.int64()), pa.array([start], pa.int32())],
                            names=["doc_id", "item_id", "matched_words", "item_words", "doc_word", "item_word"])
        hits = docs.select("doc_id", "text").mapInArrow(report, HITS)
        found = hits if found is None else found.unionByName(hits)
    return found


def without_benchmark(docs: DataFrame, items: DataFrame, min_words: int = 13, masks: tuple[str, ...] = SEEDS,
                      block_bytes: int = 32 << 20) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, as they are."""
    for search, _ in passes(docs.sparkSession, items, block_bytes, min_words, masks):
        def clean(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for row, texts in slices(batch.column("text")):
                    keep[[row + hit[0] for hit in search(texts)]] = False
                yield batch.filter(pa.array(keep))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def documents_with_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return benchmark_overlaps(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
