"""Removal of passages that repeat earlier text, by merging Burrows-Wheeler transforms.

Every window of ``length`` bytes that also starts earlier is removed.  To deal
windows to tasks, each gets a key: the hash of the gram in it that sorts first.
Equal windows have equal keys, and neighbouring windows mostly share one, so a
stretch of text stands for all its windows of one key.  Stretches whose key
occurs once hold nothing repeated and are not shuffled; equal stretches are told
by their digests and reduced to the earliest.  Only the bytes of stretches that
share a key and differ are read from the texts again and sent to other tasks.

The different stretches of a key are compared by their suffixes.  They are cut
into shards, each with its own transform.  Refining the interleaving of two
transforms by a few preceding symbols at a time sorts their suffixes together,
without comparing them again, and marks where neighbours stop agreeing.  What is
unmarked after ``length`` symbols are the intervals of repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from reachlens.llm.frames import documents, hash_mask, in_mask, written
from reachlens.llm.words import BYTE_VALUE, mixed, powers, ranges, slices, span_hashes

LENGTH, GRAM = 100, 50
# Symbols that precede a suffix and are sorted by at once; divides LENGTH.
STEP = 4
SLICE_BYTES = 1 << 18
# Places of stretches are compared in one group for so many bytes of text.
PLACES_BYTES = 1 << 23
# Stretches are compared in runs of whole keys that fit in a processor's cache.
RUN_BYTES = 1 << 17
# Marks the end of a stretch; no UTF-8 text has this byte.
END = 0xFF


# ---------------------------------------------------------------- dealing windows to tasks

def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    n = 1
    while 2 * n <= width:
        values, n = np.minimum(values[:-n], values[n:]), 2 * n
    return np.minimum(values[:len(values) - (width - n)], values[width - n:]) if n < width else values


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, windows, key): runs of neighbouring windows with the same gram as their key, none across two texts."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * up[:-1], out=sums[1:])
    gram = mixed((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    # The place in the low bits breaks ties to the left and tells where the least gram lies.
    bits = np.uint64(24)
    least = least_in_windows((gram >> bits << bits) | np.arange(len(gram), dtype=np.uint64), LENGTH - GRAM + 1)
    place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    whole = np.arange(len(place)) + LENGTH <= np.repeat(offsets[1:], np.diff(offsets))[:len(place)]
    start = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])]))
    windows = np.diff(np.append(start, len(place)))
    return start[whole[start]], windows[whole[start]], gram[place[start[whole[start]]]]


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(row, skipped, data, offsets): slices of whole texts, and very long texts in blocks that share no window."""
    for row, part in slices(texts, lower=False, max_bytes=SLICE_BYTES):
        if len(part) > 1:
            yield row, 0, part.data, part.offsets
            continue
        for skipped in range(0, max(1, len(part.data) - LENGTH + 1), 4 * SLICE_BYTES):
            data = part.data[skipped:skipped + 4 * SLICE_BYTES + LENGTH - 1]
            yield row, skipped, data, np.array([0, len(data)])


def originals(batch: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    """The rows of a batch whose ``document``, a hash of id and text, may be in the mask."""
    return batch.filter(pa.array(in_mask(mask, batch.column("document").to_numpy().view(np.uint64))))


def sized_mask(hashes: DataFrame) -> np.ndarray:
    """A mask of 16 to 64 MB with eight bits or more for each hash, as long as that is enough."""
    return hash_mask(hashes, 1 << min(29, max(27, (8 * hashes.count()).bit_length())))


def repeated_keys(texts: DataFrame, first_texts: Broadcast[np.ndarray]) -> DataFrame:
    """The keys of more than one stretch of the first texts, as their low 42 bits.

    The upper ten of these bits name a part.  The keys of a batch travel as one
    array for each part, with four bytes for a key.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [stretches(data, offsets)[2] for _, _, data, offsets in blocks(originals(batch, first_texts.value).column("text"))]
            key = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]) & np.uint64((1 << 42) - 1))
            # Two of a key tell as much as more.
            key = key[np.concatenate([np.ones(min(2, len(key)), bool), key[2:] != key[:-2]])]
            part, first = np.unique((key >> np.uint64(32)).astype(np.int32), return_index=True)
            ends = 4 * np.append(first, len(key)).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(key.astype(np.uint32))])
            yield pa.RecordBatch.from_arrays([pa.array(part), packed], names=["part", "keys"])

    def repeated(group: pa.Table) -> pa.Table:
        key = np.sort(np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint32))
        return pa.table({"key": np.unique(key[1:][key[1:] == key[:-1]]).astype(np.int64) | group["part"][0].as_py() << 32})
    return texts.mapInArrow(pack, "part int, keys binary").groupBy("part").applyInArrow(repeated, "key long")


def with_key_in(batch: pa.RecordBatch, mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(data, begin, row, start, windows, key): stretches whose key may be in the mask, at ``begin`` in ``data`` and ``start`` in their text."""
    for row, skipped, data, offsets in blocks(batch.column("text")):
        begin, windows, key = stretches(data, offsets)
        again = in_mask(mask, key)
        begin, windows, key = begin[again], windows[again], key[again]
        text = np.searchsorted(offsets, begin, side="right") - 1
        yield data, begin, row + text, begin - offsets[text] + skipped, windows, key


def numbers(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns of a table as numpy arrays, with 0 for NULL."""
    return [table.column(c).fill_null(0).to_numpy() for c in names]


def place_hashes(doc_id: np.ndarray, text_hash: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One number (uint64) for each place in the corpus."""
    return mixed(mixed(mixed(doc_id.view(np.uint64)) + text_hash.view(np.uint64)) + start.view(np.uint64))


def equal_stretches(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, first, copy): rows by key, digest and place; which are the earliest of equal stretches, and which come later."""
    place = [*numbers(table, "start", "text_hash", "doc_id"), table.column("doc_id").is_null().to_numpy()]
    same = numbers(table, "digest", "key")
    order = np.lexsort((*place, *same))
    first = np.ones(len(order), bool)
    first[1:] = np.any([x[order][1:] != x[order][:-1] for x in same], axis=0)
    earliest = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    # A row that is in the corpus twice is one document, so its stretches are no copies of each other.
    return order, first, np.any([x[order] != x[earliest] for x in place], axis=0)


def candidates(texts: DataFrame, first_texts: Broadcast[np.ndarray], keys: np.ndarray, groups: int) -> DataFrame:
    """Stretches whose key may occur again: place, number of windows, key and digest, and the group that compares them.

    Those that are ``later`` than an equal one of their batch need no
    comparison.  They are spread over all groups, so that a passage found in
    very many texts does not fill one.
    """
    shared = texts.sparkSession.sparkContext.broadcast(keys)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = originals(batch, first_texts.value)
            found = [(row, start, windows, key, span_hashes(data, begin, begin + windows + LENGTH - 1))
                     for data, begin, row, start, windows, key in with_key_in(batch, shared.value)]
            if not found:
                continue
            row, start, windows, key, digest = map(np.concatenate, zip(*found))
            table = pa.table({"doc_id": batch.column("doc_id").take(pa.array(row)), "text_hash": batch.column("text_hash").take(pa.array(row)),
                              "start": start, "windows": windows, "key": key.view(np.int64), "digest": digest.view(np.int64)})
            order, _, copy = equal_stretches(table)
            later = np.zeros(len(order), bool)
            later[order] = copy
            group = np.where(later, place_hashes(*numbers(table, "doc_id", "text_hash", "start")), key) % np.uint64(groups)
            # A copy needs its place only; zeros take no room in a shuffle.
            for c in ("key", "digest"):
                table = table.set_column(table.column_names.index(c), c, pa.array(np.where(later, 0, table[c].to_numpy())))
            table = table.append_column("later", pa.array(later)).append_column("group", pa.array(group.astype(np.int64)))
            yield from table.combine_chunks().to_batches()
    return texts.mapInArrow(cut, "doc_id long, text_hash long, start long, windows long, key long, digest long, later boolean, group long")


def told_apart(group: pa.Table) -> pa.Table:
    """Copies of earlier stretches (``variants`` is NULL), and the first of equal stretches where a key has several variants."""
    later = group["later"].to_numpy()
    known, group = group.filter(pa.array(later)), group.filter(pa.array(~later))
    order, first, copy = equal_stretches(group)
    _, which, variants = np.unique(group["key"].to_numpy()[order[first]], return_inverse=True, return_counts=True)
    several = variants[which] > 1
    out = pa.concat_tables([known, group.take(pa.array(order[copy])), group.take(pa.array(order[first][several]))])
    n = np.concatenate([np.zeros(len(out) - several.sum(), np.int64), variants[which][several]])
    place = place_hashes(*numbers(out, "doc_id", "text_hash", "start")).view(np.int64)
    # Copies are known by their spans alone.
    out = pa.table({**{c: out[c] for c in ("doc_id", "text_hash", "start", "windows")}, "key": pa.array(out["key"].to_numpy(), mask=n == 0),
                    "variants": pa.array(n, mask=n == 0), "place": pa.array(place, mask=n == 0)})
    # Neighbouring rows of one text are stored in few bytes.
    return out.sort_by([("doc_id", "ascending"), ("text_hash", "ascending"), ("start", "ascending")])


def contents(texts: DataFrame, first_texts: Broadcast[np.ndarray], keys: np.ndarray, places: np.ndarray) -> DataFrame:
    """The stretches, with their bytes, whose key and place may be in the masks."""
    context = texts.sparkSession.sparkContext
    shared_keys, shared_places = context.broadcast(keys), context.broadcast(places)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = originals(batch, first_texts.value)
            doc_id, text_hash = numbers(batch, "doc_id", "text_hash")
            for data, begin, row, start, windows, key in with_key_in(batch, shared_keys.value):
                chosen = in_mask(shared_places.value, place_hashes(doc_id[row], text_hash[row], start))
                size = windows[chosen] + LENGTH - 1
                content = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [
                    None, pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int64)),
                    pa.py_buffer(data[ranges(begin[chosen], size)])])
                owner = pa.array(row[chosen])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(owner), batch.column("text_hash").take(owner), pa.array(start[chosen]),
                    pa.array(windows[chosen]), pa.array(key[chosen].view(np.int64)), content.cast(pa.binary())],
                    names=["doc_id", "text_hash", "start", "windows", "key", "content"])
    return texts.mapInArrow(cut, "doc_id long, text_hash long, start long, windows long, key long, content binary")


# ---------------------------------------------------------------- merging transforms

@dataclass
class Transform:
    """The Burrows-Wheeler transform of stretches, each read as a circle, and where each of its suffixes starts."""

    symbols: np.ndarray
    places: np.ndarray


def transform(data: np.ndarray, place: np.ndarray, start: np.ndarray, size: np.ndarray) -> Transform:
    """The transform of the stretches ``data[start:start + size]``; suffixes are ordered by ``LENGTH`` bytes at least."""
    local = np.cumsum(size) - size
    ahead = np.arange(size.sum()) + 1
    ahead[local + size - 1] = local
    at = ranges(start, size)
    symbols, depth = data[at].astype(np.uint64), 1
    while depth < STEP:
        symbols = symbols << np.uint64(8 * depth) | symbols[ahead]
        ahead, depth = ahead[ahead], 2 * depth
    before = np.empty(len(at), np.int64)
    before[ahead] = np.arange(len(at))
    rank = symbols
    while depth < LENGTH:
        pair = rank << np.uint64(32) | rank[ahead]
        order = np.argsort(pair)
        rank = np.empty(len(pair), np.uint64)
        rank[order] = np.cumsum(np.concatenate([[False], np.diff(pair[order]) != 0]))
        ahead, depth = ahead[ahead], 2 * depth
    return Transform(symbols[before[order]], place[at[order]])


def merged(a: Transform, b: Transform) -> tuple[Transform, np.ndarray]:
    """Both transforms as one, and which of its suffixes differ from the one before them within ``LENGTH`` bytes."""
    n = len(a.symbols) + len(b.symbols)
    from_b = np.arange(n) >= len(a.symbols)
    differs = np.zeros(n, bool)
    symbols, index = np.empty(n, np.uint64), np.arange(n, dtype=np.uint64)
    for _ in range(0, LENGTH, STEP):
        symbols[~from_b], symbols[from_b] = a.symbols, b.symbols
        # A stable sort by the preceding symbols orders the suffixes that are longer by them.
        order = symbols << np.uint64(32) | index
        order.sort()
        first = order >> np.uint64(32)
        order = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
        interval = np.cumsum(differs, dtype=np.int32)[order]
        from_b = from_b[order]
        differs[1:] = (first[1:] != first[:-1]) | (interval[1:] != interval[:-1])
    symbols[~from_b], symbols[from_b] = a.symbols, b.symbols
    places = np.empty(n, np.int64)
    places[~from_b], places[from_b] = a.places, b.places
    return Transform(symbols, places), differs


def later_windows(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each byte of ``data``, whether a window starts there that also starts before it.

    ``data`` holds the stretches in the order of their documents, each ended by END.
    """
    place = np.arange(len(data))
    half = (len(start) + 1) // 2
    shards = [transform(data, place, start[s], size[s]) for s in (slice(None, half), slice(half, None))]
    whole, differs = merged(*shards)
    first = np.flatnonzero(np.concatenate([[True], differs[1:]]))
    earliest = np.minimum.reduceat(whole.places, first)
    later = np.empty(len(data), bool)
    later[whole.places] = whole.places != np.repeat(earliest, np.diff(np.append(first, len(data))))
    # The last LENGTH - 1 bytes of a stretch and its end start no window.
    later[ranges(start + size - LENGTH, np.full(len(start), LENGTH))] = False
    return later


def compared(group: pa.Table) -> pa.Table:
    """Spans of windows that start earlier in another stretch of the same key, for all keys of a group."""
    missing = group["doc_id"].is_null().to_numpy()
    column = {c: group[c].fill_null(0).to_numpy() for c in ("doc_id", "text_hash", "start", "key")}
    by = (column["start"], column["text_hash"], column["doc_id"], missing, column["key"])
    order = np.lexsort(by)
    # A row that is in the corpus twice is one document.
    order = order[np.concatenate([[True], np.any([np.diff(x[order]) != 0 for x in by], axis=0)])]
    content = group["content"].take(pa.array(order)).combine_chunks().cast(pa.large_binary())
    ends = np.frombuffer(content.buffers()[1], np.int64)[content.offset:content.offset + len(order) + 1]
    data = np.frombuffer(content.buffers()[2] or b"", np.uint8)
    key = column["key"][order]
    new_key = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    run = (ends[new_key] - ends[0]) // RUN_BYTES
    cuts = np.append(new_key[np.concatenate([[True], run[1:] != run[:-1]])], len(order))
    owner, begin, end = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        if hi - lo < 2:
            continue
        size = np.diff(ends[lo:hi + 1]) + 1
        start = np.cumsum(size) - size
        own = np.full(size.sum(), END, np.uint8)
        own[ranges(start, size - 1)] = data[ends[lo]:ends[hi]]
        edge = np.flatnonzero(np.diff(later_windows(own, start, size), prepend=False, append=False))
        who = np.searchsorted(start, edge[::2], side="right") - 1
        owner.append(order[lo + who])
        begin.append(edge[::2] - start[who])
        end.append(edge[1::2] - start[who])
    owner, begin, end = map(np.concatenate, (owner, begin, end))
    at = column["start"][owner]
    return pa.table({"doc_id": group["doc_id"].take(pa.array(owner)), "text_hash": group["text_hash"].take(pa.array(owner)),
                     "begin": at + begin, "end": at + end + LENGTH - 1})


# ---------------------------------------------------------------- the operator

SPAN = "doc_id long, text_hash long, begin long, end long"
PLACES = "doc_id long, text_hash long, start long, windows long, key long, variants long, place long"
SPANS = StructType().add("begin", ArrayType(LongType())).add("end", ArrayType(LongType()))
KEPT = (StructType().add("kept", BinaryType()).add("n_removed", LongType()).add("n_spans", LongType()))


def moment(start: Column) -> Column:
    """What orders places in the corpus: their document, those without an id last, then their position."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash", start.alias("start"))


def span(begin: Column, size: Column | int) -> list[Column]:
    return [F.col("doc_id"), F.col("text_hash"), begin.alias("begin"), (begin + size).alias("end")]


def repeated_windows(found: DataFrame) -> DataFrame:
    """Spans of single windows that start earlier, for keys with too many different stretches to compare in one task."""
    each = found.select("*", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("i"))
    each = each.select("doc_id", "text_hash", (F.col("start") + F.col("i")).alias("start"),
                       F.substring("content", (F.col("i") + 1).cast("int"), F.lit(LENGTH)).alias("window"))
    first = each.groupBy("window").agg(F.min(moment(F.col("start"))).alias("at"))
    return each.join(first, "window").filter(moment(F.col("start")) != F.col("at")).select(*span(F.col("start"), LENGTH))


def repeated_spans(texts: DataFrame, group_bytes: int = 4 << 20, max_variants: int = 20_000) -> DataFrame:
    """(doc_id, text_hash, begin, end): spans of ``texts`` (doc_id, text_hash, text) covered by windows that start earlier."""
    texts = texts.withColumn("document", F.xxhash64("doc_id", "text_hash"))
    # Equal texts are told apart by document alone: all but the first go as a whole and need no comparison.
    whole = texts.select("doc_id", "text_hash", "document", F.octet_length("text").cast("long").alias("size")).filter(F.col("size") >= LENGTH)
    start = F.lit(0).cast("long")
    first = whole.groupBy("text_hash", "size").agg(F.min(moment(start)).alias("at"), F.min_by("document", moment(start)).alias("first"))
    first = written(first, "first_texts")
    again = (whole.join(first, ["text_hash", "size"]).filter(moment(start) != F.col("at")).select(*span(start, F.col("size"))))
    mask = texts.sparkSession.sparkContext.broadcast(hash_mask(first.select("first")))
    keys = written(repeated_keys(texts, mask), "repeated_keys")
    groups = (first.agg(F.sum("size")).first()[0] or 0) // PLACES_BYTES + 1
    places = written(candidates(texts, mask, sized_mask(keys), groups).groupBy("group").applyInArrow(told_apart, PLACES),
                     "stretch_places", compression="zstd")
    copies = places.filter("variants IS NULL").select(*span(F.col("start"), F.col("windows") + LENGTH - 1))
    variants = places.filter("variants > 1")
    # A chance match in the masks only adds a comparison.
    differing = written(contents(texts, mask, sized_mask(variants.select("key")), sized_mask(variants.select("place"))),
                        "differing_stretches", compression="zstd")
    total = variants.filter(F.col("variants") <= max_variants).agg(F.sum(F.col("windows") + 2 * LENGTH)).first()[0] or 0
    group = F.pmod("key", F.lit(total // group_bytes + 1)).alias("group")
    # At most one key for every ``max_variants`` stretches.
    many = F.broadcast(variants.filter(F.col("variants") > max_variants).select("key").distinct())
    compare = (differing.join(many, "key", "left_anti").select("doc_id", "text_hash", "start", "key", "content", group)
               .groupBy("group").applyInArrow(compared, SPAN))
    return again.unionByName(copies).unionByName(compare).unionByName(repeated_windows(differing.join(many, "key", "left_semi")))


@F.pandas_udf(SPANS)
def united(begin: pd.Series, end: pd.Series) -> pd.DataFrame:
    """Spans (ordered by where they begin) with those joined that overlap or touch."""
    rows = []
    for b, e in zip(begin, end):
        e = np.maximum.accumulate(e)
        new = np.append(True, b[1:] > e[:-1])
        rows.append((b[new], e[np.append(new[1:], True)]))
    return pd.DataFrame(rows, columns=SPANS.names)


@F.pandas_udf(KEPT)
def without_spans(text: pd.Series, begin: pd.Series, end: pd.Series) -> pd.DataFrame:
    """The bytes outside all spans (in order and apart), the number of bytes inside, and of spans."""
    return pd.DataFrame([(b"".join(t[i:j] for i, j in zip([0, *e], [*b, len(t)])), int((e - b).sum()), len(b))
                         for t, b, e in zip(text, begin, end)], columns=KEPT.names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with kept (binary), n_bytes, n_removed and n_spans (long).

    Each byte goes that is covered by ``LENGTH`` bytes which also start earlier:
    in a document with a smaller id, or before in the same one.  ``kept`` holds
    the other bytes in order; a cut may fall inside a character.  NULL texts are
    empty, documents without an id come last, and documents with the same id
    are ordered by a hash of their texts.  A row that is repeated as a whole
    is one document, so its copies give the same result.  Columns of the new
    names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    spans = (repeated_spans(texts).groupBy(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash"))
             .agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("s"))
             .select("__doc", "__hash", united("s.begin", "s.end").alias("__spans")))
    spans = written(spans, "document_spans")
    # Only texts that may have spans are shuffled to meet them.
    shared = docs.sparkSession.sparkContext.broadcast(hash_mask(spans.select(F.xxhash64("__doc", "__hash"))))

    @F.pandas_udf("boolean")
    def may_repeat(document: pd.Series) -> pd.Series:
        return pd.Series(in_mask(shared.value, document.to_numpy().view(np.uint64)))
    df = docs.withColumn("__hash_of_text", F.xxhash64("text"))
    df = df.withColumn("__may_repeat", may_repeat(F.xxhash64(F.col("doc_id").cast("long"), "__hash_of_text")))
    met = (df.filter("__may_repeat")
           .join(spans, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("__hash_of_text") == F.col("__hash")), "left"))
    none = F.array().cast("array<long>")
    met = met.withColumn("__cut", without_spans(text.cast("binary"), F.coalesce("__spans.begin", none), F.coalesce("__spans.end", none)))
    n_bytes, zero = F.octet_length(text).cast("long"), F.lit(0).cast("long")
    met = met.withColumns({"kept": F.col("__cut.kept"), "n_bytes": n_bytes, "n_removed": F.col("__cut.n_removed"), "n_spans": F.col("__cut.n_spans")})
    rest = df.filter("NOT __may_repeat").withColumns({"kept": text.cast("binary"), "n_bytes": n_bytes, "n_removed": zero, "n_spans": zero})
    return rest.unionByName(met.drop("__doc", "__hash", "__spans", "__cut")).drop("__hash_of_text", "__may_repeat")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what is left."""
    df = without_repeats(documents(spark, root).select("doc_id", "text"))
    return df.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
