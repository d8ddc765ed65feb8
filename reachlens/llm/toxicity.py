"""Toxicity by a bidirectional gated recurrent network over overlapping windows.

A word's input is the sum of a word vector and the vectors of its character
sequences, so unseen forms of a known word are recognised.  One recurrent layer
reads each window from both ends, attention pools its states, and the most
toxic window decides about the text.  Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.llm.frames import documents
from reachlens.llm.quality_classifier import held_out
from reachlens.llm.words import Texts, ranges, slices, span_hashes

BUCKET_BITS, WIDTH, HIDDEN = 18, 12, 8
BUCKETS = 1 << BUCKET_BITS
WINDOW, STRIDE = 32, 24
CHARS = (4, 5, 6)
Parameters = dict[str, np.ndarray]


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buckets, first, word): hashed features of each distinct word, where they begin, and the word at each place.

    Features are the word itself, its first four and five bytes and all its
    sequences of a few bytes, punctuation at the end of the word left out.
    """
    start, end = texts.bounds
    tail = np.isin(texts.data[end - 1], list(b".,;:!?")) & (end - start > 1)
    end = end - tail
    _, one, word = np.unique(span_hashes(texts.data, start, end), return_index=True, return_inverse=True)
    size = (end - start)[one]
    data = texts.data[ranges(start[one], size)]
    start = np.cumsum(size) - size
    owner, features = [np.arange(len(one))], [span_hashes(data, start, start + size)]
    for n in CHARS:
        grams = np.maximum(size - n + 1, 0)
        who = np.repeat(np.arange(len(one)), grams)
        at = ranges(start, grams)
        owner.append(who)
        features.append(span_hashes(data, at, at + n) + np.uint64(n))
        whole = np.flatnonzero(grams)
        owner.append(whole)
        features.append(span_hashes(data, start[whole], start[whole] + n) + np.uint64(100 + n))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(one)))])
    return (np.concatenate(features)[order] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), first, word


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, valid, owner): word positions of all windows of all texts, one row per window."""
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(-(-(n - (WINDOW - STRIDE)) // STRIDE), 1), 0)
    owner = np.repeat(np.arange(len(n)), count)
    begin = first[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    place = begin[:, None] + np.arange(WINDOW)
    valid = place < first[owner + 1][:, None]
    return np.where(valid, place, begin[:, None]), valid, owner


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def read_direction(p: Parameters, side: str, x: np.ndarray, valid: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """The states of one direction for projected inputs ``x`` (time, window, 3 * HIDDEN)."""
    steps = range(len(x)) if side == "f" else range(len(x) - 1, -1, -1)
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, trace = np.empty((len(x), *h.shape), np.float32), []
    for t in steps:
        u = h @ p["U" + side]
        gates = sigmoid(x[t][:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[t][:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
        if keep:
            trace.append((t, h, z, r, new, u[:, 2 * HIDDEN:]))
        h = (new + z * (h - new)) * valid[t][:, None]
        states[t] = h
    return states, trace


def logits(p: Parameters, xf: np.ndarray, xb: np.ndarray, valid: np.ndarray, keep: bool = False) -> tuple:
    """The logit of each window, and what the gradient needs."""
    hf, tf = read_direction(p, "f", xf, valid, keep)
    hb, tb = read_direction(p, "b", xb, valid, keep)
    h = np.concatenate([hf, hb], axis=2)
    energy = np.where(valid, h @ p["a"], -1e9)
    weight = np.exp(energy - energy.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (weight[:, :, None] * h).sum(axis=0)
    return pooled @ p["w"] + p["c"][0], (h, weight, pooled, tf, tb)


def back_direction(p: Parameters, g: Parameters, side: str, trace: list, dh: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Gradient of the projected inputs of one direction; adds that of its recurrent weights to ``g``."""
    dx = np.zeros((len(dh), dh.shape[1], 3 * HIDDEN), np.float32)
    carry = np.zeros_like(dh[0])
    for t, h, z, r, new, un in reversed(trace):
        d = (dh[t] + carry) * valid[t][:, None]
        dn = d * (1 - z) * (1 - new ** 2)
        dz, dr = d * (h - new) * z * (1 - z), dn * un * r * (1 - r)
        dx[t] = np.concatenate([dz, dr, dn], axis=1)
        du = np.concatenate([dz, dr, dn * r], axis=1)
        g["U" + side] += h.T @ du
        carry = d * z + du @ p["U" + side].T
    return dx


def gradient(p: Parameters, vectors: np.ndarray, valid: np.ndarray, label: np.ndarray) -> tuple[Parameters, np.ndarray]:
    """Gradient of the mean log loss by parameter, and by input vector (time, window, WIDTH)."""
    g = {k: np.zeros_like(v) for k, v in p.items() if k != "E"}
    out, (h, weight, pooled, tf, tb) = logits(p, vectors @ p["Wf"] + p["bf"], vectors @ p["Wb"] + p["bb"], valid, True)
    d = ((sigmoid(out) - label) / len(label)).astype(np.float32)
    g["w"], g["c"] = pooled.T @ d, np.array([d.sum()], np.float32)
    dp = d[:, None] * p["w"]
    de = weight * ((h * dp).sum(axis=2) - (pooled * dp).sum(axis=1))
    g["a"] = np.einsum("tb,tbh->h", de, h)
    dh = weight[:, :, None] * dp + de[:, :, None] * p["a"]
    dv = np.zeros_like(vectors)
    for side, trace, part in (("f", tf, dh[:, :, :HIDDEN]), ("b", tb, dh[:, :, HIDDEN:])):
        dx = back_direction(p, g, side, trace, part, valid)
        g["W" + side], g["b" + side] = vectors.reshape(-1, WIDTH).T @ dx.reshape(-1, 3 * HIDDEN), dx.sum(axis=(0, 1))
        dv += dx @ p["W" + side].T
    return g, dv


def summed(values: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the sum of the rows of ``values`` of each."""
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
    return key[order][first], np.add.reduceat(values[order], first, axis=0)


def word_vectors(p: Parameters, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The mean vector of each word's features."""
    if len(first) == 1:
        return np.zeros((0, WIDTH), np.float32)
    return np.add.reduceat(p["E"][buckets], first[:-1], axis=0) / np.diff(first)[:, None].astype(np.float32)


def window_logits(p: Parameters, vectors: np.ndarray, place: np.ndarray, valid: np.ndarray, block: int = 4096) -> np.ndarray:
    """The logits of windows whose words are rows of ``vectors``; inputs are projected once per word."""
    xf, xb = vectors @ p["Wf"] + p["bf"], vectors @ p["Wb"] + p["bb"]
    parts = [logits(p, xf[place[i:i + block].T], xb[place[i:i + block].T], valid[i:i + block].T)[0]
             for i in range(0, len(place), block)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def trained(texts: pa.Array, toxic: np.ndarray, epochs: int = 6, min_steps: int = 200, rate: float = 0.05, seed: int = 0) -> Parameters:
    """The network fitted to labelled texts.

    Only some windows of a toxic text are toxic.  Training begins with the
    window that holds the features most typical of toxic texts, and later takes
    the window that the network itself rates highest.  Clean texts give their
    highest window and a random one.  Small samples are read more often, until
    ``min_steps`` updates are made.
    """
    rng = np.random.default_rng(seed)
    p = {"E": rng.normal(0, 0.3, (BUCKETS, WIDTH)), "a": rng.normal(0, 0.3, 2 * HIDDEN), "w": rng.normal(0, 0.3, 2 * HIDDEN),
         "c": np.zeros(1), **{k + s: rng.normal(0, 0.3, (n, 3 * HIDDEN)) for s in "fb" for k, n in (("W", WIDTH), ("U", HIDDEN))},
         **{"b" + s: np.zeros(3 * HIDDEN) for s in "fb"}}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    if len(texts) == 0 or toxic.all() or not toxic.any():
        return {**p, "w": p["w"] * 0, "c": np.array([5.0 if len(texts) and toxic.all() else -5.0], np.float32)}
    rows = next(t for _, t in slices(texts, max_bytes=1 << 40))
    buckets, first, word = word_features(rows)
    place, valid, owner = windows(rows.first)
    size = np.diff(first)
    # How much more often a feature occurs in toxic texts than in clean ones.
    text_of = np.repeat(rows.owner, size[word])
    seen = np.unique(text_of * BUCKETS + buckets[ranges(first[word], size[word])])
    held = np.stack([np.bincount(seen[toxic[seen // BUCKETS] == c] % BUCKETS, minlength=BUCKETS) for c in (False, True)])
    odds = np.log((held[1] + 0.5) / (toxic.sum() + 1)) - np.log((held[0] + 0.5) / ((~toxic).sum() + 1))
    toxicity = np.where(valid, np.maximum.reduceat(odds[buckets], first[:-1])[word][place], -9).max(axis=1)
    squares = {k: np.full_like(v, 1e-8) for k, v in p.items()}  # sums of squared gradients scale the steps
    batches = max(1, 2 * len(texts) // 64)
    for epoch in range(max(epochs, min_steps // batches)):
        if epoch >= 2:
            toxicity = window_logits(p, word_vectors(p, buckets, first)[word], place, valid)
        best = np.lexsort((-toxicity, owner))
        best = best[np.concatenate([[True], owner[best][1:] != owner[best][:-1]])]
        clean = np.flatnonzero(~toxic[owner])
        chosen = np.concatenate([best, rng.choice(clean, min(len(clean), len(best)), replace=False)])
        rng.shuffle(chosen)
        for batch in np.array_split(chosen, batches):
            words, local = np.unique(word[place[batch].T], return_inverse=True)
            count = size[words]
            own = buckets[ranges(first[words], count)]
            local_first = np.concatenate([[0], np.cumsum(count)])
            vectors = word_vectors(p, own, local_first)[local.reshape(WINDOW, -1)]
            g, dv = gradient(p, vectors, valid[batch].T, toxic[owner[batch]].astype(np.float32))
            by_word = summed(dv.reshape(-1, WIDTH), local.ravel())[1] / count[:, None].astype(np.float32)
            touched, by_row = summed(np.repeat(by_word, count, axis=0), own)
            squares["E"][touched] += by_row ** 2
            p["E"][touched] -= rate * by_row / np.sqrt(squares["E"][touched])
            for k, d in g.items():
                squares[k] += d ** 2
                p[k] -= rate * d / np.sqrt(squares[k])
    return p


def text_scores(p: Parameters, texts: Texts) -> np.ndarray:
    """The probability of the most toxic window of each text; 0 for texts without words."""
    out = np.full(len(texts), -np.inf)
    if len(texts.hashes):
        buckets, first, word = word_features(texts)
        place, valid, owner = windows(texts.first)
        np.maximum.at(out, owner, window_logits(p, word_vectors(p, buckets, first), word[place], valid))
    return np.where(out == -np.inf, 0.0, 1 / (1 + np.exp(-np.maximum(out, -500))))


def training_texts(docs: DataFrame, labels: DataFrame, per_class: int, max_bytes: int) -> pa.Table:
    """Up to ``per_class`` labelled texts of each class, none held out, that average ``max_bytes`` bytes at most.

    Texts of up to ``max_bytes`` come first.  Where a class has too few of them,
    longer ones follow, the shortest first, while there is room.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    # Twice as many ids as texts, since not all have room; the ids are few by construction.
    some = known.filter("toxic = 1").orderBy(order).limit(2 * per_class).unionByName(
        known.filter("toxic = 0").orderBy(order).limit(2 * per_class))
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(some), "doc_id")
    by_size = Window.partitionBy("toxic").orderBy(F.greatest("size", F.lit(max_bytes)), order, "size")
    room = F.sum("size").over(by_size.rowsBetween(Window.unboundedPreceding, 0)) <= per_class * max_bytes
    chosen = (texts.select("doc_id", "toxic", F.octet_length("text").cast("long").alias("size")).distinct()
              .select("doc_id", F.row_number().over(by_size).alias("row"), room.alias("room"))
              .filter((F.col("row") <= per_class) & (F.col("room") | (F.col("row") == 1))).select("doc_id").distinct())
    # A text that is longer than all the room there is gives its first part.
    part = F.substring("text", 1, per_class * max_bytes).alias("text")
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("toxic", order).select("doc_id", part, "toxic").toArrow()


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, per_class: int = 1200,
                    max_bytes: int = 8000) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    The network learns from at most ``per_class`` labelled texts of each class
    (``labels``: doc_id, toxic), of ``max_bytes`` bytes on average at most; scoring
    reads every window of every text.  NULL and empty texts score 0.
    """
    sample = training_texts(docs, labels, per_class, max_bytes)
    model = trained(sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column("text")):
                score = text_scores(shared.value, texts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(score)), pa.array(score)],
                                                 names=["doc_id", "score"])
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity_scores(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
