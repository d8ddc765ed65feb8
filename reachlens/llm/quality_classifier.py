"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Good and poor
texts each get a mean and a covariance, shrunk towards the shared covariance;
the score follows from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.frames import documents, written
from reachlens.llm.words import STEP, Texts, mixed, slices, window_hashes

CHARACTERS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?",
              "symbol": b"#*$%&|<>!@^~_=+{}[]\\/", "line": b"\n"}
N_FEATURES = 4 + len(CHARACTERS)


def distinct_share(values: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """The share of distinct values among each owner's values (1 without any)."""
    _, one = np.unique(mixed(values + owner.astype(np.uint64) * STEP), return_index=True)
    total = np.bincount(owner, minlength=rows)
    return np.where(total > 0, np.bincount(owner[one], minlength=rows) / np.maximum(total, 1), 1.0)


def statistics(texts: Texts) -> np.ndarray:
    """One row per text: log length, log word length, log distinct shares, square roots of character shares."""
    rows, size = len(texts), np.maximum(np.diff(texts.offsets), 1)
    n_words = np.diff(texts.first)
    start, end = texts.bounds
    letters = np.bincount(texts.owner, weights=end - start, minlength=rows)
    windows = window_hashes(texts.hashes, (0, 1, 2))
    inside = texts.owner[:len(windows)] == texts.owner[2:] if len(windows) else np.zeros(0, bool)
    columns = [np.log1p(n_words), np.log1p(letters / np.maximum(n_words, 1)),
               np.log(0.02 + distinct_share(texts.hashes, texts.owner, rows)),
               np.log(0.02 + distinct_share(windows[inside], texts.owner[:len(windows)][inside], rows))]
    for characters in CHARACTERS.values():
        table = np.isin(np.arange(256), list(characters))
        seen = np.flatnonzero(table[texts.data])
        columns.append(np.sqrt(np.diff(np.searchsorted(seen, texts.offsets)) / size))
    return np.stack(columns, axis=1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x) with the statistics of every text; NULL counts as an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column("text"), lower=False):
                x = statistics(texts)
                offsets = pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(x)),
                                                  pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))], names=["doc_id", "x"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, x array<double>")


@dataclass
class Discriminant:
    """Per class the mean, the inverse Cholesky factor of the covariance, and the constant of the log density."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of the second class for each row of ``x``."""
        log_density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                       for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fitted(labelled: DataFrame, shrink: float = 0.1, ridge: float = 1e-3) -> Discriminant:
    """The discriminant of ``labelled`` (x, label 0 or 1), from sums over all its rows.

    A class without rows gets the other one's covariance and half a row's
    weight; without any labels every score is one half.
    """
    k = N_FEATURES
    x = [F.get("x", F.lit(i)) for i in range(k)]
    sums = [F.sum(c) for c in x] + [F.sum(x[i] * x[j]) for i in range(k) for j in range(i, k)]
    rows = {r["label"]: list(r)[1:] for r in labelled.groupBy("label").agg(F.count("*"), *sums).collect()}
    upper = np.triu_indices(k)
    count, means, scatter = np.zeros(2), np.zeros((2, k)), np.zeros((2, k, k))
    for label, (n, *values) in rows.items():
        count[label], means[label] = n, np.array(values[:k]) / n
        scatter[label][upper] = values[k:]
        scatter[label] += np.triu(scatter[label], 1).T - n * np.outer(means[label], means[label])
    means = np.where(count[:, None] > 0, means, means[::-1])
    shared = scatter.sum(axis=0) / max(count.sum(), 1)
    factors, constants = [], []
    for c in range(2):
        own = scatter[c] / count[c] if count[c] > k else shared
        covariance = (1 - shrink) * own + shrink * shared + ridge * np.eye(k)
        factor = np.linalg.inv(np.linalg.cholesky(covariance))
        factors.append(factor)
        constants.append(np.log(count[c] + 0.5) + np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor); NULL labels and
    those of held-out documents are not used.  NULL and empty texts are scored
    like any other, by their statistics.
    """
    stored = written(with_statistics(docs), "text_statistics")
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").alias("label"))
    model = fitted(stored.join(known, "doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])
    return stored.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    return quality_scores(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
