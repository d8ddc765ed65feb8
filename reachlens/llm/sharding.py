"""A uniform shuffle of all rows into shards of exact size.

Rows are permuted within the partitions they lie in.  A communication matrix
says how many rows each partition sends to each shard; drawing it from the
multivariate hypergeometric distribution gives the counts that one uniform
permutation of all rows would give.  After the exchange the rows of each shard
are permuted again, in blocks of bounded size.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from reachlens.llm.frames import documents, written

BLOCK_ROWS = 1_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken without replacement, are among the ``good`` ones.

    Inverts the distribution over the values within twelve deviations of the
    mean, so populations of any size work.
    """
    total = good + bad
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    mean = draws * good / total
    reach = 12 * np.sqrt(mean * bad / total * (total - draws) / max(total - 1, 1)) + 12
    k = np.arange(max(low, int(mean - reach)), min(high, int(mean + reach)) + 1, dtype=float)
    step = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    log_p = np.concatenate([[0.0], np.cumsum(step)])
    p = np.cumsum(np.exp(log_p - log_p.max()))
    return int(k[min(np.searchsorted(p, rng.random() * p[-1]), len(k) - 1)])


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows sent from each partition to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        sent, left, free = [], n, sum(room)
        for s in range(shards):
            k = hypergeometric(rng, room[s], free - room[s], left)
            free -= room[s]
            left -= k
            room[s] -= k
            sent.append(k)
        matrix.append(sent)
    return matrix


def shuffled_into_shards(df: DataFrame, shards: int, seed: int = 0, block_bytes: int = 16 << 20) -> DataFrame:
    """``df`` with ``shard`` (int, 0 to shards - 1) and ``slot`` (long, gapless from 0 in each shard).

    Every assignment of rows to shards and slots is equally likely, equal rows
    and NULLs included; columns of these names are replaced.  The driver holds
    one count per partition and shard.  Rows are stored once with their
    partition and place, so a task that runs again sees the same permutation.
    A shard is permuted in blocks of about ``block_bytes`` of text and of
    ``BLOCK_ROWS`` rows at most on average.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    local = (df.withColumn("__order", F.rand(seed)).sortWithinPartitions("__order")
             .withColumn("__id", F.monotonically_increasing_id()).drop("__order"))
    rows = written(local.withColumns({"__part": F.shiftright("__id", 33),
                                      "__place": F.col("__id").bitwiseAND((1 << 33) - 1)}), "permuted_rows")
    text = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType in (StringType(), BinaryType())]
    sizes = rows.groupBy("__part").agg(F.count("*").alias("count"), F.sum(sum(text, F.lit(0))).alias("bytes")).collect()
    counts = sorted((r["__part"], r["count"]) for r in sizes)
    blocks = 1 + max(sum(r["bytes"] for r in sizes) // block_bytes, sum(n for _, n in counts) // BLOCK_ROWS) // shards
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    ends = [{"part": part, "ends": np.cumsum(sent).tolist()} for (part, _), sent in zip(counts, matrix)]
    sent_to = (df.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(ends)), "array<struct<part: bigint, ends: array<bigint>>>")))
        .withColumnsRenamed({"part": "__from", "ends": "__ends"}))
    block = F.pmod(F.shiftright("__key", 20), F.lit(blocks))
    dealt = (rows.join(sent_to, F.col("__part") == F.col("__from"))
             .withColumn("shard", F.expr("size(filter(__ends, e -> e <= __place))").cast("int"))
             .withColumn("__key", F.xxhash64(F.lit(seed), "__id")).withColumn("__block", block))
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "__block").count()
               .select(F.col("shard").alias("__s"), F.col("__block").alias("__b"),
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset")))
    place = F.row_number().over(Window.partitionBy("shard", "__block").orderBy("__key", "__id"))
    return (dealt.withColumn("__row", place)
            .join(offsets, (F.col("shard") == F.col("__s")) & (F.col("__block") == F.col("__b")))
            .withColumn("slot", F.col("__offset") + F.col("__row") - 1)
            .drop("__id", "__part", "__place", "__from", "__ends", "__key", "__block", "__s", "__b", "__offset", "__row"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot in a uniform shuffle into eight shards."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_into_shards(documents(spark, root), 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
