"""Removal of lines that many documents share, over levelled sorted runs of line keys.

Documents come in batches.  Each batch adds one run: its line keys, sorted,
with the number of documents and the largest document id that hold each.  When
a level has ``fanout`` runs they are merged into one run of the next level, so
a key is rewritten once per level and not once per batch.  A batch is then
anti-joined with the runs: a line goes when its key is held by enough documents
and this document is not the last of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.frames import SPACE, ascii_lower, documents, written
from reachlens.sources.sinks import output_dir


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer ASCII white space, A-Z in lower case."""
    return ascii_lower(F.trim(line, F.lit(SPACE)))


def line_keys(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """(doc_id, text_hash, pos, key, first): the digest of each line's key of at least ``min_chars`` characters.

    ``first`` marks one line for each key of a document.  Sorting the digests
    of one text with their positions puts equal ones beside each other.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(line_key(x).alias("k"), i.alias("i"))),
                     lambda x: F.char_length(x["k"]) >= min_chars)
    digests = F.sort_array(F.transform(lines, lambda x: F.struct(F.md5(x["k"]).alias("key"), x["i"].alias("pos"))))
    marked = F.expr("transform(__keys, (x, k) -> struct(x.pos AS pos, x.key AS key, "
                    "NOT (x.key <=> get(__keys, k - 1).key) AS first))")
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), digests.alias("__keys"))
            .select("doc_id", "text_hash", F.inline(marked)))


class LineRuns:
    """Runs of (key, n_docs, last_doc) in a shared folder, grouped in levels."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4) -> None:
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, entries: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-run{self.written}"
        merged = entries.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        merged.sortWithinPartitions("key").write.parquet(path)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])

    def add(self, keys: DataFrame) -> None:
        """Add the line keys of one batch as a run, and merge the levels that are full."""
        self._write(keys.filter("first").select("key", F.lit(1).cast("long").alias("n_docs"),
                                                F.col("doc_id").alias("last_doc")), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            level += 1
            self._write(self._read(full), level)

    def shared(self, min_docs: int) -> DataFrame:
        """Keys that at least ``min_docs`` documents hold, over all runs."""
        paths = [p for level in self.levels for p in level]
        entries = self._read(paths)
        if len(paths) > 1:
            entries = entries.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        return entries.filter(F.col("n_docs") >= min_docs)


def without_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and n_lines and n_dropped (long) added.

    A line whose key has ``min_chars`` characters or more and occurs in
    ``min_docs`` documents or more stays only in the document with the largest
    ``doc_id`` among them.  NULL and empty texts are one empty line and become
    an empty text.  Rows count as documents of their own even if they repeat an
    id; a row without an id counts as a holder and keeps its lines.
    """
    spark = docs.sparkSession
    batch = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(batches)).alias("batch")
    path = output_dir(spark, "line_keys")
    line_keys(docs, min_chars).select("*", batch).write.partitionBy("batch").parquet(path)
    keys = spark.read.schema("doc_id long, text_hash long, pos int, key string, first boolean, batch int").parquet(path)
    runs = LineRuns(spark, output_dir(spark, "line_runs"))
    for b in range(batches):
        runs.add(keys.filter(F.col("batch") == b))
    drops = (keys.join(runs.shared(min_docs), "key").filter(F.col("doc_id") < F.col("last_doc"))
             .groupBy(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash"))
             .agg(F.collect_list("pos").alias("__drop")))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    df = (docs.withColumn("__text_hash", F.xxhash64("text"))
          .join(drops, (F.col("doc_id") == F.col("__doc")) & (F.col("__text_hash") == F.col("__hash")), "left")
          .withColumn("__lines", lines)
          .withColumn("__kept", F.when(F.col("__drop").isNotNull(), F.array_except(
              F.sequence(F.lit(0), F.size("__lines") - 1), "__drop"))))
    kept = F.expr("array_join(transform(__kept, i -> __lines[i]), '\n')")
    return (df.withColumns({
        "text": F.when(F.col("__kept").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept),
        "n_lines": F.size("__lines").cast("long"),
        "n_dropped": F.when(F.col("__kept").isNull(), 0).otherwise(F.size("__lines") - F.size("__kept")).cast("long"),
    }).drop("__text_hash", "__doc", "__hash", "__drop", "__lines", "__kept"))


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines before, lines dropped and the digest of the remaining text of every document."""
    docs = without_shared_lines(documents(spark, root).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
