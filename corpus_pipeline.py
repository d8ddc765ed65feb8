"""The corpus pipeline: from raw documents to token ids, one stage after another.

Each stage takes (spark, documents, warehouse folder) and returns the documents
it keeps.  Its result is written as Parquet and read again, so a later stage
never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm import decontaminate, jaccard_join, line_dedup, quality_rules, sentencepiece_codec
from reachlens.llm.frames import documents, written


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the document and host rules."""
    return quality_rules.judged(docs).filter("kept").select(docs.columns)


def shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that three or more share; n_chars follows the new text."""
    kept = line_dedup.without_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each_group(docs).select(docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document that is left."""
    return sentencepiece_codec.encoded(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("sentencepiece tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of the documents that pass every stage."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
