"""Shared DataFrame helpers of the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.sources.sinks import output_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII white space: tab, line feed, vertical tab, form feed, carriage return and blank.
SPACE = "\t\n\x0b\f\r "
SPACE_CLASS = r"[\x20\x09-\x0D]"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a warehouse folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written as Parquet in the cluster's shared scratch folder and read back.

    Cuts the lineage: a lost executor costs a re-read of these files, not the
    work before them, and a later stage sees the same rows at every attempt.
    """
    path = output_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def words_of(text: Column) -> Column:
    """The words of a text: its longest runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE_CLASS + "+"), lambda w: w != "")


def small_side(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df`` marked for a broadcast join if it has ``max_rows`` rows at most, else as it is.

    Meant for stored frames of a few numbers per row: joining texts with them
    then needs no shuffle of the texts.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def hash_mask(hashes: DataFrame, bits: int = 1 << 27) -> np.ndarray:
    """One bit for each value modulo ``bits`` (a power of two, 32,768 at least) of a frame's only column, as bytes.

    The mask has the same size for any number of hashes.  It may let other
    values pass, the more the fuller it is, and never hides one of its own.
    """
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(bits)) + 1
    blocks = (hashes.groupBy(F.bitmap_bucket_number(bit).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    mask = np.zeros(bits // 8, np.uint8)
    for r in blocks:
        mask[(r["block"] - 1) * 4096:][:4096] = np.frombuffer(r["bits"], np.uint8)
    return mask


def in_mask(mask: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the ``hashes`` (uint64) may be in a mask."""
    bit = (hashes & np.uint64(8 * len(mask) - 1)).astype(np.int64)
    return (mask[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
