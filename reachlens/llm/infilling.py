"""Fill-in-the-middle examples: a text cut in three and written with its middle last.

A text is a sequence of units: runs of ASCII letters, and single other
characters.  One regular expression match keeps the end of every repetition of
its group, which gives the number of units and the places of both cuts at once.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from reachlens.llm.frames import documents

UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
NO_LETTER = regex.compile(r"[^A-Za-z]")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
CUTS = StructType().add("n", LongType()).add("first", LongType()).add("second", LongType())


def unit_ends(text: str, stretch: int = 1_000_000) -> Sequence[int]:
    """Where each unit of ``text`` ends.

    The matcher keeps some hundred bytes for each unit it has passed, so a text
    of more than ``stretch`` characters is matched in stretches that end at the
    next character that is a unit of its own.
    """
    if len(text) <= stretch:
        return UNITS.fullmatch(text).ends(1)
    ends, at = array("q"), 0
    while at < len(text):
        last = NO_LETTER.search(text, at + stretch - 1)
        to = last.end() if last else len(text)
        ends.extend(UNITS.fullmatch(text, at, to).ends(1))
        at = to
    return ends


@F.pandas_udf(CUTS)
def cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """The number of units, and the characters before the smaller and the larger of two random cuts."""
    rows = []
    for t, a, b in zip(text, one, other):
        ends = unit_ends(t)
        n = len(ends)
        i, j = sorted((a % (n + 1), b % (n + 1)))
        rows.append((n, ends[i - 1] if i else 0, ends[j - 1] if j else 0))
    return pd.DataFrame(rows, columns=CUTS.names)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output in one of the three forms."""
    part = F.split(output, MARKS)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def with_infilling(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` (doc_id, text, ...) with n, form, prefix_chars, middle_chars and output.

    ``n`` is the number of units.  ``form`` is ``plain`` for ``plain_percent`` of
    the texts and for those that are empty or hold a mark; of the others
    ``suffix_first_percent`` are ``spm`` and the rest ``psm``.  The choice and
    both cuts depend on the seed and the id alone, so a repeated row gives the
    same output again.  A NULL text is empty, a NULL id counts as an empty one;
    columns of the new names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.rlike(MARKS) | (draw[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.withColumn("__cut", cuts(text, draw[0], draw[1])).withColumn("form", form)
    first, second = F.col("__cut.first"), F.col("__cut.second")
    prefix, suffix = F.substring(text, F.lit(1), first), F.substring(text, second + 1, F.char_length(text))
    middle = F.substring(text, first + 1, second - first)
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(text))
    cut_up = F.col("form") != "plain"
    return cut.withColumns({"n": F.col("__cut.n"), "prefix_chars": F.when(cut_up, first),
                            "middle_chars": F.when(cut_up, second - first), "output": output}).drop("__cut")


def document_infilling(spark: SparkSession, root: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests of the output and of the text rebuilt from it."""
    df = with_infilling(documents(spark, root).select("doc_id", "text"))
    return df.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                     F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
