"""Quality rules judged per document and per host.

A document fails on its own when it is too short or mostly repeats itself.
Softer signs (symbols between the words, repeated lines, odd word lengths) are
weak evidence about one document but strong evidence about a whole host, so
they are counted by host.  A host's failure rate is shrunk towards the rate of
all hosts with a beta prior estimated from the hosts themselves: a small host
stays near the average until it has shown otherwise.  The host's verdict then
decides how strictly its documents are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.frames import SPACE, documents, words_of, written

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long) and n_lines.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text.  Windows are hashed and sorted with their
    position, so equal ones are neighbours; time and memory follow the length
    of one text.  A NULL text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumns({
        "__words": words_of(body),
        "__lines": F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    windows = F.expr("transform(sequence(0, size(__words) - 3), i -> "
                     "struct(xxhash64(__words[i], __words[i + 1], __words[i + 2]) AS h, i AS i))")
    df = df.withColumn("__windows", F.when(F.size("__words") > 3, F.sort_array(windows)))
    repeated = F.expr("filter(__windows, (w, k) -> "
                      "w.h = get(__windows, k - 1).h OR w.h = get(__windows, k + 1).h)")
    df = df.withColumn("__starts", F.transform(repeated, lambda w: w["i"]))
    covered = F.size(F.array_distinct(F.flatten(F.transform("__starts", lambda i: F.array(i, i + 1, i + 2)))))
    return df.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.char_length(F.translate(body, SPACE, "")).cast("long"),
        "n_symbols": (F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.when(F.size("__starts") > 0, covered).otherwise(0).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
    }).drop("__words", "__lines", "__windows", "__starts")


def base_failure(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """True for texts that are too short or mostly made of repeated three-word windows."""
    return ((F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))


def soft_failure(max_symbol_percent: int = 10, max_dup_line_percent: int = 30,
                 mean_word_length: tuple[int, int] = (3, 12)) -> Column:
    """True for texts with many symbols, many repeated lines or unusual word lengths."""
    low, high = mean_word_length
    return ((100 * F.col("n_symbols") > max_symbol_percent * F.col("word_chars"))
            | (100 * F.col("n_dup_lines") > max_dup_line_percent * F.col("n_lines"))
            | ~F.col("word_chars").between(low * F.col("n_words"), high * F.col("n_words")))


def host_verdicts(docs: DataFrame, host: str, failed: str, strict_rate: float = 0.5,
                  block_rate: float = 0.9) -> DataFrame:
    """(host, n_docs, n_failed, rate, verdict): the shrunk failure rate of each host and what follows from it.

    The beta prior comes from the mean and variance of the hosts' own rates,
    each weighted by its documents (method of moments).  Verdicts: ``trust``,
    ``strict`` from ``strict_rate`` on, ``block`` from ``block_rate`` on.
    """
    hosts = docs.groupBy(host).agg(F.count("*").alias("n_docs"),
                                   F.sum(F.col(failed).cast("long")).alias("n_failed"))
    own = F.col("n_failed") / F.col("n_docs")
    totals = hosts.agg(F.sum("n_failed").alias("failed"), F.sum("n_docs").alias("docs"), F.count("*").alias("hosts"),
                       F.sum(own * own * F.col("n_docs")).alias("square")).first()
    if not totals["docs"]:
        mean, weight = 0.0, 1.0
    else:
        mean = totals["failed"] / totals["docs"]
        # The spread of observed rates holds the binomial noise of each host beside the spread between hosts.
        noise = mean * (1 - mean) * totals["hosts"] / totals["docs"]
        between = totals["square"] / totals["docs"] - mean ** 2 - noise
        weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
    rate = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    return (hosts.withColumn("rate", rate)
            .withColumn("verdict", F.when(F.col("rate") >= block_rate, "block")
                        .when(F.col("rate") >= strict_rate, "strict").otherwise("trust")))


def judged(docs: DataFrame, text: str = "text", host: str = "source", keep_text: bool = True) -> DataFrame:
    """``docs`` with the text's measures, ``base_failed``, ``host_verdict`` and ``kept``.

    ``kept`` is false for documents that fail on their own, for all documents
    of a blocked host, and for documents with a soft failure on a strict host.
    Columns of ``docs`` with these names are replaced; ``keep_text=False``
    leaves the text out of the result and of the stored measures.  Documents
    without a host (NULL) are judged together as one host.  Measures are taken
    once and stored, since both the hosts' rates and the result need them.
    """
    df = (measured(docs, text).withColumn("base_failed", base_failure())
          .withColumn("__failed", F.col("base_failed") | soft_failure()).withColumn("__host", F.col(host)))
    df = written(df if keep_text else df.drop(text), "document_measures")
    verdicts = host_verdicts(df, "__host", "__failed").select(F.col("__host").alias("__of"),
                                                              F.col("verdict").alias("host_verdict"))
    kept = (~F.col("base_failed") & (F.col("host_verdict") != "block")
            & ~((F.col("host_verdict") == "strict") & F.col("__failed")))
    return (df.drop("host_verdict").join(verdicts, F.col("__host").eqNullSafe(F.col("__of")))
            .withColumn("kept", kept).drop("__of", "__host", "__failed"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether the document and host rules keep it."""
    docs = documents(spark, root).select("doc_id", "source", "text")
    return judged(docs, keep_text=False).select("doc_id", *MEASURES, "base_failed", "kept", "source", "host_verdict")
