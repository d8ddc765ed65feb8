"""Finds licence notices in texts, paragraph by paragraph.

A sparse logistic regression on word n-grams names the licence family of a
paragraph or says that it is none.  It is trained on notices and parts of them,
against paragraphs from all over the corpus.  A comparison with the family's
notices confirms each prediction, and how sure it must be is calibrated on all
paragraphs without a licence.  A paragraph worded like a known notice, but
without the words that only this family uses, holds an unknown licence.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.frames import documents, written

# Usual notices of each licence family, in lower case without punctuation.
NOTICES = {
    "apache": ["licensed under the apache license version 2 0",
               "you may not use this file except in compliance with the license you may obtain a copy of the license at",
               "released under the apache license", "apache license version 2 0", "spdx license identifier apache 2 0"],
    "mit": ["the mit license mit", "mit license", "spdx license identifier mit",
            "released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "gpl": ["this work is licensed under the gnu general public license version 3",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
            "released under the gpl license", "gnu general public license version 2", "gnu lesser general public license version 3",
            "spdx license identifier gpl 3 0 or later", "spdx license identifier gpl 2 0 only"],
    "isc": ["isc license", "licensed under the isc license", "spdx license identifier isc",
            "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted",
            "licensed under the bsd 3 clause license", "released under the bsd license",
            "bsd 3 clause license", "bsd 2 clause license", "spdx license identifier bsd 3 clause"],
    "creative commons": ["licensed under cc by nc 4 0", "licensed under cc by 4 0", "licensed under cc by sa 4 0",
                         "this work is licensed under a creative commons attribution license",
                         "cc0 1 0 universal", "dedicated to the public domain under cc0 1 0", "spdx license identifier cc0 1 0",
                         "spdx license identifier cc by 4 0"],
    "mozilla": ["this source code form is subject to the terms of the mozilla public license v 2 0",
                "licensed under the mozilla public license version 2 0", "spdx license identifier mpl 2 0"],
    "proprietary": ["all rights reserved",
                    "all rights reserved unauthorized copying of this file is strictly prohibited"],
}
NONE, UNKNOWN = "none", "unknown"
# Paragraphs with one of these words are no examples of texts without a licence.
LICENCE_WORDS = ("license", "licensed", "copyright", "redistribution", "redistribute", "gpl", "permission", "reserved",
                 "spdx", "cc0")


def normal_words(text: Column) -> Column:
    """Lower-case words and numbers of a text, without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs(words: str) -> Column:
    """The pairs of neighbouring words."""
    return F.expr(f"IF(size({words}) > 1, transform(sequence(0, size({words}) - 2), "
                  f"i -> concat({words}[i], ' ', {words}[i + 1])), array())")


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, around, words, grams): each line with a word, its words, and those with their pairs.

    ``around`` is the line together with the two lines on each side.
    """
    line, start = F.col("lines"), F.array(F.lit(""))
    runs = F.arrays_zip(F.concat(start, start, line).alias("before2"), F.concat(start, line).alias("before"),
                        line.alias("line"), F.slice(line, 2, F.size(line)).alias("after"),
                        F.slice(line, 3, F.size(line)).alias("after2"))
    lines = (docs.select("doc_id", F.split("text", "\n").alias("lines"))
             .select("doc_id", F.posexplode(runs).alias("paragraph", "run")).select("doc_id", "paragraph", "run.*"))
    return (lines.filter(F.col("line").rlike(r"[\p{L}\p{N}]"))
            .select("doc_id", "paragraph", F.concat_ws(" ", "before2", "before", "line", "after", "after2").alias("around"),
                    normal_words(F.col("line")).alias("words"))
            .withColumn("grams", F.concat("words", pairs("words"))))


def plain_lines(docs: DataFrame) -> DataFrame:
    """(key, line) of every line with a word but no licence word; ``key`` is a hash of its document, place and text."""
    words = rf"(?i)(?<![\p{{L}}\p{{N}}])({'|'.join(LICENCE_WORDS)})(?![\p{{L}}\p{{N}}])"
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
            .filter(F.col("line").rlike(r"[\p{L}\p{N}]") & ~F.col("line").rlike(words))
            .select(F.xxhash64("doc_id", "paragraph", "line").alias("key"), "line"))


def background_rows(docs: DataFrame, n: int, total: int) -> DataFrame:
    """(family, grams) of ``n`` of the ``total`` lines without a licence word, drawn evenly from all documents."""
    # Only about twice the rows wanted are sorted, however large the corpus is.
    highest = min(2 ** 63 - 1, -2 ** 63 + 2 ** 64 * (2 * n + 100) // max(total, 1))
    return (plain_lines(docs).filter(F.col("key") <= highest).orderBy("key", "line").limit(n).select(normal_words(F.col("line")).alias("words"))
            .select(F.lit(NONE).alias("family"), F.concat("words", pairs("words")).alias("grams")))


def notices(spark: SparkSession) -> DataFrame:
    """(family, words, marks) of every known notice; ``marks`` are its words that no other family's notices have."""
    used = {family: {w for text in texts for w in text.split()} for family, texts in NOTICES.items()}
    rows = [(family, text.split(), sorted(set(text.split()) - set().union(*(used[f] for f in used if f != family))))
            for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, words array<string>, marks array<string>")


def coverage(templates: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` (family, grams, around) with ``coverage`` and ``confirmed``: the largest share of a notice's word pairs that is found.

    Notices are often wrapped, so a line that mostly consists of a notice's
    pairs counts together with the lines around it, any other line alone.
    ``confirmed`` is the share among notices of which at least half of the
    marks are found too.
    """
    notice = F.struct(pairs("words").alias("pairs"), "marks")
    known = templates.select("family", notice.alias("notice")).groupBy("family").agg(F.collect_list("notice").alias("known"))

    def shares(notice: Column) -> Column:
        own = F.size(F.array_intersect("grams", notice["pairs"]))
        # A line of n words has 2n - 1 grams, n - 1 of them pairs.
        part = (own > 0) & (4 * own >= F.size("grams") - 1)
        share = F.when(part, F.size(F.array_intersect("near", notice["pairs"]))).otherwise(own) / F.size(F.array_distinct(notice["pairs"]))
        marks = F.size(F.array_intersect(F.when(part, F.col("near_words")).otherwise(F.col("grams")), notice["marks"]))
        marked = (marks > 0) & (2 * marks >= F.size(notice["marks"]))
        return F.struct(share.alias("share"), F.when(marked, share).otherwise(0.0).alias("confirmed"))
    return (df.withColumn("near_words", normal_words(F.col("around"))).withColumn("near", pairs("near_words"))
            .join(known, "family").withColumn("shares", F.transform("known", shares))
            .withColumns({"coverage": F.array_max("shares.share"), "confirmed": F.array_max("shares.confirmed")})
            .drop("known", "near", "near_words", "shares"))


def training_rows(templates: DataFrame) -> DataFrame:
    """(family, grams): all runs of five words or more of each notice, and the whole notices."""
    runs = F.expr("flatten(transform(sequence(0, size(words) - 1), i -> transform("
                  "sequence(least(i + 5, size(words)), size(words)), j -> slice(words, i + 1, j - i))))")
    return (templates.select("family", F.size("words").alias("whole"), F.explode(runs).alias("words"))
            .filter("size(words) >= least(5, whole)")
            .withColumn("grams", F.concat("words", pairs("words"))).select("family", "grams"))


def licence_paragraphs(docs: DataFrame, background: int = 4000, false_rate: float = 0.001,
                       min_coverage: float = 0.6) -> DataFrame:
    """(doc_id, paragraph, family, probability, coverage) of every paragraph that holds a licence notice.

    ``background`` corpus paragraphs stand for texts without a licence in
    training.  Of all paragraphs without a licence word or most of a notice, at
    most ``false_rate`` reach the probability asked for.  ``family`` is
    ``unknown`` where the wording is that of a notice and the names are not.  Paragraphs are the
    lines of a text, counted from 0; NULL and empty texts have none.  Each line
    of a notice wrapped over up to three lines is reported.
    """
    spark = docs.sparkSession
    templates = notices(spark)
    n_plain = plain_lines(docs).count()
    rows = written(background_rows(docs, background, n_plain).unionByName(training_rows(templates)), "licence_examples")
    names = sorted([NONE, *NOTICES])
    label = F.array_position(F.array(*map(F.lit, names)), F.col("family")).cast("double") - 1
    # Only n-grams of the notices are features; corpus paragraphs teach which of them are ordinary words.
    features = CountVectorizer(inputCol="grams", outputCol="features", binary=True).fit(rows.filter(F.col("family") != NONE))
    classifier = LogisticRegression(family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=40).fit(
        features.transform(rows.withColumn("label", label)))

    p = F.array(*[F.get(vector_to_array("probability"), F.lit(i)) for i, n in enumerate(names) if n != NONE])
    families = F.array(*[F.lit(n) for n in names if n != NONE])

    def named(df: DataFrame) -> DataFrame:
        """``df`` with ``best``, the probability of each paragraph's likeliest family and its name."""
        chances = classifier.transform(features.transform(df)).withColumn("chances", p).drop("family", "probability")
        return chances.withColumn("best", F.array_max(F.arrays_zip(F.col("chances").alias("probability"), families.alias("family"))))

    # A filter would be moved below the model and repeat its work for every use of a column; exploding
    # an array of at most one prediction computes each only once.
    likely = F.filter(F.array("best"), lambda b: b["probability"] > 0.2)
    found = named(paragraphs(docs)).select("doc_id", "paragraph", "around", "grams", F.inline(likely))
    plain = ~F.arrays_overlap("grams", F.array(*map(F.lit, LICENCE_WORDS))) & (F.col("coverage") < min_coverage)
    found = written(coverage(templates, found).select(
        "doc_id", "paragraph", F.when(F.col("confirmed") >= min_coverage, F.col("family")).otherwise(UNKNOWN).alias("family"),
        "probability", "coverage", plain.alias("plain")), "licence_candidates")
    # The paragraphs that are not stored are all less likely, so the stored ones and the count of all give the percentile.
    false, allowed = found.filter("plain"), int(false_rate * n_plain)
    surplus, least = false.count() - allowed, 0.0
    if surplus > 0:
        least = false.agg(F.percentile_approx("probability", surplus / (surplus + allowed), 100_000)).first()[0]
    return (found.filter((F.col("probability") > least) & (F.col("coverage") >= min_coverage))
            .select("doc_id", "paragraph", "family", "probability", "coverage"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph of the documents that holds a licence notice, with the licence family."""
    return licence_paragraphs(documents(spark, root))
