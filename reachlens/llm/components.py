"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.llm.frames import written


def components(edges: DataFrame) -> DataFrame:
    """(id, root): every id that occurs in ``edges`` (two long columns) with the smallest id it is connected to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  The
    number of edges never grows and paths halve in length, so long chains and
    nodes with very many neighbours are both fine.
    """
    a, b = edges.columns
    edges = written(edges, "graph_edges")
    pairs = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    nodes = edges.select(F.explode(F.array(a, b)).alias("id")).distinct()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.withColumnRenamed("m", "v")).filter("u <> v").distinct())
        pairs = written(small, "graph_edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(pairs.withColumnRenamed("u", "id"), "id", "left").select("id", F.coalesce("v", "id").alias("root"))
