"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches the
threshold.  Linked documents miss few of each other's shingles, which is used
three times:

1. *Sieve.*  Shingles with small hashes are counted over all documents.  A
   document with more shingles that nobody else has than a link allows drops
   out; most do.
2. *Neighbourhoods.*  The shingles of the remaining documents are ordered from
   rare to frequent.  Linked documents share one of their first few, so groups
   connected through those can be searched on their own.
3. *T-occurrence search.*  Within a neighbourhood an inverted index lists the
   documents of each shingle.  A partner must occur in at least T lists of a
   document: its short lists are merged and counted, its longest lists only
   probed by binary search for the candidates that are left (DivideSkip).

Equal sets count once, and documents already connected are not compared again.
Neighbourhoods too large for one task are first compared with single members,
the hubs; what this leaves open is searched in pairs of blocks, so that no task
holds more than two blocks however large a neighbourhood is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.components import components
from reachlens.llm.frames import documents, small_side, written
from reachlens.llm.words import Texts, mixed, slices, window_hashes

SETS = "doc_id long, n_shingles long, set_id long, set_check long, low array<long>"


def shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    windows = window_hashes(texts.hashes, tuple(range(width)))
    for a, b in zip(texts.first[:-1].tolist(), texts.first[1:].tolist()):
        if b - a >= width:
            s = np.sort(windows[a:b - width + 1])
            yield s[np.concatenate([[True], s[1:] != s[:-1]])]
        elif b > a:
            yield window_hashes(texts.hashes[a:b], tuple(range(b - a)))
        else:
            yield windows[:0]


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def lists(parts: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), signed(flat))


def document_sets(docs: DataFrame, width: int, share: float) -> DataFrame:
    """Per document the size and digest of its set, and the shingles in the lowest ``share`` of hash values."""
    limit = np.uint64(int(share * 2 ** 63) * 2)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column("text")):
                sets = list(shingle_sets(texts, width))
                marks = np.array([(mixed(s).sum(), mixed(~s).sum()) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     signed(marks[:, 0]), signed(marks[:, 1]), lists([s[:np.searchsorted(s, limit)] for s in sets])],
                    names=["doc_id", "n_shingles", "set_id", "set_check", "low"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, SETS)


def shingles_of(docs: DataFrame, width: int) -> DataFrame:
    """(rep, n, shingle) of documents that carry the ``set_id`` they were chosen for; others of the same id are skipped."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("set_id").to_numpy(zero_copy_only=False).view(np.uint64)
            for row, texts in slices(batch.column("text")):
                sets = [s if mixed(s).sum() == wanted[row + i] else s[:0]
                        for i, s in enumerate(shingle_sets(texts, width))]
                size = np.array([len(s) for s in sets])
                reps = batch.column("rep").to_numpy()[row:row + len(sets)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(reps, size)), pa.array(np.repeat(size, size), pa.int64()),
                     signed(np.concatenate(sets))], names=["rep", "n", "shingle"])
    return docs.select("rep", "set_id", "text").mapInArrow(expand, "rep long, n long, shingle long")


def missing_allowed(n: str, percent: int) -> str:
    """SQL for how many of ``n`` shingles a linked document may lack."""
    return f"({n} - ({percent} * {n} + 99) DIV 100)"


def linked_members(size: np.ndarray, tokens: list[np.ndarray], index: np.ndarray, query: np.ndarray,
                   percent: int) -> np.ndarray:
    """The group of each member: members that links between ``query`` and ``index`` members connect.

    ``size`` is the size of each member's whole set, ``tokens`` the part of it
    that others share.
    """
    owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    _, token = np.unique(np.concatenate(tokens), return_inverse=True)
    order = np.lexsort((owner, token))
    order = order[index[owner[order]]]
    postings = owner[order]
    ends = np.cumsum(np.bincount(token[order], minlength=token.max() + 1))
    begins = np.concatenate([[0], ends[:-1]])
    at = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
    group = np.arange(len(tokens))
    for q in np.flatnonzero(query).tolist():
        own = token[at[q]:at[q + 1]]
        need = int(percent * size[q] + 99) // 100
        length = ends[own] - begins[own]
        own = own[np.argsort(length, kind="stable")]
        if len(own) < need:
            continue
        longest = int(length.max(initial=1))
        n_long = min(need - 1, int(need / (0.01 * np.log2(longest + 1) + 1)))
        short, long = own[:len(own) - n_long], own[len(own) - n_long:]
        count = np.bincount(np.concatenate([postings[begins[t]:ends[t]] for t in short.tolist()]),
                            minlength=len(tokens))
        enough = -(-percent * (size[q] + size) // (100 + percent))
        found = np.flatnonzero((count + n_long >= enough) & (count > 0) & (group != group[q]))
        count = count[found]
        for left, t in zip(range(n_long - 1, -1, -1), long.tolist()):
            if not len(found):
                break
            held = postings[begins[t]:ends[t]]
            place = np.searchsorted(held, found)
            count = count + (held[np.minimum(place, len(held) - 1)] == found if len(held) else 0)
            keep = count + left >= enough[found]
            found, count = found[keep], count[keep]
        for g in np.unique(group[found]).tolist():
            group[group == g] = group[q]
    return group


def search_links(members: DataFrame, percent: int) -> DataFrame:
    """(rep, root): links found by searching each ``block`` of members (rep, n, tokens, is_index, is_query)."""
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        reps = table["rep"].to_numpy()
        flat = table["tokens"].combine_chunks()
        offsets, values = flat.offsets.to_numpy(), flat.values.to_numpy()
        group = linked_members(table["n"].to_numpy(), [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])],
                               table["is_index"].to_numpy(), table["is_query"].to_numpy(), percent)
        root = np.full(len(reps), np.iinfo(np.int64).max)
        np.minimum.at(root, group, reps)
        linked = root[group] != reps
        return pa.table({"rep": reps[linked], "root": root[group][linked]})
    return members.groupBy("zone", "block").applyInArrow(search, "rep long, root long")


def block_pairs(queries: DataFrame, index: DataFrame, percent: int, task_tokens: int, turn: int) -> DataFrame:
    """Both sides dealt to blocks of about ``task_tokens`` so that each query meets each index member of its zone once.

    Queries that cannot reach ``percent`` with any index member, by their sizes
    and the shingles that only one of the two has, are left out.
    """
    size = F.size("tokens")
    parts = (F.sum(size) * 2 / task_tokens).cast("long") + 1
    least = written(index.groupBy("zone").agg(F.min("n").alias("least_n"), F.min(F.col("n") - size).alias("least_own"),
                                              parts.alias("index_parts")), "index_parts")
    able = queries.join(least, "zone").filter((size * (100 + percent) >= percent * (F.col("n") + F.col("least_n")))
                                              & (100 * size >= percent * (F.col("n") + F.col("least_own"))))
    counts = written(able.groupBy("zone", "index_parts").agg(parts.alias("query_parts")), "query_parts")

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("rep"), F.col(of))

    def dealt(df: DataFrame, others: str, is_query: bool) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias("other")
        pair = (part("query_parts"), F.col("other")) if is_query else (F.col("other"), part("index_parts"))
        return (df.select("rep", "n", "tokens", "zone").join(counts, "zone").select("*", other)
                .select("rep", "n", "tokens", F.lit(not is_query).alias("is_index"), F.lit(is_query).alias("is_query"),
                        "zone", F.array(F.lit(turn).cast("long"), *pair).alias("block")))
    return dealt(able, "index_parts", True).unionByName(dealt(index, "query_parts", False))


def hub_links(left: DataFrame, percent: int, task_tokens: int) -> tuple[DataFrame, DataFrame]:
    """Links of members to hubs (rep, root), and the blocks to search for all links that these do not imply.

    Each turn compares the members ``left`` in a zone with one of them, its hub.
    Those linked to the hub are connected and leave.  Jaccard distance obeys
    the triangle inequality, so only members within twice the distance of a link
    can be linked to one that left; they are searched against those.  When hubs
    no longer take many members away, the rest is searched against itself.
    """
    stars, blocks, idle, turn = [], [], 0, 0
    tokens = F.coalesce(F.sum(F.size("tokens")), F.lit(0)).alias("n")
    total = left.agg(tokens).first()["n"]
    while total > task_tokens and idle < 2:
        # The most typical member has the most links; any other may lead to a second family of the zone.
        order = F.xxhash64("rep") if turn % 2 else F.col("n") - F.size("tokens")
        hub = written(left.groupBy("zone").agg(F.min(F.struct(order.alias("order"), "rep")).alias("hub"))
                      .select("zone", F.col("hub.rep").alias("rep")), "hubs")
        hubs = written(left.join(hub, ["zone", "rep"]).select(
            "zone", F.col("rep").alias("hub"), F.col("n").alias("hub_n"), F.col("tokens").alias("hub_tokens")), "hubs")
        common, sizes = F.size(F.array_intersect("tokens", "hub_tokens")), F.col("n") + F.col("hub_n")
        near = max(0, 2 * percent - 100)
        seen = written(left.join(hubs, "zone").select(
            "rep", "n", "tokens", "zone", "hub", (common * (100 + percent) >= percent * sizes).alias("linked"),
            (common * (100 + near) >= near * sizes).alias("near")), "hub_links")
        star, apart = seen.filter("linked"), seen.filter("NOT linked")
        stars.append(star.filter("rep <> hub").select("rep", F.col("hub").alias("root")))
        blocks.append(block_pairs(apart.filter("near"), star, percent, task_tokens, turn))
        left = apart.select("rep", "n", "tokens", "zone")
        before, total = total, left.agg(tokens).first()["n"]
        idle = idle + 1 if 10 * total > 9 * before else 0
        turn += 1
    blocks.append(block_pairs(left, left, percent, task_tokens, turn))
    return reduce(DataFrame.unionByName, stars), reduce(DataFrame.unionByName, blocks)


def neighbourhood_links(members: DataFrame, percent: int, task_tokens: int) -> DataFrame:
    """(rep, root) links among ``members`` (rep, n, tokens, zone), searched in tasks of about ``task_tokens``."""
    zones = written(members.groupBy("zone").agg(F.sum(F.size("tokens")).alias("total")), "neighbourhoods")
    groups = (zones.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("n")).first()["n"]) // task_tokens + 1
    members = members.join(zones, "zone")
    small = (members.filter(F.col("total") <= task_tokens)
             .select("rep", "n", "tokens", F.lit(True).alias("is_index"), F.lit(True).alias("is_query"),
                     F.lit(None).cast("long").alias("zone"),
                     F.array(F.pmod(F.xxhash64("zone"), F.lit(groups))).alias("block")))
    if zones.filter(F.col("total") > task_tokens).isEmpty():
        return search_links(small, percent)
    large = written(members.filter(F.col("total") > task_tokens).select("rep", "n", "tokens", "zone"), "large_neighbourhoods")
    stars, blocks = hub_links(large, percent, task_tokens)
    return search_links(small.unionByName(blocks), percent).unionByName(stars)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, share: float = 0.3,
                      task_tokens: int = 1_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Words are split at ASCII white space and compared with A-Z in lower case.
    A text's set holds its distinct shingles of ``width`` words, or its whole
    word sequence if that is shorter.  ``component_id`` is the smallest doc_id
    that links of at least ``percent`` Jaccard similarity lead to.  Texts
    without words (NULL, empty, blank) have no set and no links.  Rows without
    an id get the component of the equal documents, or NULL.
    """
    sets = written(document_sets(docs, width, share), "document_sets")
    key = ["set_id", "set_check", "n_shingles"]
    distinct = sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(key).agg(F.min("doc_id").alias("rep"))
    lonely = (sets.select("set_id", F.explode("low").alias("shingle"))
              .groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
              .filter("set_id = other").groupBy("set_id").agg(F.count("*").alias("lonely")))
    distinct = written(distinct.join(lonely, "set_id", "left"), "distinct_sets")
    chosen = distinct.filter(f"coalesce(lonely, 0) <= {missing_allowed('n_shingles', percent)}").select("rep", "set_id")
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text").join(small_side(chosen), "rep")
    tokens = written(shingles_of(texts, width), "candidate_shingles")

    often = tokens.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = (tokens.join(often, "shingle").groupBy("rep", "n")
              .agg(F.sort_array(F.collect_set(F.struct("holders", "shingle"))).alias("shared")))
    # A shared shingle among the rarest ones that a link cannot do without.
    first = f"slice(shared, 1, greatest(0, {missing_allowed('n', percent)} + 1 - (n - size(shared))))"
    members = written(ranked.select("rep", "n", F.col("shared.shingle").alias("tokens"),
                                    F.expr(f"transform({first}, x -> x.shingle)").alias("keys"))
                      .filter("size(keys) > 0"), "candidates")
    keys = members.select("rep", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).filter("hub < last")
    zones = components(keys.join(hubs, "key").select("rep", "hub").distinct())
    members = members.drop("keys").join(zones.select(F.col("id").alias("rep"), F.col("root").alias("zone")), "rep")

    links = components(neighbourhood_links(members, percent, task_tokens))
    roots = (distinct.join(links.withColumnRenamed("id", "rep"), "rep", "left")
             .select(*key, F.coalesce("root", "rep").alias("component_id")))
    return sets.drop("low").join(roots, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def one_of_each_group(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` without the documents that are linked, directly or through others, to one with a smaller id.

    Takes the options of :func:`similar_documents`.  Of rows that repeat an id
    all stay or go together; rows without an id stay.
    """
    found = written(similar_documents(docs, **options), "similar_documents")
    copies = found.filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(small_side(copies), "doc_id", "left_anti")


def document_similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and its group of near duplicates."""
    return similar_documents(documents(spark, root).select("doc_id", "text"))
