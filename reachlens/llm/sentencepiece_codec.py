"""SentencePiece encoding and decoding by the best-scoring segmentation.

The pieces lie in a double-array trie.  For every text the Viterbi algorithm
picks the segmentation with the highest sum of log scores; characters that no
piece covers become byte pieces, so decoding gives back every text exactly.  A
blank stands for the marker that pieces carry in front of a word.

No piece crosses a pair of neighbouring bytes that occurs in no piece.  Texts
are cut there, each distinct part is segmented once for a slice of rows, and
all parts advance together through the trie.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.frames import documents
from reachlens.llm.words import ranges, slices, span_hashes

MARKER = "▁"
# How many bytes the character takes that starts with a given byte; 0 for bytes inside a character.
CHAR_BYTES = np.array([1] * 128 + [0] * 64 + [2] * 32 + [3] * 16 + [4] * 8 + [1] * 8)


@dataclass
class Vocabulary:
    """Pieces as a double-array trie: from state s, byte c leads to base[s] + c if check there is s."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    unknown: float
    inside: np.ndarray
    byte_id: np.ndarray
    text: np.ndarray
    ends: np.ndarray

    @cached_property
    def lists(self) -> tuple[list, list, list, list]:
        """The trie and the scores as lists, which are faster to read one value at a time."""
        return self.base.tolist(), self.check.tolist(), self.piece.tolist(), self.score.tolist()


def double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(base, check, piece) of a trie over ``pieces``; piece is the id that ends in a state, or -1."""
    children: list[dict[int, int]] = [{}]
    ids = [-1]
    for text, number in pieces.items():
        node = 0
        for c in text:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                ids.append(-1)
            node = children[node][c]
        ids[node] = number
    # Nodes with many children are placed first, each after a search that starts near the last
    # one's place; those with a single child then fill the gaps from the front.
    used = bytearray(8 * len(children) + 1024)
    used[0] = 1
    place, low = np.zeros(len(children), np.int64), 1
    for node in sorted(range(len(children)), key=lambda i: -len(children[i])):
        codes = list(children[node])
        if len(codes) < 2:
            break
        while any(used[low + c] for c in codes):
            low += 1
        place[node] = low
        for c in codes:
            used[low + c] = 1
        low = max(1, low - 64)
    free = 257
    for node, own in enumerate(children):
        if len(own) == 1:
            while used[free]:
                free += 1
            place[node] = free - next(iter(own))
            used[free] = 1
    used = np.frombuffer(used, np.uint8)
    size = int(np.flatnonzero(used)[-1]) + 257
    base, check, piece = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
    state = np.zeros(len(children), np.int64)
    for node, own in enumerate(children):  # a node comes before its children
        base[state[node]] = place[node]
        for c, child in own.items():
            state[child] = place[node] + c
            check[state[child]], piece[state[child]] = state[node], ids[child]
    return base, check, piece


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte pieces.

    A unigram model's scores are log probabilities.  A BPE model's scores are
    merge ranks (0, -1, -2, ...); log probabilities are then taken from the
    ranks by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    byte_id = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    if not all(model.is_byte(int(i)) for i in byte_id):
        raise ValueError(f"{path} has no byte pieces")
    normal = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    score = np.array([model.get_score(i) for i in range(n)])
    if np.array_equal(score[normal], -np.arange(len(normal))):
        score[normal] = -np.log(np.arange(len(normal)) + 2.0) - np.log(np.log(len(normal) + 2.0))
    pieces = {model.id_to_piece(i).replace(MARKER, " ").encode(): i for i in normal}
    inside = np.zeros(1 << 16, bool)
    for p in pieces:
        inside[[a * 256 + b for a, b in zip(p, p[1:])]] = True
    text = [b""] * n
    for p, i in pieces.items():
        text[i] = p
    for b, i in enumerate(byte_id):
        text[i] = bytes([b])
    base, check, piece = double_array(pieces)
    return Vocabulary(base, check, piece, score, float(score[normal].min()) - 10, inside, byte_id,
                      np.frombuffer(b"".join(text), np.uint8), np.cumsum([0, *map(len, text)]))


def finish(v: Vocabulary, data: bytes, best: list[float], back: list[int], via: list[int]) -> None:
    """Complete the best segmentation of one part, node by node; the lists have one value for each node, before ``data`` and after."""
    base, check, piece, score = v.lists
    size = len(data)
    for i in range(size):
        here = best[i]
        if here == -np.inf:
            continue
        to = min(i + max(int(CHAR_BYTES[data[i]]), 1), size)
        if here + v.unknown > best[to]:
            best[to], back[to], via[to] = here + v.unknown, i, -1
        state, at = 0, i
        while at < size:
            child = base[state] + data[at]
            if check[child] != state:
                break
            state, at = child, at + 1
            found = piece[state]
            if found >= 0 and here + score[found] > best[at]:
                best[at], back[at], via[at] = here + score[found], i, found


def segmented(v: Vocabulary, data: np.ndarray, start: np.ndarray, end: np.ndarray, together: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """(ids, counts): the best segmentation of each part ``data[start:end]``.

    All parts advance by one byte at a time; once fewer than ``together`` long
    ones are left, each of these is finished on its own.
    """
    order = np.argsort(start - end, kind="stable")
    start, size = start[order], (end - start)[order]
    node = np.cumsum(size + 1) - size - 1  # the node before a part's first byte
    best = np.full(int((size + 1).sum()), -np.inf)
    back, via = np.zeros(len(best), np.int64), np.full(len(best), -1)
    best[node] = 0

    def reach(target: np.ndarray, source: np.ndarray, value: np.ndarray, piece: np.ndarray | int) -> None:
        better = value > best[target]
        target = target[better]
        best[target], back[target] = value[better], source[better]
        via[target] = piece if isinstance(piece, int) else piece[better]

    for i in range(int(size.max(initial=0))):
        alive = int(np.searchsorted(-size, -i, side="left"))
        if alive < together and size[0] - i > 100:
            for k in range(alive):
                span = slice(node[k] + i, node[k] + size[k] + 1)
                lists = best[span].tolist(), (back[span] - span.start).tolist(), via[span].tolist()
                finish(v, data[start[k] + i:start[k] + size[k]].tobytes(), *lists)
                best[span], back[span], via[span] = lists[0], np.array(lists[1]) + span.start, lists[2]
            break
        here = node[:alive] + i
        open_ = np.flatnonzero(best[here] > -np.inf)
        here, at, left = here[open_], start[open_] + i, size[open_] - i
        step = np.minimum(np.maximum(CHAR_BYTES[data[at]], 1), left)
        reach(here + step, here, best[here] + v.unknown, -1)
        state, depth = np.zeros(len(here), np.int64), 0
        while len(here):
            to = v.base[state] + data[at + depth]
            ok = v.check[to] == state
            here, at, left, state = here[ok], at[ok], left[ok], to[ok]
            depth += 1
            ends = v.piece[state] >= 0
            piece = v.piece[state[ends]]
            reach(here[ends] + depth, here[ends], best[here[ends]] + v.score[piece], piece)
            more = left > depth
            here, at, left, state = here[more], at[more], left[more], state[more]
    part, at = np.arange(len(size)), node + size
    steps = []
    while len(part):
        steps.append((part, back[at], at, via[at]))
        at = back[at]
        more = at > node[part]
        part, at = part[more], at[more]
    part, source, target, piece = (np.concatenate(x) for x in zip(*steps))
    along = np.argsort(source, kind="stable")
    part, source, target, piece = part[along], source[along], target[along], piece[along]
    # An uncovered character becomes its bytes.
    times = np.where(piece < 0, target - source, 1)
    ids = np.repeat(piece, times)
    raw = ids < 0
    ids[raw] = v.byte_id[data[ranges(start[part] + source - node[part], times)[raw]]]
    counts = np.bincount(np.repeat(part, times), minlength=len(size))
    where = np.empty(len(order), np.int64)
    where[order] = np.arange(len(order))
    first = np.cumsum(counts) - counts
    return ids[ranges(first[where], counts[where])], counts[where]


def encode(v: Vocabulary, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, offsets) for runs of rows; NULL and empty texts have no ids."""
    texts = texts.cast(pa.large_string()).fill_null("")
    marked = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts,
                                                                               pa.scalar("", pa.large_string())))
    for _, rows in slices(marked, lower=False):
        data = rows.data
        if not len(data):
            yield np.zeros(0, np.int64), np.zeros(len(rows) + 1, np.int64)
            continue
        cut = np.ones(len(data), bool)
        cut[1:] = ~v.inside[data[:-1].astype(np.int64) * 256 + data[1:]] & (CHAR_BYTES[data[1:]] > 0)
        cut[rows.offsets[:-1][rows.offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        _, one, part = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        ids, counts = segmented(v, data, start[one], end[one])
        first = np.cumsum(counts) - counts
        total = np.concatenate([[0], np.cumsum(counts[part])])
        yield ids[ranges(first[part], counts[part])], total[np.searchsorted(start, rows.offsets)]


def decode(v: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """The text of each row of ids, without the blank that encoding puts in front."""
    size = v.ends[ids + 1] - v.ends[ids]
    data = v.text[ranges(v.ends[ids], size)].tobytes()
    ends = np.concatenate([[0], np.cumsum(size)])[offsets].tolist()
    return [data[a + 1:b] for a, b in zip(ends, ends[1:])]


def model_path() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (array<int>) in place of ``text``, ``n_tokens`` and ``exact``.

    ``exact`` says whether decoding the ids gives the text back, byte by byte.
    NULL and empty texts get an empty array.  The vocabulary is read on the
    driver from ``model`` (see :func:`model_path`) and sent to the tasks; its
    size does not depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(load_vocabulary(model or model_path())))
    others = docs.drop("token_ids", "n_tokens", "exact")
    kept = [c for c in others.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = Vocabulary(**shared.value)
        for batch in batches:
            row = 0
            for ids, offsets in encode(v, batch.column("text")):
                n = len(offsets) - 1
                texts = batch.column("text").slice(row, n).cast(pa.binary()).fill_null(b"")
                exact = pc.equal(texts, pa.array(decode(v, ids, offsets), pa.binary()))
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, n) for c in kept), tokens, pa.array(np.diff(offsets), pa.int64()), exact],
                    names=[*kept, "token_ids", "n_tokens", "exact"])
                row += n
    schema = others.select(*kept, F.array().cast("array<int>").alias("token_ids"), F.lit(0).cast("long").alias("n_tokens"),
                           F.lit(True).alias("exact")).schema
    return others.select(*kept, "text").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of every document, with a check that they decode to the text."""
    return encoded(documents(spark, root).select("doc_id", "text"))
