"""Hashed words of many texts at once, as numpy arrays.

The text operators that run inside Arrow tasks need the words of each text as
64-bit numbers.  These helpers work on the UTF-8 bytes of a whole slice of rows
without a Python loop over rows, words or characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# Odd multiplier of the rolling hash, its inverse modulo 2**64, and a random value for each byte.
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 2 ** 64))
BYTE_VALUE = np.random.default_rng(20_24).integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(n: int) -> np.ndarray:
    """Two rows: the first ``n`` powers of STEP and of its inverse, modulo 2**64."""
    steps = np.ones((2, n), np.uint64)
    steps[0, 1:], steps[1, 1:] = STEP, BACK
    return np.multiply.accumulate(steps, axis=1)


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers start[i], ..., start[i] + size[i] - 1 for each i, one after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, block: int = 1 << 15) -> np.ndarray:
    """The hash of each span ``data[start:end]``; starts and ends must be in ascending order.

    A span's hash is a difference of running sums, so overlapping spans cost
    nothing extra.  Spans are taken in blocks to keep the sums in cache.
    """
    out = np.empty(len(start), np.uint64)
    blocks = range(0, len(start), block)
    up, down = powers(max((int(end[i:i + block][-1] - start[i]) for i in blocks), default=0) + 1)
    for i in blocks:
        s, e = start[i:i + block], end[i:i + block]
        part = data[s[0]:e[-1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[part] * up[:len(part)], out=sums[1:])
        out[i:i + block] = (sums[e - s[0]] - sums[s - s[0]]) * down[s - s[0]]
    return mixed(out)


@dataclass
class Texts:
    """A slice of texts: lower-cased (A-Z) or raw bytes, and where each text begins and ends."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word; a word never crosses two texts."""
        solid = ~IS_SPACE[self.data]
        change = np.zeros(len(solid) + 1, bool)
        change[1:-1] = solid[1:] != solid[:-1]
        change[0], change[-1] = len(solid) and solid[0], len(solid) and solid[-1]
        inner = np.unique(self.offsets[1:-1])
        inner = inner[(inner > 0) & (inner < len(solid))]
        cut = inner[solid[inner] & solid[inner - 1]]
        edges = np.flatnonzero(change)
        if len(cut):
            edges = np.sort(np.concatenate([edges, cut, cut]))
        return edges[::2], edges[1::2]

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of every word."""
        return span_hashes(self.data, *self.bounds)

    @cached_property
    def first(self) -> np.ndarray:
        """The index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.bounds[0], self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The text of every word."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def slices(column: pa.Array, lower: bool = True, max_bytes: int = 1 << 21) -> Iterator[tuple[int, Texts]]:
    """(row, texts) for runs of rows of about ``max_bytes``; NULL counts as an empty text.

    A longer text is a run of its own, whole.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        part = data[offsets[row]:offsets[to]]
        yield row, Texts(LOWER[part] if lower else part, offsets[row:to + 1] - offsets[row])
        row = to


def window_hashes(words: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """For every window start, the hash of the words at ``positions`` in the window, in order."""
    n = max(0, len(words) - max(positions))
    out = np.zeros(n, np.uint64)
    for p in positions:
        out = out * STEP + words[p:p + n]
    return mixed(out)
