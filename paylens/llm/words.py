"""Vectorised word hashing over Arrow text columns.

Words are runs of characters other than ASCII white space. Every word gets a
64-bit polynomial hash taken from running sums over the bytes, so a batch costs a
few array passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20  # bytes of text hashed at a time
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODE = np.random.default_rng(7).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_FOLDED = _CODE.copy()
_FOLDED[65:91] = _CODE[97:123]


class Words(NamedTuple):
    start: np.ndarray  # first byte of each word in the column's data
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(1 << bits, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 2**64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    up, down = _powers(max(12, int(n).bit_length()))
    return up[:n], down[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offsets in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, dtype=np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Words of every text, A-Z equal to a-z if ``fold_case``."""
    data, offsets = raw(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cut = offsets[1:-1]
    joined = cut[inside[cut] & inside[cut + 1]]  # two texts that touch without a space
    begins[joined] = ends[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    out = np.empty(len(start), dtype=np.uint64)
    code, at = _FOLDED if fold_case else _CODE, 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + CHUNK, side="right")))
        part = data[low : end[to - 1]]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(code[part] * up[:-1], out=sums[1:])
        s, e = start[at:to] - low, end[at:to] - low
        out[at:to] = mixed((sums[e] - sums[s]) * down[s])
        at = to
    return Words(start, end, out, np.searchsorted(start, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the index of its first word."""
    n = len(words.hash)
    if n < size:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    up, down = powers(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hash * up, out=sums[1:])
    limit = np.repeat(words.first[1:], np.diff(words.first))
    at = np.flatnonzero(np.arange(n) + size <= limit)
    return mixed((sums[at + size] - sums[at]) * down[at] ^ np.uint64(size)), at


def small_parts(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``limit`` bytes of text, or a single longer text."""
    _, offsets = raw(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
