"""Words and word shingles of Arrow text columns as numpy arrays.

A word is a run of bytes other than the six ASCII separators (space and 0x09 to
0x0D). The separators never occur inside a multi-byte UTF-8 character, so the
bytes give the same words as the characters would.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHINGLE_CODE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a run of texts. ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray  # bytes of the texts, one after the other
    offsets: np.ndarray  # where each text starts in data, and where the last one ends
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # one past the last byte of each word
    code: np.ndarray  # 64-bit hash of each word
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the odd hash base and of its inverse, modulo 2^64.

    Only the table for a usual run of texts is kept: that of one very long text goes with it.
    """
    return _usual_powers() if n <= CHUNK_BYTES else _powers(n)


@lru_cache(maxsize=1)
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(CHUNK_BYTES)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base & _MASK, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, dtype=np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, row after the last, bytes, offsets."""
    data, offsets = text_bytes(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def count_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of words in each of the texts that ``offsets`` cut out of ``data``."""
    if not len(data):
        return np.zeros(len(offsets) - 1, dtype=np.int64)
    inside = ~_SEPARATOR[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    start[cuts] = inside[cuts]
    total = np.concatenate(([0], np.cumsum(start)))
    return total[offsets[1:]] - total[offsets[:-1]]


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts that ``offsets`` cut out of ``data``, with their hashes."""
    n = len(data)
    if lower:
        data = _LOWER[data]
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(data, offsets, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = ~_SEPARATOR[data]
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < n]
    before[cuts] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty(n, dtype=bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    power, inverse = powers(n)
    total = np.empty(n + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum(_BYTE_CODE[data] * power[:n], out=total[1:])
    code = mix((total[end] - total[start]) * inverse[start])
    return Words(data, offsets, start, end, code, np.searchsorted(start, offsets))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, text after text, and where each text's begin.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    n_words = np.diff(words.first)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    begin = np.concatenate(([0], np.cumsum(counts)))
    n = len(words.code)
    full = np.zeros(max(n - size + 1, 0), dtype=np.uint64)
    for j in range(size):
        full += words.code[j : j + len(full)] * _SHINGLE_CODE[j]
    text = np.repeat(np.arange(len(counts)), counts)
    at = words.first[text] + np.arange(begin[-1]) - begin[text]
    out = np.zeros(begin[-1], dtype=np.uint64)
    whole = n_words[text] >= size
    out[whole] = full[at[whole]]
    for k in np.flatnonzero(~whole):
        own = words.code[at[k] : at[k] + n_words[text[k]]]
        out[k] = (own * _SHINGLE_CODE[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), begin
