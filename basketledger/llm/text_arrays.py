"""Whole columns of text as flat byte arrays, so that words are found and hashed without a Python
loop over them.

A column of texts is one UTF-8 buffer plus the offset at which each text starts. Words, lines and
characters are ``start``/``end`` positions in that buffer. A null text is an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15


def byte_set(characters: bytes) -> np.ndarray:
    """A table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SPACES = byte_set(b" \t\n\v\f\r")
EXACT = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
LOWERED = EXACT.copy()
LOWERED[65:91] = EXACT[97:123]

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(
            np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(n, BLOCK), base, np.uint64)])
            for base in (BASE, pow(BASE, -1, 2**64))
        )
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits before."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array, most_bytes: int = 4 * BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, bytes, offsets)`` for runs of rows of at most ``most_bytes``.

    A longer text comes alone, whole.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, end, buffer[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def find_words(
    buffer: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the runs of bytes that are no separators."""
    inside = np.zeros(len(buffer) + 2, bool)
    inside[1:-1] = ~separators[buffer]
    edge = np.zeros(len(buffer) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def hash_spans(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of every span; equal bytes under ``letters`` give equal hashes anywhere.

    Spans come in order and do not overlap. ``letters`` has a number for each byte value; with
    ``LOWERED``, A-Z count as a-z.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        a, b = starts[i], ends[j - 1]
        power, inverse = _power_tables(b - a + 1)
        total = np.zeros(b - a + 1, np.uint64)
        np.cumsum(letters[buffer[a:b]] * power[: b - a], out=total[1:])
        out[i:j] = (total[ends[i:j] - a] - total[starts[i:j] - a]) * inverse[starts[i:j] - a]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the number of each run's first word."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(words) - n + 1
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + words[k : k + count]
    first = np.flatnonzero(texts[:count] == texts[n - 1 :])
    return mix(total[first]), first


def per_text(values: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` per text number, for ``n`` texts."""
    return np.bincount(texts, weights=values, minlength=n)
