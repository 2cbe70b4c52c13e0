"""Numbers that describe the outer form of texts: shares of kinds of characters, words and lines."""

from __future__ import annotations

import numpy as np

from basketledger.llm import text_arrays as ta

CAPITALS = ta.byte_set(bytes(range(65, 91)))
LETTERS = ta.byte_set(bytes([*range(65, 91), *range(97, 123), *range(0xC2, 0xF5)]))
DIGITS = ta.byte_set(b"0123456789")
SHOUTS = ta.byte_set(b"!?")
STOPS = ta.byte_set(b".,;:")
SYMBOLS = ta.byte_set(b"#*$%&|<>@^~_=+\\/{}[]")
NEWLINE = ta.byte_set(b"\n")
FORM = ["words", "capitals", "digits", "shouts", "stops", "symbols", "word_length", "symbol_words", "repeats", "lines"]


def count_bytes(buffer: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """How many bytes of a kind each text has."""
    total = np.r_[0, np.cumsum(kind[buffer], dtype=np.int64)]
    return np.diff(total[offsets])


def form(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FORM`` per text; all zero for an empty one."""
    n = len(offsets) - 1
    starts, ends, texts = ta.find_words(buffer, offsets)
    words = np.bincount(texts, minlength=n)
    some = np.maximum(words, 1)
    size = np.maximum(np.diff(offsets), 1)
    letters = np.maximum(count_bytes(buffer, offsets, LETTERS), 1)
    symbol_at = np.r_[0, np.cumsum(SYMBOLS[buffer], dtype=np.int64)]
    marked = symbol_at[ends] > symbol_at[starts]
    hashes = ta.mix(ta.hash_spans(buffer, starts, ends, ta.LOWERED) ^ texts.astype(np.uint64))
    distinct = np.bincount(texts[np.unique(hashes, return_index=True)[1]], minlength=n)
    return np.stack(
        [
            np.log1p(words),
            count_bytes(buffer, offsets, CAPITALS) / letters,
            count_bytes(buffer, offsets, DIGITS) / size,
            count_bytes(buffer, offsets, SHOUTS) / some,
            count_bytes(buffer, offsets, STOPS) / some,
            count_bytes(buffer, offsets, SYMBOLS) / some,
            np.bincount(texts, ends - starts, n) / some / 10,
            np.bincount(texts, marked, n) / some,
            1 - distinct / some,
            count_bytes(buffer, offsets, NEWLINE) / some,
        ],
        1,
    )
