"""Phrases whose words stand together far more often than apart, for each language.

Phrases grow a word at a time: frequent words make pairs, frequent pairs and words make phrases of
three, and so on. At each length the openings and the last words are ranked by frequency. Their top
ranks address square tiles of counters directly: a tile that many occurrences fall into is counted
densely (``numpy.bincount``) and kept for the whole task, the others as sorted lists of the phrases met.
Spark adds up what the tasks counted, and the frequent phrases are ranked anew for the next length.

An occurrence is counted only if the phrases one word shorter inside it may be frequent. That is looked
up in a bit table of fixed size, which may let infrequent ones through but never misses a frequent one.
So every count is exact, and what is sent to the tasks does not grow with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketledger.llm.scratch import Scratch
from basketledger.llm.text_arrays import LOWERED, byte_set, find_words, hash_spans, mix, slices

STOPS = byte_set(b".,;:!?\n\v\f\r")
SEPARATORS = STOPS | byte_set(b" \t")
LONGEST = 4
SLICE = 4 << 20
RANKS = 4096
SIDE = 512
DENSE = SIDE * SIDE // 16
BITS = 27
STEP = np.uint64(0x9E3779B97F4A7C15)


class Frequent(NamedTuple):
    """Frequent phrases of one length: those of the top ranks, and a bit table of all."""

    ranked: np.ndarray
    table: np.ndarray

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each phrase by frequency, -1 below the top ones."""
        order = np.argsort(self.ranked)
        place = np.minimum(np.searchsorted(self.ranked, keys, sorter=order), len(order) - 1)
        return np.where(self.ranked[order[place]] == keys, order[place], -1)

    def possible(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> np.uint64(64 - BITS)
        return (self.table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Slices of a batch of ``lang`` and ``text``: bytes, word starts and ends, texts, pieces and word keys."""
    langs = batch.column("lang").dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()]
    seeds = np.array(seeds, np.uint64)[langs.indices.to_numpy()]
    for first, _, buffer, offsets in slices(batch.column("text"), SLICE):
        starts, ends, texts = find_words(buffer, offsets, SEPARATORS)
        pieces = texts + np.cumsum(STOPS[buffer])[starts] if len(starts) else texts
        yield buffer, starts, ends, texts + first, pieces, mix(hash_spans(buffer, starts, ends, LOWERED) + seeds[texts + first])


def _strings(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given ranges of bytes as strings, with A-Z as a-z."""
    sizes = ends - starts
    offsets = np.r_[0, np.cumsum(sizes)]
    data = buffer[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for buffer, starts, ends, texts, _, keys in _words(batch):
            keys, at, counts = np.unique(keys, return_index=True, return_counts=True)
            columns = [keys.view(np.int64), batch.column("lang").take(pa.array(texts[at])), _strings(buffer, starts[at], ends[at]), counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "lang", "phrase", "a"])


def _extended(openings: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(openings * STEP + words)


def _phrase_batch(openings: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    columns = [_extended(openings, words), openings, words, counts]
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], ["key", "opening", "last", "a"])


def _count_phrases(
    batches: Iterator[pa.RecordBatch], size: int, words: Frequent, shorter: Frequent, dense_from: int
) -> Iterator[pa.RecordBatch]:
    """Count phrases of ``size`` words as openings and last words.

    A tile is counted densely for slices with ``dense_from`` occurrences in it.
    """
    tiles: dict[int, np.ndarray] = {}
    across = RANKS // SIDE
    for batch in batches:
        for *_, pieces, keys in _words(batch):
            openings = keys
            for k in range(1, size - 1):
                openings = _extended(openings[:-1], keys[k:])
            good = shorter.possible(openings)
            n = max(0, len(keys) - size + 1)
            at = np.flatnonzero(good[:n] & good[1 : n + 1] & (pieces[:n] == pieces[size - 1 :]))
            openings, last = openings[at], keys[at + size - 1]
            row, column = shorter.ranks(openings), words.ranks(last)
            tile = np.where((row >= 0) & (column >= 0), row // SIDE * across + column // SIDE, across * across)
            dense = np.bincount(tile, minlength=across * across + 1) >= dense_from
            dense[-1] = False
            for t in np.flatnonzero(dense):
                own = tile == t
                cells = np.bincount(row[own] % SIDE * SIDE + column[own] % SIDE, minlength=SIDE * SIDE)
                tiles[t] = tiles.get(t, 0) + cells
            rest = ~dense[tile]
            openings, last = openings[rest], last[rest]
            _, first, counts = np.unique(_extended(openings, last), return_index=True, return_counts=True)
            yield _phrase_batch(openings[first], last[first], counts)
    for t, cells in tiles.items():
        met = np.flatnonzero(cells)
        row, column = t // across * SIDE + met // SIDE, t % across * SIDE + met % SIDE
        yield _phrase_batch(shorter.ranked[row], words.ranked[column], cells[met])


def _frequent(phrases: DataFrame) -> Frequent:
    """Top ranks and bit table of a written table of phrases."""
    top = phrases.orderBy(F.desc("a"), "key").limit(RANKS).select("key").toArrow()["key"].to_numpy()
    slot = F.shiftrightunsigned("key", 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITS}) % 64 as int))")
    bits = phrases.groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return Frequent(top.view(np.uint64), table.view(np.uint64))


def phrase_counts(docs: DataFrame, least: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to four words that occur ``least`` times or more, and the words of each language.

    Returns ``(lang, phrase, size, a)``, with ``size`` words and ``a`` occurrences, and ``(lang, n)``.
    """
    spark = docs.sparkSession
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = texts.mapInArrow(_count_words, "key long, lang string, phrase string, a long")
    words = scratch.land(words.groupBy("key", "lang", "phrase").agg(F.sum("a").alias("a")))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = shorter = scratch.land(words.where(F.col("a") >= least))
    found = words.withColumn("size", F.lit(1))
    last_words = words.select(F.col("key").alias("last"), F.col("phrase").alias("word"))
    if not words.isEmpty():
        sent_words = sent = spark.sparkContext.broadcast(_frequent(words))
    for size in range(2, LONGEST + 1):
        if shorter.isEmpty():
            break

        def count(batches: Iterator[pa.RecordBatch], size=size, sent=sent, dense_from=DENSE) -> Iterator[pa.RecordBatch]:
            return _count_phrases(batches, size, sent_words.value, sent.value, dense_from)

        counted = texts.mapInArrow(count, "key long, opening long, last long, a long")
        counted = counted.groupBy("key", "opening", "last").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
        openings = shorter.select(F.col("key").alias("opening"), "lang", "phrase")
        counted = scratch.land(counted).join(openings, "opening").join(last_words, "last")
        shorter = scratch.land(counted.select("key", "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "a"))
        found = found.unionByName(shorter.withColumn("size", F.lit(size)))
        if size < LONGEST and not shorter.isEmpty():
            sent = spark.sparkContext.broadcast(_frequent(shorter))
    return found.drop("key"), totals


def best_phrases(counts: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score phrases by their weakest cut, drop parts of longer ones, and rank the best per language.

    ``counts`` and ``totals`` are as from ``phrase_counts``. Sums and products are exact for all longs.
    """
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", "a", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(words, k + 1, size - k), ' ')").alias("rest"),
    )
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    cuts = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])
    exact = "cast({} as decimal(20, 0))"
    score = F.expr(f"(2000000 * {exact.format('a')}) div ({exact.format('l')} + {exact.format('r')})")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("""filter(flatten(transform(sequence(1, size - 1), i ->
        transform(sequence(2, size - i + 1), n -> if(n < size, array_join(slice(words, i, n), ' '), null)))), p -> p is not null)""")
    inner = phrases.where("size > 2").select("lang", F.explode(spans).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left")
    kept = kept.where(F.expr(f"longer is null or 100 * {exact.format('longer')} < 80 * {exact.format('a')}"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language in ``docs`` (``lang``, ``text``).

    Words are separated by spaces and tabs; phrases don't cross punctuation or line ends. A-Z count as
    a-z. A phrase needs ``least`` occurrences (``a``). Its ``score`` is 2000000 a / (l + r), rounded down, at
    the cut into two parts, with ``l`` and ``r`` occurrences, where that is lowest. Phrases that mostly
    (80 %) stand within one longer phrase are left out. ``n`` counts all words of the language. A null
    language is ``und``; null and empty texts have no words. Repeated rows count as often as they
    stand. An empty table gives no rows; other columns are not read.
    """
    counts, totals = phrase_counts(docs, least, Scratch(docs.sparkSession, "collocations"))
    return best_phrases(counts, totals, top)
