"""Find and remove passages of benchmark items in documents.

The items' words go into one generalised suffix automaton, which knows every run of words that any
item has. Each document is then read word by word, keeping the longest run that ends at the current
word and occurs in some item. Wherever it reaches ``window`` words, those words are hit. An item of
fewer words is hit only as a whole.

The automaton is sent to all tasks, so its size is bounded: items come in blocks of at most about
``BLOCK_CHARACTERS``, and a larger benchmark is searched for block by block. Documents are never
shuffled. Runs of words that can't hold a window are passed over by a table of short word runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from basketledger.llm.scratch import Scratch
from basketledger.llm.text_arrays import LOWERED, byte_set, find_words, hash_spans, per_text, slices, window_hashes

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
SEPARATORS = byte_set(bytes(b for b in range(128) if not WORD.match(chr(b))))
BLOCK_CHARACTERS = 4_000_000
BLOCKS_AT_ONCE = 4
STRETCH = 512
TABLE_BITS = 24


class Automaton(NamedTuple):
    """A suffix automaton as arrays, with the windows that its states stand for.

    Transition ``state * words + word`` is in the sorted ``edges``, with its end in ``targets``. A window
    is ``state * (window + 1) + length`` in the sorted ``windows``; its items are
    ``item_numbers[first_item[i]:first_item[i + 1]]``. ``runs`` marks the hashes of runs of
    ``run_length`` words that items have.
    """

    vocabulary: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    window: int
    window_lengths: list[int]
    windows: np.ndarray
    first_item: np.ndarray
    item_numbers: np.ndarray
    items: list[str]
    run_length: int
    runs: np.ndarray


def _states(texts: list[np.ndarray]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Transitions, suffix links and longest lengths of the automaton of all suffixes of ``texts``."""
    steps, links, lengths = [{}], [-1], [0]

    def state(after: dict[int, int], link: int, length: int) -> int:
        steps.append(after), links.append(link), lengths.append(length)
        return len(steps) - 1

    def shortest_only(start: int, word: int, end: int) -> int:
        """The end of a step; split off from longer runs if it also ends those."""
        if lengths[end] == lengths[start] + 1:
            return end
        own = state(dict(steps[end]), links[end], lengths[start] + 1)
        links[end] = own
        while start >= 0 and steps[start].get(word) == end:
            steps[start][word] = own
            start = links[start]
        return own

    for text in texts:
        last = 0
        for word in text.tolist():
            if word in steps[last]:
                last = shortest_only(last, word, steps[last][word])
                continue
            new, start = state({}, 0, lengths[last] + 1), last
            while start >= 0 and word not in steps[start]:
                steps[start][word] = new
                start = links[start]
            if start >= 0:
                links[new] = shortest_only(start, word, steps[start][word])
            last = new
    return steps, links, lengths


def build_automaton(rows: list[tuple[str | None, str | None]], window: int) -> Automaton:
    """The automaton of ``(item_id, text)`` rows. Items without an id have windows, but aren't listed."""
    _, _, buffer, offsets = next(slices(pa.array([t for _, t in rows], pa.string()), 1 << 62), (0, 0, np.zeros(0, np.uint8), np.zeros(1, int)))
    starts, ends, texts = find_words(buffer, offsets, SEPARATORS)
    hashes = hash_spans(buffer, starts, ends, LOWERED)
    vocabulary, words = np.unique(hashes, return_inverse=True)
    sizes = np.bincount(texts, minlength=len(rows))
    steps, links, lengths = _states([t for t in np.split(words, np.cumsum(sizes)[:-1]) if len(t)])
    edges = np.fromiter((s * len(vocabulary) + w for s, after in enumerate(steps) for w in after), np.int64)
    targets = np.fromiter((end for after in steps for end in after.values()), np.int32, len(edges))
    order = np.argsort(edges)
    window_lengths = sorted({min(int(n), window) for n in sizes if n})
    run_length = min(4, window_lengths[0]) if window_lengths else 1
    runs = np.zeros(1 << TABLE_BITS, bool)
    runs[window_hashes(hashes, texts, run_length)[0] >> np.uint64(64 - TABLE_BITS)] = True
    items = sorted({i for i, _ in rows if i is not None})
    number = {i: k for k, i in enumerate(items)}
    none = np.zeros(0, np.int64)
    automaton = Automaton(
        vocabulary, edges[order], targets[order], np.array(links, np.int32), np.array(lengths, np.int32),
        window, window_lengths, none, none, none, items, run_length, runs,
    )
    at, state, length = follow(automaton, words, *_stretches(sizes, window))
    own = np.minimum(sizes, window)[texts[at]]
    whole = length >= own
    found = _window_states(automaton, state[whole], own[whole]) * (window + 1) + own[whole]
    item = np.array([number.get(i, -1) for i, _ in rows], np.int64)[texts[at[whole]]]
    pairs = np.unique(np.stack([found, item]), axis=1)
    windows, first = np.unique(pairs[0], return_index=True)
    return automaton._replace(windows=windows, first_item=np.r_[first, pairs.shape[1]], item_numbers=pairs[1])


def _stretches(sizes: np.ndarray, window: int, begins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut runs of ``sizes`` words into stretches: where to start reading, where to report, and the end.

    Reading starts up to ``window - 1`` words early, so that no window is lost at a cut.
    """
    begins = np.cumsum(sizes) - sizes if begins is None else begins
    parts = -(-sizes // STRETCH)
    run = np.repeat(np.arange(len(sizes)), parts)
    own = begins[run] + STRETCH * (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts))
    return np.maximum(own - window + 1, begins[run]), own, np.minimum(own + STRETCH, (begins + sizes)[run])


def follow(
    automaton: Automaton, words: np.ndarray, starts: np.ndarray, owns: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Read stretches of known ``words``; for each word, its place, the state, and the length matched.

    All stretches advance together, a word at a time.
    """
    state, length, at = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), starts.copy()
    found = [(at[:0], state[:0], length[:0])]
    size, edges = len(automaton.vocabulary), automaton.edges
    while len(at):
        word, stuck = words[at], np.arange(len(at))
        step = np.empty(len(at), np.int64)
        while len(stuck):
            wanted = state[stuck] * size + word[stuck]
            step[stuck] = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
            stuck = stuck[edges[step[stuck]] != wanted]
            state[stuck] = automaton.links[state[stuck]]
            length[stuck] = automaton.lengths[state[stuck]]
        state, length = automaton.targets[step].astype(np.int64), length + 1
        own = at >= owns
        found.append((at[own], state[own], length[own]))
        at = at + 1
        going = at < ends
        at, state, length, owns, ends = at[going], state[going], length[going], owns[going], ends[going]
    return tuple(np.concatenate(column) for column in zip(*found))


def _window_states(automaton: Automaton, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The states of the last ``lengths`` words of what ``states`` stand for."""
    states, moving = states.copy(), np.arange(len(states))
    while len(moving):
        up = automaton.links[states[moving]]
        far = (up >= 0) & (automaton.lengths[up] >= lengths[moving])
        moving = moving[far]
        states[moving] = up[far]
    return states


def _possible_runs(automaton: Automaton, hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and vocabulary numbers of words that may lie in a window."""
    runs, first = window_hashes(hashes, texts, automaton.run_length)
    first = first[automaton.runs[runs >> np.uint64(64 - TABLE_BITS)]]
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + automaton.run_length, -1)
    at = np.flatnonzero(np.cumsum(edge[:-1]))
    word = np.minimum(np.searchsorted(automaton.vocabulary, hashes[at]), len(automaton.vocabulary) - 1)
    known = automaton.vocabulary[word] == hashes[at]
    return at[known], word[known]


def _windows_in(automaton: Automaton, hashes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and window number of all windows that occur in texts of hashed words."""
    none = np.zeros(0, np.int64)
    if not len(automaton.windows) or not len(hashes):
        return none, none, none
    at, words = _possible_runs(automaton, hashes, texts)
    if not len(at):
        return none, none, none
    begins = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(texts[at]) > 0)])
    sizes = np.diff(np.r_[begins, len(at)])
    long = sizes >= automaton.window_lengths[0]
    places, states, lengths = follow(automaton, words, *_stretches(sizes[long], automaton.window, begins[long]))
    found = [(none, none, none)]
    for n in automaton.window_lengths:
        fits = lengths >= n
        wanted = _window_states(automaton, states[fits], np.full(fits.sum(), n)) * (automaton.window + 1) + n
        number = np.minimum(np.searchsorted(automaton.windows, wanted), len(automaton.windows) - 1)
        hit = automaton.windows[number] == wanted
        end = at[places[fits][hit]] + 1
        found.append((end - n, end, number[hit]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _lists(values: pa.Array, owners: np.ndarray, n: int) -> pa.Array:
    """Lists of ``values`` for ``n`` rows, whose numbers ``owners`` gives in order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)), pa.int32()), values)


def _scan(batch: pa.RecordBatch, automaton: Automaton) -> Iterator[pa.RecordBatch]:
    for start, stop, buffer, offsets in slices(batch.column("row").field("text") if batch.num_rows else pa.array([], pa.string())):
        rows, n = batch.slice(start, stop - start), stop - start
        starts, ends, texts = find_words(buffer, offsets, SEPARATORS)
        first, end, number = _windows_in(automaton, hash_spans(buffer, starts, ends, LOWERED), texts)
        n_words = np.bincount(texts, minlength=n)
        before = np.cumsum(n_words) - n_words

        earlier = rows.column("hits")
        owner = np.repeat(np.arange(n), earlier.value_lengths().to_numpy(zero_copy_only=False))
        edge = np.zeros(len(texts) + 1, np.int64)
        for column, sign, now in (("start", 1, first), ("stop", -1, end)):
            np.add.at(edge, np.r_[before[owner] + earlier.flatten().field(column).to_numpy(), now], sign)
        hit = np.cumsum(edge[:-1]) > 0
        cut = np.r_[True, np.diff(texts) > 0, True] if len(texts) else np.ones(1, bool)
        inside = np.r_[False, hit, False]
        begins = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
        stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
        spans = pa.StructArray.from_arrays(
            [pa.array(x - before[texts[begins]], pa.int32()) for x in (begins, stops)], ["start", "stop"]
        )

        pairs = np.unique(np.stack([texts[first], number]), axis=1) if len(first) else np.zeros((2, 0), np.int64)
        count = np.diff(automaton.first_item)[pairs[1]] if len(first) else pairs[0]
        listed = np.repeat(automaton.first_item[pairs[1]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        named = np.stack([np.repeat(pairs[0], count), automaton.item_numbers[listed]])
        named = np.unique(named[:, named[1] >= 0], axis=1)
        old = rows.column("items")
        owner = np.r_[np.repeat(np.arange(n), old.value_lengths().to_numpy(zero_copy_only=False)), named[0]]
        items = pa.concat_arrays([old.flatten(), pa.array(automaton.items, pa.string()).take(pa.array(named[1]))])
        order = np.argsort(owner, kind="stable")
        columns = [
            rows.column("row"), pa.array(n_words, pa.int64()), _lists(spans, texts[begins], n), _lists(items.take(pa.array(order)), owner[order], n)
        ]
        yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "hits", "items"])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The different items in blocks of bounded size; one empty block if there are none."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(size) // BLOCK_CHARACTERS
    for k in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``(row, n_words, hits, items)`` for every row of ``docs``, kept whole in ``row``.

    ``hits`` lists the word ranges, from ``start`` up to ``stop``, that lie in a window of ``benchmark``
    (``item_id``, ``text``); ``items`` has the sorted ids of the items with such windows. Words are runs of
    digits, letters and all characters beyond ASCII; A-Z count as a-z. A null or empty text has no
    words and no hits, and so has every text if the benchmark is empty. Items with equal ids count as
    one; repeated documents have equal results.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "benchmark-overlap")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: int, stop: int>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for k, block in enumerate(_blocks(benchmark)):
        if k and k % BLOCKS_AT_ONCE == 0:
            rows = scratch.land(rows)
        sent = spark.sparkContext.broadcast(build_automaton(block, window))

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _scan(batch, sent.value)

        rows = rows.mapInArrow(scan, rows.schema)
    return rows.withColumn("items", F.array_sort(F.array_distinct("items")))


def _n_hit() -> Column:
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


@F.pandas_udf(StringType())
def _without(texts: pd.Series, hits: pd.Series) -> pd.Series:
    """Texts without the given word ranges."""

    def cut(text: str | None, spans: list) -> str | None:
        if text is None or not len(spans):
            return text
        words, kept, at = [m.span() for m in WORD.finditer(text)], [], 0
        for span in spans:
            kept.append(text[at : words[span["start"]][0]])
            at = words[span["stop"] - 1][1]
        return "".join(kept) + text[at:]

    return pd.Series([cut(t, h) for t, h in zip(texts, hits)], dtype=object)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_covered: float = 0.5) -> DataFrame:
    """``docs`` without the passages of ``benchmark``, and without documents that mostly consist of them.

    Every run of words that lies in windows of ``window`` item words is cut from ``text``. A document
    with more than ``most_covered`` of its words in such runs goes. All other columns, rows and texts
    stay as they are.
    """
    found = benchmark_hits(docs, benchmark, window).where(_n_hit() <= F.lit(most_covered) * F.col("n_words"))
    clean = _without(F.col("row.text"), F.col("hits"))
    return found.select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def overlap_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items they are from."""
    found = benchmark_hits(docs.select("doc_id", "text"), benchmark, window)
    return found.select(
        "row.doc_id",
        "n_words",
        _n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
