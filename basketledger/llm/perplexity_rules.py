"""Quality rules for texts: counts of repeats and symbols, and bands of n-gram perplexity.

A language has two models over all its texts: one of runs of ``ORDER`` characters, which knows how
words are spelt, and one of neighbouring words, which knows how they follow each other. Both count in
sorted arrays that grow with the different runs met, and are smoothed by modified Kneser-Ney. Each run
is judged as if it had not been counted where it stands, so that a text cannot vouch for itself. A text
whose perplexity lies far from what is usual in its language is rejected.

Most words are too rare to tell which words they follow, so the model of neighbours sees the form of a
word: its ending, whether it has capitals, and the sign after it. Words of up to three bytes, which
hold most of the grammar, count whole.
"""

from __future__ import annotations

import pickle
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketledger.llm import text_arrays as ta
from basketledger.llm.scratch import Scratch
from basketledger.llm.text_features import count_bytes

ORDER = 4
BITS = 16
MOST_RUNS = 4_000_000
REACH = 4.0
WORD_REACH = 3.0
SHORT = 300
FEW_PAIRS = 50
SYMBOLS = ta.byte_set(b"#*$%&|<>")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _fold() -> np.ndarray:
    """The symbol of every UTF-16 unit: letters without case, and one each for spaces, digits and punctuation."""
    fold = np.arange(1 << BITS, dtype=np.uint16)
    for unit in range(0x80, 1 << BITS):
        character = chr(unit)
        if character.isspace():
            fold[unit] = 0
        elif character.isdecimal():
            fold[unit] = 27
        elif unicodedata.category(character)[0] == "P":
            fold[unit] = 28
        elif len(character.lower()) == 1:
            fold[unit] = ord(character.lower())
    fold[:0x80] = 31
    fold[list(b" \t\n\v\f\r")] = 0
    fold[97:123] = fold[65:91] = np.arange(1, 27)
    fold[48:58] = 27
    fold[list(b".,;:!?'\"()-")] = 28
    return fold


FOLD = _fold()


def runs(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All character runs within one text, ``BITS`` bits a character, and the texts that they are in.

    Characters are UTF-16 units, so the rare ones beyond 16 bits count as two.
    """
    symbols = FOLD[np.frombuffer(buffer.tobytes().decode().encode("utf-16-le"), np.uint16)]
    units = ((buffer & 0xC0) != 0x80).astype(np.int8) + (buffer >= 0xF0)
    bounds = np.r_[0, np.cumsum(units)][offsets]
    count = max(0, len(symbols) - ORDER + 1)
    code = np.zeros(count, np.uint64)
    for k in range(ORDER):
        code = code << np.uint64(BITS) | symbols[k : k + count]
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    within = texts[:count] == texts[ORDER - 1 :] if count else np.zeros(0, bool)
    return code[within], texts[:count][within]


KIND = np.zeros(256, np.uint8)
KIND[97:123] = KIND[128:] = 1
KIND[65:91] = 2
KIND[48:58] = 3


def word_pairs(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forms of all neighbouring words of one text, ``BITS`` bits each, and the texts that they are in."""
    starts, ends, texts = ta.find_words(buffer, offsets)
    if len(starts) < 2:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    letters = np.where(KIND == 2, np.arange(256) + 32, np.arange(256)).astype(np.uint64)
    signed = KIND[buffer[ends - 1]] == 0
    stop = np.maximum(ends - signed, starts + 1)
    form = np.where(signed, letters[buffer[ends - 1]], 0).astype(np.uint64)
    shouted = KIND[buffer[np.minimum(starts + 1, stop - 1)]] == 2
    form = (form * np.uint64(4) + KIND[buffer[starts]]) * np.uint64(2) + shouted
    for back in (1, 2, 3):
        used = (stop - back >= starts) & ((back < 3) | (stop - starts <= 3))
        form = form << np.uint64(8) | np.where(used, letters[buffer[np.maximum(stop - back, 0)]], 0).astype(np.uint64)
    form = ta.mix(form) >> np.uint64(64 - BITS)
    within = texts[:-1] == texts[1:]
    return (form[:-1] << np.uint64(BITS) | form[1:])[within], texts[:-1][within]


RUNS = {"letters": (runs, ORDER), "words": (word_pairs, 2)}


def _last(code: np.ndarray, n: int) -> np.ndarray:
    return code & np.uint64((1 << BITS * n) - 1)


def _summed(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(code, kind="stable")
    code = code[order]
    first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]][: len(code)])
    return code[first], np.add.reduceat(n[order], first) if len(code) else n


def count_levels(code: np.ndarray, n: np.ndarray, order: int = ORDER) -> list[tuple[np.ndarray, ...]]:
    """The counts behind a model, for runs of ``order`` symbols down to one.

    ``code`` is sorted. Shorter runs count how many different symbols they follow, and each length
    has its own three discounts. A level holds its runs and their counts, then what they begin with,
    the sum of counts and the sum of discounts for each beginning, and the discounts.
    """
    levels = []
    for length in range(order, 0, -1):
        n1, n2, n3, n4 = (max(1.0, float((n == k).sum())) for k in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])
        begin, first = np.unique(code >> np.uint64(BITS), return_index=True)
        taken = np.add.reduceat(discounts[np.minimum(n, 3)], first)
        levels.append((code, n, begin, np.add.reduceat(n, first), taken, discounts))
        code, n = np.unique(_last(code, length - 1), return_counts=True)
    return levels


def log_chances(levels: list[tuple[np.ndarray, ...]], code: np.ndarray, counted: bool) -> np.ndarray:
    """Log-probability of the last symbol of each run given those before it.

    If the runs were ``counted`` themselves, each is taken out once, from the shorter runs too where
    nothing else supports them.
    """
    steps, less = [], np.full(len(code), int(counted))
    for length, (known, n, begin, total, taken, discounts) in zip(range(len(levels), 0, -1), levels):
        part = _last(code, length)
        count, before = _find(known, part, n), part >> np.uint64(BITS)
        others = count - less
        kept_back = discounts[np.minimum(others, 3)]
        spare = _find(begin, before, taken) - discounts[np.minimum(count, 3)] + kept_back
        steps.append((others - kept_back, spare, _find(begin, before, total) - less))
        less = less * (count == 1)
    chance = np.full(len(code), 0.5**BITS)
    for own, spare, whole in reversed(steps):
        chance = np.where(whole > 0, (own + spare * chance) / np.maximum(whole, 1), chance)
    return np.log(chance)


def scores(kind: str, levels: list[tuple[np.ndarray, ...]], code: np.ndarray, counted: bool) -> np.ndarray:
    """Log-probability of each run; for words, how much better the word before tells the next than nothing does.

    That comparison leaves out which words a text uses, so that only their order counts.
    """
    chances = log_chances(levels, code, counted)
    return chances - log_chances(levels[1:], code, counted=False) if kind == "words" else chances


def _find(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[tuple[str, str], tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, kind), (code, n) in totals.items():
            names = {"lang": pa.repeat(lang, len(code)), "kind": pa.repeat(kind, len(code))}
            yield pa.RecordBatch.from_pydict(names | {"code": code.view(np.int64), "n": n})
        totals.clear()

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, end, buffer, offsets in ta.slices(batch.column("text")):
            own = langs[first:end]
            for kind, (find, _) in RUNS.items():
                code, texts = find(buffer, offsets)
                for lang in set(own):
                    found = np.unique(code[(own == lang)[texts]], return_counts=True)
                    old = totals.get((lang, kind))
                    totals[lang, kind] = _summed(*map(np.concatenate, zip(old, found))) if old else found
            if sum(len(code) for code, _ in totals.values()) > MOST_RUNS:
                yield from flush()
    yield from flush()


def _smooth(rows: pd.DataFrame) -> pd.DataFrame:
    code, n = _summed(rows["code"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64))
    lang, kind = rows["lang"].iloc[0], rows["kind"].iloc[0]
    levels = count_levels(code, n, RUNS[kind][1])
    model = levels, scores(kind, levels, code, counted=True).astype(np.float32)
    return pd.DataFrame({"lang": [lang], "kind": [kind], "model": [pickle.dumps(model)]})


def _measure(models: dict[tuple[str, str], Broadcast]):
    def repeats(buffer: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        n = len(offsets) - 1
        starts, ends, texts = ta.find_words(buffer, offsets)
        characters = np.r_[0, np.cumsum((buffer & 0xC0) != 0x80)]
        words = ta.hash_spans(buffer, starts, ends)
        windows, first = ta.window_hashes(words, texts, 5)
        again = _repeated(windows, texts[first])
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, first[again], 1)
        np.add.at(cover, first[again] + 5, -1)
        line_starts, line_ends, line_texts = ta.find_words(buffer, offsets, ta.byte_set(b"\n"))
        spoken = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_starts, line_ends, line_texts = line_starts[spoken], line_ends[spoken], line_texts[spoken]
        keys = _own(ta.hash_spans(buffer, line_starts, line_ends), line_texts)
        distinct = np.bincount(line_texts[np.unique(keys, return_index=True)[1]], minlength=n)
        return [
            np.bincount(texts, minlength=n),
            np.bincount(texts, characters[ends] - characters[starts], n),
            count_bytes(buffer, offsets, SYMBOLS),
            np.bincount(line_texts, minlength=n) - distinct,
            np.bincount(texts, np.cumsum(cover)[:-1] > 0, n),
        ]

    def best_fit(code: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """The language whose spelling surprises least, for texts that no model has counted."""
        distinct, where = np.unique(code, return_inverse=True)
        langs, least = np.full(n, None, object), np.full(n, np.inf)
        for (lang, kind), model in models.items():
            if kind == "letters":
                total = -np.bincount(texts, log_chances(model.value[0], distinct, counted=False)[where], n)
                langs[total < least] = lang
                least = np.minimum(total, least)
        return langs

    def surprise(kind: str, code: np.ndarray, texts: np.ndarray, langs: np.ndarray, named: np.ndarray) -> list[np.ndarray]:
        """Mean surprise per run and number of runs of each text."""
        total, length = np.zeros(len(langs)), np.bincount(texts, minlength=len(langs))
        for lang, counted in set(zip(langs, named)):
            mine = ((langs == lang) & (named == counted))[texts]
            if (lang, kind) in models and mine.any():
                levels, chances = models[lang, kind].value
                if counted:
                    found = chances[np.searchsorted(levels[0][0], code[mine])]
                else:
                    distinct, where = np.unique(code[mine], return_inverse=True)
                    found = scores(kind, levels, distinct, counted=False)[where]
                total -= np.bincount(texts[mine], found, len(langs))
        return [total / np.maximum(length, 1), length]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            named = np.array([lang is not None for lang in langs], bool)
            counts, surprises = [np.zeros((5, 0))], [np.zeros((4, 0))]
            for first, end, buffer, offsets in ta.slices(batch.column("text")):
                counts.append(np.stack(repeats(buffer, offsets)))
                own, known = langs[first:end], named[first:end]
                code, texts = runs(buffer, offsets)
                if not known.all():
                    among = ~known[texts]
                    own[~known] = best_fit(code[among], texts[among], end - first)[~known]
                found = surprise("letters", code, texts, own, known)
                surprises.append(np.stack(found + surprise("words", *word_pairs(buffer, offsets), own, known)))
            spelling, length, order, pairs = np.concatenate(surprises, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(named)]
                + [pa.array(x) for x in np.concatenate(counts, 1).astype(np.int64)]
                + [pa.array(x) for x in (spelling, length.astype(np.int64), order, pairs.astype(np.int64))],
                names=["doc_id", "model", "named", *COUNTS, "surprise", "length", "disorder", "pairs"],
            )

    return measure


def _own(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    return ta.mix(hashes ^ ta.mix(texts.astype(np.uint64) + np.uint64(1)))


def _repeated(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    _, number, times = np.unique(_own(hashes, texts), return_inverse=True, return_counts=True)
    return times[number] > 1


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measure every text of ``docs`` (``doc_id``, ``text``, ``lang``) and say whether to keep it.

    Returns ``doc_id``, the counts in ``COUNTS``, ``base_failed`` (under ten words, or more than a
    fifth of the words in five-word runs that repeat), ``kept``, ``log_perplexity`` and
    ``order_log_perplexity``. ``kept`` also asks that the perplexity per character lies within the band of
    the language: ``REACH`` times the distance between its quartiles beyond either, more for texts of few
    characters. The perplexity per pair of words, relative to that of the same words alone, has an upper
    bound of the same kind: ``WORD_REACH`` times the distance from its median to its upper quartile. It
    has no lower one, as copies of a text make its word order look usual. A null text
    counts as empty. Every language has a model and a band of its own, however few its texts. A text
    without a language is held against the one whose model fits it best; if no text has one, all
    count as one language. An empty table gives no rows; repeated rows are judged each.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    texts = docs.select("doc_id", "text", "lang")
    if texts.where("lang is not null").isEmpty():
        texts = texts.withColumn("lang", F.lit(""))
    counted = texts.where("lang is not null").select("text", "lang").mapInArrow(_count, "lang string, kind string, code long, n long")
    counted = counted.groupBy("lang", "kind", "code").agg(F.sum("n").alias("n"))
    smoothed = scratch.land(counted.groupBy("lang", "kind").applyInPandas(_smooth, "lang string, kind string, model binary"))
    context = docs.sparkSession.sparkContext
    models = {(r.lang, r.kind): context.broadcast(pickle.loads(r.model)) for r in smoothed.toLocalIterator()}
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in COUNTS)
    surprises = "surprise double, length long, disorder double, pairs long"
    measured = scratch.land(
        texts.mapInArrow(_measure(models), f"doc_id {kind}, model string, named boolean, {columns}, {surprises}")
    )
    for model in models.values():
        model.destroy()

    def quartiles(column: str, enough: Column) -> Column:
        return F.percentile_approx(F.when(enough, F.col(column)), [0.25, 0.5, 0.75], 10_000)

    usual = measured.where("named").groupBy(F.col("model").alias("_model")).agg(
        quartiles("surprise", F.col("length") >= SHORT).alias("q"),
        quartiles("disorder", F.col("pairs") >= FEW_PAIRS).alias("w"),
    )
    rows = measured.join(F.broadcast(usual), F.expr("model = _model"), "left")

    def room(reach: float, spread: Column, length: str, short: int) -> Column:
        return reach * F.greatest(spread, F.lit(0.02)) * (1 + F.sqrt(short / F.greatest(length, F.lit(1))))

    q, w = F.col("q"), F.col("w")
    beyond = room(REACH, q[2] - q[0], "length", SHORT)
    spelt = F.col("surprise").between(q[0] - beyond, q[2] + beyond)
    ordered = F.col("disorder") <= w[2] + room(WORD_REACH, w[2] - w[1], "pairs", FEW_PAIRS)
    inside = F.coalesce(spelt, F.lit(True)) & F.coalesce(ordered, F.lit(True))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.select(
        "doc_id",
        *COUNTS,
        failed.alias("base_failed"),
        (~failed & inside).alias("kept"),
        F.col("surprise").alias("log_perplexity"),
        F.col("disorder").alias("order_log_perplexity"),
    )
