"""Language identification by unigram pieces, summed over every way to cut a word into pieces.

Each language has a probability for each piece of a fixed public vocabulary. The probability of a
word is the sum, over all its segmentations into pieces, of the product of their probabilities; a
forward pass over the word gives it. Piece probabilities come from expectation maximisation on a
bounded sample of labelled texts.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketledger.llm import text_arrays as ta
from basketledger.llm.labelled import bounded_sample, held_out
from basketledger.llm.scratch import Scratch

UNDETERMINED = "und"
CELLS = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
INSIDE = re.compile(rb"[ \t\n\v\f\r]?[^ \t\n\v\f\r]+")


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a rank file (base64 piece and rank per line) that can stand in a lower-cased word.

    That leaves out capitals, and white space after the first byte. All single bytes are pieces.
    """
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    return sorted({p for p in pieces if p == p.lower() and INSIDE.fullmatch(p)} | {bytes([b]) for b in range(256)})


class Pieces:
    """A vocabulary for lookups from the last byte of a piece to its first.

    For each length it holds the sorted hashes of all endings of pieces, and the piece that each one
    is, or -1 if it only ends longer ones.
    """

    def __init__(self, pieces: list[bytes]):
        self.longest = max(map(len, pieces))
        endings: list[dict[int, int]] = [{} for _ in range(self.longest)]
        for number, piece in enumerate(pieces):
            code = 0
            for n, byte in enumerate(reversed(piece)):
                code = (code * ta.BASE + byte + 1) % 2**64
                endings[n].setdefault(code, -1)
            endings[n][code] = number
        self.endings = []
        for own in endings:
            codes = np.array(sorted(own), np.uint64)
            self.endings.append((codes, np.array([own[int(c)] for c in codes], np.int64)))

    def ending_at(self, letters: np.ndarray, end: int, first: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """All pieces that end before column ``end``, for the words from row ``first`` on.

        Yields, for each length, the rows that have such a piece, and its number.
        """
        rows = np.arange(first, len(letters))
        code = np.zeros(len(rows), np.uint64)
        for n in range(1, min(end, self.longest) + 1):
            known, numbers = self.endings[n - 1]
            code = code * np.uint64(ta.BASE) + letters[rows, end - n] + np.uint64(1)
            at = np.minimum(np.searchsorted(known, code), len(known) - 1)
            found = known[at] == code
            rows, code, number = rows[found], code[found], numbers[at[found]]
            if not len(rows):
                return
            whole = number >= 0
            yield n, rows[whole], number[whole]


def _distinct_words(buffer: np.ndarray, offsets: np.ndarray, longest: int | None = None):
    """Distinct lower-cased words as rows of bytes after a space, with where they stand.

    Returns the word number and text of every word, and groups of ``(letters, lengths, word_numbers)``
    of bounded size, shorter words first; what follows a shorter word in its row means nothing. Words
    above ``longest`` bytes count as several words.
    """
    starts, ends, texts = ta.find_words(buffer, offsets)
    if longest and len(starts):
        parts = -(-(ends - starts) // longest)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, texts = np.repeat(starts, parts) + nth * longest, np.repeat(texts, parts)
        ends = np.minimum(np.repeat(ends, parts), starts + longest)
    _, first, number = np.unique(
        ta.hash_spans(buffer, starts, ends, ta.LOWERED), return_index=True, return_inverse=True
    )
    starts, lengths = starts[first], (ends - starts)[first]
    order = np.argsort(lengths, kind="stable")
    padded = np.r_[buffer, np.zeros(lengths.max(initial=0), np.uint8)]
    groups, i = [], 0
    while i < len(order):
        shortest = lengths[order[i]]
        j = int(np.searchsorted(lengths[order], min(2 * shortest, shortest + 64), "right"))
        j = min(j, i + max(1, CELLS // int(2 * shortest)))
        own = order[i:j]
        width = lengths[own[-1]]
        letters = np.full((len(own), width + 1), 32, np.uint8)
        letters[:, 1:] = LOWER[np.lib.stride_tricks.sliding_window_view(padded, width)[starts[own]]]
        groups.append((letters, lengths[own] + 1, own))
        i = j
    return number, texts, groups


def _log_chances(letters: np.ndarray, lengths: np.ndarray, pieces: Pieces, logs: np.ndarray) -> np.ndarray:
    """Log-probability of every word in each language, summed over all its segmentations.

    ``logs`` has a row for each piece and a column for each language.
    """
    sums: list[np.ndarray | None] = [np.zeros((len(letters), logs.shape[1]))]
    total = np.zeros_like(sums[0])
    for end in range(1, letters.shape[1] + 1):
        first = int(np.searchsorted(lengths, end))
        here = np.full_like(total, -np.inf)
        for n, rows, number in pieces.ending_at(letters, end, first):
            here[rows] = np.logaddexp(here[rows], sums[end - n][rows] + logs[number])
        done = slice(first, int(np.searchsorted(lengths, end, "right")))
        total[done] = here[done]
        sums.append(here)
        if end >= pieces.longest:
            sums[end - pieces.longest] = None
    return total


def _expected_counts(letters: np.ndarray, lengths: np.ndarray, pieces: Pieces, logs: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all segmentations, by words that occur ``weight`` times."""
    ahead, steps = [np.zeros(len(letters))], []
    for end in range(1, letters.shape[1] + 1):
        steps.append(list(pieces.ending_at(letters, end, int(np.searchsorted(lengths, end)))))
        ahead.append(np.full(len(letters), -np.inf))
        for n, rows, number in steps[-1]:
            ahead[end][rows] = np.logaddexp(ahead[end][rows], ahead[end - n][rows] + logs[number])
    behind = np.where(np.arange(len(ahead))[:, None] == lengths, 0.0, -np.inf)
    total = np.stack(ahead)[lengths, np.arange(len(letters))]
    counts = np.zeros(len(logs))
    for end in range(len(steps), 0, -1):
        for n, rows, number in steps[end - 1]:
            after = behind[end][rows] + logs[number]
            behind[end - n][rows] = np.logaddexp(behind[end - n][rows], after)
            share = np.exp(ahead[end - n][rows] + after - total[rows]) * weight[rows]
            counts += np.bincount(number, share, len(counts))
    return counts


def train(
    labelled: DataFrame, vocabulary: list[bytes], per_language: int = 1500, passes: int = 2, longest_word: int = 256
) -> dict:
    """Piece probabilities per language from rows of ``(doc_id, text, lang)``.

    Learns from about ``per_language`` texts of each non-null language, in which words above
    ``longest_word`` bytes count as several; texts to identify have no such limit. The model holds one number
    per language and piece, so its size is bounded by the vocabulary, whatever the corpus.
    """
    scratch = Scratch(labelled.sparkSession, "language-id")
    sample = scratch.land(bounded_sample(labelled.where("lang is not null and text is not null"), "lang", per_language, scratch))
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    model = np.ones((len(vocabulary), len(languages))) / len(vocabulary)
    for _ in range(passes):
        counts = np.full_like(model, 0.01)
        found = sample.select("text", "lang").mapInArrow(
            _count_pieces(vocabulary, languages, np.log(model), longest_word), "lang int, piece int, n double"
        )
        total = found.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow()
        np.add.at(counts, (total["piece"].to_numpy(), total["lang"].to_numpy()), total["n"].to_numpy())
        model = counts / counts.sum(0)
    return {"languages": languages, "pieces": vocabulary, "model": model}


def _count_pieces(vocabulary: list[bytes], languages: list[str], logs: np.ndarray, longest_word: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, counts = Pieces(vocabulary), np.zeros_like(logs)
        place = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            own = np.array([place[x] for x in batch.column("lang").to_pylist()], np.int64)
            for first, end, buffer, offsets in ta.slices(batch.column("text"), ta.BLOCK):
                number, texts, groups = _distinct_words(buffer, offsets, longest_word)
                weight = np.zeros((number.max(initial=-1) + 1, len(languages)))
                np.add.at(weight, (number, own[first:end][texts]), 1)
                for letters, lengths, words in groups:
                    for k in np.flatnonzero(weight[words].any(0)):
                        used = weight[words, k] > 0
                        counts[:, k] += _expected_counts(
                            letters[used], lengths[used], pieces, logs[:, k], weight[words[used], k]
                        )
        piece, lang = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"lang": lang.astype(np.int32), "piece": piece.astype(np.int32), "n": counts[piece, lang]}
        )

    return count


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, from its whole ``text``.

    ``score`` is the probability of the language among those learned. A text that is null or has no
    letter, or a model without languages, gives ``und`` and 0. Other columns are not read; repeated
    rows give repeated results.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, pieces, chances = shared.value["languages"], Pieces(shared.value["pieces"]), np.log(shared.value["model"])
        for batch in batches:
            names, best = [], []
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            for first, end, buffer, offsets in ta.slices(batch.column("text")):
                number, texts, groups = _distinct_words(buffer, offsets)
                logs = np.zeros((number.max(initial=-1) + 1, len(languages)))
                for letters, lengths, words in groups:
                    logs[words] = _log_chances(letters, lengths, pieces, chances)
                total = np.stack([ta.per_text(x[number], texts, end - first) for x in logs.T], 1)
                share = np.exp(total - total.max(1, keepdims=True))
                sure = lettered[first:end]
                best.extend(np.where(sure, 1 / share.sum(1), 0.0))
                names.extend(languages[k] if s else UNDETERMINED for k, s in zip(total.argmax(1), sure))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(best, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    if not model["languages"]:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(
        score, f"doc_id {kind}, lang_pred string, score double"
    )


def document_languages(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out.

    Returns ``(doc_id, held_out, lang_pred, score)``.
    """
    known = docs.select("doc_id", "text", "lang").where(~held_out())
    model = train(known, read_vocabulary(vocabulary_path))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
