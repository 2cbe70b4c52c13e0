"""Pack tokenised documents into training sequences of a fixed length, by best-two-fit.

A sequence takes the longest document left, then again and again the longest that still fits. Then
its shortest document makes way for two that fill the gap more tightly, where there are such.

Documents are dealt at random into shards of some thousands, which are packed side by side. Each
shard leaves about one sequence partly empty, which is a small share of its thousands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketledger.llm import text_arrays as ta
from basketledger.llm.groups import whole_groups
from basketledger.llm.scratch import Scratch

SHARD = 8192
CACHED_WORDS = 1_000_000


class WordEncoder:
    """Token ids of texts, where every distinct word goes through the tokenizer only once.

    For tokenizers that never join text across white space.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found, sizes = [self.ids], []
        for i in range(0, len(words), 4096):
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(words[i : i + 4096], add_special_tokens=False)]
            sizes.extend(map(len, ids))
            found.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        sizes = np.array(sizes, np.int64)
        place = np.searchsorted(self.hashes, hashes)
        self.at = np.insert(self.at, place, len(self.ids) + np.cumsum(sizes) - sizes)
        self.hashes, self.sizes = np.insert(self.hashes, place, hashes), np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate(found)

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.arange(len(hashes))
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[place] != hashes)

    def encode(self, buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        starts, ends, texts = ta.find_words(buffer, offsets)
        hashes, first, number = np.unique(ta.hash_spans(buffer, starts, ends), return_index=True, return_inverse=True)
        new = self._unknown(hashes)
        if len(self.hashes) + len(new) > CACHED_WORDS:
            # All words of these texts are new again, also those known until now.
            self._forget()
            new = np.arange(len(hashes))
        if len(new):
            text = buffer.tobytes()
            own = first[new]
            self._learn(hashes[new], [text[a:b].decode() for a, b in zip(starts[own], ends[own])])
        place = np.searchsorted(self.hashes, hashes)[number]
        sizes = self.sizes[place]
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(self.at[place] - before, sizes)]
        return ids, np.bincount(texts, sizes, len(offsets) - 1).astype(np.int64)


@lru_cache(maxsize=1)
def _encoder(path: str, changed: int) -> WordEncoder:
    return WordEncoder(path)


def word_encoder(path: str) -> WordEncoder:
    """The encoder of the tokenizer file at ``path``, with the words that this Python worker has met so far."""
    return _encoder(path, os.stat(path).st_mtime_ns)


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Tokenise every text, close it with ``end_id``, and cut what is longer than ``length``.

    Returns ``(doc_id, piece, start, length, ids_crc32)`` and, with ``keep_ids``, ``token_ids``. A null
    text is empty: its only token is ``end_id``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first, end, buffer, offsets in ta.slices(batch.column("text"), ta.BLOCK):
                ids, sizes = encoder.encode(buffer, offsets)
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                pieces = -(-sizes // length)
                own = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(own)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                width = np.minimum(sizes[own] - start, length)
                bounds = np.r_[0, np.cumsum(width)]
                columns = {
                    "doc_id": batch.column("doc_id").take(pa.array(own + first)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(width, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64()),
                }
                if keep_ids:
                    columns["token_ids"] = pa.ListArray.from_arrays(
                        pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))
                    )
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(cut, columns + ", token_ids array<int>" * keep_ids)


def best_two_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each of ``lengths``, none above ``room``."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=room + 1)
    ends = np.cumsum(counts)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    sizes = np.arange(room + 1)
    number, left = 0, len(lengths)
    while left:
        fits = np.maximum.accumulate(np.where(counts > 0, sizes, 0))
        chosen, gap = [], room
        while size := int(fits[gap]):
            if not counts[size]:
                fits = np.maximum.accumulate(np.where(counts > 0, sizes, 0))
                continue
            take = min(int(counts[size]), gap // size)
            counts[size] -= take
            chosen += [size] * take
            gap -= take * size
        if gap and len(chosen) > 1:
            least = chosen[-1]
            space = gap + least
            fits = np.maximum.accumulate(np.where(counts > 0, sizes, 0))
            one = np.flatnonzero(counts[: space + 1])
            two = fits[space - one]
            good = (two > 0) & ((one != two) | (counts[one] > 1))
            both = np.where(good, one + two, 0)
            if len(both) and both.max() > least:
                best = int(both.argmax())
                chosen[-1:] = [int(one[best]), int(two[best])]
                counts[least] += 1
                counts[one[best]] -= 1
                counts[two[best]] -= 1
        at = 0
        for size in chosen:
            ends[size] -= 1
            item = order[ends[size]]
            sequence[item], offset[item] = number, at
            at += size
        number, left = number + 1, left - len(chosen)
    return sequence, offset


def pack(pieces: DataFrame, room: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``token_pieces``.

    Pieces in a sequence follow each other without gaps from offset 0. ``pieces`` is read twice, so
    it should be a written table.
    """
    shards = max(1, -(-pieces.count() // SHARD))
    names = pieces.columns

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "_shard"):
            shard = group.column("_shard")[0].as_py()
            sequence, offset = best_two_fit(group.column("length").to_numpy(), room)
            group = group.select(names).append_column("sequence_id", pa.array(sequence + (shard << 32)))
            yield from group.append_column("offset", pa.array(offset)).to_batches()

    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (
        dealt.repartition(shards, "_shard")
        .sortWithinPartitions("_shard")
        .mapInArrow(place, f"{schema}, sequence_id long, offset long")
    )


def packed_sequences(docs: DataFrame, tokenizer: str, room: int = 2048, keep_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``room`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every machine can read. Columns other than
    ``doc_id`` and ``text`` are not read; repeated rows are packed as often as they come.
    """
    scratch = Scratch(docs.sparkSession, "sequence-packing")
    return pack(scratch.land(token_pieces(docs, tokenizer, room, keep_ids=keep_ids)), room)
