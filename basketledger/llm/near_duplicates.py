"""Near-duplicate documents by word shingles: banded MinHash, sequential Bayesian pruning, exact sets.

1. Each text gets a MinHash signature of its set of word shingles. Texts with equal sets form one
   class, which its smallest ``doc_id`` stands for from here on.
2. Classes that agree in a whole band of the signature are candidates. Their signatures are compared
   batch by batch; a pair is dropped as soon as the posterior probability that its similarity
   reaches the threshold falls below ``MISS``.
3. Candidates that survive are grouped, and links inside each group are decided on the full sets.

Groups of any size are dealt into bounded cells, so no task holds a whole large group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketledger.llm import text_arrays as ta
from basketledger.llm.components import connected_components
from basketledger.llm.groups import by_cell, cells, search_components, whole_groups
from basketledger.llm.scratch import Scratch, sent_whole_if_small

BANDS = 24
ROWS = 4
BATCH = 16
MISS = 1e-6
SIGNATURES_IN_A_BLOCK = 4096
SHINGLES_IN_A_BLOCK = 400_000

_draw = np.random.default_rng(11)
_FACTORS = _draw.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_TERMS = _draw.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def text_shingles(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``n`` words, A-Z lower-cased.

    A text of fewer words has its whole sequence as one shingle; one without words has none.
    """
    for first, end, buffer, offsets in ta.slices(texts):
        starts, ends, own = ta.find_words(buffer, offsets)
        words = ta.hash_spans(buffer, starts, ends, ta.LOWERED)
        shingles, begins = ta.window_hashes(words, own, n)
        bounds = np.searchsorted(own[begins], np.arange(end - first + 1))
        word_bounds = np.searchsorted(own, np.arange(end - first + 1))
        for i in range(end - first):
            few = words[word_bounds[i] : word_bounds[i + 1]]
            if 0 < len(few) < n:
                yield ta.window_hashes(few, np.zeros(len(few), np.int64), len(few))[0]
            else:
                yield np.unique(shingles[bounds[i] : bounds[i + 1]])


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set of shingles."""
    lowest = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        lowest = np.minimum(lowest, ((short[i : i + 2048, None] ^ _TERMS) * _FACTORS).min(0))
    return lowest


def _sketch(n: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            counts, sums, folds, bands, signatures = [], [], [], [], []
            for shingles in text_shingles(batch.column("text"), n):
                low = signature(shingles)
                rows = low.reshape(BANDS, ROWS).astype(np.uint64)
                keys = band
                for k in range(ROWS):
                    keys = ta.mix(keys ^ rows[:, k]) + band
                counts.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                folds.append(np.bitwise_xor.reduce(ta.mix(shingles)))
                bands.append(keys.view(np.int64))
                signatures.append(low.astype(np.uint8).tobytes())
            flat = pa.array(np.concatenate(bands)) if bands else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(folds, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32()), flat),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "total", "fold", "bands", "signature"],
            )

    return sketch


def least_agreement(threshold: float, miss: float = MISS) -> list[tuple[int, int]]:
    """After each batch, how many signature values must agree for a pair to stay in the running.

    Returns ``(values compared, fewest that agree)``. With fewer, the posterior probability that the
    similarity reaches ``threshold`` is below ``miss`` (uniform prior). Values are compared by one
    byte, so unequal ones agree by chance once in 256 times.
    """
    similarity = (np.arange(20_000) + 0.5) / 20_000
    agree = similarity + (1 - similarity) / 256
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for a in range(n + 1):
            log = a * np.log(agree) + (n - a) * np.log1p(-agree)
            posterior = np.exp(log - log.max())
            if posterior[similarity >= threshold].sum() >= miss * posterior.sum():
                break
        out.append((n, a))
    return out


def _plausible_links(threshold: float):
    steps = least_agreement(threshold)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            ids = group.column("id").to_numpy()
            values = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                alive, agreed, done = np.arange(len(others)), np.zeros(len(others), int), 0
                for n, least in steps:
                    agreed[alive] += (values[others[alive], done:n] == values[i, done:n]).sum(1)
                    alive, done = alive[agreed[alive] >= least], n
                hit = np.zeros(len(others), bool)
                hit[alive] = True
                return hit

            yield from _links(ids, near)

    return link


def _exact_links(n: int, percent: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            ids = group.column("id").to_numpy()
            sets = list(text_shingles(group.column("text").combine_chunks(), n))
            sizes = np.array([len(s) for s in sets])
            flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
            bounds = np.r_[0, np.cumsum(sizes)]
            marked = np.zeros(flat.max(initial=0) + 1, bool)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                own = flat[bounds[i] : bounds[i + 1]]
                marked[own] = True
                width = sizes[others]
                at = np.arange(width.sum()) + np.repeat(bounds[others] - (np.cumsum(width) - width), width)
                shared = np.bincount(np.repeat(np.arange(len(others)), width), marked[flat[at]], len(others))
                marked[own] = False
                return 100 * shared >= percent * (width + sizes[i] - shared)

            yield from _links(ids, near)

    return link


def _links(ids: np.ndarray, near) -> Iterator[pa.RecordBatch]:
    for part in search_components(len(ids), near):
        if len(part) > 1:
            yield pa.RecordBatch.from_pydict({"a": ids[part], "b": np.full(len(part), ids[part].min())})


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Find documents whose sets of word shingles overlap by ``percent`` of their union or more.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for every row. ``component_id`` is the
    smallest ``doc_id`` (long) reachable over links, itself included; ``kept`` marks that document.
    Texts that are null or have no words link with nothing. Repeated rows give equal results, and
    rows that share a ``doc_id`` are one document. A row without a ``doc_id`` has no component and
    is kept. Columns other than ``doc_id`` and ``text`` are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    columns = "doc_id long, n_shingles long, total long, fold long, bands array<long>, signature binary"
    sketches = scratch.land(texts.mapInArrow(_sketch(shingle), columns))
    same = ["n_shingles", "total", "fold"]
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
    classes = scratch.land(
        classes.agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    )

    banded = classes.select("id", F.explode("bands").alias("band"))
    candidates = cells(banded, "band", "id", SIGNATURES_IN_A_BLOCK, scratch).join(classes, "id")
    survivors = by_cell(candidates.select("cell", "id", "signature")).mapInArrow(
        _plausible_links(percent / 100), "a long, b long"
    )
    groups = connected_components(survivors, scratch)

    sized = groups.join(classes.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id")
    dealt = scratch.land(cells(sized, "component", "id", SHINGLES_IN_A_BLOCK, scratch, "n_shingles").select("cell", "id"))
    members = texts.withColumnRenamed("doc_id", "id").join(sent_whole_if_small(dealt), "id")
    links = by_cell(members.select("cell", "id", "text")).mapInArrow(_exact_links(shingle, percent), "a long, b long")
    linked = connected_components(links, scratch)

    roots = scratch.land(
        classes.select(*same, "id").join(linked, "id", "left").select(*same, F.coalesce("component", "id").alias("root"))
    )
    result = sketches.select("doc_id", *same).join(roots, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"),
    )
