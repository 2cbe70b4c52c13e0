"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned: words, and beginnings of words for insults that take endings, which labelled
toxic texts use far more often than others. Features are the density of such words, also when spelled
with digits and symbols for letters, how often they stand close to a word for "you", and the outer
form of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketledger.llm import text_arrays as ta
from basketledger.llm.labelled import bounded_sample, held_out
from basketledger.llm.scratch import Scratch
from basketledger.llm.text_features import FORM, form

SPLIT = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
BREAKS = ta.byte_set(bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
YOU = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos usted tus vosotros"
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
NEAR = 5
STEM = 4
FEATURES = ["insults", "stems", "density", "disguised", "addressed", *FORM]

_SEEN_THROUGH = ta.LOWERED.copy()
for _sign, _letter in LOOKALIKES.items():
    _SEEN_THROUGH[ord(_sign)] = ta.LOWERED[ord(_letter)]


def hash_words(words: list[str]) -> np.ndarray:
    """Sorted hashes of words, as ``hash_spans`` gives them in a text."""
    parts = [w.encode() for w in words]
    ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64) - 1
    buffer = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    return np.sort(ta.hash_spans(buffer, np.r_[0, ends[:-1] + 1][: len(parts)], ends, ta.LOWERED))


def learn_lexicon(
    sample: DataFrame, stems: bool = False, most: int = 20_000, least_texts: int = 4, odds: float = 20.0
) -> list[str]:
    """Words that toxic texts of ``(text, label)`` contain at least ``odds`` times as often as others.

    With ``stems``, the first ``STEM`` letters of longer words instead.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.split(lower, SPLIT)
    if stems:
        words = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.substring(w, 1, STEM))
    rows = sample.select("label", F.explode(F.array_distinct(words)).alias("word")).where("word <> ''")
    totals = {r.label: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    counts = rows.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    ratio = (F.col("toxic") / totals.get(1, 1)) / ((F.col("all") - F.col("toxic") + 0.5) / totals.get(0, 1))
    found = counts.where(F.col("toxic") >= least_texts).withColumn("ratio", ratio).where(F.col("ratio") >= odds)
    return [r.word for r in found.orderBy(F.desc("toxic"), "word").limit(most).collect()]


def stem_ends(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the first ``STEM`` letters of each word end."""
    letters = np.r_[np.flatnonzero((buffer & 0xC0) != 0x80), np.full(STEM, len(buffer))]
    return np.minimum(ends, letters[np.searchsorted(letters, starts) + STEM])


def describe(rows: DataFrame, lexicon: list[str], stems: list[str]) -> DataFrame:
    """Replace ``text`` by ``features``, an array in the order of ``FEATURES``."""
    insults, beginnings, you = hash_words(lexicon), hash_words(stems), hash_words(YOU.split())
    others = [c for c in rows.columns if c != "text"]

    def known(hashes: np.ndarray, among: np.ndarray) -> np.ndarray:
        if not len(among):
            return np.zeros(len(hashes), bool)
        return among[np.minimum(np.searchsorted(among, hashes), len(among) - 1)] == hashes

    def features(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        starts, ends, texts = ta.find_words(buffer, offsets, BREAKS)
        hashes = ta.hash_spans(buffer, starts, ends, ta.LOWERED)
        stem = stem_ends(buffer, starts, ends)
        begun = known(ta.hash_spans(buffer, starts, stem, ta.LOWERED), beginnings) & (stem < ends)
        hit = known(hashes, insults) | begun
        at, to = np.flatnonzero(hit), np.flatnonzero(known(hashes, you))
        close = np.zeros(len(at), bool)
        if len(to):
            place = np.searchsorted(to, at)
            for side in (np.minimum(place, len(to) - 1), np.maximum(place - 1, 0)):
                close |= (np.abs(to[side] - at) <= NEAR) & (texts[to[side]] == texts[at])
        whole = ta.find_words(buffer, offsets)
        seen = known(ta.hash_spans(buffer, whole[0], whole[1], _SEEN_THROUGH), insults)
        seen &= ~known(ta.hash_spans(buffer, whole[0], whole[1], ta.LOWERED), insults)
        insulting = np.bincount(texts, hit, n)
        words = np.maximum(np.bincount(texts, minlength=n), 1)
        columns = [np.log1p(insulting), np.log1p(np.bincount(texts, begun, n)), insulting / words, np.log1p(np.bincount(whole[2], seen, n))]
        return np.c_[np.stack([*columns, np.bincount(texts[at], close, n)], 1), form(buffer, offsets)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(buffer, offsets) for _, _, buffer, offsets in ta.slices(batch.column("text"))]
            flat = np.concatenate(found) if found else np.zeros((0, len(FEATURES)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * len(FEATURES), pa.int32()), pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + [lists], names=[*others, "features"])

    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.select(*others, "text").mapInArrow(run, f"{schema}, features array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 8000) -> DataFrame:
    """Score every text of ``docs`` from 0 to 1; higher means more likely toxic.

    Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of documents that are not held out, at most
    about ``per_label`` of each kind; a third of those calibrates the scores. Returns ``(doc_id,
    held_out, score, predicted)`` per row. A null text is scored as an empty one. Without labels of
    both kinds every score is 0. Only ``doc_id`` and ``text`` are read.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    known = labels.where(~held_out()).where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").alias("label"))
    sample = bounded_sample(known.distinct(), "label", per_label, scratch, "_id")
    texts = docs.select("doc_id", "text")
    sample = scratch.land(texts.join(F.broadcast(sample), F.expr("doc_id = _id")).drop("_id"))
    if sample.select("label").distinct().count() < 2:
        return texts.select("doc_id", held_out().alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(3)) == 0
    lexicon = [learn_lexicon(sample.where(~calibrates), stems) for stems in (False, True)]
    rows = scratch.land(describe(sample, *lexicon))
    rows = rows.withColumn("vector", array_to_vector("features")).withColumn("label", F.col("label").cast("double"))
    trees = GBTClassifier(featuresCol="vector", maxDepth=3, maxIter=12, stepSize=0.3, seed=1, checkpointInterval=-1)
    model = trees.fit(rows.where(~calibrates))

    def raw(frame: DataFrame) -> DataFrame:
        return model.transform(frame).withColumn("raw", vector_to_array("probability")[1])

    held = raw(rows.where(calibrates))
    if held.isEmpty():
        held = raw(rows)
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(held)
    described = describe(texts, *lexicon).withColumn("vector", array_to_vector("features"))
    scored = isotonic.transform(raw(described).select("doc_id", "raw"))
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.98 * F.col("calibrated") + 0.02 * F.col("raw")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )
