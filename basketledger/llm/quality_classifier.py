"""Document quality by co-training: one classifier reads the text, another only the metadata.

Both start from the same labelled documents. In each round, either labels the unlabelled documents
that it is surest of, and the other learns from them as well. At the end a third model, fitted on
labelled documents that neither has learned from, weighs and calibrates the two opinions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketledger.llm import text_arrays as ta
from basketledger.llm.labelled import bounded_sample, held_out
from basketledger.llm.scratch import Scratch
from basketledger.llm.text_features import FORM, form

ROUNDS = 2
SURE = 0.97


def _content(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.zeros((0, len(FORM)))] + [form(b, o) for _, _, b, o in ta.slices(batch.column("text"))]
        flat = np.sqrt(np.concatenate(rows))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * len(FORM), pa.int32()), pa.array(flat.ravel()))
        others = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + [lists], names=[*others, "content"])


def _views(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the two views: ``content`` of the text, and ``source``, ``lang`` and ``size``."""
    size = F.log1p(F.greatest(F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0)), F.lit(0.0)))
    known = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in ("source", "lang")]
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", *known, size.alias("size")).mapInArrow(
        _content, f"doc_id {kind}, source string, lang string, size double, content array<double>"
    )
    return rows.withColumn("content", array_to_vector("content"))


def _opinion(model, rows: DataFrame, name: str) -> DataFrame:
    found = model.transform(rows).withColumn(name, vector_to_array("probability")[1])
    return found.select(*rows.columns, name)


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = 6000) -> DataFrame:
    """Score every row of ``docs`` from 0 (poor) to 1 (good).

    ``docs`` has ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``; ``labels`` has ``doc_id`` and
    ``quality``, 0 or 1. Learns from at most about ``per_label`` labelled documents of each kind, and from
    all others that either view is sure of, but from none held out. Returns ``(doc_id, held_out,
    content_score, metadata_score, score, predicted)`` per row. Nulls count as empty texts and as a
    source or language of their own. Repeated rows have equal scores, and an empty table gives no rows.
    Unless documents of both kinds are labelled, every score is 0.5.
    """
    scratch = Scratch(docs.sparkSession, "quality-classifier")
    known = labels.where(~held_out()).where("quality in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label"))
    chosen = scratch.land(bounded_sample(known.distinct(), "label", per_label, scratch, "_id"))
    views = scratch.land(_views(docs))
    labelled = scratch.land(views.join(F.broadcast(chosen), F.expr("doc_id = _id")).drop("_id"))
    both_kinds = lambda rows: rows.select("label").distinct().count() == 2
    if not both_kinds(labelled):
        even = [F.lit(0.5).alias(c) for c in ("content_score", "metadata_score", "score")]
        return docs.select("doc_id", held_out().alias("held_out"), *even, F.lit(1).alias("predicted"))
    others = scratch.land(views.where(~held_out()).join(F.broadcast(chosen), F.expr("doc_id = _id"), "left_anti"))
    judges = F.pmod(F.xxhash64("doc_id", F.lit("judge")), F.lit(3)) == 0
    learned, judged = (rows if both_kinds(rows) else labelled for rows in (labelled.where(~judges), labelled.where(judges)))

    logistic = dict(labelCol="label", regParam=0.001, maxIter=40)
    text_model = LogisticRegression(featuresCol="content", **logistic)
    hasher = FeatureHasher(inputCols=["source", "lang", "size"], outputCol="metadata", numFeatures=4096)
    page_model = Pipeline(stages=[hasher, LogisticRegression(featuresCol="metadata", **logistic)])

    for_text = for_page = learned
    for turn in range(ROUNDS + 1):
        text, page = text_model.fit(for_text), page_model.fit(for_page)
        if turn < ROUNDS:
            by_text, by_page = _opinion(text, others, "p"), _opinion(page, others, "p")
            sure = lambda rows: rows.where((F.col("p") >= SURE) | (F.col("p") <= 1 - SURE))
            taught = lambda rows: sure(rows).withColumn("label", F.round("p")).drop("p")
            for_text = scratch.land(learned.unionByName(taught(by_page)))
            for_page = scratch.land(learned.unionByName(taught(by_text)))

    logit = lambda p: F.log((F.col(p) + 1e-6) / (1 - F.col(p) + 1e-6))
    both = lambda rows: _opinion(page, _opinion(text, rows, "content_score"), "metadata_score").withColumns(
        {"_text": logit("content_score"), "_page": logit("metadata_score")}
    )
    joint = VectorAssembler(inputCols=["_text", "_page"], outputCol="opinions")
    final = Pipeline(stages=[joint, LogisticRegression(featuresCol="opinions", **logistic)])
    model = final.fit(both(judged))
    scored = _opinion(model, both(views), "score")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "content_score",
        "metadata_score",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
