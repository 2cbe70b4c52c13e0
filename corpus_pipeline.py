"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on all rows that the stage before it kept.
``run`` writes every stage's result as Parquet below the shared checkpoint folder and reads it back
for the next one, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketledger.llm import language_id, near_duplicates, secret_scan, sequence_packing, source_mixing
from basketledger.llm.jobs import read, tokenizer_file
from basketledger.llm.scratch import Scratch, sent_whole_if_small


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` under ids of their own, so that rows without an id, or with one in common, stay apart."""
    return docs.select(_row().alias("doc_id"), "text", "lang")


def _with_row(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each row of ``docs`` whole, as ``row``, with what ``decisions`` say of its ``key``, if anything."""
    return docs.select(F.struct("*").alias("row"), _row().alias("key")).join(decisions, "key", "left")


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told, and fill in the language of the others where it is missing."""
    scratch = Scratch(spark, "languages")
    found = language_id.document_languages(_by_row(docs), tokenizer_file("byte_bpe_50k.tiktoken"))
    found = scratch.land(found.select(F.col("doc_id").alias("key"), "lang_pred").distinct())
    unknown = docs.where("lang is null").select(_row().alias("key")).distinct()
    lost = F.col("lang_pred") == language_id.UNDETERMINED
    decisions = found.where(lost).union(found.where(~lost).join(unknown, "key", "left_semi"))
    rows = _with_row(docs, sent_whole_if_small(scratch.land(decisions))).where(~F.coalesce(lost, F.lit(False)))
    lang = F.coalesce("row.lang", "lang_pred")
    return rows.select(*[(lang if c == "lang" else F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat."""
    found = near_duplicates.near_duplicates(_by_row(docs), shingle=5, percent=80)
    rows = found.groupBy(F.col("doc_id").alias("key")).agg(F.first("kept").alias("kept"), F.count("*").alias("times"))
    marked = sent_whole_if_small(Scratch(spark, "surplus-copies").land(rows.where("not kept or times > 1")))
    rows = _with_row(docs, marked)
    single = rows.where("kept is null").select("row.*")
    return single.unionByName(rows.where("kept").dropDuplicates(["key"]).select("row.*"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by the name of their kind."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source as often as its target weight asks."""
    return source_mixing.sampled(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048 tokens."""
    return sequence_packing.packed_sequences(docs, tokenizer_file("word_bpe_49k.json"), 2048)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder`` and return the packed sequences."""
    scratch, docs = Scratch(spark, "corpus-pipeline"), read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.land(stage(spark, docs, folder))
    return docs
