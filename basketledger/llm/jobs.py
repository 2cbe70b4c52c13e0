"""One job per operator over a folder of corpus tables, each returning its full result.

``folder`` holds ``documents.parquet`` and, for some jobs, ``labels.parquet`` or ``embeddings.parquet``.
Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketledger.llm import (
    benchmark_overlap,
    collocations,
    embedding_duplicates,
    language_id,
    near_duplicates,
    perplexity_rules,
    private_data,
    quality_classifier,
    secret_scan,
    sequence_packing,
    source_mixing,
    toxicity,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2, 1 takes of each document."""
    return source_mixing.mixing_report(read(spark, folder, "documents"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in every document, by pattern and by randomness."""
    return secret_scan.secret_report(read(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and the one to keep."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), shingle=4, percent=80)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    return language_id.document_languages(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as best-two-fit finds."""
    docs = read(spark, folder, "documents")
    return sequence_packing.packed_sequences(docs, tokenizer_file("word_bpe_49k.json"), 2048, keep_ids=False)


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings within a cosine of 0.9 of each other, with their groups."""
    return embedding_duplicates.near_vectors(read(spark, folder, "embeddings"), cosine=0.9)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels that are not held out."""
    return toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats, symbols and perplexity of every document, and whether it passes."""
    return perplexity_rules.quality_rules(read(spark, folder, "documents"))


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and phone numbers in every document, and words that give them away."""
    return private_data.private_report(read(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and its metadata, learned by co-training."""
    return quality_classifier.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of ten words or more of the benchmark's items."""
    return benchmark_overlap.overlap_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"), window=10)


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations.collocations(read(spark, folder, "documents"), least=30, top=2000)
