"""The corpus pipeline over small tables with odd rows, and operators on tables with clashing columns."""

import numpy as np

import corpus_pipeline
from basketledger.llm import source_mixing, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None):
    rows = [(i, t, "en", "ab"[k % 2], len(t or "")) for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    return " ".join(f"word{x}" for x in np.random.default_rng(seed).integers(0, 5000, n))


def test_one_row_of_each_group_of_copies_stays(spark):
    texts = [prose(0, 90), prose(0, 90) + " end", prose(1, 50), prose(1, 50), prose(2, 50), prose(3, 50), prose(4, 50), None]
    ids = [0, 1, 2, 2, 2, None, None, 7]
    docs = documents(spark, texts, ids).selectExpr("*", "1 as key", "2 as kept", "3 as row")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert len(kept) == 6
    assert len({r.text.removesuffix(" end") for r in kept if r.text}) == 5


def test_only_texts_without_letters_are_rejected(spark):
    docs = documents(spark, [prose(0, 9), None, "12 !", "", prose(1, 9), "..."], [0, 0, 1, None, None, 3])
    docs = docs.selectExpr("doc_id", "text", "if(doc_id is null, null, lang) as lang", "source", "n_chars", "1 as key", "2 as lang_pred")
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.lang) for r in kept.collect()) == sorted([(prose(0, 9), "en"), (prose(1, 9), "en")])


def test_pipeline_runs_from_documents_to_sequences(spark, scratch):
    texts = [prose(i, 40 + i) for i in range(60)] + [None, "", prose(5, 45), "secret=abcdefgh " + prose(99, 3000)]
    documents(spark, texts).write.parquet(f"{scratch}/full/documents.parquet")
    rows = corpus_pipeline.run(spark, f"{scratch}/full").collect()
    assert {r.doc_id for r in rows} <= {*range(60), 62, 63} and len({5, 62} & {r.doc_id for r in rows}) <= 1
    documents(spark, texts).limit(0).write.parquet(f"{scratch}/empty/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/empty").collect() == []


def test_columns_named_like_those_of_the_operators(spark):
    docs = documents(spark, [prose(i, 30) for i in range(20)]).selectExpr(
        "*", "'x' as label", "'x' as mix_copies", "'x' as mix_size", "'x' as _mix_key", "'x' as row"
    )
    assert source_mixing.sampled(docs).columns == docs.columns
    assert {r.label for r in source_mixing.sampled(docs).collect()} == {"x"}
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels).count() == 20
