"""Near vectors against brute force, and classifiers on texts they have not learned from."""

import numpy as np

from basketledger.llm import embedding_duplicates, quality_classifier, toxicity


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "VECTORS_IN_A_BLOCK", 20)
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((8, 16))
    vectors = [(centres[i % 8] + 0.2 * draw.standard_normal(16)).tolist() for i in range(300)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, links string")
    found = {r.vec_id: r for r in embedding_duplicates.near_vectors(rows).collect()}
    unit = np.array(vectors[:305]) / np.linalg.norm(vectors[:305], axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    got = np.array([found[i].n_links for i in range(305)])
    assert (got <= near.sum(1)).all() and got.sum() >= 0.97 * near.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(305, len(vectors)))
    assert found[300].component_id == found[0].component_id and not found[300].kept
    assert embedding_duplicates.near_vectors(rows.limit(0)).collect() == []


def test_estimates_are_unbiased_and_bounded():
    draw = np.random.default_rng(5)
    unit = draw.standard_normal((400, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    turned = unit @ embedding_duplicates.rotations(32, 4)
    signs = np.where(turned > 0, 1.0, -1.0)
    found, spread = embedding_duplicates.estimate(unit, turned, signs, np.abs(turned).sum(2) / np.sqrt(32))
    error = (found - unit @ unit.T)[~np.eye(400, dtype=bool)]
    assert abs(error.mean()) < 0.002
    assert (np.abs(error) < 5 * spread[~np.eye(400, dtype=bool)]).all()


def _labelled(spark, bad: str, column: str):
    """Made-up texts; those labelled 1 hold one word that others lack, or the other way round."""
    draw = np.random.default_rng(8)
    texts = [" ".join(draw.choice(["tree", "lake", "road", "wind", "stone"], 20)) for _ in range(300)]
    texts = [f"{t} {bad} {t}" if i % 3 == 0 else t for i, t in enumerate(texts)] + [None, ""]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    labels = [(i, int(i % 3 == 0)) for i in range(250)] + [(299, None)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        spark.createDataFrame(labels, f"doc_id long, {column} int"),
    )


def test_toxicity_of_unseen_texts(spark):
    docs, labels = _labelled(spark, "dimwit", "toxic")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == 302 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == int(r.doc_id % 3 == 0) for r in rows if r.doc_id < 300)
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_quality_of_unseen_texts(spark):
    docs, labels = _labelled(spark, "A. B. C. D.", "quality")
    rows = quality_classifier.score_quality(docs, labels).collect()
    right = [r.predicted == int(r.doc_id % 3 == 0) for r in rows if r.doc_id < 300]
    assert len(rows) == 302 and np.mean(right) > 0.98
    assert {r.score for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    strange = labels.withColumn("doc_id", labels["doc_id"] + 1000)
    assert {r.score for r in quality_classifier.score_quality(docs, strange).collect()} == {0.5}
    assert quality_classifier.score_quality(docs.limit(0), labels).collect() == []
