"""Phrases of each language against a plain count over small made-up texts."""

import random
import re
from collections import Counter

import pytest

from basketledger.llm import collocations as c

DOCS = "text string, lang string, a string, key string, phrase string"


def plain_phrases(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang or "und"] += len(words)
            own.update(words[i : i + n] for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            inside = (f for q, f in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if all(100 * f < 80 * a for f in inside):
                score, _, left, right = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("seed,dense", [(0, c.DENSE), (1, 1), (2, 1)])
def test_phrases_match_a_plain_count(spark, monkeypatch, seed, dense):
    monkeypatch.setattr(c, "DENSE", dense)
    draw = random.Random(seed)
    words = ["The", "the", "a", "é b", "Ünder", "x1", "of", "to-do", "\x01", "Z"] + [f"w{i}" for i in range(30)]
    weights = [9] * 10 + [1] * 30
    rows = [(None, "en"), ("", None), (" \t,", "de"), ("only once here", "fr")]
    for _ in range(200):
        text = "".join(w + draw.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\n"]) for w in draw.choices(words, weights, k=draw.randrange(60)))
        rows.append((draw.choice(["", "New York City ", "once upon a time. "]) + text, draw.choice(["en", "en", "de", None, "und"])))
    rows += rows[5:9]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)
    found = c.collocations(docs, least=5, top=40).collect()
    assert sorted(tuple(r) for r in found) == plain_phrases(rows, 5, 40)


def test_counts_beyond_64_bit_products(spark):
    big = 4 * 10**18
    counts = [("en", "a", 1, big + 3), ("en", "b", 1, big + 8), ("en", "a b", 2, big + 1), ("en", "b a", 2, big // 3), ("en", "a b a", 3, big // 5 * 4)]
    found = c.best_phrases(
        spark.createDataFrame(counts, "lang string, phrase string, size int, a long"),
        spark.createDataFrame([("en", 5)], "lang string, n long"), 10,
    )
    score = lambda a, left, right: 2000000 * a // (left + right)
    assert {r.phrase: r.score for r in found.collect()} == {
        "a b": score(big + 1, big + 3, big + 8),
        "a b a": min(score(counts[4][3], big + 3, big // 3), score(counts[4][3], big + 1, big + 3)),
    }


def test_no_documents(spark):
    assert c.collocations(spark.createDataFrame([], DOCS)).collect() == []
