"""Benchmark passages in documents, against plain searches over small made-up texts."""

import hashlib
import random
import re

import pytest

from basketledger.llm import benchmark_overlap
from basketledger.llm.benchmark_overlap import overlap_report, remove_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, row string, hits string, n_words long"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_report(texts, items, window):
    out = []
    for i, text in enumerate(texts):
        own, hit, ids = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            n = min(len(w), window)
            wanted = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k : k + n]) in wanted:
                    hit.update(range(k, k + n))
                    ids.add(item)
        named = ",".join(sorted(str(x) for x in ids if x is not None))
        n_items = len(ids - {None})
        out.append((i, len(own), len(hit), n_items, hashlib.sha256(named.encode()).hexdigest(), bool(hit)))
    return out


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 0) for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("seed,letters,block", [(0, "abc", 10**6), (1, "abcdefghijklmno", 10**6), (2, "abcdé", 150)])
def test_report_matches_a_plain_search(spark, monkeypatch, seed, letters, block):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_CHARACTERS", block)
    draw = random.Random(seed)
    text = lambda n: "".join(draw.choice([c, c.upper()]) + draw.choice([" ", ", ", "\n"]) for c in draw.choices(letters, k=n))
    items = [(i % 25, text(draw.choice([0, 3, 5, 6, 12, 30]))) for i in range(30)] + [(9, None), (None, text(8))]
    texts = [None, "", " .,", "A", text(3000)]
    for _ in range(60):
        part = draw.choice(items)[1] or ""
        texts.append(text(draw.randrange(20)) + part[draw.randrange(9) :] + text(draw.randrange(5)))
    found = overlap_report(documents(spark, texts), spark.createDataFrame(items * 2, "item_id long, text string"), window=6)
    assert sorted(tuple(r) for r in found.collect()) == plain_report(texts, items, 6)


def test_long_repeats_of_an_item(spark):
    item = " ".join(f"w{k}" for k in range(40))
    texts = [f"{item} " * 2000 + "end", f"start {item[3:]}", "w0 w1 w2 w3 w4 w5 w6 w7 w8 x w9"]
    found = overlap_report(documents(spark, texts), spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert [r.n_hit for r in found.orderBy("doc_id").collect()] == [80_000, 39, 0]


def test_passages_are_cut_and_mostly_copied_documents_go(spark):
    item = "One two, three four: five six?"
    texts = [f"Before all. {item} And then after it all there's more.", item, "one two three", None, f"a b c d e f {item}"]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = remove_benchmark_text(documents(spark, texts), items, window=5)
    assert left.columns == documents(spark, texts).columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        0: "Before all. ? And then after it all there's more.", 2: "one two three", 3: None, 4: "a b c d e f ?",
    }


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in overlap_report(documents(spark, ["a b"]), nothing).collect()] == [(0, 2, 0, 0)]
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert overlap_report(documents(spark, []), items).collect() == []
