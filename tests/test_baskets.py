"""Basket mining against brute force on small baskets built here, odd rows included, and on the
sf0.001 till lines."""

import itertools
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketledger.operators import baskets, retail, segments
from basketledger.sources.tables import read_table


def brute_itemsets(sets, n, min_support):
    counts = Counter()
    for s in sets:
        items = sorted(s)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {",".join(c): v / n for c, v in counts.items() if v / n >= min_support}


def enriched_rows(spark, rows):
    return spark.createDataFrame(rows, "txn long, line_seq long, brand string, lifestage string, tier string")


# Brand names and baskets are made up; None marks a line whose product has no brand word.
ROWS = [
    (1, 1, "A", None, None), (1, 2, "B", None, None), (1, 3, "A", None, None),
    (2, 4, "B", None, None), (2, 5, "C", None, None),
    (3, 6, None, None, None),
    (4, 7, "A", None, None), (4, 8, "B", None, None), (4, 9, "C", None, None), (4, 10, "D", None, None),
    (5, 11, "C", None, None), (5, 12, "A", None, None),
    (6, 13, "B", None, None), (6, 14, "B", None, None),
]


def test_itemsets_match_brute_force(spark):
    df = enriched_rows(spark, ROWS)
    sets = {}
    for txn, _, b, _, _ in ROWS:
        sets.setdefault(txn, set())
        if b is not None:
            sets[txn].add(b)
    for support in (0.0, 0.2, 0.34, 0.5):
        got = {r.itemset: r.support for r in baskets.frequent_itemsets(baskets.item_baskets(df), support).collect()}
        want = brute_itemsets(sets.values(), len(sets), max(support, 1e-12))
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k]) for k in want)


def test_ordered_pairs_match_brute_force(spark):
    df = enriched_rows(spark, ROWS)
    want = Counter()
    by_txn = {}
    for txn, seq, b, _, _ in ROWS:
        if b is not None:
            by_txn.setdefault(txn, []).append((seq, b))
    for items in by_txn.values():
        items.sort()
        for i, j in itertools.combinations(range(len(items)), 2):
            want[(items[i][1], items[j][1])] += 1
    got = {(r.brand1, r.brand2): r.pair_count for r in baskets.ordered_pair_counts(df).collect()}
    assert got == dict(want)


def brute_ordered_pairs(rows):
    want = Counter()
    by_txn = {}
    for txn, seq, b, _, _ in rows:
        if b is not None:
            by_txn.setdefault(txn, []).append((seq, b))
    for items in by_txn.values():
        items.sort()
        for i, j in itertools.combinations(range(len(items)), 2):
            want[(items[i][1], items[j][1])] += 1
    return dict(want)


# A made-up basket 7 holding most lines, its ids scattered so that every piece of it mixes brands
# and some pieces hold none of its lines; a null-brand line sits inside it.
HOT_ROWS = ROWS + [
    (7, 100 + k * 3, "ABCD"[(k * 7) % 4] if k != 5 else None, None, None) for k in range(40)
] + [(8, 99, "D", None, None), (8, 400, "A", None, None)]


@pytest.mark.parametrize("piece_lines", [1, 4, 7, 39, 1000])
def test_ordered_pairs_split_hot_basket(spark, piece_lines):
    df = enriched_rows(spark, HOT_ROWS)
    got = {(r.brand1, r.brand2): r.pair_count
           for r in baskets.ordered_pair_counts(df, piece_lines=piece_lines).collect()}
    assert got == brute_ordered_pairs(HOT_ROWS)


def test_unordered_pairs_brute_force(spark):
    df = enriched_rows(spark, HOT_ROWS)
    sets = {}
    for txn, _, b, _, _ in HOT_ROWS:
        if b is not None:
            sets.setdefault(txn, set()).add(b)
    want = Counter()
    for s in sets.values():
        for pair in itertools.combinations(sorted(s), 2):
            want[pair] += 1
    got = {(r.brand_a, r.brand_b): (r.baskets, r.support) for r in baskets.brand_pairs_unordered(df).collect()}
    assert got == {k: (v, v / len(sets)) for k, v in want.items()}


def test_rules_are_every_split(spark):
    df = enriched_rows(spark, ROWS)
    sets = baskets.frequent_itemsets(baskets.item_baskets(df), 0.0)
    rules = baskets.association_rules(sets).collect()
    sizes = [r.size for r in sets.collect()]
    assert len(rules) == sum(2 ** k - 2 for k in sizes if k >= 2)
    support = {r.itemset: r.support for r in sets.collect()}
    lift = {(r.antecedent, r.consequent): r.lift for r in rules}
    for r in rules:
        joined = ",".join(sorted(r.antecedent.split(",") + r.consequent.split(",")))
        assert math.isclose(r.support, support[joined])
        assert math.isclose(r.confidence, support[joined] / support[r.antecedent])
        assert math.isclose(lift[(r.consequent, r.antecedent)], r.lift)


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    e = retail.enrich_transactions(read_table(spark, folder, "basket_lines"), read_table(spark, folder, "loyalty_segments"))
    return e.cache()


def test_market_itemsets_brute_force(sample):
    rows = sample.select("txn", "brand").collect()
    sets = {}
    for txn, b in rows:
        sets.setdefault(txn, set())
        if b is not None:
            sets[txn].add(b)
    got = {r.itemset: r.support for r in baskets.frequent_itemsets(baskets.item_baskets(sample), 0.001).collect()}
    want = brute_itemsets(sets.values(), len(sets), 0.001)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)


def test_superset_never_more_support(sample):
    got = {r.itemset: r.support for r in baskets.frequent_itemsets(
        baskets.item_baskets(sample, segments.is_target()), 0.001).collect()}
    for k, s in got.items():
        items = k.split(",")
        for sub in itertools.combinations(items, len(items) - 1):
            if sub:
                assert got[",".join(sub)] >= s


def test_single_brand_support_is_basket_share(sample):
    n = sample.select(F.count_distinct("txn")).first()[0]
    share = {r.brand: r.c / n for r in sample.filter(F.col("brand").isNotNull()).groupBy("brand")
             .agg(F.count_distinct("txn").alias("c")).collect()}
    got = {r.itemset: r.support for r in baskets.frequent_itemsets(baskets.item_baskets(sample), 0.0001).collect()
           if r.size == 1}
    assert got.keys() == share.keys()
    assert all(math.isclose(got[b], share[b]) for b in share)


def test_results_survive_repartitioning(sample):
    a = sorted(map(tuple, baskets.brand_pairs_unordered(sample).collect()))
    b = sorted(map(tuple, baskets.brand_pairs_unordered(sample.repartition(3)).collect()))
    assert a == b


def test_breadth_groups_lines_within_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(baskets, "row_parts", lambda table: 37)
    lines = spark.createDataFrame([(1, "A"), (1, "B"), (1, "A"), (2, None), (3, "A"), (3, None)], "txn long, brand string")
    breadth = baskets.basket_breadth(lines)
    assert {tuple(r) for r in breadth.collect()} == {(0, 1), (1, 1), (2, 1)}
    assert "RepartitionByExpression [txn#" in (plan := breadth._jdf.queryExecution().optimizedPlan().toString()) and ", 37" in plan


def test_stored_sets_give_the_same_without_moving_lines(spark):
    lines = spark.createDataFrame([(1, "A"), (1, "B"), (1, "A"), (2, None), (3, "A"), (3, None)], "txn long, brand string")
    sets = baskets.item_baskets(lines).localCheckpoint()
    for measure in (baskets.basket_breadth, baskets.brand_pairs_unordered):
        assert sorted(measure(lines, sets).collect()) == sorted(measure(lines).collect())
        assert "txn" not in measure(lines, sets)._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]


def test_ordered_pairs_move_each_line_once(spark):
    lines = spark.range(10).selectExpr("id AS line_seq", "id % 3 AS txn", "string(id % 4) AS brand")
    plan = baskets.ordered_pair_counts(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("RepartitionByExpression") == 2
