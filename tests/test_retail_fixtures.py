"""Hand-worked till lines (made up for the test): eight lines over five baskets and four cards."""

import math

import pytest
from pyspark.sql import functions as F

from basketledger.functions.text import brand, pack_size
from basketledger.operators import baskets, retail, segments
from basketledger.sources.schemas import BASKET_LINES, LOYALTY_SEGMENTS
from decimal import Decimal

LINES = [
    (1, 43457, 1, 1, 10, 1, "Kettle Sea Salt 175g", 2, Decimal("10.00")),
    (2, 43457, 1, 1, 10, 2, "Doritos Corn Chips 170g", 1, Decimal("4.00")),
    (3, 43458, 1, 2, 11, 3, "Doritos Salsa Mild 300g", 1, Decimal("3.00")),
    (4, 43458, 1, 2, 11, 1, "Kettle Sea Salt 175g", 1, Decimal("5.00")),
    (5, 43460, 1, 1, 12, 4, "Red Rock S/Cream 150g", 2, Decimal("6.00")),
    (6, 43460, 1, 1, 12, 5, "RRD Lime & Pepper 165g", 1, Decimal("3.00")),
    (7, 43460, 1, 3, 13, 6, "Smith Original 330g", 200, Decimal("600.00")),
    (8, 43460, 1, 4, 14, 7, "WW Plain 200g", 1, Decimal("2.00")),
]
SEGMENTS = [
    (1, "YOUNG SINGLES/COUPLES", "Mainstream"),
    (2, "RETIREES", "Mainstream"),
    (3, "OLDER FAMILIES", "Premium"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, BASKET_LINES)


@pytest.fixture(scope="module")
def enriched(spark, lines):
    return retail.enrich_transactions(lines, spark.createDataFrame(SEGMENTS, LOYALTY_SEGMENTS))


def test_pack_size_and_brand(lines):
    rows = lines.orderBy("line_seq").select(pack_size(F.col("prod_name")), brand(F.col("prod_name"))).collect()
    assert [r[0] for r in rows] == [175, 170, 300, 175, 150, 165, 330, 200]
    assert [r[1] for r in rows] == ["Kettle", "Doritos", "Doritos", "Kettle", "RRD", "RRD", "Smiths", "Woolworths"]


def test_cleaning_removes_salsa_and_bulk_buyer(lines):
    kept = {r.line_seq for r in retail.clean_transactions(lines).collect()}
    assert kept == {1, 2, 4, 5, 6, 8}
    assert {r.line_seq for r in retail.outlier_history(lines).collect()} == {7}


def test_daily_series_zero_fills(lines):
    days = retail.daily_transactions(retail.clean_transactions(lines), "2018-12-23", "2018-12-26").orderBy("sale_date")
    assert [r.lines for r in days.collect()] == [2, 1, 0, 3]


def test_segment_measures(enriched):
    rows = {(r.lifestage, r.tier): r for r in segments.segment_summary(enriched).collect()}
    assert len(rows) == 3
    t = rows[("YOUNG SINGLES/COUPLES", "Mainstream")]
    assert (t.sales, t.customers, t.avg_units, t.avg_unit_price, t.avg_pack_size) == (Decimal("23.00"), 1, 1.5, 3.75, 165.0)


def test_brand_affinity(enriched):
    rows = {r.brand: r.affinity for r in segments.brand_affinity(enriched).collect()}
    assert rows.keys() == {"RRD", "Doritos", "Kettle"}
    assert math.isclose(rows["RRD"], 0.25) and abs(rows["Doritos"]) < 1e-12 and abs(rows["Kettle"]) < 1e-12


def test_basket_breadth_and_pairs(enriched):
    assert {r.brands: r.baskets for r in baskets.basket_breadth(enriched).collect()} == {1: 3, 2: 2}
    pairs = {(r.brand1, r.brand2): r.pair_count for r in baskets.ordered_pair_counts(enriched).collect()}
    assert pairs.keys() == {("Kettle", "Doritos"), ("Doritos", "Kettle"), ("RRD", "RRD")}
    top = baskets.brand_pairs(enriched).collect()
    assert all(r.pair_count == 1 and math.isclose(r.support, 0.125) for r in top)


def test_itemsets_and_rules(enriched):
    sets = baskets.frequent_itemsets(baskets.item_baskets(enriched), 0.4)
    got = {r.itemset: r.support for r in sets.collect()}
    assert got == {"Doritos": 0.4, "Kettle": 0.4, "Doritos,Kettle": 0.4}
    rules = baskets.association_rules(sets).collect()
    assert len(rules) == 2
    for r in rules:
        assert math.isclose(r.confidence, 1.0) and math.isclose(r.lift, 2.5)
        assert math.isclose(r.leverage, 0.24) and r.conviction is None


def test_pack_size_comparison_reference_rest(enriched):
    r = segments.pack_size_comparison(enriched).first()
    assert (r.mean_target, r.mean_rest) == (165.0, 265.0)


def test_histogram_of_one_value_fills_the_first_bin(spark):
    rows = retail.histogram(spark.createDataFrame([(175,)] * 4, "size int"), "size", 5).collect()
    assert {r.bin: r.lines for r in rows} == {1: 4, 2: 0, 3: 0, 4: 0, 5: 0}


def test_words_with_a_line_break_are_not_counted(spark):
    rows = retail.word_frequencies(spark.createDataFrame([("abc abc\n d1",)], "prod_name string")).collect()
    assert [(r.word, r.occurrences) for r in rows] == [("abc", 1)]


def test_pack_size_density_by_hand(spark):
    sizes = [150, 150, 175, 330]
    lines = spark.createDataFrame(
        [("YOUNG SINGLES/COUPLES", "Mainstream", s) for s in sizes], "lifestage string, tier string, pack_size int"
    )
    mean = sum(sizes) / 4
    h = math.sqrt(sum((s - mean) ** 2 for s in sizes) / 3) * 4**-0.2
    rows = segments.pack_size_density(lines, 5).orderBy("point").collect()
    assert [r.x for r in rows] == pytest.approx([150 - 3 * h + i * (180 + 6 * h) / 4 for i in range(5)])
    kernel = [sum(math.exp(-0.5 * ((r.x - s) / h) ** 2) for s in sizes) for r in rows]
    assert [r.density for r in rows] == pytest.approx([k / (4 * h * math.sqrt(2 * math.pi)) for k in kernel])
