"""The salted lookup returns exactly the rows of a plain left join, hot keys or not."""

import pytest
from pyspark.sql import functions as F

from basketledger.operators.joins import hot_key_values, salted_lookup
from basketledger.session import row_parts


def fact_rows(hot_copies):
    # Made-up cards: card 7 is the hot one, card 9 has no dimension row, and one line has no card.
    rows = [(i, 7) for i in range(hot_copies)]
    rows += [(1000 + i, i % 5) for i in range(50)] + [(2000, 9), (2001, None)]
    return rows


@pytest.mark.parametrize("hot_copies,share", [(200, 0.3), (3, 0.3), (200, 0.0)])
def test_salted_lookup_equals_left_join(spark, hot_copies, share):
    fact = spark.createDataFrame(fact_rows(hot_copies), "line long, card long")
    dim = spark.createDataFrame([(c, f"seg{c}") for c in [0, 1, 2, 3, 4, 7]], "card long, segment string")
    got = sorted(map(tuple, salted_lookup(fact, dim, "card", F.col("line"), share=share, salts=4)
                     .select("line", "card", "segment").collect()), key=lambda r: r[0])
    want = sorted(map(tuple, fact.join(dim, "card", "left").select("line", "card", "segment").collect()),
                  key=lambda r: r[0])
    assert got == want


def test_hot_keys_are_bounded_by_share(spark):
    fact = spark.createDataFrame([(i, 7) for i in range(200)] + [(1000 + i, i % 5) for i in range(50)],
                                 "line long, card long")
    assert hot_key_values(fact, "card", 0.3) == [7]
    assert sorted(hot_key_values(fact, "card", 0.0)) == [0, 1, 2, 3, 4, 7]
    assert hot_key_values(fact, "card", 0.3, min_rows=201) == []


def test_row_parts_grow_with_the_table(spark):
    assert row_parts(spark.range(100_000), 100) == 1001
    assert row_parts(spark.range(1), 100) == spark.sparkContext.defaultParallelism
