"""Numeric summaries against hand-worked values, however the rows are partitioned."""

import numpy as np
import pytest

from basketledger.operators.profiling import describe_numeric, exact_quantiles


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_numeric_summary_matches_hand_worked_values(spark, partitions):
    rows = [(1, 2.5), (2, None), (3, 7.5), (4, 2.5), (None, 2.5), (10, None)]
    df = spark.createDataFrame(rows, "n long, x double").selectExpr("*", "cast(null as double) as none")
    found = {r.column_name: tuple(r)[1:] for r in describe_numeric(df.repartition(partitions), ["n", "x", "none"]).collect()}
    assert found["n"] == (5, 4.0, pytest.approx(12.5**0.5), 1.0, 2.0, 3.0, 4.0, 10.0)
    assert found["x"] == (4, 3.75, 2.5, 2.5, 2.5, 2.5, 3.75, 7.5)
    assert found["none"] == (0, *[None] * 7)


def test_numeric_summary_of_an_empty_table(spark):
    df = spark.createDataFrame([], "n long")
    assert [tuple(r) for r in describe_numeric(df, ["n"]).collect()] == [("n", 0, *[None] * 7)]


def test_quantiles_of_many_values_are_exact(spark):
    draw = np.random.default_rng(4)
    columns = {"even": draw.random(60_000), "steps": draw.integers(0, 5, 60_000).astype(float), "steep": draw.lognormal(0, 9, 60_000)}
    rows = zip(*[c.tolist() for c in columns.values()])
    df = spark.createDataFrame(list(rows), "even double, steps double, steep double").repartition(5)
    probs = [0, 0.0001, 0.25, 1 / 3, 0.5, 0.999, 1]
    found = {(r.column_name, r.prob): r.quantile for r in exact_quantiles(df, list(columns), probs).collect()}
    assert found == {(c, p): pytest.approx(np.quantile(v, p), rel=1e-12) for c, v in columns.items() for p in probs}
