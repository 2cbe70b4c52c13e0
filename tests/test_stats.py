"""t-tests against hand-worked values, and a p-value check by numerical integration."""

import math

import pytest
from pyspark.sql import functions as F

from basketledger.functions.stats import pooled, t_two_sided_p, welch
from basketledger.functions.stats import verdict_columns as result_columns


@pytest.fixture(scope="module")
def moments(spark):
    a = [1.0, 2.0, 3.0, 4.0, 5.0]
    b = [2.0, 4.0, 6.0, 8.0, 10.0, 12.0]
    df = spark.createDataFrame([("a", x) for x in a] + [("b", x) for x in b], "g string, x double")
    agg = []
    for g in ("a", "b"):
        v = F.when(F.col("g") == g, F.col("x"))
        agg += [F.count(v).alias(f"{g}_n"), F.avg(v).alias(f"{g}_m"), F.var_samp(v).alias(f"{g}_v")]
    return df.agg(*agg)


def _cols():
    return [F.col(f"{g}_{s}") for g in ("a", "b") for s in ("n", "m", "v")]


def test_welch(moments):
    r = moments.select(*result_columns(welch(*_cols()))).first()
    assert math.isclose(r.t, -2.376354, abs_tol=1e-6)
    assert math.isclose(r.dof, 6.972256, abs_tol=1e-6)
    assert math.isclose(r.p_value, 0.049284, abs_tol=1e-6)
    assert r.significant is True


def test_pooled(moments):
    r = moments.select(*result_columns(pooled(*_cols()))).first()
    assert math.isclose(r.t, -2.215647, abs_tol=1e-6)
    assert r.dof == 9
    assert math.isclose(r.p_value, 0.053946, abs_tol=1e-6)
    assert r.significant is False


def test_swapping_groups_negates_t(moments):
    c = _cols()
    swapped = c[3:] + c[:3]
    a = moments.select(*result_columns(pooled(*c))).first()
    b = moments.select(*result_columns(pooled(*swapped))).first()
    assert math.isclose(a.t, -b.t) and math.isclose(a.p_value, b.p_value)


def _p_by_simpson(t, dof, steps=4000):
    lg = math.lgamma
    c = math.exp(lg((dof + 1) / 2) - lg(dof / 2)) / math.sqrt(dof * math.pi)
    f = lambda x: c * (1 + x * x / dof) ** (-(dof + 1) / 2)
    hi = abs(t)
    h = hi / steps
    s = f(0) + f(hi) + sum((4 if i % 2 else 2) * f(i * h) for i in range(1, steps))
    return 1 - 2 * s * h / 3


@pytest.mark.parametrize("t,dof", [(0.5, 3.0), (1.7, 12.5), (2.2, 40.0), (-3.1, 7.0)])
def test_p_value_matches_integration(spark, t, dof):
    p = spark.range(1).select(t_two_sided_p(F.lit(t), F.lit(dof)).alias("p")).first().p
    assert math.isclose(p, _p_by_simpson(t, dof), abs_tol=1e-8)


def test_tests_of_small_or_even_groups_are_null(spark):
    rows = spark.createDataFrame(
        [(0, None, None), (1, 2.0, None), (3, 2.0, 0.0)], "n long, m double, v double"
    )
    for kind in (welch, pooled):
        test = kind(F.col("n"), F.col("m"), F.col("v"), F.lit(3), F.lit(2.0), F.lit(0.0))
        assert [tuple(r) for r in rows.select(*result_columns(test)).collect()] == [(None,) * 4] * 3
