"""Student's t distribution and two-sample t statistics as Spark column expressions.

The regularised incomplete beta function comes from Apache Commons Math, which ships with Spark,
so p-values stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of ``t`` under Student's t with ``dof`` degrees of freedom; null if either is."""
    p = regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5))
    return F.when(t.isNotNull() & dof.isNotNull(), p)


def welch(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column) -> dict:
    """t and Welch-Satterthwaite degrees of freedom for unequal variances."""
    q1, q2 = F.try_divide(v1, n1), F.try_divide(v2, n2)
    se = F.sqrt(q1 + q2)
    ok = (n1 >= 2) & (n2 >= 2) & (se > 0)
    t = F.when(ok, (m1 - m2) / se)
    dof = F.when(ok, (q1 + q2) * (q1 + q2) / (q1 * q1 / (n1 - 1) + q2 * q2 / (n2 - 1)))
    return {"t": t, "dof": dof}


def pooled(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column, v2: Column) -> dict:
    """t and degrees of freedom of Student's test with a pooled variance."""
    dof = n1 + n2 - 2
    vp = F.try_divide((n1 - 1) * v1 + (n2 - 1) * v2, dof)
    se = F.sqrt(vp * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    ok = (n1 >= 2) & (n2 >= 2) & (se > 0)
    return {"t": F.when(ok, (m1 - m2) / se), "dof": F.when(ok, dof.cast("double"))}


def verdict_columns(test: dict, alpha: float = 0.05) -> list[Column]:
    """``t``, ``dof``, ``p_value`` and ``significant`` columns for a test from :func:`welch` or
    :func:`pooled`."""
    p = t_two_sided_p(test["t"], test["dof"])
    return [
        test["t"].alias("t"),
        test["dof"].alias("dof"),
        p.alias("p_value"),
        (p < alpha).alias("significant"),
    ]
