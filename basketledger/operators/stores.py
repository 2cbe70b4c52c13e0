"""Stores compared with each other and with themselves: control stores, the uplift of a sales trial, and
unusual days. A control store is the one whose monthly sales move most like a store's own.

The till lines shrink to one row per store in a single aggregation. Stores are then compared in
blocks, each pair of blocks in its own task, and only the best match of a store leaves a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketledger.functions.dates import as_date, month_diff
from basketledger.operators.retail import YEAR_END, YEAR_START

STORES_IN_A_BLOCK = 1024
# Correlations that agree to this many decimals count as equal.
DECIMALS = 9
# The trading months, counted from the first, that come before a trial and that it takes.
BASELINE_MONTHS, TRIAL_MONTHS = 7, 3
# Scales the median distance from the median to the standard deviation of normal values.
SPREAD_TO_DEVIATION = 1.4826
UNUSUAL_SCORE = 3.5


def sales_histories(clean: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """``history``, the sales of each month of ``start..end`` (0 if none), and their sum per store."""
    months = 12 * (end.year - start.year) + end.month - start.month + 1
    month = month_diff(as_date(start), F.col("sale_date"))
    sales = [F.coalesce(F.sum(F.when(month == m, F.col("tot_sales"))), F.lit(0)) for m in range(months)]
    return (
        clean.filter(F.col("sale_date").between(as_date(start), as_date(end)))
        .groupBy("store_nbr")
        .agg(F.array(*sales).alias("history"), F.coalesce(F.sum("tot_sales"), F.lit(0)).alias("sales"))
    )


def _shapes(histories: pd.Series) -> np.ndarray:
    rows = np.stack(histories.to_numpy()).astype(float)
    rows -= rows.mean(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best_matches(stores: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    columns = ["store_nbr", "control_store", "correlation", "control_sales"]
    if stores.empty or others.empty:
        return pd.DataFrame(columns=columns)
    others = others.sort_values("store_nbr")  # the first of equal matches is the smallest number
    found = _shapes(stores["history"]) @ _shapes(others["history"]).T
    ranked = np.round(found, DECIMALS)
    ranked[stores["store_nbr"].to_numpy()[:, None] == others["store_nbr"].to_numpy()] = -np.inf
    best = ranked.argmax(1)
    rows = np.arange(len(stores))
    control = others.iloc[best]
    matches = pd.DataFrame(
        dict(zip(columns, (stores["store_nbr"].to_numpy(), control["store_nbr"].to_numpy(), found[rows, best],
                           control["sales"].to_numpy())))
    )
    return matches[np.isfinite(ranked[rows, best])]


def control_stores(histories: DataFrame, stores_in_a_block: int = STORES_IN_A_BLOCK) -> DataFrame:
    """The best control of every store of :func:`sales_histories`, its correlation and relative size.

    ``histories`` is read several times, so pass a landed table. Stores without a varying history
    have no control and serve as none.
    """
    varying = histories.filter(F.array_min("history") < F.array_max("history")).select(
        "store_nbr", F.col("history").cast("array<double>").alias("history"), F.col("sales").cast("double").alias("sales")
    )
    blocks = 1 + varying.count() // stores_in_a_block
    own = F.pmod(F.xxhash64("store_nbr"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    stores = varying.select("*", own.alias("block")).select("*", every.alias("other_block"))
    others = varying.select("*", own.alias("other_block")).select("*", every.alias("block"))
    matches = (
        stores.groupBy("block", "other_block")
        .cogroup(others.groupBy("block", "other_block"))
        .applyInPandas(_best_matches, "store_nbr int, control_store int, correlation double, control_sales double")
    )
    first = F.struct((-F.round("correlation", DECIMALS)).alias("order"), "control_store", "correlation", "control_sales")
    best = matches.groupBy("store_nbr").agg(F.min(first).alias("best"))
    return histories.join(best, "store_nbr", "left").select(
        "store_nbr",
        "best.control_store",
        "best.correlation",
        F.when(F.col("sales") != 0, F.col("best.control_sales") / F.col("sales").cast("double")).alias("sales_ratio"),
    )


def trial_uplift(histories: DataFrame, baseline: int = BASELINE_MONTHS, trial: int = TRIAL_MONTHS) -> DataFrame:
    """How far each store's sales in the trial months lie above what its control leads one to expect.

    ``histories`` is a landed table of :func:`sales_histories`. The control is chosen by the first ``baseline``
    months; the trial takes the ``trial`` months after them. Every store is judged as if it had run the
    trial: ``chance`` is the share of stores whose uplift is at least as far from 0.
    """
    total = lambda months: F.aggregate(months, F.lit(0).cast("decimal(22,2)"), lambda a, b: (a + b).cast("decimal(22,2)"))
    before = F.slice("history", 1, baseline)
    rows = histories.select(
        "store_nbr", before.alias("history"), total(before).alias("sales"), total(F.slice("history", baseline + 1, trial)).alias("in_trial")
    )
    controls = control_stores(rows).select("store_nbr", "control_store")
    others = rows.select(F.col("store_nbr").alias("control_store"), F.col("sales").alias("control_sales"), F.col("in_trial").alias("control_in_trial"))
    double = lambda c: F.col(c).cast("double")
    expected = F.try_divide(double("control_in_trial") * double("sales"), double("control_sales"))
    judged = (
        rows.join(controls, "store_nbr")
        .join(others, "control_store", "left")
        .withColumn("expected", expected)
        .withColumn("uplift", F.try_divide(double("in_trial"), F.col("expected")) - 1)
    )
    # One row per store: small enough to rank in one task.
    farthest = Window.partitionBy(F.col("uplift").isNull()).orderBy(F.round(F.abs("uplift"), DECIMALS).desc())
    return judged.select(
        "store_nbr", "control_store", F.col("in_trial").alias("sales"), "expected", "uplift",
        F.when(F.col("uplift").isNotNull(), F.cume_dist().over(farthest)).alias("chance"),
    )


def unusual_store_days(days: DataFrame) -> DataFrame:
    """Days on which a store had far fewer or more ``baskets`` than usual for that weekday.

    The usual number and the spread around it are medians, which a few closed days or peaks don't move.
    """
    same = Window.partitionBy("store_nbr", F.weekday("sale_date"))
    off = F.col("baskets") - F.col("usual")
    return (
        days.select("store_nbr", "sale_date", "baskets")
        .withColumn("usual", F.median("baskets").over(same))
        .withColumn("spread", F.median(F.abs(off)).over(same))
        .withColumn("score", F.when(F.col("spread") != 0, off / (SPREAD_TO_DEVIATION * F.col("spread"))))
        .withColumn("unusual", F.coalesce(F.abs("score") > UNUSUAL_SCORE, F.lit(False)))
    )
