"""Stored sales summaries, store reports and the basket matrix on lines worked out by hand, all made up."""

import datetime as dt
import decimal
import os

import numpy as np
import pytest

from basketledger.operators import baskets, segments, stores, summaries
from basketledger.plans import retail_jobs

D = dt.date


def test_period_quartiles_and_buyers_are_close_to_exact_ones(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    rows = retail_jobs.period_sales_summaries(spark, folder, out_dir=scratch).collect()
    clean = retail_jobs.retail.clean_transactions(retail_jobs._lines(spark, folder)).toPandas()
    clean = clean[clean.sale_date.notna()]
    assert len({(r.store_nbr, r.period_start, r.period_end) for r in rows}) == len(rows) and len({r.period_start for r in rows}) == 12
    for r in rows:
        own = clean[(clean.store_nbr == r.store_nbr) & (clean.sale_date >= r.period_start) & (clean.sale_date <= r.period_end)]
        amounts = own.tot_sales.dropna()
        assert (len(own), amounts.sum()) == (r.lines, r.sales)
        cards = own.card.nunique()
        assert abs(r.cards_est - cards) <= max(1, 0.1 * cards)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in set(amounts) and (amounts < q).mean() <= p + 0.03 and (amounts <= q).mean() >= p - 0.03
    # Taking in some days again changes nothing.
    again = retail_jobs.period_sales_summaries(spark, folder, D(2018, 8, 1), D(2018, 8, 3), out_dir=scratch)
    exact = lambda found: sorted((r.store_nbr, r.period_start, r.period_end, r.lines, r.sales, r.cards_est) for r in found)
    assert exact(again.collect()) == exact(rows)


def test_a_period_without_amounts(spark):
    lines = spark.createDataFrame([(1, D(2018, 7, 1), None, None)], "store_nbr int, sale_date date, card long, tot_sales decimal(12,2)")
    found = summaries.period_sales(summaries.store_day_summaries(lines), summaries.calendar_periods(D(2018, 7, 1), D(2019, 6, 30)))
    assert {tuple(r)[3:] for r in found.collect()} == {(1, decimal.Decimal("0.00"), 0, None, None, None)}


def test_closed_days_and_peaks_stand_out(spark):
    start = D(2018, 7, 2)
    usual = lambda i: 40 + i % 3 if i % 7 < 5 else 80 + i % 4
    days = [(1, start + dt.timedelta(i), {17: 0, 33: 190}.get(i, usual(i))) for i in range(140)]
    found = stores.unusual_store_days(spark.createDataFrame(days, "store_nbr int, sale_date date, baskets long")).collect()
    assert {(r.sale_date - start).days for r in found if r.unusual} == {17, 33}


def test_a_trial_that_doubles_sales(spark):
    history = [[10, 12, 9, 14, 11, 10, 13, 12, 11, 10, 9, 9], [20, 24, 18, 28, 22, 20, 26, 48, 44, 40, 9, 9], [5, 4, 6, 3, 5, 5, 4, 4, 5, 5, 9, 9], [1] * 12]
    rows = [(i, [decimal.Decimal(x) for x in h]) for i, h in enumerate(history)]
    found = {r.store_nbr: r for r in stores.trial_uplift(spark.createDataFrame(rows, "store_nbr int, history array<decimal(22,2)>")).collect()}
    assert (found[1].control_store, found[1].expected, found[1].uplift) == (0, 66, 1) and found[1].chance == pytest.approx(1 / 3)
    assert (found[0].uplift, found[3].control_store, found[3].uplift, found[3].chance) == (-0.5, None, None, None)


def test_basket_matrix(spark):
    lines = [(1, "a"), (1, "b"), (1, "a"), (2, None), (3, "B"), (3, None)]
    found = baskets.one_hot_baskets(spark.createDataFrame(lines, "txn long, brand string"))
    assert found.columns == ["txn", "B", "a", "b_2"]
    assert {tuple(r) for r in found.collect()} == {(1, False, True, True), (2, False, False, False), (3, True, False, False)}


def test_estimates_per_segment_are_close_to_exact_ones(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {(r.lifestage, r.tier): r.customers for r in retail_jobs.segment_customers(spark, folder).collect()}
    found = retail_jobs.approx_segment_customers(spark, folder).collect()
    assert len(found) == len(exact)
    assert all(abs(r[2] - exact[r.lifestage, r.tier]) <= 0.1 * exact[r.lifestage, r.tier] + 1 for r in found)


def test_price_tests_compare_the_right_groups(spark):
    price = {("YOUNG SINGLES/COUPLES", "Mainstream"): [4.0, 4.2, 4.1, 4.3], ("YOUNG SINGLES/COUPLES", "Budget"): [3.0, 3.3, 3.1],
             ("MIDAGE SINGLES/COUPLES", "Premium"): [3.9, 3.5, 3.2, 3.0], ("RETIREES", "Mainstream"): [1.0, 9.0]}
    price[None, None] = [2.0]
    rows = [(*segment, x) for segment, prices in price.items() for x in prices]
    found = segments.price_tests(spark.createDataFrame(rows, "lifestage string, tier string, unit_price double")).collect()

    def sizes(pick):
        values = np.array([x for *segment, x in rows if pick(*segment)])
        return len(values), values.mean(), values.var(ddof=1)

    singles = sizes(lambda life, _: life in ("YOUNG SINGLES/COUPLES", "MIDAGE SINGLES/COUPLES"))
    tier = {t: sizes(lambda _, own, t=t: own == t) for t in ("Mainstream", "Premium", "Budget")}
    groups = {
        "mainstream_vs_rest": (tier["Mainstream"], sizes(lambda _, own: own != "Mainstream"), 0),
        "mainstream_vs_premium": (tier["Mainstream"], tier["Premium"], 0),
        "budget_vs_singles": (tier["Budget"], singles, 3),
    }
    assert {r.test for r in found} == set(groups)
    for r in found:
        (n, m, v), (k, o, w), overlap = groups[r.test]
        dof = n + k - 2
        error = (((n - 1) * v + (k - 1) * w) / dof * (1 / n + 1 / k)) ** 0.5
        if r.test == "mainstream_vs_rest":
            error = (v / n + w / k) ** 0.5
            dof = error**4 / ((v / n) ** 2 / (n - 1) + (w / k) ** 2 / (k - 1))
        assert (r.n_a, r.n_b, r.n_overlap) == (n, k, overlap)
        assert [r.mean_a, r.mean_b, r.t, r.dof] == pytest.approx([m, o, (m - o) / error, dof])
        assert r.significant == (r.p_value < 0.05)


def test_the_smallest_of_equally_good_controls(spark):
    rows = [(i, [float(x * (i + 1)) for x in (3, 5, 4, 8)], 20.0 * (i + 1)) for i in (4, 2, 7)] + [(1, [8.0, 1.0, 4.0, 3.0], 16.0)]
    found = stores.control_stores(spark.createDataFrame(rows, "store_nbr int, history array<double>, sales double"))
    assert {r.store_nbr: r.control_store for r in found.collect() if r.store_nbr > 1} == {2: 4, 4: 2, 7: 2}


def test_cube_finds_the_subtotals_of_a_card_within_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(summaries, "row_parts", lambda table, at_most: 37)
    lines = spark.createDataFrame([(1, 43282, 1, 5, 7, 1, decimal.Decimal(2)), (2, 43282, 2, 5, 8, 1, decimal.Decimal(3))],
                                  "line_seq long, date_serial int, store_nbr int, card long, txn long, qty int, tot_sales decimal(12,2)")
    cube = summaries.sales_cube(lines, spark.createDataFrame([(5, "A", "B")], "card long, lifestage string, tier string"))
    assert {r.level: r.customers for r in cube.collect() if r.store_nbr is None} == dict.fromkeys(
        ["", "month", "lifestage", "tier", "month,lifestage", "month,tier", "lifestage,tier", "month,lifestage,tier"], 1)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert all(any(f"RepartitionByExpression [{key}#" in x and ", 37" in x for x in plan.splitlines()) for key in ("txn", "card"))
