"""Arrears reports and the contract history on contracts worked out by hand, all made up for the tests."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from basketledger.operators import arrears, contract_versions, credit
from basketledger.plans import credit_jobs
from basketledger.sources.schemas import CREDIT_CONTRACTS, CREDIT_PAYMENTS

D = dt.date


def contracts(spark, rows):
    """Rows of (merchant, number, buyer, bought, term, instalment)."""
    full = [(n, buyer, 1, 1, m, None, bought, term, inst) for m, n, buyer, bought, term, inst in rows]
    return spark.createDataFrame(full, CREDIT_CONTRACTS)


def payments(spark, rows):
    return spark.createDataFrame(rows, CREDIT_PAYMENTS)


def test_roll_rates(spark):
    c = contracts(spark, [(1, n, 1, D(2019, 1, 10), 3, 100) for n in (1, 2, 3)])
    # 1 pays every month; 2 pays half of January, nothing in February, all in March; 3 never pays.
    p = payments(spark, [(1, 1, D(2019, m, 15), 100) for m in (1, 2, 3)] + [(1, 2, D(2019, 1, 31), 50), (1, 2, D(2019, 3, 31), 250)])
    rows = arrears.arrears_roll_rates(c, p, D(2019, 1, 31), D(2019, 4, 30)).collect()
    assert sorted(tuple(r) for r in rows) == [
        (D(2019, 1, 31), 0, 0, 1, 0, 1.0),
        (D(2019, 1, 31), 1, 2, 2, 150, 1.0),
        (D(2019, 2, 28), 0, 0, 1, 0, 1.0),
        (D(2019, 2, 28), 2, 0, 1, 150, 0.5),
        (D(2019, 2, 28), 2, 3, 1, 200, 0.5),
        (D(2019, 3, 31), 3, 3, 1, 300, 1.0),
    ]


def test_survival_with_running_and_finished_contracts(spark):
    # 1 misses its second month; 2 is finished after two; 3 runs and has paid all three so far; 4 misses its third.
    c = contracts(spark, [(7, 1, 1, D(2020, 1, 5), 6, 10), (7, 2, 1, D(2019, 6, 5), 2, 10), (7, 3, 1, D(2020, 2, 5), 9, 10), (7, 4, 1, D(2019, 1, 31), 4, 10)])
    paid = {1: ["2020-01", "2020-03", "2020-04"], 2: ["2019-06", "2019-07"], 3: ["2020-02", "2020-03", "2020-04"], 4: ["2019-01", "2019-02", "2019-04"]}
    p = payments(spark, [(7, n, D.fromisoformat(f"{m}-20"), None) for n, months in paid.items() for m in months])
    rows = sorted(tuple(r) for r in arrears.first_miss_survival(c, p, D(2020, 4, 30)).collect())
    assert [r[:4] for r in rows] == [(7, 1, 4, 0), (7, 2, 4, 1), (7, 3, 2, 1)]
    assert [r[4] for r in rows] == pytest.approx([1, 0.75, 0.375])


def test_buyers_to_call(spark):
    c = contracts(spark, [(1, 1, 5, D(2020, 1, 1), 6, 10), (1, 2, 5, D(2020, 3, 1), 6, 10), (1, 3, 6, D(2020, 3, 1), 6, 10), (1, 4, 9, D(2020, 4, 1), 6, 10)])
    p = payments(spark, [(1, 1, D(2020, 1, 3), 15), (1, 2, D(2020, 3, 3), 500), (1, 3, D(2020, 5, 1), 20), (1, 4, D(2020, 4, 30), 10)])
    buyers = spark.createDataFrame([(5, "Ann"), (9, "Bo")], "client_id long, client_name string")
    rows = sorted(tuple(r) for r in arrears.collection_list(c, p, buyers, D(2020, 4, 30)).collect())
    assert rows == [(5, "Ann", 1, 3, D(2020, 2, 1), 25), (6, None, 1, 2, D(2020, 3, 1), 20)]


def test_orphan_payments_count_a_contract_once(spark):
    # Contract 2 has two unpaid instalments within 15 days of 30 January; 3 paid that month; 4 has another amount.
    raw = contracts(spark, [(1, 2, 1, D(2020, 1, 15), 3, 10), (1, 3, 1, D(2020, 1, 29), 1, 10), (1, 4, 1, D(2020, 1, 30), 3, 11), (1, 5, 1, D(2019, 12, 31), 6, 10)])
    known = [(1, 3, D(2020, 1, 2), 10)]
    lost = [(1, 99, D(2020, 1, 30), 10), (1, 99, D(2020, 1, 30), 10), (2, 99, D(2020, 1, 30), 10), (1, 98, None, 10), (1, 98, D(2020, 1, 30), None)]
    rows = arrears.orphan_payment_matches(raw, raw, payments(spark, known + lost)).collect()
    none = (0, None, None)
    assert sorted((tuple(r) for r in rows), key=str) == sorted(
        [(*lost[0], 2, 5, 1)] * 2 + [(*x, *none) for x in lost[2:]], key=str
    )


def test_history_is_the_same_in_any_order_of_feeds(spark, scratch):
    days = [D(2020, m, 1) for m in (1, 2, 3, 4)]
    amounts = {1: [10, 10, 11, 10], 2: [5, None, 5, 5], 3: [None, 7, 7, None]}
    feeds = {d: contracts(spark, [(1, n, 1, None, 6, a[i]) for n, a in amounts.items() if a[i]]) for i, d in enumerate(days)}
    expected = {(1, 10, 0, 2), (1, 11, 2, 3), (1, 10, 3, None), (2, 5, 0, 1), (2, 5, 2, None), (3, 7, 1, 3)}
    expected = {(n, a, days[i], None if k is None else days[k]) for n, a, i, k in expected}
    for k, order in enumerate(list(itertools.permutations(days))[::7]):
        history = spark.createDataFrame([], contract_versions.HISTORY_DDL)
        for i, day in enumerate(order):
            history = contract_versions.with_feed(history, feeds[day], day, list(order[:i]))
        assert {(r.contract_number, r.inst, r.valid_from, r.valid_to) for r in history.collect()} == expected
    table = contract_versions.ContractHistory(spark, f"{scratch}/history").create()
    for day in [*reversed(days), days[1]]:
        table.take_in(feeds[day], day)
    versions = table.versions()
    assert {(r.contract_number, r.inst, r.valid_from, r.valid_to) for r in versions.collect()} == expected
    assert {(r.contract_number, r.inst) for r in contract_versions.valid_on(versions, D(2020, 2, 20)).collect()} == {(1, 10), (3, 7)}
    paid = payments(spark, [(1, 1, D(2020, 3, 31), 1), (1, 2, D(2020, 2, 1), 2), (1, 2, None, 3)])
    found = contract_versions.with_version_in_force(paid, versions, "date_payment").collect()
    assert {(r.payment, r.version and r.version.inst) for r in found} == {(1, 11), (2, None), (3, None)}


def test_risks_of_the_next_month(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = {(r.merchant_id, r.contract_number): r.risk for r in credit_jobs.missed_payment_risk(spark, folder).collect()}
    paid = credit_jobs._payments(spark, folder).where("date_payment between '2020-05-01' and '2020-05-31'").collect()
    paid = {(r.merchant_id, r.contract_number) for r in paid}
    missed, kept = (np.array([risk for key, risk in found.items() if (key in paid) == side]) for side in (False, True))
    above = (missed[:, None] > kept).mean() + (missed[:, None] == kept).mean() / 2
    assert above > 0.75 and abs(np.mean(list(found.values())) - len(missed) / len(found)) < 0.05
    later = credit_jobs._payments(spark, folder).where("date_payment <= '2020-04-30'")
    again = arrears.missed_payment_risk(credit_jobs._contracts(spark, folder), later).collect()
    assert {(r.merchant_id, r.contract_number): r.risk for r in again} == found


def test_risk_without_earlier_months(spark):
    c = contracts(spark, [(1, 1, 1, D(2020, 4, 2), 6, 10), (1, 2, 1, D(2020, 5, 2), 6, 10), (1, 3, 1, D(2019, 11, 2), 6, 10)])
    assert [tuple(r) for r in arrears.missed_payment_risk(c, payments(spark, [])).filter("contract_number < 3").collect()] == [(1, 1, 1.0)]


def test_a_refund_does_not_reopen_an_instalment(spark):
    c = contracts(spark, [(1, 1, 1, D(2020, 1, 5), 3, 100)])
    p = payments(spark, [(1, 1, D(2020, 1, 10), 200), (1, 1, D(2020, 2, 5), -100), (1, 1, D(2020, 3, 10), 200)])
    rows = credit.instalment_settlement(c, p, D(2020, 4, 30)).orderBy("instalment").collect()
    assert [(r.settled_on, r.months_late, r.status) for r in rows] == [
        (D(2020, 1, 10), 0, "settled"), (D(2020, 1, 10), 0, "settled"), (D(2020, 3, 10), 0, "settled"),
    ]


def test_rerunning_one_month_end_keeps_the_others(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    whole = sorted(map(str, credit_jobs.vintage_arrears(spark, folder, out_dir=scratch).collect()))
    march = D(2019, 3, 31)
    assert sorted(map(str, credit_jobs.vintage_arrears(spark, folder, march, march, out_dir=scratch).collect())) == whole
