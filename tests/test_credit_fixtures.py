"""Hand-worked instalment cases: five contracts of merchant 1 at 100 a month, reported on
2020-04-30. The inputs are made up for the test."""

import datetime as dt

import pytest

from basketledger.operators import credit
from basketledger.sources.schemas import CREDIT_CONTRACTS, CREDIT_PAYMENTS

D = dt.date
PLAN = [
    (1, D(2019, 1, 15), 6),
    (2, D(2019, 8, 31), 6),
    (3, D(2020, 2, 10), 12),
    (4, D(2019, 3, 1), 6),
    (5, D(2020, 3, 20), 3),
]
PAYMENTS = [
    (1, D(2019, 1, 15), 100), (1, D(2019, 2, 15), 100), (1, D(2019, 3, 15), 100),
    (1, D(2019, 4, 15), 100), (1, D(2019, 5, 15), 100), (1, D(2019, 6, 15), 100),
    (2, D(2019, 8, 31), 100), (2, D(2019, 9, 10), 50), (2, D(2019, 9, 10), 50),
    (2, D(2019, 11, 5), 100), (2, D(2020, 2, 10), 100),
    (3, D(2020, 2, 10), 100), (3, D(2020, 4, 30), 100), (3, D(2020, 5, 2), 100),
    (5, D(2020, 3, 20), 100), (5, D(2020, 4, 20), 100),
]


@pytest.fixture(scope="module")
def frames(spark):
    contracts = spark.createDataFrame(
        [(n, 10 + n, 1, 1, 1, None, d, term, 100) for n, d, term in PLAN], CREDIT_CONTRACTS
    )
    payments = spark.createDataFrame([(1, n, d, p) for n, d, p in PAYMENTS], CREDIT_PAYMENTS)
    return contracts, payments


def by_contract(rows, col="contract_number"):
    return {r[col]: r for r in rows}


def test_due_counts(spark, frames):
    contracts, _ = frames
    rows = contracts.select("contract_number", credit.due_count("2020-04-30").alias("n")).collect()
    assert {r.contract_number: r.n for r in rows} == {1: 6, 2: 6, 3: 3, 4: 6, 5: 2}


def test_statement_ledger(frames):
    rows = credit.payment_ledger(*frames).collect()
    expect = {1: (7, 600, 600), 2: (8, 700, 400), 3: (3, 300, 200), 4: (7, 600, 0), 5: (2, 200, 200)}
    for n, (count, due, paid) in expect.items():
        mine = [r for r in rows if r.contract_number == n]
        assert (len(mine), sum(r.amount_due for r in mine), sum(r.paid for r in mine)) == (count, due, paid), n


def test_statement_balance(frames):
    rows = by_contract(credit.contract_balance(*frames).collect())
    assert [(rows[n].paid, rows[n].remaining, rows[n].arrears) for n in range(1, 6)] == [
        (600, 0, 0), (400, 200, 200), (300, 900, 0), (None, None, None), (200, 100, 0)
    ]


def test_delinquency_closed_form(frames):
    rows = by_contract(credit.contract_delinquency(*frames).collect())
    assert sorted(rows) == [1, 2, 3, 4]
    assert [(rows[n].missed_months, rows[n].total_paid, rows[n].debt) for n in range(1, 5)] == [
        (0, 600, 0), (3, 250, 350), (1, 200, 1000), (6, None, None)
    ]


def _report(df):
    return {
        (r.period, r.debt_status): (
            r.total, r.due, r.paid, r.contracts, r.debt, r.future,
            [r.count_0, r.count_1, r.count_2, r.count_3, r.count_4plus],
            [r.debt_0, r.debt_1, r.debt_2, r.debt_3, r.debt_4plus],
        )
        for r in df.collect()
    }


def test_debt_report_statement_semantics(frames):
    assert _report(credit.debt_report(*frames)) == {
        ("Finished", "Debt Remaining"): (600, 600, 250, 1, 350, 0, [0, 0, 0, 1, 0], [0, 0, 0, 350, 0]),
        ("Finished", "No Debt Remaining"): (1200, 1200, 600, 2, 0, 0, [1, 0, 0, 0, 1], [0, 0, 0, 0, 0]),
        ("Unfinished", "Debt Remaining"): (1200, 200, 200, 1, 1000, 900, [0, 1, 0, 0, 0], [0, 1000, 0, 0, 0]),
        ("Unfinished", "No Debt Remaining"): (300, 100, None, 1, None, 100, [0, 0, 0, 0, 0], [0, 0, 0, 0, 0]),
    }


def test_debt_report_corrected(frames):
    assert _report(credit.debt_report_corrected(*frames)) == {
        ("Finished", "Debt Remaining"): (1200, 1200, 400, 2, 800, 0, [0, 0, 0, 1, 1], [0, 0, 0, 200, 600]),
        ("Finished", "No Debt Remaining"): (600, 600, 600, 1, 0, 0, [1, 0, 0, 0, 0], [0, 0, 0, 0, 0]),
        ("Unfinished", "Debt Remaining"): (1200, 300, 200, 1, 100, 900, [0, 1, 0, 0, 0], [0, 100, 0, 0, 0]),
        ("Unfinished", "No Debt Remaining"): (300, 200, 200, 1, 0, 100, [1, 0, 0, 0, 0], [0, 0, 0, 0, 0]),
    }


def test_corrected_laws(frames):
    rows = credit.contract_balance_corrected(*frames).collect()
    assert all(r.due <= r.total and r.arrears >= 0 for r in rows)
    ledger = credit.payment_ledger_corrected(*frames).collect()
    terms = {n: term for n, _, term in PLAN}
    for n in terms:
        mine = [r for r in ledger if r.contract_number == n]
        scheduled = {(r.due_year, r.due_month) for r in mine if r.amount_due > 0}
        assert sum(r.amount_due for r in mine) == 100 * len(scheduled)


def test_one_contract_equals_portfolio_filtered(frames):
    whole = [r for r in credit.payment_ledger(*frames).collect() if r.contract_number == 2]
    one = credit.payment_ledger(*frames, contract=(1, 2)).collect()
    assert sorted(map(tuple, whole), key=str) == sorted(map(tuple, one), key=str)


def test_conform_quarantines_conflicts(spark):
    rows = [
        (1, 1, 1, 1, 1, None, D(2019, 1, 1), 6, 10),
        (1, 1, 1, 1, 1, None, D(2019, 1, 1), 6, 10),  # exact repeat: kept once
        (2, 1, 1, 1, 1, None, D(2019, 1, 1), 6, 10),
        (2, 1, 1, 1, 1, None, D(2019, 1, 1), 6, 11),  # same key, other instalment: both rejected
        (3, None, 1, 1, 1, None, None, 6, None),  # missing buyer: rejected
    ]
    raw = spark.createDataFrame(rows, CREDIT_CONTRACTS)
    accepted, quarantine = credit.conform_contracts(raw)
    assert [r.contract_number for r in accepted.collect()] == [1]
    q = sorted((r.contract_number, r.reason, r.copies) for r in quarantine.collect())
    assert q == [(2, "conflicting values for key", 1), (2, "conflicting values for key", 1),
                 (3, "missing required value", 1)]
    copies = sum(r.copies for r in quarantine.collect()) + 2
    assert copies == raw.count()


@pytest.mark.parametrize("ledger", [credit.payment_ledger, credit.payment_ledger_corrected])
def test_ledger_month_with_many_equal_payments(spark, frames, ledger):
    contracts, _ = frames
    # Contract 2's September 2019 gets 40 more copies of an existing payment, one payment with no
    # amount and one earlier payment; every row stays, and only the earliest carries the amount due.
    extra = [(2, D(2019, 9, 10), 50)] * 40 + [(2, D(2019, 9, 10), None), (2, D(2019, 9, 3), 70)]
    payments = spark.createDataFrame([(1, n, d, p) for n, d, p in PAYMENTS + extra], CREDIT_PAYMENTS)
    rows = [r for r in ledger(contracts, payments).collect()
            if (r.contract_number, r.due_year, r.due_month) == (2, 2019, 9)]
    assert len(rows) == 44
    assert sum(r.paid for r in rows) == 42 * 50 + 70
    charged = [r for r in rows if r.amount_due != 0]
    assert len(charged) == 1 and (charged[0].date_payment, charged[0].paid, charged[0].amount_due) == (D(2019, 9, 3), 70, 100)


def test_corrected_ledger_sorts_small_partitions(frames, monkeypatch):
    monkeypatch.setattr(credit, "row_parts", lambda table, at_most: 37)
    plan = credit.payment_ledger_corrected(*frames)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [merchant_id#" in plan and ", 37" in plan
