"""Contracts in arrears: how they move between stages, how long they run before a first miss, whom
to call, and which contract a payment without one was meant for.

Contracts are accepted rows as from :func:`basketledger.operators.credit.accepted_contracts`. Payments are
reduced to a row per contract and month before they meet the contracts, and a merchant's results come
from counts per instalment or day, so neither a contract nor a merchant with very many rows ends up in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketledger.functions.dates import as_date, month_diff, month_index, month_start
from basketledger.operators.credit import (
    DEFAULT_AS_OF,
    HISTORY_START,
    contract_balance_corrected,
    instalment_settlement,
    month_end_balances,
    orphan_payments,
)
from basketledger.sources.schemas import CONTRACT_KEY

# Contracts this many instalments behind, or more, share one bucket.
LAST_BUCKET = 4
# Months that the risk of a missed payment is learned from, and how many contracts the mean rate counts for.
RISK_HISTORY, RISK_PRIOR = 12, 20
# A payment may be this many days off the instalment it was meant for.
MOST_DAYS_OFF = 15


def arrears_roll_rates(contracts: DataFrame, payments: DataFrame, first=HISTORY_START, last=DEFAULT_AS_OF) -> DataFrame:
    """How many contracts move from one arrears bucket to another between two month ends.

    The bucket is the number of instalments a contract is behind, rounded up. Month ends run from
    ``first`` to the one before ``last``. Contracts take part from their purchase until they are paid
    off; ``rate`` is their share of all contracts that were in ``from_bucket``.
    """
    inst = F.col("inst").cast("bigint")

    def bucket(arrears: str):
        return F.least(F.ceil(F.col(arrears) / inst), F.lit(LAST_BUCKET)).cast("int")

    rows = month_end_balances(contracts.filter(F.col("inst") > 0), payments, first, last)
    moves = (
        rows.filter((F.col("month_end") < F.last_day(as_date(last))) & (inst * F.col("qu_inst") > F.col("paid")))
        .groupBy("month_end", bucket("arrears").alias("from_bucket"), bucket("next_arrears").alias("to_bucket"))
        .agg(F.count(F.lit(1)).alias("contracts"), F.sum("arrears").alias("arrears"))
    )
    everyone = F.sum("contracts").over(Window.partitionBy("month_end", "from_bucket"))
    return moves.withColumn("rate", F.col("contracts") / everyone)


def paid_months(payments: DataFrame) -> DataFrame:
    """Per contract, the month indexes (``paid_months``) in which any payment row is dated."""
    months = payments.filter(F.col("date_payment").isNotNull())
    return months.groupBy(*CONTRACT_KEY).agg(F.collect_set(month_index(F.col("date_payment"))).alias("paid_months"))


def unpaid_instalments(contracts: DataFrame, payments: DataFrame, as_of=None) -> DataFrame:
    """``contracts`` with ``observed``, how many instalment months began by ``as_of`` (all, if not given),
    and ``missed``, the sorted numbers (from 1) of those in which no payment is dated."""
    bought = month_index(F.col("date_purch"))
    begun = F.col("qu_inst") if as_of is None else F.least(F.col("qu_inst"), month_diff(F.col("date_purch"), as_date(as_of)) + 1)
    due = F.transform(F.sequence(F.lit(1), F.col("observed")), lambda k: bought + k - 1)
    unpaid = F.array_except(due, F.coalesce("paid_months", F.array().cast("array<int>")))
    return (
        contracts.filter((F.col("qu_inst") >= 1) & F.col("date_purch").isNotNull())
        .withColumn("observed", begun)
        .filter(F.col("observed") >= 1)
        .join(paid_months(payments), CONTRACT_KEY, "left")
        .withColumn("missed", F.array_sort(F.transform(unpaid, lambda m: (m - bought + 1).cast("int"))))
        .drop("paid_months")
    )


def first_miss_survival(contracts: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each merchant and instalment, how many contracts got there without a missed month, how
    many then miss it, and the estimated share of contracts that run on (Kaplan-Meier).

    Finished and running contracts leave after their last observed instalment without a miss.
    """
    last = unpaid_instalments(contracts, payments, as_of).select(
        "merchant_id",
        F.coalesce(F.get("missed", F.lit(0)), F.col("observed")).alias("instalment"),
        (F.size("missed") > 0).alias("misses"),
    )
    leaving = last.groupBy("merchant_id", "instalment").agg(
        F.count(F.lit(1)).alias("leaving"), F.count_if("misses").alias("first_misses")
    )
    steps = leaving.groupBy("merchant_id").agg(F.explode(F.sequence(F.lit(1), F.max("instalment"))).alias("instalment"))
    order = Window.partitionBy("merchant_id").orderBy("instalment")
    at_risk = F.sum("leaving").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        steps.join(leaving, ["merchant_id", "instalment"], "left")
        .fillna(0, ["leaving", "first_misses"])
        .withColumn("at_risk", at_risk)
        .withColumn("surviving", F.product(1 - F.col("first_misses") / F.col("at_risk")).over(order))
        .select("merchant_id", "instalment", "at_risk", "first_misses", "surviving")
    )


def missed_payment_risk(contracts: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How likely each contract with an instalment in the month after ``as_of``, a month end, is to miss it.

    A contract's record before a month is what it did in the three months before (paid, missed, not yet
    bought) and the share of its instalments missed so far, in fifths. The risk is the share of
    contracts with the same record that missed their month, over the last ``RISK_HISTORY`` months, drawn
    towards the overall share where few had that record. There are at most some hundred records.
    """
    known = payments.filter(F.col("date_payment") <= as_date(as_of))
    target = month_index(as_date(as_of)) + 1
    bought, month = month_index(F.col("date_purch")), F.col("month")
    months = F.sequence(F.greatest(bought + 1, target - RISK_HISTORY), F.least(bought + F.col("qu_inst") - 1, target))
    rows = (
        contracts.filter((F.col("qu_inst") >= 2) & F.col("date_purch").isNotNull())
        .filter((bought < target) & (bought + F.col("qu_inst") - 1 >= F.greatest(bought + 1, target - RISK_HISTORY)))
        .join(paid_months(known), CONTRACT_KEY, "left")
        .withColumn("paid_months", F.coalesce("paid_months", F.array().cast("array<int>")))
        .select(*CONTRACT_KEY, bought.alias("bought"), "paid_months", F.explode(months).alias("month"))
    )
    paid = lambda m: F.array_contains("paid_months", m)
    lately = [F.when(month - k < F.col("bought"), "-").when(paid(month - k), "p").otherwise("m") for k in (1, 2, 3)]
    so_far = F.size(F.filter("paid_months", lambda m: (m >= F.col("bought")) & (m < month)))
    fifths = F.round(5 * so_far / (month - F.col("bought"))).cast("int")
    rows = rows.select(*CONTRACT_KEY, "month", F.concat(*lately, fifths.cast("string")).alias("record"), (~paid(month)).cast("int").alias("missed"))
    past = rows.filter(month < target)
    overall = past.agg(F.coalesce(F.avg("missed"), F.lit(0.5)).alias("overall"))
    rates = past.groupBy("record").agg(F.count(F.lit(1)).alias("n"), F.sum("missed").alias("misses"))
    found = rows.filter(month == target).join(F.broadcast(rates), "record", "left").crossJoin(F.broadcast(overall))
    n, misses = F.coalesce("n", F.lit(0)), F.coalesce("misses", F.lit(0))
    return found.select(*CONTRACT_KEY, ((misses + RISK_PRIOR * F.col("overall")) / (n + RISK_PRIOR)).alias("risk"))


def collection_list(contracts: DataFrame, payments: DataFrame, buyers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per buyer with overdue instalments, over all contracts that the buyer holds.

    Money overpaid on one contract doesn't lower what is owed on another.
    """
    overdue = (
        instalment_settlement(contracts, payments, as_of)
        .filter(F.col("status") == "overdue")
        .groupBy(*CONTRACT_KEY)
        .agg(F.count(F.lit(1)).alias("instalments"), F.min("due_month").alias("overdue_since"))
    )
    owed = contract_balance_corrected(contracts, payments, as_of).select(*CONTRACT_KEY, "arrears")
    per_buyer = (
        overdue.join(owed, CONTRACT_KEY)
        .join(contracts.select(*CONTRACT_KEY, "client_id"), CONTRACT_KEY)
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.sum("instalments").alias("instalments"),
            F.min("overdue_since").alias("overdue_since"),
            F.sum("arrears").alias("arrears"),
        )
    )
    return per_buyer.join(buyers.select("client_id", "client_name"), "client_id", "left").select(
        "client_id", "client_name", "contracts", "instalments", "overdue_since", "arrears"
    )


def orphan_payment_matches(raw_contracts: DataFrame, contracts: DataFrame, payments: DataFrame) -> DataFrame:
    """For each payment whose contract doesn't exist, the contract it was probably meant for.

    A candidate has the same merchant, an instalment of the same amount, and an unpaid instalment due at
    most ``MOST_DAYS_OFF`` days before or after the payment. The nearest one is suggested, the
    smallest contract number among equals.

    Unpaid instalments are counted per merchant, amount and due day first. A payment then looks up the
    31 days around it, however many contracts are due on them. A contract with two instalments in
    that span is counted once: ``twice`` has the pairs of due days of such contracts.
    """
    due = F.explode(F.transform("missed", lambda k: F.struct(k.alias("k"), F.add_months("date_purch", k - 1).alias("day"))))
    unpaid = unpaid_instalments(contracts.filter(F.col("inst").isNotNull()), payments)
    days = unpaid.select(*CONTRACT_KEY, F.col("inst").alias("payment"), "date_purch", "missed", due.alias("due"))
    following = F.when(F.array_contains("missed", F.col("due.k") + 1), F.add_months("date_purch", F.col("due.k")))
    days = days.select("merchant_id", "payment", "contract_number", F.col("due.day").alias("due_day"), following.alias("next_day"))
    per_day = days.groupBy("merchant_id", "payment", "due_day").agg(
        F.count(F.lit(1)).alias("instalments"), F.min("contract_number").alias("nearest")
    )
    twice = days.filter(F.date_diff("next_day", "due_day") <= 2 * MOST_DAYS_OFF)
    twice = twice.groupBy("merchant_id", "payment", "due_day", "next_day").agg((-F.count(F.lit(1))).alias("instalments"))

    orphans = orphan_payments(payments, raw_contracts)
    keys = ["merchant_id", "date_payment", "payment"]
    around = F.explode(F.sequence(F.date_sub("date_payment", MOST_DAYS_OFF), F.date_add("date_payment", MOST_DAYS_OFF)))
    wanted = orphans.select(*keys).distinct().select(*keys, around.alias("due_day"))
    on = ["merchant_id", "payment", "due_day"]
    off = F.abs(F.date_diff("date_payment", "due_day")).alias("days_off")
    single = wanted.join(per_day, on).select(*keys, "instalments", F.struct(off, "nearest").alias("best"))
    double = wanted.join(twice, on).filter(F.date_diff("next_day", "date_payment") <= MOST_DAYS_OFF)
    found = single.unionByName(double.select(*keys, "instalments"), allowMissingColumns=True)
    found = found.groupBy(*keys).agg(F.sum("instalments").alias("candidates"), F.min("best").alias("best"))
    return orphans.join(found, keys, "left").select(
        *CONTRACT_KEY,
        "date_payment",
        "payment",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.col("best.nearest").alias("suggested_contract"),
        F.col("best.days_off").alias("days_off"),
    )
