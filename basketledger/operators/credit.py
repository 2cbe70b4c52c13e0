"""Instalment credit: contracts and payments become schedules, ledgers, balances and debt ageing.

A contract is identified by ``(merchant_id, contract_number)`` and is worth ``qu_inst * inst``.
Two families of results are offered:

* the *statement* semantics (``payment_ledger``, ``contract_balance``, ``reconcile_payments``,
  ``contract_delinquency``, ``contract_exposure``, ``debt_report``) reproduce the figures of the
  original analyst workflow, quirks included: only six- and twelve-month terms get a schedule,
  equal same-day payments collapse in the delinquency totals, balances count payments after the
  reporting day, and a contract that never paid shows no debt;
* the ``*_corrected`` variants repair those quirks: any positive term, every payment kept, only
  payments up to the reporting day, debt floored at zero.

Payments are reduced before they meet the contracts: per-contract sums, or one row per contract
and payment month, combined map-side, so even a contract carrying a large share of all payments
reaches the join as a handful of rows. Month arithmetic uses month indexes (``12 * year + month``)
so the portfolio reports never expand a schedule just to count months.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketledger.functions.dates import as_date, month_diff, month_index, month_start
from basketledger.session import row_parts
from basketledger.sources.schemas import CONTRACT_KEY, CONTRACT_REQUIRED, CREDIT_CONTRACTS

DEFAULT_START = dt.date(2018, 1, 1)
DEFAULT_AS_OF = dt.date(2020, 4, 30)
# First month end of the arrears history.
HISTORY_START = dt.date(2018, 1, 31)
# Terms that receive a schedule under the statement semantics.
SCHEDULED_TERMS = (6, 12)
# The statement ledger lists at most this many months after the purchase month.
MAX_LEDGER_OFFSET = 11

CONTRACT_COLUMNS = [f.name for f in CREDIT_CONTRACTS.fields]


def _key_filter(df: DataFrame, contract: tuple[int, int] | None) -> DataFrame:
    if contract is None:
        return df
    merchant_id, contract_number = contract
    return df.filter((F.col("merchant_id") == merchant_id) & (F.col("contract_number") == contract_number))


def elapsed_months(as_of) -> Column:
    """Months from the purchase month to the reporting month (``e``)."""
    return month_diff(F.col("date_purch"), as_date(as_of))


def contract_code() -> Column:
    """Display code ``<merchant>-<contract>``, e.g. ``10-1``."""
    return F.concat_ws("-", F.col("merchant_id").cast("string"), F.col("contract_number").cast("string"))


# --------------------------------------------------------------------------------------------
# Ingest and data quality
# --------------------------------------------------------------------------------------------


def contract_variants(raw: DataFrame) -> DataFrame:
    """Distinct contract rows with ``copies`` (how many input rows equal them) and ``variants``
    (how many distinct rows share their key).

    Copies collapse in a map-side aggregation before any shuffle, so a row repeated millions of
    times costs one row per task. Variants are counted per key and joined back, which lets adaptive
    execution split a key that holds very many of them.
    """
    rows = raw.groupBy(*CONTRACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    counts = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in CONTRACT_KEY]).agg(F.count(F.lit(1)).alias("variants"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in CONTRACT_KEY]
    return rows.join(counts, same_key).select(*CONTRACT_COLUMNS, "copies", "variants")


def classify_contracts(raw: DataFrame) -> DataFrame:
    """Distinct contract rows with ``copies`` and a rejection ``reason`` (NULL when accepted)."""
    rows = contract_variants(raw)
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in CONTRACT_REQUIRED])
    reason = F.when(missing, F.lit("missing required value")).when(
        F.col("variants") > 1, F.lit("conflicting values for key")
    )
    return rows.withColumn("reason", reason).drop("variants")


def split_classified(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted contracts and the quarantine from :func:`classify_contracts` rows."""
    accepted = rows.filter(F.col("reason").isNull()).select(*CONTRACT_COLUMNS)
    quarantine = rows.filter(F.col("reason").isNotNull()).select(*CONTRACT_COLUMNS, "copies", "reason")
    return accepted, quarantine


def conform_contracts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw contract rows into accepted contracts and a quarantine.

    Exact repeats collapse to one row. A key with two or more distinct rows is rejected whole, and
    so is a row lacking a required column. The quarantine holds each rejected distinct row with its
    ``copies`` and a ``reason``, so every input row is accounted for.
    """
    return split_classified(classify_contracts(raw))


def accepted_contracts(raw: DataFrame) -> DataFrame:
    """The accepted half of :func:`conform_contracts`, from one aggregation per key.

    The rows of a key are equal if every column has one value in all of them, so minimum, maximum
    and number of values suffice; they combine map-side, whatever the number of rows of a key.
    """
    values = [c for c in CONTRACT_COLUMNS if c not in CONTRACT_KEY]
    per_key = raw.groupBy(*CONTRACT_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.min(c).alias(c) for c in values],
        *[F.max(c).alias(f"_max_{c}") for c in values],
        *[F.count(c).alias(f"_filled_{c}") for c in values],
    )
    constant = [
        F.col(c).eqNullSafe(F.col(f"_max_{c}")) & ((F.col(f"_filled_{c}") == 0) | (F.col(f"_filled_{c}") == F.col("_rows")))
        for c in values
    ]
    present = [F.col(c).isNotNull() for c in CONTRACT_REQUIRED]
    return per_key.filter(reduce(lambda a, b: a & b, constant + present)).select(*CONTRACT_COLUMNS)


def conflicting_contracts(raw: DataFrame) -> DataFrame:
    """Each distinct row of a key that arrives with different values, with its ``copies``."""
    return (
        contract_variants(raw)
        .filter(F.col("variants") > 1)
        .select(*CONTRACT_COLUMNS, "copies")
    )


def orphan_payments(payments: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Payment rows whose contract key names no contract row; repeats stay repeated."""
    keys = raw_contracts.select(*CONTRACT_KEY).distinct()
    return payments.join(keys, CONTRACT_KEY, "left_anti").select(
        "merchant_id", "contract_number", "date_payment", "payment"
    )


# --------------------------------------------------------------------------------------------
# Contract-level statements
# --------------------------------------------------------------------------------------------


def contract_count(raw: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct contract keys bought between ``start`` and ``as_of``, both included."""
    return raw.filter(F.col("date_purch").between(as_date(start), as_date(as_of))).agg(
        F.count_distinct(*CONTRACT_KEY).alias("contract_count")
    )


def due_count(as_of) -> Column:
    """Instalments due by the reporting month: the term once it has run out, else ``e + 1``."""
    e = elapsed_months(as_of)
    return F.when(F.col("date_purch").isNotNull(), F.when(e >= F.col("qu_inst"), F.col("qu_inst")).otherwise(e + 1))


def contract_details(
    contracts: DataFrame,
    merchants: DataFrame,
    buyers: DataFrame,
    handsets: DataFrame,
    brands: DataFrame,
    colours: DataFrame,
    as_of=DEFAULT_AS_OF,
    contract: tuple[int, int] | None = None,
) -> DataFrame:
    """Contract header with its five dimension names and the instalments due by ``as_of``.

    Contracts missing any dimension row drop out (inner joins). The fixed dimensions are tiny
    files that the planner broadcasts by their measured size; the buyer table grows with the data
    and is joined by shuffle unless adaptive execution finds it small at run time.
    """
    c = _key_filter(contracts, contract)
    n = due_count(as_of)
    return (
        c.join(merchants, "merchant_id")
        .join(buyers, "client_id")
        .join(handsets, "phone_id")
        .join(brands, "brand_id")
        .join(colours, "color_id")
        .select(
            "merchant_id",
            "contract_number",
            "merchant_name",
            "client_name",
            "brand_name",
            "phone_name",
            "color_name",
            "qu_inst",
            "inst",
            "date_purch",
            n.cast("int").alias("due_count"),
            (F.col("inst").cast("bigint") * n).alias("due_amount"),
        )
    )


def payment_ledger(
    contracts: DataFrame,
    payments: DataFrame,
    as_of=DEFAULT_AS_OF,
    contract: tuple[int, int] | None = None,
) -> DataFrame:
    """Month-by-month ledger as the statement shows it.

    Months are offsets ``0..min(qu_inst, 11)`` from the purchase month, kept while the month starts
    before ``as_of``. Each month lists every payment dated in it (an equi-join on the month start,
    exact because due dates are month starts), or one row with no payment. Only the first row of a
    month by ``(date_payment, payment)`` carries the instalment, and only while the purchase month
    number plus the term still reaches the due month number (years are ignored, as in the
    statement).
    """
    c = _key_filter(contracts, contract).filter(F.col("date_purch").isNotNull())
    offsets = F.when(
        F.col("qu_inst") >= 0, F.sequence(F.lit(0), F.least(F.col("qu_inst"), F.lit(MAX_LEDGER_OFFSET)))
    )
    schedule = (
        c.select(*CONTRACT_KEY, "date_purch", "qu_inst", "inst", F.explode(offsets).alias("offset"))
        .withColumn("due", F.add_months(month_start(F.col("date_purch")), F.col("offset")))
        .filter(F.col("due") < as_date(as_of))
    )
    # Equal payments collapse to one row with its number of copies before the shuffle, so the
    # window below orders distinct (day, amount) values only, however many payments a contract
    # month holds; the copies are expanded again after it.
    pays = (
        _key_filter(payments, contract)
        .filter(F.col("date_payment").isNotNull())
        .groupBy(*CONTRACT_KEY, month_start(F.col("date_payment")).alias("due"), "date_payment", "payment")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    rows = schedule.join(pays, [*CONTRACT_KEY, "due"], "left")
    rn = F.row_number().over(Window.partitionBy(*CONTRACT_KEY, "due").orderBy("date_payment", "payment"))
    charged = F.month(F.col("date_purch")) + F.col("qu_inst") - 1 >= F.month(F.col("due"))
    first = rows.select("*", rn.alias("rn")).select(
        "*", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("copies"), F.lit(1)))).alias("copy")
    )
    return first.select(
        *CONTRACT_KEY,
        F.year("due").alias("due_year"),
        F.month("due").alias("due_month"),
        F.when((F.col("rn") == 1) & (F.col("copy") == 1) & charged, F.col("inst"))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("amount_due"),
        "date_payment",
        F.coalesce(F.col("payment"), F.lit(0)).cast("int").alias("paid"),
    )


def payment_ledger_corrected(
    contracts: DataFrame,
    payments: DataFrame,
    as_of=DEFAULT_AS_OF,
    contract: tuple[int, int] | None = None,
) -> DataFrame:
    """Ledger with exactly ``qu_inst`` scheduled months and every payment kept.

    Scheduled months start on or before ``as_of``. A payment dated in no scheduled month (early,
    late, or after the term) still appears, dated on or before ``as_of``, with nothing due.
    Schedule rows and payment rows (equal payments collapsed with their number of copies) are
    stacked and windowed on the contract key, so the plan needs no second join to learn which
    payments belong to known contracts.
    """
    c = (
        _key_filter(contracts, contract)
        .filter((F.col("qu_inst") >= 1) & F.col("date_purch").isNotNull())
    )
    schedule = c.select(
        *CONTRACT_KEY,
        F.explode(F.sequence(F.lit(0), F.col("qu_inst") - 1)).alias("offset"),
        "date_purch",
        "inst",
    ).select(
        *CONTRACT_KEY,
        F.add_months(month_start(F.col("date_purch")), F.col("offset")).alias("month"),
        F.col("inst"),
        F.lit(True).alias("is_due"),
        F.lit(None).cast("date").alias("date_payment"),
        F.lit(None).cast("int").alias("payment"),
    ).filter(F.col("month") <= as_date(as_of))
    # Contracts without a scheduled month still own their off-schedule payments.
    owners = c.select(
        *CONTRACT_KEY,
        F.lit(None).cast("date").alias("month"),
        F.lit(None).cast("int").alias("inst"),
        F.lit(False).alias("is_due"),
        F.lit(None).cast("date").alias("date_payment"),
        F.lit(None).cast("int").alias("payment"),
    )
    # Equal payments collapse to one row with its number of copies before the shuffle, so the
    # windows below see distinct (day, amount) values only, however many payments a contract
    # holds; the copies are expanded again at the end.
    pays = (
        _key_filter(payments, contract)
        .filter(F.col("date_payment").isNotNull())
        .groupBy(*CONTRACT_KEY, month_start(F.col("date_payment")).alias("month"), "date_payment", "payment")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(
            *CONTRACT_KEY,
            "month",
            F.lit(None).cast("int").alias("inst"),
            F.lit(False).alias("is_due"),
            "date_payment",
            "payment",
            "copies",
        )
    )
    one = F.lit(1).cast("long").alias("copies")
    rows = schedule.select("*", one).unionByName(owners.select("*", one)).unionByName(pays)
    if contract is None:
        # The windows sort whole partitions, so these stay small.
        rows = rows.repartition(row_parts(payments, 250_000), *CONTRACT_KEY)
    per_contract = Window.partitionBy(*CONTRACT_KEY)
    per_month = Window.partitionBy(*CONTRACT_KEY, "month")
    rows = rows.select(
        "*",
        F.max(F.col("month").isNull().cast("int")).over(per_contract).alias("known"),
        F.max(F.col("is_due").cast("int")).over(per_month).alias("scheduled"),
        F.max("inst").over(per_month).alias("month_inst"),
        F.sum(F.col("date_payment").isNotNull().cast("int")).over(per_month).alias("month_payments"),
    )
    in_schedule_payment = (~F.col("is_due")) & (F.col("scheduled") == 1) & F.col("date_payment").isNotNull()
    empty_due_month = F.col("is_due") & (F.col("month_payments") == 0)
    off_schedule = (
        (~F.col("is_due"))
        & (F.col("scheduled") == 0)
        & F.col("date_payment").isNotNull()
        & (F.col("known") == 1)
        & (F.col("date_payment") <= as_date(as_of))
    )
    kept = rows.filter(in_schedule_payment | empty_due_month | off_schedule)
    rn = F.row_number().over(per_month.orderBy("date_payment", "payment"))
    expanded = kept.select("*", rn.alias("rn")).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    )
    return expanded.select(
        *CONTRACT_KEY,
        F.year("month").alias("due_year"),
        F.month("month").alias("due_month"),
        F.when((F.col("scheduled") == 1) & (F.col("rn") == 1) & (F.col("copy") == 1), F.col("month_inst"))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("amount_due"),
        "date_payment",
        F.coalesce(F.col("payment"), F.lit(0)).cast("int").alias("paid"),
    )


def _paid_per_contract(payments: DataFrame, as_of=None) -> DataFrame:
    """Sum of payments per key (partial sums are taken before the shuffle)."""
    p = payments
    if as_of is not None:
        p = p.filter(F.col("date_payment") <= as_date(as_of))
    return p.groupBy(*CONTRACT_KEY).agg(F.sum("payment").alias("paid"))


def contract_balance(
    contracts: DataFrame,
    payments: DataFrame,
    as_of=DEFAULT_AS_OF,
    contract: tuple[int, int] | None = None,
) -> DataFrame:
    """Total, paid, remaining and arrears per contract as the statement computes them: every
    payment counts, whatever its date, and a contract with no payment has NULL amounts."""
    c = _key_filter(contracts, contract)
    paid = _paid_per_contract(_key_filter(payments, contract))
    total = F.col("inst").cast("bigint") * F.col("qu_inst")
    return c.join(paid, CONTRACT_KEY, "left").select(
        *CONTRACT_KEY,
        total.alias("total"),
        F.col("paid").cast("bigint").alias("paid"),
        (total - F.col("paid")).alias("remaining"),
        (F.col("inst").cast("bigint") * due_count(as_of) - F.col("paid")).alias("arrears"),
    )


def _clamped_due_count(as_of) -> Column:
    e1 = elapsed_months(as_of) + 1
    return F.when(e1 < 0, F.lit(0)).when(e1 > F.col("qu_inst"), F.col("qu_inst")).otherwise(e1)


def _valid_for_corrected(contracts: DataFrame) -> DataFrame:
    return contracts.filter(
        (F.col("qu_inst") >= 1) & F.col("date_purch").isNotNull() & F.col("inst").isNotNull()
    )


def contract_balance_corrected(
    contracts: DataFrame,
    payments: DataFrame,
    as_of=DEFAULT_AS_OF,
    contract: tuple[int, int] | None = None,
) -> DataFrame:
    """Balance counting payments up to ``as_of`` only, with arrears floored at zero."""
    c = _valid_for_corrected(_key_filter(contracts, contract))
    paid = _paid_per_contract(_key_filter(payments, contract).filter(F.col("payment").isNotNull()), as_of)
    total = F.col("inst").cast("bigint") * F.col("qu_inst")
    due = F.col("inst").cast("bigint") * _clamped_due_count(as_of)
    paid_col = F.coalesce(F.col("paid"), F.lit(0)).cast("bigint")
    return c.join(paid, CONTRACT_KEY, "left").select(
        *CONTRACT_KEY,
        total.alias("total"),
        due.alias("due"),
        paid_col.alias("paid"),
        (total - paid_col).alias("remaining"),
        F.greatest(due - paid_col, F.lit(0).cast("bigint")).alias("arrears"),
    )


# --------------------------------------------------------------------------------------------
# Portfolio: register, schedule, reconciliation, delinquency, exposure and the ageing report
# --------------------------------------------------------------------------------------------


def contract_register(contracts: DataFrame) -> DataFrame:
    return contracts.select(
        contract_code().alias("code"), *CONTRACT_KEY, "qu_inst", "inst", "date_purch"
    )


def due_schedule(contracts: DataFrame, terms=SCHEDULED_TERMS) -> DataFrame:
    """One row per contract and due month for the listed terms, from the purchase month on."""
    reg = contract_register(contracts).filter(
        F.col("qu_inst").isin(*terms) & F.col("date_purch").isNotNull()
    )
    return reg.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("qu_inst") - 1)).alias("offset")
    ).select(
        "code",
        *CONTRACT_KEY,
        "qu_inst",
        "inst",
        "date_purch",
        F.add_months(month_start(F.col("date_purch")), F.col("offset")).alias("due_date"),
    )


def reconcile_payments(
    contracts: DataFrame, payments: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Each due month in ``start..as_of`` with its distinct payments, or one row flagged as a
    missed month (``delay_months = 1``) when no payment is dated in it. Equal payments collapse
    before they meet the schedule, which holds each contract once."""
    sched = due_schedule(contracts).filter(F.col("due_date").between(as_date(start), as_date(as_of)))
    pays = (
        payments.filter(F.col("date_payment").isNotNull())
        .select(*CONTRACT_KEY, "date_payment", "payment")
        .distinct()
        .withColumn("due_date", month_start(F.col("date_payment")))
    )
    rows = sched.join(pays, [*CONTRACT_KEY, "due_date"], "left")
    return rows.select(
        "code",
        *CONTRACT_KEY,
        "qu_inst",
        "inst",
        "date_purch",
        "due_date",
        "date_payment",
        "payment",
        F.when(F.col("date_payment").isNull(), 1).otherwise(0).alias("delay_months"),
        (F.col("qu_inst").cast("bigint") * F.col("inst")).alias("total_due"),
    )


def _window_bounds(start, as_of, terms) -> tuple[Column, Column, Column]:
    """Scheduled month indexes of a contract that start inside ``start..as_of``.

    Returns the filter selecting contracts with a schedule, and ``lo``/``hi``: the first and last
    scheduled month index inside the window (``hi < lo`` when none).
    """
    start_d, as_of_d = as_date(start), as_date(as_of)
    first_window = month_index(start_d) + F.when(F.dayofmonth(start_d) > 1, 1).otherwise(0)
    p = month_index(F.col("date_purch"))
    lo = F.greatest(p, first_window)
    hi = F.least(p + F.col("qu_inst") - 1, month_index(as_of_d))
    if terms is None:
        has_schedule = (F.col("qu_inst") >= 1) & F.col("date_purch").isNotNull()
    else:
        has_schedule = F.col("qu_inst").isin(*terms) & F.col("date_purch").isNotNull()
    return has_schedule, lo, hi


def contract_delinquency(
    contracts: DataFrame, payments: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Missed months, total paid in scheduled months and debt, per contract with scheduled months
    in the window.

    Computed in closed form instead of from the expanded reconciliation: with ``lo..hi`` the
    scheduled month indexes inside the window, missed months are ``hi - lo + 1`` less the distinct
    months in ``lo..hi`` holding a dated payment, and total paid sums the distinct
    ``(date_payment, payment)`` pairs of those months. Payments shuffle once, on the key.
    """
    has_schedule, lo, hi = _window_bounds(start, as_of, SCHEDULED_TERMS)
    c = (
        contracts.filter(has_schedule)
        .select("*", lo.alias("lo"), hi.alias("hi"))
        .filter(F.col("hi") >= F.col("lo"))
        .select(*CONTRACT_KEY, "qu_inst", "inst", "lo", "hi")
    )
    # Distinct (day, amount) payments, then one row per contract and month: both steps combine
    # map-side, so a contract with a huge number of payments is reduced before it is shuffled.
    # Payments outside the months of the window match no contract.
    in_window = F.col("date_payment").between(F.trunc(as_date(start), "month"), F.last_day(as_date(as_of)))
    months = (
        payments.filter(in_window)
        .select(*CONTRACT_KEY, "date_payment", "payment")
        .dropDuplicates()
        .groupBy(*CONTRACT_KEY, month_index(F.col("date_payment")).alias("pm"))
        .agg(F.sum("payment").alias("month_paid"))
    )
    joined = c.join(
        months,
        [c[k] == months[k] for k in CONTRACT_KEY] + [months["pm"].between(c["lo"], c["hi"])],
        "left",
    )
    agg = joined.groupBy(*[c[k] for k in CONTRACT_KEY], c["qu_inst"], c["inst"], c["lo"], c["hi"]).agg(
        F.count(months["pm"]).alias("months_paid"), F.sum(months["month_paid"]).alias("total_paid")
    )
    total_due = F.col("qu_inst").cast("bigint") * F.col("inst")
    return agg.select(
        contract_code().alias("code"),
        *CONTRACT_KEY,
        (F.col("hi") - F.col("lo") + 1 - F.col("months_paid")).cast("bigint").alias("missed_months"),
        F.col("total_paid").cast("bigint").alias("total_paid"),
        (total_due - F.col("total_paid")).alias("debt"),
    )


def contract_exposure(
    contracts: DataFrame, payments: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Every contract labelled by term status and debt presence, with due, paid and future."""
    return _exposure_rows(contracts, payments, start, as_of).drop("merchant_id")


def _exposure_rows(contracts: DataFrame, payments: DataFrame, start, as_of) -> DataFrame:
    delinquency = contract_delinquency(contracts, payments, start, as_of).drop("code")
    e = elapsed_months(as_of)
    n = F.col("qu_inst")
    inst = F.col("inst").cast("bigint")
    total = inst * n
    rows = contracts.join(delinquency, CONTRACT_KEY, "left")
    return rows.select(
        contract_code().alias("code"),
        "merchant_id",
        F.when(e >= n, "Finished").otherwise("Unfinished").alias("period"),
        F.when(F.col("total_paid") < total, "Debt Remaining").otherwise("No Debt Remaining").alias("debt_status"),
        total.alias("total"),
        F.when(e < n, e * inst).otherwise(total).alias("due"),
        "total_paid",
        "missed_months",
        "debt",
        F.when(e < n, (n - e - 1) * inst).otherwise(F.lit(0).cast("bigint")).alias("future"),
    )


BUCKETS = ("0", "1", "2", "3", "4plus")


def _bucket(missed: Column, name: str) -> Column:
    return missed >= 4 if name == "4plus" else missed == int(name)


def ageing_report(exposure: DataFrame, keys: tuple[str, ...] = ("period", "debt_status")) -> DataFrame:
    """Group exposure rows by ``(period, debt_status)`` into totals plus counts and debts by
    missed months (0, 1, 2, 3 and 4 or more). A contract without missed-month figures falls in no
    bucket. One aggregation with conditional sums; at most four output rows."""
    missed = F.col("missed_months")
    aggs = [
        F.sum("total").cast("bigint").alias("total"),
        F.sum("due").cast("bigint").alias("due"),
        F.sum("total_paid").cast("bigint").alias("paid"),
        F.count(F.lit(1)).alias("contracts"),
        F.sum("debt").cast("bigint").alias("debt"),
        F.sum("future").cast("bigint").alias("future"),
    ]
    aggs += [F.count_if(F.coalesce(_bucket(missed, b), F.lit(False))).alias(f"count_{b}") for b in BUCKETS]
    aggs += [
        F.sum(F.when(_bucket(missed, b), F.col("debt")).otherwise(F.lit(0))).cast("bigint").alias(f"debt_{b}")
        for b in BUCKETS
    ]
    return exposure.groupBy(*keys).agg(*aggs).orderBy(*keys)


def debt_report(
    contracts: DataFrame, payments: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Portfolio debt-ageing report with the statement semantics."""
    return ageing_report(contract_exposure(contracts, payments, start, as_of))


def merchant_debt_report(
    contracts: DataFrame, payments: DataFrame, merchants: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """The debt-ageing report split by merchant, with the merchant's name.

    Merchants are few and very unequal in size; the grouping pre-aggregates per task before the
    shuffle, so the largest merchant does not concentrate rows in one task.
    """
    report = ageing_report(
        _exposure_rows(contracts, payments, start, as_of), ("merchant_id", "period", "debt_status")
    )
    return (
        report.join(merchants, "merchant_id", "left")
        .select("merchant_id", "merchant_name", *[c for c in report.columns if c != "merchant_id"])
        .orderBy("merchant_id", "period", "debt_status")
    )


def contract_exposure_corrected(
    contracts: DataFrame, payments: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Exposure with any positive term, every payment up to ``as_of``, due clamped to the term,
    debt floored at zero, and missed months counted over the whole term inside the window."""
    has_schedule, lo, hi = _window_bounds(start, as_of, None)
    c = _valid_for_corrected(contracts).select(
        *CONTRACT_KEY, "qu_inst", "inst", "date_purch", lo.alias("lo"), hi.alias("hi")
    )
    # One row per contract and payment month, combined map-side before the shuffle.
    months = (
        payments.filter(F.col("date_payment").isNotNull())
        .groupBy(*CONTRACT_KEY, month_index(F.col("date_payment")).alias("pm"))
        .agg(F.sum(F.when(F.col("date_payment") <= as_date(as_of), F.col("payment"))).alias("month_paid"))
    )
    joined = c.join(months, CONTRACT_KEY, "left")
    per_contract = joined.groupBy(*CONTRACT_KEY, "qu_inst", "inst", "date_purch", "lo", "hi").agg(
        F.coalesce(F.sum("month_paid"), F.lit(0)).cast("bigint").alias("paid"),
        F.count_if(F.col("pm").between(F.col("lo"), F.col("hi"))).alias("months_paid"),
    )
    e = elapsed_months(as_of)
    n = F.col("qu_inst")
    inst = F.col("inst").cast("bigint")
    due = inst * _clamped_due_count(as_of)
    debt = F.greatest(due - F.col("paid"), F.lit(0).cast("bigint"))
    scheduled = F.greatest(F.col("hi") - F.col("lo") + 1, F.lit(0))
    return per_contract.select(
        contract_code().alias("code"),
        F.when(e >= n, "Finished").otherwise("Unfinished").alias("period"),
        F.when(debt > 0, "Debt Remaining").otherwise("No Debt Remaining").alias("debt_status"),
        (inst * n).alias("total"),
        due.alias("due"),
        F.col("paid").alias("total_paid"),
        (scheduled - F.col("months_paid")).cast("bigint").alias("missed_months"),
        debt.alias("debt"),
        (inst * n - due).alias("future"),
    )


def debt_report_corrected(
    contracts: DataFrame, payments: DataFrame, start=DEFAULT_START, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Debt-ageing report with the statement quirks repaired; no value is NULL."""
    return ageing_report(contract_exposure_corrected(contracts, payments, start, as_of))


# --------------------------------------------------------------------------------------------
# History: arrears per purchase month, and the day each instalment was paid off
# --------------------------------------------------------------------------------------------


def month_end_balances(contracts: DataFrame, payments: DataFrame, first=HISTORY_START, last=DEFAULT_AS_OF) -> DataFrame:
    """What each contract owed (``due``), had paid and was behind with at every month end from the
    month of ``first`` to the month of ``last``, and how far behind it is one month later.

    Payments reach the contracts as one amount per month, those before ``first`` joined into its
    month, so a contract never carries more entries than there are month ends. Arrears are floored
    at zero. ``next_arrears`` of the last month end knows no later payments.
    """
    start, end = month_index(as_date(first)), month_index(as_date(last))
    paid = (
        payments.filter(F.col("payment").isNotNull() & (F.col("date_payment") <= F.last_day(as_date(last))))
        .groupBy(*CONTRACT_KEY, F.greatest(month_index(F.col("date_payment")), start).alias("month"))
        .agg(F.sum("payment").alias("amount"))
        .groupBy(*CONTRACT_KEY)
        .agg(F.collect_list(F.struct("month", "amount")).alias("by_month"))
    )
    bought = month_index(F.col("date_purch"))
    reported = (
        _valid_for_corrected(contracts)
        .filter(bought <= end)
        .join(paid, CONTRACT_KEY, "left")
        .select("*", F.explode(F.sequence(F.greatest(bought, start), end)).alias("reported"))
    )

    def paid_by(month: Column) -> Column:
        earlier = F.filter("by_month", lambda p: p["month"] <= month)
        total = F.aggregate(earlier, F.lit(0).cast("bigint"), lambda total, p: total + p["amount"])
        return F.coalesce(total, F.lit(0)).cast("bigint")

    def due_by(month: Column) -> Column:
        return F.col("inst").cast("bigint") * F.least(month - bought + 1, F.col("qu_inst"))

    def behind(due: Column, paid: Column) -> Column:
        return F.greatest(due - paid, F.lit(0).cast("bigint"))

    now, later = F.col("reported"), F.col("reported") + 1
    return reported.select(
        *CONTRACT_KEY,
        "qu_inst",
        "inst",
        month_start(F.col("date_purch")).alias("purchase_month"),
        F.last_day(F.add_months(month_start(F.col("date_purch")), now - bought)).alias("month_end"),
        due_by(now).alias("due"),
        paid_by(now).alias("paid"),
        behind(due_by(now), paid_by(now)).alias("arrears"),
        behind(due_by(later), paid_by(later)).alias("next_arrears"),
    )


def vintage_arrears(contracts: DataFrame, payments: DataFrame, first=HISTORY_START, last=DEFAULT_AS_OF) -> DataFrame:
    """:func:`month_end_balances` added up per purchase month and month end."""
    return (
        month_end_balances(contracts, payments, first, last)
        .groupBy("purchase_month", "month_end")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.sum("due").alias("due"),
            F.sum("paid").alias("paid"),
            F.sum("arrears").alias("arrears"),
            F.count_if(F.col("arrears") > 0).alias("in_arrears"),
        )
        .withColumn("collected", F.when(F.col("due") != 0, F.col("paid") / F.col("due")))
    )


def instalment_settlement(contracts: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The day each instalment was paid off when payments go to the oldest instalment first.

    Payments become one amount per contract and day before they meet the contracts. A running
    total then tells how many instalments are covered by the end of each day; only the days that
    cover more than any day before are kept, at most one per instalment.
    """
    c = contracts.filter((F.col("qu_inst") >= 1) & (F.col("inst") > 0) & F.col("date_purch").isNotNull())
    days = (
        payments.filter(F.col("payment").isNotNull() & (F.col("date_payment") <= as_date(as_of)))
        .groupBy(*CONTRACT_KEY, "date_payment")
        .agg(F.sum("payment").alias("amount"))
    )
    in_order = Window.partitionBy(*CONTRACT_KEY).orderBy("date_payment")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    columns = [*CONTRACT_KEY, "qu_inst", "inst", "date_purch"]
    covered = (
        c.select(*columns)
        .join(days, CONTRACT_KEY, "left")
        .withColumn("covered", F.floor(F.sum("amount").over(so_far) / F.col("inst")))
        .withColumn("before", F.greatest(F.max("covered").over(earlier), F.lit(0)))
    )
    step = F.when(F.col("covered") > F.col("before"), F.struct("covered", "date_payment"))
    steps = covered.groupBy(*columns).agg(F.collect_list(step).alias("steps"))
    rows = steps.select("*", F.explode(F.sequence(F.lit(1), F.col("qu_inst"))).alias("instalment")).select(
        *CONTRACT_KEY,
        "instalment",
        F.add_months(month_start(F.col("date_purch")), F.col("instalment") - 1).alias("due_month"),
        F.array_min(
            F.transform(F.filter("steps", lambda s: s["covered"] >= F.col("instalment")), lambda s: s["date_payment"])
        ).alias("settled_on"),
    )
    late = month_diff(F.col("due_month"), F.coalesce(F.col("settled_on"), as_date(as_of)))
    return rows.select(
        "*",
        F.greatest(late, F.lit(0)).alias("months_late"),
        F.when(F.col("settled_on").isNotNull(), "settled")
        .when(F.col("due_month") <= as_date(as_of), "overdue")
        .otherwise("open")
        .alias("status"),
    )
