"""Instalment credit jobs over a folder of tables (``credit_contracts``, ``credit_payments`` and
the dimension tables), each callable as ``job(spark, folder, **parameters)``.

"Contracts" always means the accepted rows of :func:`credit_ingest`: exact repeats collapsed,
keys with conflicting rows and rows missing required values set aside.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketledger.operators import arrears, credit
from basketledger.operators.credit import DEFAULT_AS_OF, DEFAULT_START, HISTORY_START
from basketledger.operators.profiling import null_counts
from basketledger.session import run_dir
from basketledger.sources.schemas import CREDIT_CONTRACTS, CREDIT_PAYMENTS
from basketledger.sources.tables import land, read_table
from basketledger.sources.workbook import split_typed, typed_workbook_rows


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "credit_contracts")


def _contracts(spark: SparkSession, folder: str) -> DataFrame:
    return credit.accepted_contracts(_raw(spark, folder))


def _payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "credit_payments")


def land_conformed(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted contracts and the quarantine below ``out_dir`` (overwriting a previous run
    there) and return both as read back."""
    classified = land(credit.classify_contracts(raw), f"{out_dir}/contract_rows")
    accepted, quarantine = credit.split_classified(classified)
    # Both halves read the landed rows and are independent, so they are written side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        accepted_job = pool.submit(land, accepted, f"{out_dir}/contracts")
        quarantine_job = pool.submit(land, quarantine, f"{out_dir}/contract_quarantine")
        return accepted_job.result(), quarantine_job.result()


def credit_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read contracts with the declared schema, land accepted contracts and the quarantine as
    tables, and return the accepted contracts."""
    out_dir = out_dir or run_dir(spark, "credit_ingest")
    return land_conformed(_raw(spark, folder), out_dir)[0]


def contract_count(spark: SparkSession, folder: str, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    return credit.contract_count(_raw(spark, folder), start, as_of)


def contract_details(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, contract=None) -> DataFrame:
    return credit.contract_details(
        _contracts(spark, folder),
        read_table(spark, folder, "merchants"),
        read_table(spark, folder, "contract_buyers"),
        read_table(spark, folder, "handsets"),
        read_table(spark, folder, "handset_brands"),
        read_table(spark, folder, "handset_colours"),
        as_of,
        contract,
    )


def payment_ledger(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, contract=None) -> DataFrame:
    return credit.payment_ledger(_contracts(spark, folder), _payments(spark, folder), as_of, contract)


def payment_ledger_corrected(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, contract=None) -> DataFrame:
    return credit.payment_ledger_corrected(_contracts(spark, folder), _payments(spark, folder), as_of, contract)


def contract_balance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, contract=None) -> DataFrame:
    return credit.contract_balance(_contracts(spark, folder), _payments(spark, folder), as_of, contract)


def contract_balance_corrected(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, contract=None) -> DataFrame:
    return credit.contract_balance_corrected(_contracts(spark, folder), _payments(spark, folder), as_of, contract)


def contract_register(spark: SparkSession, folder: str) -> DataFrame:
    return credit.contract_register(_contracts(spark, folder))


def due_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return credit.due_schedule(_contracts(spark, folder))


def reconcile_payments(spark: SparkSession, folder: str, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    return credit.reconcile_payments(_contracts(spark, folder), _payments(spark, folder), start, as_of)


def contract_delinquency(spark: SparkSession, folder: str, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = credit.contract_delinquency(_contracts(spark, folder), _payments(spark, folder), start, as_of)
    return d.select("code", "missed_months", "total_paid", "debt")


def contract_exposure(spark: SparkSession, folder: str, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    return credit.contract_exposure(_contracts(spark, folder), _payments(spark, folder), start, as_of)


def debt_report(
    spark: SparkSession, folder: str, start=DEFAULT_START, as_of=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The portfolio debt-ageing job: conform contracts (landing the quarantine), build the
    report and land it as a table. Rerunning with the same ``out_dir`` overwrites every output."""
    out_dir = out_dir or run_dir(spark, "debt_report")
    contracts, _ = land_conformed(_raw(spark, folder), out_dir)
    report = credit.debt_report(contracts, _payments(spark, folder), start, as_of)
    return land(report, f"{out_dir}/debt_report").orderBy("period", "debt_status")


def merchant_debt_report(spark: SparkSession, folder: str, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    return credit.merchant_debt_report(
        _contracts(spark, folder), _payments(spark, folder), read_table(spark, folder, "merchants"), start, as_of
    )


def debt_report_corrected(spark: SparkSession, folder: str, start=DEFAULT_START, as_of=DEFAULT_AS_OF) -> DataFrame:
    return credit.debt_report_corrected(_contracts(spark, folder), _payments(spark, folder), start, as_of)


def vintage_arrears(
    spark: SparkSession, folder: str, first=HISTORY_START, last=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Write the arrears history, one partition per month end, and return the whole table.

    With an earlier run's ``out_dir``, only the month ends from ``first`` to ``last`` are replaced.
    """
    path = f"{out_dir or run_dir(spark, 'vintage_arrears')}/vintage_arrears"
    history = credit.vintage_arrears(_contracts(spark, folder), _payments(spark, folder), first, last)
    writer = history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month_end").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def instalment_settlement(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return credit.instalment_settlement(_contracts(spark, folder), _payments(spark, folder), as_of)


def arrears_roll_rates(spark: SparkSession, folder: str, first=HISTORY_START, last=DEFAULT_AS_OF) -> DataFrame:
    return arrears.arrears_roll_rates(_contracts(spark, folder), _payments(spark, folder), first, last)


def first_miss_survival(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return arrears.first_miss_survival(_contracts(spark, folder), _payments(spark, folder), as_of)


def missed_payment_risk(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return arrears.missed_payment_risk(_contracts(spark, folder), _payments(spark, folder), as_of)


def collection_list(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    buyers = read_table(spark, folder, "contract_buyers")
    return arrears.collection_list(_contracts(spark, folder), _payments(spark, folder), buyers, as_of)


def orphan_payment_matches(spark: SparkSession, folder: str) -> DataFrame:
    return arrears.orphan_payment_matches(_raw(spark, folder), _contracts(spark, folder), _payments(spark, folder))


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    return credit.orphan_payments(_payments(spark, folder), _raw(spark, folder))


def conflicting_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return credit.conflicting_contracts(_raw(spark, folder))


def credit_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw contract and payment feeds."""
    parts = [
        null_counts(read_table(spark, folder, name), with_rows=True).select(
            F.lit(name).alias("table_name"), "column_name", "null_count", "row_count"
        )
        for name in ("credit_contracts", "credit_payments")
    ]
    return parts[0].unionByName(parts[1])


def first_contract(contracts: DataFrame) -> tuple[int, int]:
    """The smallest contract key, used when a statement is asked for without naming one."""
    row = contracts.agg(F.min(F.struct("merchant_id", "contract_number")).alias("k")).first()
    if row is None or row["k"] is None:
        raise ValueError("no contracts")
    return int(row["k"]["merchant_id"]), int(row["k"]["contract_number"])


def contract_statement_job(
    spark: SparkSession, folder: str, contract: tuple[int, int] | None = None, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Statement of one contract: its header, its monthly ledger and its balance, as one table
    with one row per ledger line (header and balance repeated on every line).

    The contract key filter reaches both Parquet scans, so a statement reads only the row groups
    that may hold the contract.
    """
    contracts = _contracts(spark, folder)
    key = contract or first_contract(contracts)
    header = contract_details(spark, folder, as_of, key)
    ledger = credit.payment_ledger(contracts, _payments(spark, folder), as_of, key)
    balance = credit.contract_balance(contracts, _payments(spark, folder), as_of, key).withColumnRenamed(
        "paid", "total_paid"
    )
    return (
        header.join(ledger, credit.CONTRACT_KEY, "left")
        .join(balance, credit.CONTRACT_KEY, "left")
        .orderBy("due_year", "due_month", "date_payment", "paid")
    )


def debt_report_from_workbooks(
    spark: SparkSession,
    contracts_dir: str,
    payments_dir: str,
    start=DEFAULT_START,
    as_of=DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """The credit job from spreadsheet exports: read every workbook of both folders in parallel
    with the declared schemas, land the typed rows and the cell quarantines, conform contracts
    and land the debt-ageing report."""
    out_dir = out_dir or run_dir(spark, "debt_report_from_workbooks")

    def table(books: str, name: str, schema: T.StructType) -> DataFrame:
        typed = land(typed_workbook_rows(spark, books, schema), f"{out_dir}/{name}_cells")
        rows, bad = split_typed(typed, schema)
        land(bad, f"{out_dir}/credit_{name}s_bad_cells")
        return land(rows, f"{out_dir}/credit_{name}s")

    # Contracts are conformed while the payments, which take longer, are still being read.
    with ThreadPoolExecutor(max_workers=2) as pool:
        payments_job = pool.submit(table, payments_dir, "payment", CREDIT_PAYMENTS)
        contracts, _ = land_conformed(table(contracts_dir, "contract", CREDIT_CONTRACTS), out_dir)
        payments = payments_job.result()
    report = credit.debt_report(contracts, payments, start, as_of)
    return land(report, f"{out_dir}/debt_report").orderBy("period", "debt_status")
