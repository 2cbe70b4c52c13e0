"""Streaming jobs over a folder of tables: each streams one feed's Parquet files, keeps its state
in a checkpoint below ``out_dir`` and returns the current totals once the available input is
processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketledger import streaming
from basketledger.operators.credit import DEFAULT_AS_OF, accepted_contracts
from basketledger.session import run_dir
from basketledger.sources.tables import land, read_table


def payment_stream_totals(
    spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "payment_stream")
    return streaming.payment_totals_stream(spark, f"{folder.rstrip('/')}/credit_payments.parquet", out_dir, files_per_batch)


def daily_lines_stream(
    spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "daily_lines_stream")
    return streaming.daily_lines_stream(spark, f"{folder.rstrip('/')}/basket_lines.parquet", out_dir, files_per_batch)


def segment_sales_stream(
    spark: SparkSession, folder: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "segment_sales_stream")
    segments = read_table(spark, folder, "loyalty_segments")
    return streaming.segment_sales_stream(
        spark, f"{folder.rstrip('/')}/basket_lines.parquet", segments, out_dir, files_per_batch
    )


def missed_payment_alerts(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "missed_payment_alerts")
    # Written once, so that no micro-batch conforms the contracts again.
    contracts = land(accepted_contracts(read_table(spark, folder, "credit_contracts")), f"{out_dir}/contracts")
    payments = f"{folder.rstrip('/')}/credit_payments.parquet"
    return streaming.missed_payment_alerts_stream(spark, payments, contracts, out_dir, as_of, files_per_batch)
