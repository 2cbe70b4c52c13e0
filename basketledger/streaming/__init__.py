"""Structured Streaming versions of the running totals: payments per contract, lines and
baskets per sale day, and sales per customer segment; and alerts for missed payments.

Each stream keeps its aggregation state in a checkpoint folder and writes, per micro-batch, only
the keys that changed, into ``<table>/batch=<id>``. Writing a batch folder with overwrite makes a
replayed batch (after a restart from the checkpoint) land the same rows again, and readers take
each key's row from its latest batch. Order and size of the arriving batches do not change the
final totals because every aggregate is order-independent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketledger.functions.dates import month_index, serial_to_date
from basketledger.operators.joins import salted_lookup
from basketledger.sources.schemas import BASKET_LINES, CREDIT_PAYMENTS, CONTRACT_KEY


def _changelog_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return write


def start_changelog(
    aggregated: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing changed rows per batch to ``table``."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest(spark: SparkSession, table: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Each key's row from the latest batch that updated it."""
    log = spark.read.schema(T.StructType(schema.fields + [T.StructField("batch", T.LongType())])).parquet(table)
    latest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("batch").desc()))
    return log.withColumn("_rn", latest).filter(F.col("_rn") == 1).drop("_rn", "batch")


def _source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """Stream the Parquet files at ``path``: a folder, or one file name inside a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if "*" not in path and files.exists(target) and files.getFileStatus(target).isFile():
        path, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


PAYMENT_TOTALS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("contract_number", T.LongType()),
        T.StructField("payment_rows", T.LongType()),
        T.StructField("paid", T.LongType()),
        T.StructField("first_payment", T.DateType()),
        T.StructField("last_payment", T.DateType()),
    ]
)


def payment_totals_stream(
    spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running payment rows, amount, first and last payment day per contract key, orphans
    included. Runs the stream over everything available and returns the current totals."""
    pays = _source(spark, source, CREDIT_PAYMENTS, files_per_batch)
    totals = pays.groupBy(*CONTRACT_KEY).agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("payment").cast("bigint").alias("paid"),
        F.min("date_payment").alias("first_payment"),
        F.max("date_payment").alias("last_payment"),
    )
    start_changelog(totals, f"{out_dir}/payment_totals", f"{out_dir}/_checkpoints/payment_totals").awaitTermination()
    return read_latest(spark, f"{out_dir}/payment_totals", CONTRACT_KEY, PAYMENT_TOTALS)


DAY_LINES = T.StructType([T.StructField("date_serial", T.IntegerType()), T.StructField("lines", T.LongType())])
DAY_BASKETS = T.StructType([T.StructField("date_serial", T.IntegerType()), T.StructField("baskets", T.LongType())])


def daily_lines_stream(
    spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Lines and distinct baskets per sale day while till lines arrive, late lines included.

    No watermark is set, because a line for an old day must still count; the basket count keeps
    the distinct ``(day, basket)`` pairs as state.
    """
    lines = _source(spark, source, BASKET_LINES, files_per_batch).filter(F.col("date_serial").isNotNull())
    per_day = lines.groupBy("date_serial").agg(F.count(F.lit(1)).alias("lines"))
    per_day_baskets = (
        lines.select("date_serial", "txn")
        .dropDuplicates(["date_serial", "txn"])
        .groupBy("date_serial")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    q1 = start_changelog(per_day, f"{out_dir}/day_lines", f"{out_dir}/_checkpoints/day_lines")
    q2 = start_changelog(per_day_baskets, f"{out_dir}/day_baskets", f"{out_dir}/_checkpoints/day_baskets")
    q1.awaitTermination()
    q2.awaitTermination()
    a = read_latest(spark, f"{out_dir}/day_lines", ["date_serial"], DAY_LINES)
    b = read_latest(spark, f"{out_dir}/day_baskets", ["date_serial"], DAY_BASKETS)
    return a.join(b, "date_serial", "left").select(
        serial_to_date(F.col("date_serial")).alias("sale_date"),
        "lines",
        F.coalesce(F.col("baskets"), F.lit(0)).cast("bigint").alias("baskets"),
    )


SEGMENT_SALES = T.StructType(
    [
        T.StructField("lifestage", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("sales", T.DecimalType(22, 2)),
        T.StructField("lines", T.LongType()),
    ]
)


def _segment_sales_writer(segments: DataFrame, table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        matched = salted_lookup(batch.select("card", "line_seq", "tot_sales"), segments, "card", F.col("line_seq"))
        partial = (
            matched.filter(F.col("lifestage").isNotNull() & F.col("tier").isNotNull())
            .groupBy("lifestage", "tier")
            .agg(F.sum("tot_sales").alias("sales"), F.count(F.lit(1)).alias("lines"))
        )
        partial.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return write


def segment_sales_stream(
    spark: SparkSession, source: str, segments: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Sales and lines per segment while till lines stream in, matched to a fixed segment table.

    Each micro-batch is matched to the segments with :func:`salted_lookup` (the house card is
    spread over many tasks) and lands its per-segment partial sums under its batch id; a replayed
    batch overwrites its own folder. Current totals are the sums over all batches, so arrival
    order and batch sizes do not matter and no aggregation state is kept.
    """
    lines = _source(spark, source, BASKET_LINES, files_per_batch)
    seg = segments.select("card", "lifestage", "tier").filter(
        F.col("lifestage").isNotNull() & F.col("tier").isNotNull()
    )
    table = f"{out_dir}/segment_sales"
    (
        lines.writeStream.foreachBatch(_segment_sales_writer(seg, table))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/segment_sales")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    partial_schema = T.StructType(SEGMENT_SALES.fields + [T.StructField("batch", T.LongType())])
    return (
        spark.read.schema(partial_schema)
        .parquet(table)
        .groupBy("lifestage", "tier")
        .agg(
            F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,2)").alias("sales"),
            F.sum("lines").cast("bigint").alias("lines"),
        )
    )


ALERTS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("contract_number", T.LongType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("inst", T.IntegerType()),
        T.StructField("open", T.BooleanType()),
    ]
)
PAID_MONTHS = T.StructType([*ALERTS.fields[:3], T.StructField("batch", T.LongType())])


class MissedPaymentAlerts:
    """Alerts for instalment months that end without a payment, kept while payments stream in.

    A month is over once a payment dated in a later month has arrived. Its alerts are then raised for
    all contracts, also those that never pay, and withdrawn by any later payment dated in it. So late
    payments need no watermark, behind which they would be lost. Below ``out_dir``, each micro-batch
    writes the contract months that it paid, the alerts that it changed, and how far it got, all under
    its batch id: a batch that is replayed after a restart writes the same rows again. Months after
    that of ``as_of`` raise no alerts.
    """

    def __init__(self, contracts: DataFrame, out_dir: str, as_of: dt.date):
        self.spark, self.out_dir = contracts.sparkSession, out_dir
        self.end = (as_of.year * 12 + as_of.month - 1) + 1
        self.contracts = contracts.filter((F.col("qu_inst") >= 1) & F.col("date_purch").isNotNull())

    def _unpaid(self, first: int, end: int, batches: int) -> DataFrame:
        """Instalment months from ``first`` up to ``end`` that no batch before ``batches`` paid."""
        bought = month_index(F.col("date_purch"))
        last = F.least(bought + F.col("qu_inst"), F.lit(end)) - 1
        due = self.contracts.withColumn("from", F.greatest(bought, F.lit(first))).filter(last >= F.col("from"))
        due = due.select(*CONTRACT_KEY, F.explode(F.sequence("from", last)).alias("month"), "inst")
        paid = self.spark.read.schema(PAID_MONTHS).parquet(f"{self.out_dir}/paid_months")
        paid = paid.filter((F.col("batch") < batches) & F.col("month").between(first, end - 1))
        return due.join(paid, [*CONTRACT_KEY, "month"], "left_anti").withColumn("open", F.lit(True))

    def _over_before(self, batch_id: int) -> int:
        """The first month that was not over when the batch began."""
        reached = f"{self.out_dir}/reached/batch={batch_id - 1}"
        return self.spark.read.schema("month int").parquet(reached).first().month if batch_id else 0

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch of payments."""
        month = month_index(F.col("date_payment")).alias("month")
        paid_path = f"{self.out_dir}/paid_months/batch={batch_id}"
        batch.filter(F.col("date_payment").isNotNull()).select(*CONTRACT_KEY, month).distinct().write.mode("overwrite").parquet(paid_path)
        paid = self.spark.read.schema(T.StructType(ALERTS.fields[:3])).parquet(paid_path)
        before = self._over_before(batch_id)
        now = max(before, min(self.end, paid.agg(F.max("month")).first()[0] or 0))
        settled = paid.filter(F.col("month") < before).select("*", F.lit(None).cast("int").alias("inst"), F.lit(False).alias("open"))
        changed = self._unpaid(before, now, batch_id + 1).unionByName(settled)
        changed.write.mode("overwrite").parquet(f"{self.out_dir}/alerts/batch={batch_id}")
        self.spark.createDataFrame([(now,)], "month int").write.mode("overwrite").parquet(f"{self.out_dir}/reached/batch={batch_id}")

    def run(self, payments: DataFrame) -> None:
        """Take in all payments of the stream that are available, going on from the checkpoint."""
        query = payments.writeStream.foreachBatch(self.write).trigger(availableNow=True)
        query.option("checkpointLocation", f"{self.out_dir}/_checkpoints/alerts").start().awaitTermination()

    def raised(self) -> DataFrame:
        """The alerts that stand: ``(merchant_id, contract_number, month, inst, open)``."""
        return read_latest(self.spark, f"{self.out_dir}/alerts", [*CONTRACT_KEY, "month"], ALERTS).filter("open")

    def missed(self) -> DataFrame:
        """All months up to that of ``as_of`` without a payment so far, numbered per contract.

        These are the alerts that stand, and those of months that no payment has yet shown to be over.
        """
        reached = self.spark.read.schema("month int, batch long").parquet(f"{self.out_dir}/reached")
        last = reached.agg(F.max(F.struct("batch", "month")).alias("last")).first().last
        rows = self.raised().unionByName(self._unpaid(last.month, self.end, last.batch + 1))
        in_order = Window.partitionBy(*CONTRACT_KEY).orderBy("month")
        return rows.select(
            *CONTRACT_KEY,
            F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("due_month"),
            "inst",
            F.row_number().over(in_order).alias("missed_so_far"),
        )


def missed_payment_alerts_stream(
    spark: SparkSession, source: str, contracts: DataFrame, out_dir: str, as_of: dt.date, files_per_batch: int | None = None
) -> DataFrame:
    """Take in all available payments and return the instalment months up to ``as_of`` that none is dated in."""
    alerts = MissedPaymentAlerts(contracts, out_dir, as_of)
    alerts.run(_source(spark, source, CREDIT_PAYMENTS, files_per_batch))
    return alerts.missed()
