"""Streaming totals equal batch totals whatever the batch sizes, and survive a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from basketledger import streaming
from basketledger.sources.schemas import CREDIT_CONTRACTS, CREDIT_PAYMENTS
from basketledger.sources.tables import read_table


def _split(df, folder, parts):
    df.repartition(parts).write.parquet(folder)


def test_payment_totals_stream_restart(spark, data_dir, scratch):
    pays = read_table(spark, os.path.join(data_dir, "sf0.001"), "credit_payments")
    src = os.path.join(scratch, "src")
    # Arrange the payments as four files arriving one per batch, later rows first.
    _split(pays.orderBy(F.col("date_payment").desc()), src, 4)
    out = os.path.join(scratch, "out")
    first = streaming.payment_totals_stream(spark, src, out, files_per_batch=1)
    again = streaming.payment_totals_stream(spark, src, out, files_per_batch=1)
    want = (
        pays.groupBy("merchant_id", "contract_number")
        .agg(F.count(F.lit(1)).alias("payment_rows"), F.sum("payment").cast("bigint").alias("paid"),
             F.min("date_payment").alias("first_payment"), F.max("date_payment").alias("last_payment"))
    )
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


def test_daily_lines_stream_counts_late_lines(spark, data_dir, scratch):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "basket_lines")
    src = os.path.join(scratch, "src")
    _split(lines, src, 3)
    got = streaming.daily_lines_stream(spark, src, os.path.join(scratch, "out"), files_per_batch=1)
    want = (
        lines.filter(F.col("date_serial").isNotNull()).groupBy("date_serial")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("txn").alias("baskets"))
        .select(F.date_add(F.lit("1899-12-30").cast("date"), F.col("date_serial")).alias("sale_date"), "lines", "baskets")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_segment_sales_stream_batches_and_restart(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    lines = read_table(spark, folder, "basket_lines")
    segs = read_table(spark, folder, "loyalty_segments")
    src = os.path.join(scratch, "src")
    _split(lines, src, 5)
    out = os.path.join(scratch, "out")
    first = streaming.segment_sales_stream(spark, src, segs, out, files_per_batch=2)
    again = streaming.segment_sales_stream(spark, src, segs, out, files_per_batch=2)
    seg = segs.filter(F.col("lifestage").isNotNull() & F.col("tier").isNotNull())
    want = (
        lines.join(seg, "card").groupBy("lifestage", "tier")
        .agg(F.coalesce(F.sum("tot_sales"), F.lit(0)).cast("decimal(22,2)").alias("sales"),
             F.count(F.lit(1)).alias("lines"))
    )
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


def test_alerts_are_raised_month_by_month_and_withdrawn(spark, scratch):
    # Made-up contracts of three months from January 2020: 1 pays February late, 2 never pays.
    day = dt.date
    rows = [(n, 1, 1, 1, 1, None, day(2020, 1, 20), 3, 10) for n in (1, 2)]
    alerts = streaming.MissedPaymentAlerts(spark.createDataFrame(rows, CREDIT_CONTRACTS), f"{scratch}/out", day(2020, 4, 30))

    def standing(*arriving):
        spark.createDataFrame([(1, n, d, None) for n, d in arriving], CREDIT_PAYMENTS).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        alerts.run(source)
        return sorted((r.contract_number, r.month % 12 + 1) for r in alerts.raised().collect())

    spark.createDataFrame([], CREDIT_PAYMENTS).write.parquet(f"{scratch}/in")
    source = spark.readStream.schema(CREDIT_PAYMENTS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    assert standing((1, day(2020, 1, 31))) == []
    assert standing((1, day(2020, 3, 2)), (9, None)) == [(1, 2), (2, 1), (2, 2)]
    assert standing((1, day(2020, 2, 28)), (1, day(2020, 2, 28))) == [(2, 1), (2, 2)]
    missed = alerts.missed().collect()
    assert sorted((r.contract_number, r.due_month, r.missed_so_far) for r in missed) == [(2, day(2020, m, 1), m) for m in (1, 2, 3)]


def test_alerts_do_not_depend_on_batches(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    pays, contracts = (read_table(spark, folder, f"credit_{t}") for t in ("payments", "contracts"))
    found = []
    for parts, order in ((1, "payment"), (5, "date_payment")):
        _split(pays.orderBy(F.desc(order)), f"{scratch}/{parts}/in", parts)
        found.append(streaming.missed_payment_alerts_stream(
            spark, f"{scratch}/{parts}/in", contracts.dropDuplicates(["merchant_id", "contract_number"]).orderBy("inst"),
            f"{scratch}/{parts}/out", dt.date(2020, 4, 30), files_per_batch=1,
        ))
    a, b = (sorted(r[:3] for r in df.collect()) for df in found)
    assert a == b and len(a) > 10
