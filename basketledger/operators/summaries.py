"""Sales summaries that answer many questions from little data: stored daily summaries per store, and a
cube of all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketledger.functions.dates import as_date, month_start, serial_to_date
from basketledger.operators.joins import salted_lookup
from basketledger.operators.retail import YEAR_END, YEAR_START
from basketledger.session import row_parts

CUBE = ["store_nbr", "month", "lifestage", "tier"]
# 2**12 registers estimate distinct cards to about 1.6 %.
CARD_SKETCH_BITS = 12


def store_day_summaries(clean: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """One row per store and day with lines, sales, and mergeable sketches of cards and line amounts.

    Amounts are sketched as whole cents, so quantiles are amounts that occur.
    """
    cents = (F.col("tot_sales") * 100).cast("bigint")
    return (
        clean.filter(F.col("sale_date").between(as_date(start), as_date(end)))
        .groupBy("store_nbr", "sale_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("tot_sales").cast("decimal(22,2)").alias("sales"),
            F.count("tot_sales").alias("amounts"),
            F.hll_sketch_agg("card", CARD_SKETCH_BITS).alias("cards"),
            F.kll_sketch_agg_bigint(cents).alias("amount_sketch"),
        )
    )


def calendar_periods(start, end) -> Column:
    """The month and quarter of ``sale_date``, and ``start`` to ``end``, as first and last days."""
    month, quarter = F.trunc("sale_date", "month"), F.trunc("sale_date", "quarter")
    spans = [(month, F.last_day("sale_date")), (quarter, F.date_sub(F.add_months(quarter, 3), 1)), (as_date(start), as_date(end))]
    return F.array(*[F.struct(a.alias("period_start"), b.alias("period_end")) for a, b in spans])


def period_sales(days: DataFrame, periods: Column) -> DataFrame:
    """Lines, sales, estimated buyers and quartiles of line amounts per store and period.

    ``days`` are :func:`store_day_summaries`; ``periods`` lists those that a day belongs to. Each card counts
    once per period, however many days it comes.
    """
    merged = (
        days.select("*", F.inline(periods))
        .groupBy("store_nbr", "period_start", "period_end")
        .agg(
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(22,2)").alias("sales"),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards_est"),
            F.sum("amounts").alias("amounts"),
            F.kll_merge_agg_bigint("amount_sketch").alias("sketch"),
        )
    )
    quartile = lambda p: F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)))
    amounts = [(quartile(p) / F.lit(100).cast("decimal(3,0)")).cast("decimal(12,2)").alias(c) for c, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))]
    return merged.select("store_nbr", "period_start", "period_end", "lines", "sales", "cards_est", *amounts)


def sales_cube(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Sales measures for all sixteen subsets of store, month, life stage and tier, missing values included.

    Lines, units and sales are summed per finest cell and only then rolled up. So are baskets and
    customers that occur in one cell; those in several are counted apart, once per subtotal.
    """
    joined = salted_lookup(lines, segments.select("card", "lifestage", "tier"), "card", F.col("line_seq"))
    rows = joined.withColumn("month", month_start(serial_to_date(F.col("date_serial"))))
    sums = rows.groupBy(*CUBE).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("units"), F.sum("tot_sales").alias("sales")
    )
    counts, parts = [], row_parts(lines, 100_000)
    for key, name in (("txn", "baskets"), ("card", "customers")):
        cells = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*CUBE)).alias("cells"))
        once = cells.filter(F.size("cells") == 1).select(F.inline("cells")).groupBy(*CUBE).agg(F.count(F.lit(1)).alias(name))
        sums = sums.unionByName(once, allowMissingColumns=True)
        # All cells of a basket or card lie in one task, which finds its subtotals; only counts leave it.
        several = cells.filter(F.size("cells") > 1).repartition(parts, key).select(key, F.inline("cells"))
        levels = several.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE) - 1))).alias("kept"))
        subtotals = levels.select(key, "kept", *[F.when(_keeps(c), F.col(c)).alias(c) for c in CUBE]).distinct()
        count = subtotals.groupBy("kept", *CUBE).agg(F.count(F.lit(1)).alias(name))
        counts.append(count.select(_level(_keeps), *CUBE, name))
    measures = ["lines", "baskets", "units", "sales", "customers"]
    total = sums.cube(*CUBE).agg(_level(), *[F.sum(m).alias(m) for m in measures])
    for count in counts:
        total = total.unionByName(count, allowMissingColumns=True)
    zero = {m: F.coalesce(F.sum(m), F.lit(0)).cast("decimal(22,2)" if m == "sales" else "bigint").alias(m) for m in measures}
    return total.groupBy("level", *CUBE).agg(*zero.values()).filter(F.col("lines") > 0)


def _keeps(column: str) -> Column:
    """Whether the subtotal numbered ``kept`` keeps the column: each has a bit."""
    return F.col("kept").bitwiseAND(F.lit(1 << CUBE.index(column))) != 0


def _level(keeps=lambda column: F.grouping(column) == 0) -> Column:
    """The columns that a subtotal keeps."""
    return F.concat_ws(",", *[F.when(keeps(c), F.lit(c)) for c in CUBE]).alias("level")
