"""Till lines: typing, cleaning, product parsing, daily series and enrichment with segments.

The till feed is the largest table. Cleaning is a filter plus an anti join against a one-row
frame; the daily series aggregate to one row per day before meeting the calendar; enrichment is a
lookup join on the loyalty card that salts the house card so no task receives a third of the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketledger.functions.dates import as_date, serial_to_date
from basketledger.functions.text import brand, first_word, is_salsa, pack_size, unit_price
from basketledger.operators.joins import salted_lookup

YEAR_START = dt.date(2018, 7, 1)
YEAR_END = dt.date(2019, 6, 30)
# Quantity that marks the bulk buyer removed from the cleaned lines.
BULK_QTY = 200

LINE_COLUMNS = ["line_seq", "date_serial", "store_nbr", "card", "txn", "prod_nbr", "prod_name", "qty", "tot_sales"]
DATED_COLUMNS = ["line_seq", "sale_date", "store_nbr", "card", "txn", "prod_nbr", "prod_name", "qty", "tot_sales"]


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``; plans as a top-k per partition
    and a final merge of at most ``k`` rows per partition."""
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def with_sale_date(lines: DataFrame) -> DataFrame:
    """Replace the day serial by a DATE, keeping column order."""
    return lines.select(
        *[serial_to_date(F.col("date_serial")).alias("sale_date") if c == "date_serial" else F.col(c) for c in LINE_COLUMNS]
    )


def without_salsa(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_salsa(F.col("prod_name")))


def flagged_card(lines: DataFrame, qty: int = BULK_QTY) -> DataFrame:
    """One row (or none) holding the card of the first line, in file order, with ``qty`` packs."""
    first = lines.filter(F.col("qty") == qty).agg(F.min_by("card", "line_seq").alias("card"))
    return first.filter(F.col("card").isNotNull())


def outlier_history(lines: DataFrame, qty: int = BULK_QTY) -> DataFrame:
    """Every non-salsa line of the flagged bulk buyer."""
    kept = without_salsa(lines)
    return kept.join(F.broadcast(flagged_card(kept, qty)), "card", "left_semi").select(*LINE_COLUMNS)


def clean_transactions(lines: DataFrame, qty: int = BULK_QTY) -> DataFrame:
    """Non-salsa lines without the bulk buyer, dated. The flagged card is a one-row frame, so
    the anti join is a broadcast and the feed is not shuffled."""
    kept = without_salsa(lines)
    rest = kept.join(F.broadcast(flagged_card(kept, qty)), "card", "left_anti")
    return with_sale_date(rest.select(*LINE_COLUMNS))


def calendar(spark: SparkSession, start, end) -> DataFrame:
    """Every day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(as_date(start), as_date(end))).alias("sale_date")
    )


def daily_transactions(clean: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Cleaned lines per day over ``start..end``; a day without lines shows 0."""
    counts = (
        clean.filter(F.col("sale_date").between(as_date(start), as_date(end)))
        .groupBy("sale_date")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    days = calendar(clean.sparkSession, start, end)
    return days.join(counts, "sale_date", "left").select(
        "sale_date", F.coalesce(F.col("lines"), F.lit(0)).alias("lines")
    )


def daily_baskets(clean: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Distinct baskets and lines per day over ``start..end``, zero-filled."""
    counts = (
        clean.filter(F.col("sale_date").between(as_date(start), as_date(end)))
        .groupBy("sale_date")
        .agg(F.count_distinct("txn").alias("baskets"), F.count(F.lit(1)).alias("lines"))
    )
    days = calendar(clean.sparkSession, start, end)
    return days.join(counts, "sale_date", "left").select(
        "sale_date",
        F.coalesce(F.col("baskets"), F.lit(0)).alias("baskets"),
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
    )


def month_of_days(daily: DataFrame, month: int = 12) -> DataFrame:
    return daily.filter(F.month("sale_date") == month)


def product_popularity(lines: DataFrame, k: int = 10, rarest: bool = False) -> DataFrame:
    """The ``k`` most (or least) frequent exact product names by line count."""
    counts = lines.filter(F.col("prod_name").isNotNull()).groupBy("prod_name").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    first = F.col("line_count").asc() if rarest else F.col("line_count").desc()
    return top_k(counts, k, first, F.col("prod_name").asc())


def word_frequencies(lines: DataFrame, k: int = 20) -> DataFrame:
    """Letter-only words of product names split on single spaces, counted case-sensitively."""
    words = lines.select(F.explode(F.split(F.col("prod_name"), " ")).alias("word")).filter(
        F.col("word").rlike(r"\A[A-Za-z]+\z")
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, k, F.col("occurrences").desc(), F.col("word").asc())


def pack_size_distribution(lines: DataFrame) -> DataFrame:
    return (
        without_salsa(lines)
        .select(pack_size(F.col("prod_name")).alias("pack_size"))
        .groupBy("pack_size")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum of ``col``.

    Bin ``i`` covers ``[lo + (i-1) w, lo + i w)`` and the last bin also holds the maximum. If all
    values are equal, they are in the first bin. The
    values are first reduced to one row per distinct value; the bounds are a one-row aggregate
    of those, attached by a broadcast join on a constant key (its size is one row by
    construction), so every later expression reads them as plain columns.
    """
    v = values.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    bounds = F.broadcast(
        v.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi"))
        .filter(F.col("lo").isNotNull())
        .select(F.lit(1).alias("one"), "lo", ((F.col("hi") - F.col("lo")) / bins).alias("width"))
    )
    lo, width = F.col("lo"), F.col("width")
    x = F.col(col).cast("double")
    guess = F.floor(F.try_divide(x - lo, width)) + 1
    # Correct a floating-point guess against the exact edges it must fall between.
    guess = F.when(guess > 1, F.when(x < lo + (guess - 1) * width, guess - 1).otherwise(guess)).otherwise(guess)
    guess = F.when((guess < bins) & (x >= lo + guess * width), guess + 1).otherwise(guess)
    binned = (
        v.withColumn("one", F.lit(1))
        .join(bounds, "one")
        .select(F.when(width > 0, F.least(F.greatest(guess, F.lit(1)), F.lit(bins))).otherwise(1).cast("int").alias("bin"), "n")
    )
    counts = binned.groupBy("bin").agg(F.sum("n").alias("lines"))
    edges = (
        values.sparkSession.range(1, bins + 1)
        .select(F.lit(1).alias("one"), F.col("id").cast("int").alias("bin"))
        .join(bounds, "one")
    )
    return edges.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_start"),
        (lo + F.col("bin") * width).alias("bin_end"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def pack_size_histogram(lines: DataFrame, bins: int = 20) -> DataFrame:
    sizes = without_salsa(lines).select(pack_size(F.col("prod_name")).alias("pack_size"))
    return histogram(sizes, "pack_size", bins)


def brand_counts(lines: DataFrame, aliases: dict[str, str] | None = None, raw: bool = False) -> DataFrame:
    """Non-salsa lines per brand word, before (``raw``) or after mapping alias words."""
    b = first_word(F.col("prod_name")) if raw else brand(F.col("prod_name"), aliases)
    return without_salsa(lines).groupBy(b.alias("brand")).agg(F.count(F.lit(1)).alias("lines"))


def enrich_transactions(lines: DataFrame, segments: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Every till line with its buyer's segment, brand, pack size and unit price.

    The raw lines are used, so the row count equals the feed. Segments are looked up by card
    with :func:`salted_lookup`; a house card holding a large share of the lines is spread over
    many tasks by the line sequence number.
    """
    seg = segments.select("card", "lifestage", "tier")
    joined = salted_lookup(lines, seg, "card", F.col("line_seq"), share=hot_share)
    return joined.select(
        "line_seq",
        serial_to_date(F.col("date_serial")).alias("sale_date"),
        "card",
        "txn",
        "prod_name",
        "qty",
        "tot_sales",
        "lifestage",
        "tier",
        brand(F.col("prod_name")).alias("brand"),
        pack_size(F.col("prod_name")).alias("pack_size"),
        unit_price(F.col("tot_sales"), F.col("qty")).alias("unit_price"),
    )


def line_preview(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` first lines in file order (smallest ``line_seq``)."""
    return lines.orderBy("line_seq").limit(n)


def branded_lines(lines: DataFrame) -> DataFrame:
    """Till lines with their brand, all that basket analyses across segments need."""
    return lines.select("line_seq", "card", "txn", brand(F.col("prod_name")).alias("brand"))


def store_daily_baskets(lines: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Distinct baskets and cleaned lines per store and day over ``start..end``.

    Every store of the raw lines has a row for every day, so closed days and gaps show as 0.
    """
    counts = (
        clean_transactions(lines)
        .filter(F.col("sale_date").between(as_date(start), as_date(end)))
        .groupBy("store_nbr", "sale_date")
        .agg(F.count_distinct("txn").alias("baskets"), F.count(F.lit(1)).alias("lines"))
    )
    days = F.explode(F.sequence(as_date(start), as_date(end))).alias("sale_date")
    return (
        lines.select("store_nbr")
        .distinct()
        .select("store_nbr", days)
        .join(counts, ["store_nbr", "sale_date"], "left")
        .select(
            "store_nbr",
            "sale_date",
            F.coalesce("baskets", F.lit(0)).alias("baskets"),
            F.coalesce("lines", F.lit(0)).alias("lines"),
        )
    )
