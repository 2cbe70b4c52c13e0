"""Retail basket jobs over a folder of tables (``basket_lines`` and ``loyalty_segments``), each
callable as ``job(spark, folder, **parameters)``.

"Enriched lines" are the raw till lines with the buyer's segment, brand, pack size and unit
price attached (:func:`basketledger.operators.retail.enrich_transactions`); the segment and
basket analyses all start from them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketledger.operators import baskets, brands, profiling, retail, segments, stores, summaries
from basketledger.session import run_dir
from basketledger.sources.csv import read_csv, write_csv
from basketledger.sources.schemas import BASKET_LINES, ENRICHED_LINES
from basketledger.sources.tables import land, read_table
from basketledger.sources.workbook import data_rows, incomplete_headers, rejected_rows, split_typed, typed_workbook_rows

# Minimum supports of the basket mining: target-segment sets, target-segment rules, all baskets.
SEGMENT_SET_SUPPORT = 0.001
SEGMENT_RULE_SUPPORT = 0.005
SEGMENT_RULE_CONFIDENCE = 0.2
MARKET_SET_SUPPORT = 0.0001
MARKET_RULE_LIFT = 0.01


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_lines")


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loyalty_segments")


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    return retail.enrich_transactions(_lines(spark, folder), _segments(spark, folder))


def _branded(spark: SparkSession, folder: str) -> DataFrame:
    return retail.branded_lines(_lines(spark, folder))


# ---------------------------------------------------------------------------------------------
# Ingest, cleaning and export
# ---------------------------------------------------------------------------------------------


def retail_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land typed, dated till lines and loyalty segments with a per-column audit (rows and
    missing values) of both, and return the dated lines."""
    out_dir = out_dir or run_dir(spark, "retail_ingest")
    lines = _lines(spark, folder)
    segs = _segments(spark, folder)
    audit = profiling.null_counts(lines, with_rows=True).select(F.lit("basket_lines").alias("table_name"), "*")
    audit = audit.unionByName(
        profiling.null_counts(segs, with_rows=True).select(F.lit("loyalty_segments").alias("table_name"), "*")
    )
    land(audit, f"{out_dir}/ingest_audit")
    land(segs, f"{out_dir}/loyalty_segments")
    return land(retail.with_sale_date(lines), f"{out_dir}/basket_lines")


def import_till_workbooks(spark: SparkSession, workbooks: str, out_dir: str | None = None) -> DataFrame:
    """Import every till-line workbook of the folder ``workbooks`` without losing a row.

    Lands the sound rows (``basket_lines``), the rejected rows with their file, row, faulty columns
    and original text (``rejected_lines``), and the workbooks whose header lacks a declared column
    (``incomplete_headers``). Returns all rows; ``rejected`` names the faulty columns of a row and is
    NULL for a sound one.
    """
    out_dir = out_dir or run_dir(spark, "till_workbooks")
    typed = land(typed_workbook_rows(spark, workbooks, BASKET_LINES), f"{out_dir}/typed_lines")
    land(split_typed(typed, BASKET_LINES)[0], f"{out_dir}/basket_lines")
    land(rejected_rows(typed), f"{out_dir}/rejected_lines")
    land(incomplete_headers(typed), f"{out_dir}/incomplete_headers")
    return data_rows(typed).select(*BASKET_LINES.names, "rejected")


def clean_transactions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the cleaned lines (no salsa, no bulk buyer, dated) and return them."""
    out_dir = out_dir or run_dir(spark, "clean_transactions")
    return land(retail.clean_transactions(_lines(spark, folder)), f"{out_dir}/clean_lines")


def enrich_transactions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the enriched lines, export them as CSV part files with a header, land the lines whose
    card has no segment, and return the enriched lines."""
    out_dir = out_dir or run_dir(spark, "enrich_transactions")
    lines = land(enriched(spark, folder), f"{out_dir}/enriched_lines")
    # Both outputs read the landed lines and are independent, so they are written side by side.
    without_segment = lines.filter(F.col("lifestage").isNull() & F.col("tier").isNull())
    with ThreadPoolExecutor(max_workers=2) as pool:
        jobs = [
            pool.submit(write_csv, lines, f"{out_dir}/enriched_csv"),
            pool.submit(land, without_segment, f"{out_dir}/lines_without_segment"),
        ]
        for job in jobs:
            job.result()
    return lines


def csv_export_round_trip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the enriched lines as CSV and read them back with the declared types."""
    out_dir = out_dir or run_dir(spark, "csv_export")
    write_csv(enriched(spark, folder), f"{out_dir}/enriched_csv")
    return read_csv(spark, f"{out_dir}/enriched_csv", ENRICHED_LINES)


# ---------------------------------------------------------------------------------------------
# Products and days
# ---------------------------------------------------------------------------------------------


def product_popularity_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return retail.product_popularity(_lines(spark, folder), k)


def product_popularity_bottom(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return retail.product_popularity(_lines(spark, folder), k, rarest=True)


def word_frequencies(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return retail.word_frequencies(_lines(spark, folder), k)


def outlier_history(spark: SparkSession, folder: str) -> DataFrame:
    return retail.outlier_history(_lines(spark, folder))


def daily_transactions(spark: SparkSession, folder: str, start=retail.YEAR_START, end=retail.YEAR_END) -> DataFrame:
    return retail.daily_transactions(retail.clean_transactions(_lines(spark, folder)), start, end)


def december_daily_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return retail.month_of_days(daily_transactions(spark, folder), 12)


def daily_baskets(spark: SparkSession, folder: str, start=retail.YEAR_START, end=retail.YEAR_END) -> DataFrame:
    return retail.daily_baskets(retail.clean_transactions(_lines(spark, folder)), start, end)


def store_daily_baskets(spark: SparkSession, folder: str, start=retail.YEAR_START, end=retail.YEAR_END) -> DataFrame:
    return retail.store_daily_baskets(_lines(spark, folder), start, end)


def control_stores(spark: SparkSession, folder: str, start=retail.YEAR_START, end=retail.YEAR_END) -> DataFrame:
    """The best control of every store for judging a sales trial."""
    histories = stores.sales_histories(retail.clean_transactions(_lines(spark, folder)), start, end)
    return stores.control_stores(land(histories, f"{run_dir(spark, 'control_stores')}/histories"))


def _histories(spark: SparkSession, folder: str, name: str) -> DataFrame:
    histories = stores.sales_histories(retail.clean_transactions(_lines(spark, folder)))
    return land(histories, f"{run_dir(spark, name)}/histories")


def trial_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Uplift of a trial from February to April over each store's control."""
    return stores.trial_uplift(_histories(spark, folder, "trial_uplift"))


def unusual_store_days(spark: SparkSession, folder: str) -> DataFrame:
    return stores.unusual_store_days(store_daily_baskets(spark, folder))


def period_sales_summaries(
    spark: SparkSession, folder: str, start=retail.YEAR_START, end=retail.YEAR_END, out_dir: str | None = None
) -> DataFrame:
    """Write a summary per store and day, and answer months, quarters and the whole range from these alone.

    With an earlier run's ``out_dir``, only the days from ``start`` to ``end`` are replaced, as late lines
    need.
    """
    path = f"{out_dir or run_dir(spark, 'period_sales_summaries')}/store_days"
    days = summaries.store_day_summaries(retail.clean_transactions(_lines(spark, folder)), start, end)
    writer = days.repartition("sale_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("sale_date").parquet(path)
    stored = spark.read.schema(days.schema).parquet(path)
    return summaries.period_sales(stored, summaries.calendar_periods(retail.YEAR_START, retail.YEAR_END))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.sales_cube(_lines(spark, folder), _segments(spark, folder))


def brand_switching(spark: SparkSession, folder: str) -> DataFrame:
    return brands.brand_switching(enriched(spark, folder))


def brand_alias_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Brand words that look like short forms of others. Their counts are landed first: they are joined with
    themselves, and the conditions of that join would be checked on every till line."""
    counts = land(brand_counts_raw(spark, folder), f"{run_dir(spark, 'brand_alias_proposals')}/brand_counts")
    return brands.brand_alias_proposals(counts)


def pack_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return retail.pack_size_distribution(_lines(spark, folder))


def pack_size_histogram(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    return retail.pack_size_histogram(_lines(spark, folder), bins)


def brand_counts_raw(spark: SparkSession, folder: str) -> DataFrame:
    return retail.brand_counts(_lines(spark, folder), raw=True)


def brand_counts(spark: SparkSession, folder: str) -> DataFrame:
    return retail.brand_counts(_lines(spark, folder))


def line_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return retail.line_preview(_lines(spark, folder), n)


# ---------------------------------------------------------------------------------------------
# Profiles
# ---------------------------------------------------------------------------------------------


def line_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.schema_profile(_lines(spark, folder))


def line_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(retail.without_salsa(_lines(spark, folder)))


NUMERIC_LINE_COLUMNS = ["line_seq", "date_serial", "store_nbr", "card", "txn", "prod_nbr", "qty", "tot_sales"]


def line_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric(retail.without_salsa(_lines(spark, folder)), NUMERIC_LINE_COLUMNS)


def product_describe_text(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_text(_lines(spark, folder), "prod_name")


def customer_profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_numeric(_segments(spark, folder), ["card"])


def lifestage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.value_counts(_segments(spark, folder), "lifestage", "cards")


def merge_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(enriched(spark, folder), with_rows=True)


# ---------------------------------------------------------------------------------------------
# Segments
# ---------------------------------------------------------------------------------------------


def segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_measures(enriched(spark, folder), "sales")


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_measures(enriched(spark, folder), "customers")


def segment_units(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_measures(enriched(spark, folder), "avg_units")


def segment_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_measures(enriched(spark, folder), "avg_unit_price")


def segment_pack_size(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_measures(enriched(spark, folder), "avg_pack_size")


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_summary(enriched(spark, folder))


def segment_units_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_units_per_customer(enriched(spark, folder))


def segment_retention(spark: SparkSession, folder: str, start=retail.YEAR_START, end=retail.YEAR_END) -> DataFrame:
    return segments.segment_retention(enriched(spark, folder), start, end)


def approx_segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    return segments.approx_segment_customers(enriched(spark, folder))


def approx_sales_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return segments.approx_sales_quartiles(enriched(spark, folder))


def price_tests(spark: SparkSession, folder: str) -> DataFrame:
    return segments.price_tests(enriched(spark, folder))


def pack_size_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return segments.pack_size_comparison(enriched(spark, folder))


def pack_size_density(spark: SparkSession, folder: str) -> DataFrame:
    return segments.pack_size_density(enriched(spark, folder))


def segment_top_brands(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return segments.segment_top_brands(enriched(spark, folder), k)


def brand_affinity(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return segments.brand_affinity(enriched(spark, folder), k)


def brand_shares(spark: SparkSession, folder: str) -> DataFrame:
    return segments.brand_shares(enriched(spark, folder))


# ---------------------------------------------------------------------------------------------
# Baskets
# ---------------------------------------------------------------------------------------------


def basket_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.basket_breadth(_branded(spark, folder))


def basket_lists(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.basket_lists(_branded(spark, folder))


def one_hot_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.one_hot_baskets(_branded(spark, folder))


def brand_pairs(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return baskets.brand_pairs(_branded(spark, folder), k)


def brand_pairs_unordered(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.brand_pairs_unordered(_branded(spark, folder))


def _frequent_sets(spark: SparkSession, lines: DataFrame, min_support: float, cohort: Column | None = None) -> DataFrame:
    """Frequent brand sets; the baskets and the sets are landed, since both are read repeatedly."""
    out_dir = run_dir(spark, "itemsets")
    sold = land(baskets.item_baskets(lines, cohort), f"{out_dir}/baskets")
    return land(baskets.frequent_itemsets(sold, min_support), f"{out_dir}/itemsets")


def segment_itemsets(spark: SparkSession, folder: str, min_support: float = SEGMENT_SET_SUPPORT) -> DataFrame:
    return _frequent_sets(spark, enriched(spark, folder), min_support, segments.is_target()).drop("items")


def segment_rules(
    spark: SparkSession,
    folder: str,
    min_support: float = SEGMENT_RULE_SUPPORT,
    min_confidence: float = SEGMENT_RULE_CONFIDENCE,
    k: int = 10,
) -> DataFrame:
    sets = _frequent_sets(spark, enriched(spark, folder), min_support, segments.is_target())
    return baskets.top_rules(baskets.association_rules(sets), k, min_confidence)


def market_itemsets(spark: SparkSession, folder: str, min_support: float = MARKET_SET_SUPPORT) -> DataFrame:
    return _frequent_sets(spark, _branded(spark, folder), min_support).drop("items")


def market_rules(
    spark: SparkSession, folder: str, min_support: float = MARKET_SET_SUPPORT, min_lift: float = MARKET_RULE_LIFT
) -> DataFrame:
    sets = _frequent_sets(spark, _branded(spark, folder), min_support)
    return baskets.association_rules(sets).filter(F.col("lift") >= min_lift)


def card_brand_offers(
    spark: SparkSession, folder: str, min_support: float = MARKET_SET_SUPPORT, min_lift: float = MARKET_RULE_LIFT
) -> DataFrame:
    """A mailing list: for each card, the brand to offer by the market's rules between two brands."""
    lines = _branded(spark, folder)
    pairs = _frequent_sets(spark, lines, min_support).filter(F.col("size") <= 2)
    rules = baskets.association_rules(pairs).filter(F.col("lift") >= min_lift)
    return baskets.card_brand_offers(lines, rules)


# ---------------------------------------------------------------------------------------------
# The whole study
# ---------------------------------------------------------------------------------------------


def retail_analysis_job(
    spark: SparkSession, folder: str, out_dir: str | None = None, concurrent_jobs: int = 8
) -> DataFrame:
    """The whole retail study as one run.

    Loads and lands the typed feeds, lands the cleaned and the enriched lines (and the CSV
    export), then runs every segment and basket analysis from the landed tables and lands each
    result below ``out_dir``. Returns one row per landed result with its row count.
    """
    out_dir = out_dir or run_dir(spark, "retail_analysis")
    # Independent landings run side by side: the two feeds, then the cleaned and enriched lines.
    with ThreadPoolExecutor(max_workers=2) as pool:
        lines_job = pool.submit(land, _lines(spark, folder), f"{out_dir}/basket_lines")
        segs_job = pool.submit(land, _segments(spark, folder), f"{out_dir}/loyalty_segments")
        lines, segs = lines_job.result(), segs_job.result()
        clean_job = pool.submit(land, retail.clean_transactions(lines), f"{out_dir}/clean_lines")
        enr = land(retail.enrich_transactions(lines, segs), f"{out_dir}/enriched_lines")
        csv_job = pool.submit(write_csv, enr, f"{out_dir}/enriched_csv")
        clean = clean_job.result()
        csv_job.result()
    target = land(baskets.item_baskets(enr, segments.is_target()), f"{out_dir}/target_baskets")
    # Brands need no segment. The feed keeps a basket's lines together, so they shrink before they are moved.
    sold = retail.branded_lines(lines)
    everyone = land(baskets.item_baskets(sold), f"{out_dir}/all_baskets")
    market_sets = land(baskets.frequent_itemsets(everyone, MARKET_SET_SUPPORT), f"{out_dir}/market_itemsets")
    results = {
        "daily_transactions": retail.daily_transactions(clean),
        "daily_baskets": retail.daily_baskets(clean),
        "product_popularity_top": retail.product_popularity(lines),
        "word_frequencies": retail.word_frequencies(lines),
        "pack_size_distribution": retail.pack_size_distribution(lines),
        "pack_size_histogram": retail.pack_size_histogram(lines),
        "brand_counts": retail.brand_counts(lines),
        "customer_profile_numeric": profiling.describe_numeric(segs, ["card"]),
        "lifestage_counts": profiling.value_counts(segs, "lifestage", "cards"),
        "merge_null_audit": profiling.null_counts(enr, with_rows=True),
        "segment_summary": segments.segment_summary(enr),
        "segment_units_per_customer": segments.segment_units_per_customer(enr),
        "price_tests": segments.price_tests(enr),
        "segment_top_brands": segments.segment_top_brands(enr),
        "brand_affinity": segments.brand_affinity(enr),
        "brand_shares": segments.brand_shares(enr),
        "basket_breadth": baskets.basket_breadth(sold, everyone),
        "brand_pairs": baskets.brand_pairs(sold),
        "brand_pairs_unordered": baskets.brand_pairs_unordered(sold, everyone),
        "segment_itemsets": baskets.frequent_itemsets(target, SEGMENT_SET_SUPPORT),
        "segment_rules": baskets.top_rules(
            baskets.association_rules(baskets.frequent_itemsets(target, SEGMENT_RULE_SUPPORT)),
            10,
            SEGMENT_RULE_CONFIDENCE,
        ),
        "market_rules": baskets.association_rules(market_sets).filter(F.col("lift") >= MARKET_RULE_LIFT),
        "pack_size_comparison": segments.pack_size_comparison(enr),
        "pack_size_density": segments.pack_size_density(enr),
    }
    counts = [("basket_lines", lines.count()), ("clean_lines", clean.count()), ("enriched_lines", enr.count()),
              ("market_itemsets", market_sets.count())]

    def land_one(name: str) -> int:
        return land(results[name], f"{out_dir}/{name}").count()

    # The results are independent Spark jobs over the landed tables; submitting a few at a time
    # lets small jobs share the executors instead of queueing behind each other.
    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        rows = list(pool.map(land_one, results))
    counts += list(zip(results, rows))
    return spark.createDataFrame(counts, "result string, rows bigint")
