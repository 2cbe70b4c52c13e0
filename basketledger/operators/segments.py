"""Customer-segment measures, brand preferences and significance tests over enriched lines.

A segment is the pair ``(lifestage, tier)`` exactly as stored; lines missing either are left out
of per-segment figures. All measures of one kind come from one aggregation, and the t-tests
compute every group's moments in a single conditional aggregation over the lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketledger.functions.dates import as_date, month_diff, month_start
from basketledger.functions.stats import pooled, verdict_columns, welch
from basketledger.operators.retail import YEAR_END, YEAR_START, top_k

SEGMENT = ["lifestage", "tier"]
TARGET_LIFESTAGE = "YOUNG SINGLES/COUPLES"
TARGET_TIER = "Mainstream"


def is_target(lifestage: str = TARGET_LIFESTAGE, tier: str = TARGET_TIER) -> Column:
    """True for lines of the target segment; NULL segments give False."""
    return F.coalesce((F.col("lifestage") == lifestage) & (F.col("tier") == tier), F.lit(False))


def _segmented(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("lifestage").isNotNull() & F.col("tier").isNotNull())


MEASURES = {
    "sales": lambda: F.coalesce(F.sum("tot_sales"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)"),
    "customers": lambda: F.count_distinct("card"),
    "lines": lambda: F.count(F.lit(1)),
    "avg_units": lambda: F.avg("qty").cast("double"),
    "avg_unit_price": lambda: F.avg("unit_price"),
    "avg_pack_size": lambda: F.avg("pack_size").cast("double"),
}


def segment_measures(enriched: DataFrame, *names: str) -> DataFrame:
    """The named measures per segment: ``sales``, ``customers``, ``lines``, ``avg_units``,
    ``avg_unit_price``, ``avg_pack_size``."""
    return _segmented(enriched).groupBy(*SEGMENT).agg(*[MEASURES[n]().alias(n) for n in names])


def segment_summary(enriched: DataFrame) -> DataFrame:
    return segment_measures(enriched, *MEASURES)


def segment_units_per_customer(enriched: DataFrame) -> DataFrame:
    return (
        _segmented(enriched)
        .groupBy(*SEGMENT)
        .agg(F.sum("qty").cast("bigint").alias("units"), F.count_distinct("card").alias("customers"))
        .withColumn(
            "units_per_customer",
            F.when(F.col("customers") > 0, F.col("units") / F.col("customers")),
        )
    )


def approx_segment_customers(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying cards per segment (relative error ``rsd``)."""
    return _segmented(enriched).groupBy(*SEGMENT).agg(
        F.approx_count_distinct("card", rsd).cast("bigint").alias("customers_est")
    )


def approx_sales_quartiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of line sales per segment with rank error at most ``1 / accuracy``."""
    q = F.percentile_approx("tot_sales", [0.25, 0.5, 0.75], accuracy)
    return (
        _segmented(enriched)
        .filter(F.col("tot_sales").isNotNull())
        .groupBy(*SEGMENT)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            *SEGMENT,
            "n",
            F.col("q")[0].cast("decimal(12,2)").alias("q25"),
            F.col("q")[1].cast("decimal(12,2)").alias("q50"),
            F.col("q")[2].cast("decimal(12,2)").alias("q75"),
        )
    )


def _moments(name: str, value: Column, cond: Column) -> list[Column]:
    v = F.when(cond, value)
    return [
        F.count(v).alias(f"{name}_n"),
        F.avg(v).alias(f"{name}_m"),
        F.var_samp(v).alias(f"{name}_v"),
    ]


def _test_row(label: str, kind: str, a: str, b: str, overlap: Column | None) -> list[Column]:
    cols = [F.col(f"{x}_{s}") for x in (a, b) for s in ("n", "m", "v")]
    stat = welch(*cols) if kind == "welch" else pooled(*cols)
    return [
        F.lit(label).alias("test"),
        F.col(f"{a}_n").alias("n_a"),
        F.col(f"{b}_n").alias("n_b"),
        F.col(f"{a}_m").alias("mean_a"),
        F.col(f"{b}_m").alias("mean_b"),
        *verdict_columns(stat),
        (overlap if overlap is not None else F.lit(0).cast("bigint")).alias("n_overlap"),
    ]


def price_tests(enriched: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Three two-sample t-tests on price per pack.

    ``mainstream_vs_rest`` (Welch): Mainstream lines against every other line, missing tier
    included. ``mainstream_vs_premium`` (pooled): Mainstream against Premium.
    ``budget_vs_singles`` (pooled): Budget lines against young and midage singles/couples; the
    two samples may share lines, counted in ``n_overlap``.
    """
    x = F.col("unit_price")
    tier, life = F.col("tier"), F.col("lifestage")
    mainstream = F.coalesce(tier == "Mainstream", F.lit(False))
    budget = F.coalesce(tier == "Budget", F.lit(False))
    singles = F.coalesce(life.isin("YOUNG SINGLES/COUPLES", "MIDAGE SINGLES/COUPLES"), F.lit(False))
    moments = enriched.filter(x.isNotNull()).agg(
        *_moments("ms", x, mainstream),
        *_moments("rest", x, ~mainstream),
        *_moments("prem", x, F.coalesce(tier == "Premium", F.lit(False))),
        *_moments("bud", x, budget),
        *_moments("sing", x, singles),
        F.count_if(budget & singles).alias("overlap"),
    )
    tests = F.array(
        F.struct(*_test_row("mainstream_vs_rest", "welch", "ms", "rest", None)),
        F.struct(*_test_row("mainstream_vs_premium", "pooled", "ms", "prem", None)),
        F.struct(*_test_row("budget_vs_singles", "pooled", "bud", "sing", F.col("overlap"))),
    )
    out = moments.select(F.inline(tests))
    if alpha != 0.05:
        out = out.withColumn("significant", F.col("p_value") < alpha)
    return out


def _rest_by_reference() -> Column:
    """Lines sharing neither trait with the target (a missing value counts as different)."""
    return (~F.col("lifestage").eqNullSafe(TARGET_LIFESTAGE)) & (~F.col("tier").eqNullSafe(TARGET_TIER))


def pack_size_comparison(enriched: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Target against the rest on pack size: sizes, means and a pooled two-sided t-test."""
    x = F.col("pack_size").cast("double")
    moments = enriched.filter(x.isNotNull()).agg(
        *_moments("t", x, is_target()), *_moments("r", x, _rest_by_reference())
    )
    stat = pooled(*[F.col(f"{g}_{s}") for g in ("t", "r") for s in ("n", "m", "v")])
    return moments.select(
        F.col("t_n").alias("n_target"),
        F.col("r_n").alias("n_rest"),
        F.col("t_m").alias("mean_target"),
        F.col("r_m").alias("mean_rest"),
        *verdict_columns(stat, alpha),
    )


def pack_size_density(enriched: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of pack size per cohort (target and rest), Scott's bandwidth.

    Values are reduced to ``(cohort, value, weight)`` first, so the kernel sum costs distinct
    values times grid points and the moments come from the same few rows. The grid (``points`` rows per cohort) is generated from the
    cohort's moments and broadcast by its fixed size.
    """
    cohort = F.when(is_target(), "target").when(_rest_by_reference(), "rest")
    values = (
        enriched.filter(F.col("pack_size").isNotNull())
        .select(cohort.alias("cohort"), F.col("pack_size").cast("double").alias("v"))
        .filter(F.col("cohort").isNotNull())
    )
    weights = values.groupBy("cohort", "v").agg(F.count(F.lit(1)).alias("w"))
    n, total, squares = F.sum("w"), F.sum(F.col("w") * F.col("v")), F.sum(F.col("w") * F.col("v") * F.col("v"))
    stats = (
        weights.groupBy("cohort")
        .agg(
            n.alias("n"),
            F.sqrt(F.greatest(F.try_divide(squares - total * total / n, n - 1), F.lit(0.0))).alias("sd"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
        )
        .withColumn("h", F.col("sd") * F.pow(F.col("n"), -0.2))
        .filter((F.col("n") >= 2) & (F.col("h") > 0))
    )
    step = (F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1)
    grid = stats.select(
        "cohort", "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).select(
        "cohort",
        "n",
        "h",
        "point",
        F.when(F.col("point") == points - 1, F.col("hi") + 3 * F.col("h"))
        .otherwise(F.col("lo") - 3 * F.col("h") + F.col("point") * step)
        .alias("x"),
    )
    z = (F.col("x") - F.col("v")) / F.col("h")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return (
        F.broadcast(grid)
        .join(weights, "cohort")
        .groupBy("cohort", "point", "x")
        .agg(F.sum(F.col("w") * F.exp(-0.5 * z * z) / norm).alias("density"))
        .select("cohort", F.col("point").cast("int").alias("point"), "x", "density")
    )


def brand_lines(enriched: DataFrame) -> DataFrame:
    """Lines and target-segment lines per non-null brand, in one aggregation."""
    return (
        enriched.filter(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_target()).alias("target_lines"))
    )


def segment_top_brands(enriched: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        enriched.filter(is_target() & F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return top_k(counts, k, F.col("lines").desc(), F.col("brand").asc())


def brand_shares(enriched: DataFrame) -> DataFrame:
    """Each brand's share of all lines and of the target segment's lines.

    The totals are windowed over the per-brand table (one row per brand), so the lines are
    scanned and aggregated once.
    """
    per_brand = brand_lines(enriched)
    everything = Window.partitionBy()
    all_lines = F.sum("lines").over(everything)
    target_lines = F.sum("target_lines").over(everything)
    return per_brand.select(
        "brand",
        "lines",
        (F.col("lines") / all_lines).alias("share"),
        "target_lines",
        F.when(target_lines > 0, F.col("target_lines") / target_lines).alias("target_share"),
    )


def brand_affinity(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Brands whose share among target lines most exceeds their share of all lines."""
    shares = (
        brand_shares(enriched)
        .filter(F.col("target_lines") > 0)
        .select(
            "brand",
            "target_share",
            F.col("share").alias("overall_share"),
            (F.col("target_share") - F.col("share")).alias("affinity"),
        )
    )
    return top_k(shares, k, F.col("affinity").desc(), F.col("brand").asc())


def segment_retention(enriched: DataFrame, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Card holders of each segment who buy again in the months after their first purchase.

    The lines shrink to one short set of months per card, combined map-side, so a card holding
    very many lines costs no more than any other.
    """
    month = month_diff(as_date(start), F.col("sale_date"))
    cards = (
        _segmented(enriched)
        .filter(F.col("card").isNotNull() & F.col("sale_date").between(as_date(start), as_date(end)))
        .groupBy(*SEGMENT, "card")
        .agg(F.collect_set(month).alias("months"))
    )
    active = (
        cards.select(*SEGMENT, F.array_min("months").alias("first"), F.explode("months").alias("month"))
        .groupBy(*SEGMENT, "first", (F.col("month") - F.col("first")).alias("month_no"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    cohorts = active.groupBy(*SEGMENT, "first").agg(
        F.map_from_entries(F.collect_list(F.struct("month_no", "active"))).alias("active")
    )
    last = month_diff(as_date(start), as_date(end))
    return cohorts.select(
        *SEGMENT,
        F.add_months(month_start(as_date(start)), F.col("first")).alias("first_month"),
        F.explode(F.sequence(F.lit(0), last - F.col("first"))).alias("month_no"),
        F.try_element_at("active", F.lit(0)).alias("cards"),
        "active",
    ).select(
        *SEGMENT,
        "first_month",
        "month_no",
        "cards",
        F.coalesce(F.try_element_at("active", F.col("month_no")), F.lit(0)).alias("active"),
    ).withColumn("retention", F.col("active") / F.col("cards"))
