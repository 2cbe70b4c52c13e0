"""Basket analysis: breadth, brand lists, brand pairs, frequent brand sets and association rules.

A basket is a ``txn``; its items are the non-null brands of its lines. Brand pairs are counted
without materialising pairs of lines: each line meets the distinct brands of its basket once,
which is linear in basket size. Frequent sets come from Spark's distributed FP-Growth, and rules
are derived from the frequent sets by exploding subset masks and joining supports back by label.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketledger.functions.text import itemset_label
from basketledger.operators.retail import top_k
from basketledger.session import row_parts


# Consecutive line_seq ids whose lines of one basket are counted in one task.
PIECE_LINES = 1 << 21


def _branded(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("brand").isNotNull())


def basket_breadth(enriched: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """Number of baskets holding 0, 1, 2, ... distinct brands.

    Most baskets are short, so lines are dealt out before they are grouped. A long basket is dealt by its brands.
    If the lines' :func:`item_baskets` are stored already, pass them as ``sets``, and no line is moved.
    """
    if sets is not None:
        per_basket = sets.select(F.size("items").cast("long").alias("brands"))
    else:
        parts = row_parts(enriched)
        brands = enriched.select("txn", "brand").repartition(parts, "txn", "brand").distinct()
        per_basket = brands.repartition(parts, "txn").groupBy("txn").agg(F.count("brand").alias("brands"))
    return per_basket.groupBy("brands").agg(F.count(F.lit(1)).alias("baskets"))


def basket_lists(enriched: DataFrame) -> DataFrame:
    """Each basket's brands in till order (repeats kept) and its sorted distinct brand set."""
    ordered = F.transform(
        F.array_sort(F.collect_list(F.struct("line_seq", "brand"))), lambda s: s["brand"]
    )
    return (
        _branded(enriched)
        .groupBy("txn")
        .agg(ordered.alias("items"), F.count(F.lit(1)).alias("lines"))
        .select(
            "txn",
            F.array_join("items", ",").alias("brands"),
            itemset_label(F.array_distinct("items")).alias("brand_set"),
            "lines",
        )
    )


def ordered_pair_counts(enriched: DataFrame, piece_lines: int = PIECE_LINES) -> DataFrame:
    """Occurrences of ``(brand1, brand2)`` at line positions ``i < j`` of a basket, in line order.

    For each line ``j`` and each brand ``A`` of its basket, the number of earlier ``A`` lines is a
    running count in a window over ``(txn, A)``; summing it by ``(A, brand_j)`` gives the pair
    counts. Work per basket is lines times distinct brands, never lines squared.

    Baskets are cut into pieces of consecutive ``line_seq`` ranges, each counted in its own task, so
    a basket of any length spreads out. Pairs whose lines lie in different pieces come from the
    number of lines per piece and brand: every ``A`` line of an earlier piece precedes every ``B``
    line of a later one, so a piece adds ``n_B`` times the running total of ``n_A`` before it.
    """
    piece = F.floor(F.col("line_seq") / F.lit(piece_lines)).alias("piece")
    lines = _branded(enriched).select("txn", "line_seq", "brand", piece).repartition("txn", "piece")
    # Both windows reuse the partitioning by (txn, piece), so each line is moved once.
    brands = F.collect_set("brand").over(Window.partitionBy("txn", "piece"))
    before = F.sum((F.col("brand") == F.col("earlier")).cast("long")).over(
        Window.partitionBy("txn", "piece", "earlier").orderBy("line_seq").rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = lines.withColumn("brands", brands).withColumn("earlier", F.explode("brands")).select(
        F.col("earlier").alias("brand1"), F.col("brand").alias("brand2"), before.alias("n")
    )
    # Only baskets that lie in several pieces have pairs across them.
    basket = Window.partitionBy("txn")
    counts = (
        lines.groupBy("txn", "piece", "brand")
        .agg(F.count(F.lit(1)).alias("n_b"))
        .withColumn("several", F.min("piece").over(basket) < F.max("piece").over(basket))
        .filter("several")
    )
    kinds = F.collect_set("brand").over(basket)
    earlier_lines = F.sum(F.when(F.col("brand") == F.col("earlier"), F.col("n_b")).otherwise(F.lit(0))).over(
        Window.partitionBy("txn", "earlier").orderBy("piece").rangeBetween(Window.unboundedPreceding, -1)
    )
    across = counts.withColumn("brands", kinds).withColumn("earlier", F.explode("brands")).select(
        F.col("earlier").alias("brand1"),
        F.col("brand").alias("brand2"),
        (F.col("n_b") * F.coalesce(earlier_lines, F.lit(0))).alias("n"),
    )
    return (
        inside.unionByName(across)
        .groupBy("brand1", "brand2")
        .agg(F.sum("n").alias("pair_count"))
        .filter(F.col("pair_count") > 0)
    )


def brand_pairs(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` ordered brand pairs; support divides by the number of branded lines.

    The line total comes from the per-brand line counts (one row per brand), windowed and joined
    to the pair counts by ``brand1``, so the enriched lines are not scanned a second time.
    """
    per_brand = _branded(enriched).groupBy("brand").agg(F.count(F.lit(1)).alias("brand_lines"))
    totals = per_brand.select(
        F.col("brand").alias("brand1"), F.sum("brand_lines").over(Window.partitionBy()).alias("all_lines")
    )
    counts = ordered_pair_counts(enriched).join(totals, "brand1").select(
        "brand1", "brand2", "pair_count", (F.col("pair_count") / F.col("all_lines")).alias("support")
    )
    return top_k(counts, k, F.col("pair_count").desc(), F.col("brand1").asc(), F.col("brand2").asc())


def brand_pairs_unordered(enriched: DataFrame, sets: DataFrame | None = None) -> DataFrame:
    """Pairs of different brands bought together, once per basket, with support among baskets.

    Each basket's brand set is collected with a map-side partial aggregate, so even a basket with
    a huge number of lines reaches the shuffle as one short set per task; the pairs of a set are
    built in place, bounded by the number of brands on sale, not by basket length. Every basket
    also emits one marker pair of NULLs (brands are never NULL here), whose count is the number
    of baskets: the denominator comes out of the same aggregation, and a window over the
    aggregated pairs (bounded by the brand catalogue squared) hands it to every row.
    If the lines' :func:`item_baskets` are stored already, pass them as ``sets``, and no line is moved.
    """
    if sets is None:
        sets = item_baskets(_branded(enriched))
    sets = sets.filter(F.size("items") > 0).select(F.array_sort("items").alias("items"))
    items = F.col("items")
    pairs = F.flatten(
        F.transform(
            items,
            lambda a, i: F.transform(
                F.slice(items, i + 2, F.size(items) - i - 1), lambda b: F.struct(a.alias("brand_a"), b.alias("brand_b"))
            ),
        )
    )
    marker = F.array(F.struct(F.lit(None).cast("string").alias("brand_a"), F.lit(None).cast("string").alias("brand_b")))
    counts = (
        sets.select(F.explode(F.concat(pairs, marker)).alias("p"))
        .groupBy(F.col("p.brand_a").alias("brand_a"), F.col("p.brand_b").alias("brand_b"))
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    baskets = F.max(F.when(F.col("brand_a").isNull(), F.col("baskets"))).over(Window.partitionBy())
    return counts.select("brand_a", "brand_b", "baskets", (F.col("baskets") / baskets).alias("support")).filter(
        F.col("brand_a").isNotNull()
    )


def one_hot_baskets(enriched: DataFrame) -> DataFrame:
    """Basket-by-brand matrix: one boolean column per brand in the data, sorted by name.

    The brand list is the only thing brought to the Spark driver, since it names the columns. A
    brand that differs from an earlier column only in case gets a number after its name.
    """
    branded = _branded(enriched)
    columns, taken = {}, {"txn"}
    for (brand,) in branded.select("brand").distinct().orderBy("brand").collect():
        column, nth = brand, 1
        while column.lower() in taken:
            nth += 1
            column = f"{brand}_{nth}"
        taken.add(column.lower())
        columns[brand] = column
    # A basket without any brand has a row of false.
    holds = [F.coalesce(F.bool_or(F.col("brand") == b), F.lit(False)).alias(c) for b, c in columns.items()]
    if not holds:
        return enriched.select("txn").distinct()
    return enriched.groupBy("txn").agg(*holds)


def item_baskets(enriched: DataFrame, cohort: Column | None = None) -> DataFrame:
    """One row per basket with ``items``, the set of its non-null brands (possibly empty)."""
    lines = enriched if cohort is None else enriched.filter(cohort)
    return lines.groupBy("txn").agg(F.collect_set("brand").alias("items"))


def frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Every brand set whose share of baskets is at least ``min_support``.

    ``baskets`` holds one row per basket with an ``items`` array of distinct items; empty baskets
    count in the denominator. They are read more than once, so pass a landed table. Mining runs on the non-empty baskets with Spark's parallel
    FP-Growth, and the exact threshold is re-applied on ``freq / n``.
    """
    filled = F.size("items") > 0
    n, m = baskets.agg(F.count(F.lit(1)), F.count_if(filled)).first()
    nonempty = baskets.filter(filled).select("items")
    schema = "items array<string>, freq bigint"
    if m == 0 or n == 0:
        found = baskets.sparkSession.createDataFrame([], schema)
    else:
        fp_support = min(1.0, max(0.0, min_support * n / m * (1 - 1e-9)))
        model = FPGrowth(itemsCol="items", minSupport=fp_support, minConfidence=1.0).fit(nonempty)
        found = model.freqItemsets
    out = (
        found.select(F.array_sort("items").alias("items"), (F.col("freq") / F.lit(n)).alias("support"))
        .filter(F.col("support") >= min_support)
        .select(
            "items",
            F.array_join("items", ",").alias("itemset"),
            F.size("items").alias("size"),
            "support",
        )
    )
    return out


def association_rules(itemsets: DataFrame) -> DataFrame:
    """All rules ``A -> C`` from frequent sets of two or more items, every non-empty split.

    Each frequent set of ``k`` items explodes into masks ``1 .. 2^k - 2``; the antecedent holds
    the items whose bit is set. Antecedent and consequent supports are joined back by label;
    both are frequent because every subset of a frequent set is.
    """
    splits = (
        itemsets.filter(F.col("size") >= 2)
        .select(
            "items",
            F.col("support").alias("support"),
            F.explode(F.expr("sequence(1L, shiftleft(1L, size) - 2)")).alias("mask"),
        )
        .select(
            F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("if_items"),
            F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("then_items"),
            "support",
        )
    )
    a = itemsets.select(F.col("items").alias("if_items"), F.col("support").alias("antecedent_support"))
    c = itemsets.select(F.col("items").alias("then_items"), F.col("support").alias("consequent_support"))
    rules = splits.join(a, "if_items").join(c, "then_items")
    confidence = F.col("support") / F.col("antecedent_support")
    return rules.select(
        F.array_join("if_items", ",").alias("antecedent"),
        F.array_join("then_items", ",").alias("consequent"),
        "antecedent_support",
        "consequent_support",
        "support",
        confidence.alias("confidence"),
        (confidence / F.col("consequent_support")).alias("lift"),
        (F.col("support") - F.col("antecedent_support") * F.col("consequent_support")).alias("leverage"),
        F.when(confidence < 1, (1 - F.col("consequent_support")) / (1 - confidence)).alias("conviction"),
    )


def top_rules(rules: DataFrame, k: int = 10, min_confidence: float = 0.2) -> DataFrame:
    kept = rules.filter(F.col("confidence") >= min_confidence)
    return top_k(kept, k, F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc())


def card_brand_offers(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """For each card, the brand it has not bought that the most confident rule suggests.

    ``rules`` has one brand on each side. Each card is one row with its set of brands, combined
    map-side, before it meets the rules; ties go to the smallest brand, then the smallest reason.
    """
    own = _branded(lines).filter(F.col("card").isNotNull()).groupBy("card").agg(F.collect_set("brand").alias("own"))
    reasons = rules.select(F.col("antecedent").alias("because_of"), F.col("consequent").alias("brand"), "confidence")
    offers = (
        own.select("card", "own", F.explode("own").alias("because_of"))
        .join(reasons, "because_of")
        .filter(~F.array_contains("own", F.col("brand")))
    )
    first = F.struct((-F.round("confidence", 9)).alias("order"), "brand", "because_of", "confidence")
    return offers.groupBy("card").agg(F.min(first).alias("best")).select(
        "card", "best.brand", "best.because_of", "best.confidence"
    )
