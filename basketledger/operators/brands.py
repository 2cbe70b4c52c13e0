"""How buyers move between brands, and which brand words are short forms of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def brand_switching(enriched: DataFrame) -> DataFrame:
    """For each brand, the brands bought on the next shopping day, and how far above usual.

    A trip is the set of brands that a card buys on one day. Lines become one row per card and day
    before trips are put in order, so a card used by many buyers has at most one row per day.
    """
    known = enriched.filter(F.col("card").isNotNull() & F.col("sale_date").isNotNull() & F.col("brand").isNotNull())
    trips = known.groupBy("card", "sale_date").agg(F.collect_set("brand").alias("brands"))
    following = F.lead("brands").over(Window.partitionBy("card").orderBy("sale_date"))
    trips = trips.withColumn("next_brands", following).filter(F.col("next_brands").isNotNull())
    # A row without to_brand counts the trips themselves, one without from_brand all trips.
    start = F.explode(F.concat("brands", F.array(F.lit(None)))).alias("from_brand")
    pairs = trips.select(start, F.concat("next_brands", F.array(F.lit(None))).alias("next")).select("from_brand", F.explode("next").alias("to_brand"))
    counts = pairs.groupBy("from_brand", "to_brand").agg(F.count(F.lit(1)).alias("followed"))
    of = lambda column: F.max(F.when(F.col("to_brand").isNull(), F.col("followed"))).over(Window.partitionBy(column))
    counts = counts.withColumn("trips", of("from_brand"))
    usual = F.max(F.when(F.col("from_brand").isNull(), F.col("followed") / F.col("trips"))).over(Window.partitionBy("to_brand"))
    return (
        counts.withColumn("share", F.col("followed") / F.col("trips"))
        .withColumn("lift", F.col("share") / usual)
        .filter(F.col("from_brand").isNotNull() & F.col("to_brand").isNotNull())
        .select("from_brand", "to_brand", "trips", "followed", "share", "lift")
    )


def brand_alias_proposals(counts: DataFrame) -> DataFrame:
    """Pairs of brand words of which one is the other with characters left out, the first one kept.

    ``counts`` has ``brand`` and ``lines``. Words meet only if the longer one has the first character and
    the last one of the shorter, so most pairs are never compared.
    """
    words = counts.filter(F.col("brand").isNotNull()).groupBy(F.lower("brand").alias("word")).agg(F.sum("lines").alias("lines"))
    letters = F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0))
    words = words.withColumn("letters", letters).withColumn("first", F.get("letters", F.lit(0)))
    last = F.element_at("letters", -1).alias("letter")
    # The letters of the short form in their order, with anything between them.
    order = F.concat(F.lit("(?s)^"), F.array_join(F.transform("letters", lambda c: F.concat(F.lit(r"\Q"), c, F.lit(r"\E"))), ".*"))
    short = words.select("first", last, F.col("word").alias("alias"), F.col("lines").alias("alias_lines"), F.size("letters").alias("size"), order.alias("order"))
    long = words.select(
        "first", F.explode(F.array_distinct("letters")).alias("letter"), F.col("word").alias("brand"),
        F.col("lines").alias("brand_lines"), F.size("letters").alias("brand_size"),
    )
    pairs = short.join(long, ["first", "letter"]).filter((F.col("size") < F.col("brand_size")) & F.expr("brand rlike `order`"))
    return pairs.select("alias", "brand", "alias_lines", "brand_lines")
