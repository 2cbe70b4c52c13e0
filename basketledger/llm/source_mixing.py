"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Each document draws an exponential key divided by its quality
weight, so better documents tend to come first; a source is read in key order until its budget is
spent. A budget above the source's size is met by complete passes first and a fraction of one last.

A document is taken or left by comparing its key with its source's cut, so decisions need no join
on documents, and a source of any size is summed up in many small ranges of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketledger.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
# Ranges of keys per factor of e. None holds more than e**-1 / RANGES of a source, whatever its weights.
RANGES = 1 << 13
MIX_COLUMNS = ["mix_size", "mix_source_size", "mix_target", "mix_copies"]


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: falls with the share of symbols that prose rarely has."""
    length = F.length(text)
    symbols = length - F.length(F.translate(text, "#*$%&|<>!", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(length, F.lit(1))), F.lit(1.0))


def _drawn(docs: DataFrame, weight: Column, seed: int) -> dict[str, Column]:
    """Size in words, sampling key, and the range of keys that it falls in."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 11)
    key = -F.log((bits + 0.5) / float(1 << 53)) / weight
    return {
        "_size": F.coalesce(F.regexp_count(docs["text"], F.lit(WORD)), F.lit(0)).cast("long"),
        "_key": key,
        "_range": F.floor(F.log(key) * RANGES).cast("int"),
    }


def source_targets(sizes: DataFrame, weights: list[float], most_passes: float) -> DataFrame:
    """Add ``target`` to rows of ``(source, source_size)``, one per source.

    Sources in order, null last, take ``weights`` in turn and share the total size. A target stops
    at ``most_passes`` times its source's size, and what it leaves is shared by weight among the
    others, again and again. With sources sorted by how soon they stop, the largest common
    multiplier of the weights that any of them allows is the final one.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.element_at(turn, (F.row_number().over(order) - 1) % len(weights) + 1))
    rows = rows.withColumn("most", F.col("source_size") * most_passes)
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.sum("most").over(soonest.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    rows = rows.withColumn("_multiplier", (total - F.coalesce(stopped, F.lit(0.0))) / open_weight)
    multiplier = F.max("_multiplier").over(Window.partitionBy())
    return rows.select("source", "source_size", F.least("most", F.col("weight") * multiplier).alias("target"))


def _cuts(drawn: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, its complete passes and the key up to which the last pass goes."""
    targets = targets.withColumn("passes", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)) + 1e-9))
    targets = targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    ranges = drawn.groupBy("source", "_range").agg(F.sum("_size").alias("words"))
    upto = Window.partitionBy("source").orderBy("_range")
    ranges = ranges.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    goals = targets.select(F.col("source").alias("_source"), "rest")
    last = ranges.join(goals, F.expr("source <=> _source")).where("before < rest and rest <= before + words")
    last = last.select("_source", F.col("_range").alias("cut_range"), "before", "rest")
    edge = drawn.join(last, F.expr("source <=> _source and _range = cut_range"))
    middle = F.col("before") + F.sum("_size").over(Window.partitionBy("source").orderBy("_key")) - F.col("_size") / 2
    edge = edge.withColumn("middle", middle).groupBy("_source", "cut_range")
    edge = edge.agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("_key"))).alias("cut_key"))
    return targets.join(edge, F.expr("source <=> _source"), "left").select(
        "source", "source_size", "target", "passes", "cut_range", "cut_key"
    )


def mixed(
    docs: DataFrame, weights: tuple = (5, 2, 1), most_passes: float = 3, weight: Column | None = None, seed: int = 17
) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    Adds ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and ``mix_copies`` to the columns
    ``doc_id``, ``text``, ``source`` and whatever else there is; columns that already have one of these
    names are replaced. ``weight`` is the quality weight of a
    document, by default ``quality_weight`` of its text. The same input gives the same mix. A null
    text has no words; documents without words follow the complete passes of their source. Rows
    that repeat in every column are taken or left together.
    """
    weight = quality_weight(F.col("text")) if weight is None else weight
    docs = docs.drop(*MIX_COLUMNS)
    scratch = Scratch(docs.sparkSession, "source-mixing")
    row = _drawn(docs, weight, seed)
    drawn = scratch.land(docs.select("source", *[c.alias(name) for name, c in row.items()]))
    sizes = drawn.groupBy("source").agg(F.sum("_size").alias("source_size"))
    cuts = scratch.land(_cuts(drawn, source_targets(sizes, list(weights), most_passes)))
    cuts = cuts.select(*[F.col(c).alias(f"_mix_{c}") for c in cuts.columns])
    joined = docs.select("*", *[c.alias(f"_mix{name}") for name, c in row.items()])
    joined = joined.join(cuts, joined["source"].eqNullSafe(cuts["_mix_source"]), "left")
    in_last = (F.col("_mix_range") < F.col("_mix_cut_range")) | (
        (F.col("_mix_range") == F.col("_mix_cut_range")) & (F.col("_mix_key") <= F.col("_mix_cut_key"))
    )
    return joined.select(
        *[joined[c] for c in docs.columns],
        F.col("_mix_size").alias("mix_size"),
        F.col("_mix_source_size").alias("mix_source_size"),
        F.col("_mix_target").alias("mix_target"),
        (F.col("_mix_passes") + F.coalesce(in_last, F.lit(False)).cast("long")).alias("mix_copies"),
    )


def mixing_report(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, source)``: the words that the mix takes of each document."""
    return mixed(docs.select("doc_id", "text", "source")).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
        "source",
    )


def sampled(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, each repeated as often as the mix takes it."""
    own = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    taken = mixed(own).where("mix_copies > 0")
    return taken.select("row", F.explode(F.expr("sequence(1, mix_copies)"))).select("row.*")
