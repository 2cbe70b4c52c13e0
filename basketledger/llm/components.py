"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketledger.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each end of the links ``(a, b)`` with the smallest id that it reaches.

    Returns ``(id, component)``, one row per id that has a link. ``a`` is the larger id, and no id has
    more than some hundreds of links to smaller ones; to larger ones it may have any number.

    First, all smaller neighbours of an id are tied to the smallest of them, which leaves few
    different links. Then, in each pass, every component moves to the lowest component next to it
    and on to where that one moves, so long chains shrink by halves. Joins read written tables on
    both sides, which lets adaptive execution split an id or a component with many rows.
    """
    stars = links.where("a > b").groupBy("a").agg(F.collect_set("b").alias("near"))
    lowest = F.array_min("near")
    stars = stars.select(F.explode(F.concat("near", F.array("a"))).alias("a"), lowest.alias("b"))
    ways = F.expr("explode(array(named_struct('a', a, 'b', b), named_struct('a', b, 'b', a)))").alias("link")
    both = scratch.land(stars.where("a <> b").distinct().select(ways).select("link.a", "link.b"))
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
    labels = scratch.land(labels.select("id", F.least("id", "low").alias("component")))
    while True:
        seen = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("seen"))
        step = labels.join(seen, F.col("id") == F.col("a"))
        step = scratch.land(step.select("id", "component", F.least("component", "seen").alias("low")))
        if step.where("low < component").isEmpty():
            return step.select("id", "component")
        moves = step.groupBy("component").agg(F.min("low").alias("low"))
        onward = moves.select(F.col("component").alias("low"), F.col("low").alias("next"))
        moves = scratch.land(moves.join(onward, "low").select("component", F.col("next").alias("target")))
        labels = step.join(moves, "component").select("id", F.col("target").alias("component"))
