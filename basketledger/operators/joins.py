"""Join helpers that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketledger.session import shuffle_partitions


def hot_keys(fact: DataFrame, key: str, share: float, min_rows: int = 0) -> DataFrame:
    """Keys carrying at least ``share`` of all rows of ``fact`` (and at least ``min_rows`` rows).

    At most ``1 / share`` keys can qualify, so the result has a proven size bound and may be
    broadcast. Counting reads only the key column and pre-aggregates before the shuffle.
    """
    # The total is summed from the per-key counts (the NULL key included), so the scalar
    # subquery and the filter share one aggregation and the table is read once.
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.select(F.sum("_rows")).scalar()
    return counts.filter(
        F.col(key).isNotNull() & (F.col("_rows") >= total * F.lit(share)) & (F.col("_rows") >= F.lit(min_rows))
    ).select(key)


def hot_key_values(fact: DataFrame, key: str, share: float, min_rows: int = 0) -> list:
    """The values of :func:`hot_keys`, brought to the Spark driver: at most ``1 / share`` of them."""
    return [r[0] for r in hot_keys(fact, key, share, min_rows).collect()]


def salted_lookup(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    spread: Column,
    share: float = 0.01,
    salts: int | None = None,
) -> DataFrame:
    """Left join ``fact`` to ``dim`` (unique on ``key``) without a straggler task for hot keys.

    Rows of a hot key are spread over ``salts`` buckets by a deterministic hash of ``spread``
    (so a recomputed task after an executor loss routes rows identically), and the matching
    dimension row is copied once per bucket. Cold keys use bucket 0. Only the hot dimension rows
    are copied, at most ``salts / share`` extra rows.

    The hot keys are found once, by one aggregation over the key column, and enter the plan as a
    literal set (at most ``1 / share`` values), so later uses of the result do not repeat the
    detection. Rows without a key match nothing and are spread over all buckets too.
    """
    salts = salts or shuffle_partitions(fact.sparkSession)
    is_hot = F.col(key).isin(hot_key_values(fact, key, share))
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot | F.col(key).isNull(), F.pmod(F.xxhash64(spread), F.lit(salts))).otherwise(F.lit(0))
    )
    salted_dim = dim.withColumn(
        "_salt",
        F.explode(
            F.when(is_hot, F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).otherwise(
                F.array(F.lit(0).cast("long"))
            )
        ),
    )
    return salted_fact.join(salted_dim, [key, "_salt"], "left").drop("_salt")
