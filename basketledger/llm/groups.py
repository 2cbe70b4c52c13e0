"""Groups of rows compared within tasks, however large a group is.

A group above a size limit is dealt into blocks, and each pair of blocks becomes a cell of its own,
so that any two rows of the group meet in some cell and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketledger.llm.scratch import Scratch
from basketledger.session import shuffle_partitions


def cells(rows: DataFrame, key: str, id: str, limit: int, scratch: Scratch, weight: str | None = None) -> DataFrame:
    """Rows of the groups of ``key`` with two rows or more, dealt into cells.

    Adds ``cell`` (long), equal for the rows of a cell, and ``side``: null for a cell of one block,
    otherwise false or true for the two blocks that meet there. ``weight`` names a column whose sum
    is held to about ``limit`` per block; without it, rows count.
    """
    size = F.sum(weight) if weight else F.count("*")
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n"), F.ceil(size / limit).cast("int").alias("_blocks"))
    sizes = scratch.land(sizes.where("_n > 1").drop("_n"))
    dealt = rows.join(sizes, key).withColumn("_block", F.pmod(F.xxhash64(id), "_blocks").cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    cell = F.xxhash64(key, F.least("_block", "_other"), F.greatest("_block", "_other"))
    side = F.when(F.col("_block") != F.col("_other"), F.col("_block") > F.col("_other"))
    return dealt.select(*rows.columns, cell.alias("cell"), side.alias("side"))


def by_cell(dealt: DataFrame) -> DataFrame:
    """All rows of a cell in one partition, next to each other."""
    n = shuffle_partitions(dealt.sparkSession)
    return dealt.repartition(n, "cell").sortWithinPartitions("cell")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str = "cell") -> Iterator[pa.Table]:
    """Cut a sorted stream of Arrow batches into tables that hold one group each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def search_components(n: int, near) -> Iterator[np.ndarray]:
    """Components of ``n`` items; ``near(i, others)`` tells which of ``others`` link with item ``i``.

    Each item is compared only with those not reached yet, so close groups cost little more than
    one comparison per item.
    """
    left = np.arange(n)
    while len(left):
        found, left = [left[0]], left[1:]
        for i in found:
            if not len(left):
                break
            hit = near(i, left)
            found.extend(left[hit])
            left = left[~hit]
        yield np.array(found)
