"""Session-level helpers: where written tables live and which settings the jobs expect."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution (coalescing small shuffles, splitting
# skewed join partitions) and a fixed session time zone so DATE arithmetic never shifts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts all go below it, so they survive the loss
    of any executor. The setting is read from the session and never invented here.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def row_parts(table: DataFrame, at_most: int = 500_000) -> int:
    """The number of partitions that gives each about ``at_most`` rows of ``table``, however large it is.

    Given to ``repartition``, it keeps a task's memory level: adaptive execution merges other shuffles into as few
    partitions as there are cores. Counting a stored table reads its files' footers only.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, 1 + table.count() // at_most)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
