"""Intermediate tables of one run, written below the shared checkpoint folder.

Reading a written table back cuts the lineage: a lost executor costs a re-read, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketledger.session import run_dir


class Scratch:
    """A fresh folder for the tables of one run of the job ``name``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, run_dir(spark, name), 0

    def land(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def sent_whole_if_small(table: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """Mark a written table of a few numbers a row for broadcast, if its row count allows.

    A larger one joins by shuffle, with the same result.
    """
    return F.broadcast(table) if table.count() <= most_rows else table
