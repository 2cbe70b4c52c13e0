"""Parquet tables read with their declared schemas, and tables landed below the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketledger.sources.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (column pruning and filter
    pushdown still reach the Parquet scan)."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def land(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (overwriting a previous run) and read it back.

    Reading the written table back cuts the lineage, so a lost executor later recomputes from
    the shared folder instead of from the raw feeds. Zstandard makes the files smaller than Spark's default.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
