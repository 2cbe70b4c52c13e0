"""History of contracts from successive feeds: every version with the time it was valid.

A feed holds all contracts as they stood on its day. A version covers the feeds, in a row by day, that hold
the contract with equal values; it ends with the first later feed that doesn't. Taking in a feed replaces
what the history says of the time from its day to the next known feed, so feeds may come late or twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketledger.sources.schemas import CONTRACT_KEY, CREDIT_CONTRACTS

CONTRACT_COLUMNS = [f.name for f in CREDIT_CONTRACTS.fields]
# Stands for an open end while versions are compared.
OPEN_END = dt.date(9999, 12, 31)
HISTORY_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CREDIT_CONTRACTS.fields) + ", valid_from date, valid_to date"
FEEDS_DDL = "feed_day date, generation int"


def with_feed(history: DataFrame, feed: DataFrame, day: dt.date, known_days: list[dt.date]) -> DataFrame:
    """``history`` after taking in the ``feed`` of ``day``, which holds each contract at most once.

    ``known_days`` are the days of the feeds taken in before, in any order.
    """
    until = min((d for d in known_days if d > day), default=OPEN_END)
    old = history.withColumn("valid_to", F.coalesce("valid_to", F.lit(OPEN_END)))
    pieces = (
        old.filter(F.col("valid_from") < day).withColumn("valid_to", F.least("valid_to", F.lit(day))),
        old.filter(F.col("valid_to") > until).withColumn("valid_from", F.greatest("valid_from", F.lit(until))),
        feed.select(*CONTRACT_COLUMNS, F.lit(day).alias("valid_from"), F.lit(until).alias("valid_to")),
    )
    rows = pieces[0].unionByName(pieces[1]).unionByName(pieces[2])
    in_order = Window.partitionBy(*CONTRACT_KEY).orderBy("valid_from")
    same = F.lag("valid_to").over(in_order) == F.col("valid_from")
    for c in CONTRACT_COLUMNS:
        same = same & F.lag(c).over(in_order).eqNullSafe(F.col(c))
    rows = rows.withColumn("starts", (~F.coalesce(same, F.lit(False))).cast("int"))
    rows = rows.withColumn("version", F.sum("starts").over(in_order))
    versions = rows.groupBy(*CONTRACT_COLUMNS, "version").agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
    return versions.select(*CONTRACT_COLUMNS, "valid_from", F.nullif("valid_to", F.lit(OPEN_END)).alias("valid_to"))


def valid_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The contracts as they stood on ``day``."""
    good = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    return history.filter(good).select(*CONTRACT_COLUMNS)


def with_version_in_force(rows: DataFrame, history: DataFrame, day: str) -> DataFrame:
    """Each row, such as a payment, with the version of its contract that was valid on its ``day``.

    Rows keep their columns; those of the version are in the struct ``version``, null if none was valid.
    """
    versions = history.select(*[F.col(c).alias(f"_{c}") for c in CONTRACT_KEY], F.struct("*").alias("version"))
    same = [F.col(c) == F.col(f"_{c}") for c in CONTRACT_KEY]
    begun = F.col("version.valid_from") <= F.col(day)
    running = F.col("version.valid_to").isNull() | (F.col("version.valid_to") > F.col(day))
    return rows.join(versions, [*same, begun, running], "left").select(*[rows[c] for c in rows.columns], "version")


class ContractHistory:
    """The history as a table below ``folder``.

    Every feed writes a whole new generation of the table, then a row that names it. A run that fails
    in between leaves the old generation in force, and its repetition writes the same one again.
    Earlier generations stay; delete them when nobody reads them any more.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def create(self) -> ContractHistory:
        """Start an empty history."""
        self.spark.createDataFrame([], HISTORY_DDL).write.parquet(self._path(0))
        self.spark.createDataFrame([(None, 0)], FEEDS_DDL).write.parquet(f"{self.folder}/feeds")
        return self

    def _path(self, generation: int) -> str:
        return f"{self.folder}/versions-{generation}"

    def _feeds(self) -> list:
        return self.spark.read.schema(FEEDS_DDL).parquet(f"{self.folder}/feeds").collect()

    def versions(self) -> DataFrame:
        latest = max(f.generation for f in self._feeds())
        return self.spark.read.schema(HISTORY_DDL).parquet(self._path(latest))

    def take_in(self, feed: DataFrame, day: dt.date) -> None:
        """Add the ``feed`` of ``day``, or replace it if that day was taken in before."""
        feeds = self._feeds()
        generation = max(f.generation for f in feeds) + 1
        days = [f.feed_day for f in feeds if f.feed_day]
        with_feed(self.versions(), feed, day, days).write.mode("overwrite").parquet(self._path(generation))
        self.spark.createDataFrame([(day, generation)], FEEDS_DDL).write.mode("append").parquet(f"{self.folder}/feeds")
