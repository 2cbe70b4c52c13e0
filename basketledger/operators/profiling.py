"""Data profiles: schema, missing values, numeric and text summaries.

Each profile is a single aggregation over the table, unpivoted to one row per column. Exact
quartiles use :func:`exact_quantiles`, which shuffles only the values close to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketched quantiles are off by at most this share of the rows.
SKETCH_ERROR = 1e-4


def _long(row: DataFrame, names: list[str], value_name: str) -> DataFrame:
    """One-row frame of per-column figures to ``(column_name, <value_name>)`` rows."""
    return row.unpivot([], names, "column_name", value_name)


def schema_profile(df: DataFrame) -> DataFrame:
    """Name, 1-based position, simple type name and non-null count of every column."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    meta = df.sparkSession.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "column_name string, position int, data_type string",
    )
    return meta.join(F.broadcast(_long(counts, df.columns, "non_null")), "column_name").select(
        "column_name", "position", "data_type", "non_null"
    )


def null_counts(df: DataFrame, with_rows: bool = False) -> DataFrame:
    """Missing values per column, optionally with the table's row count."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    row = df.agg(*aggs, F.count(F.lit(1)).alias("__rows"))
    out = row.unpivot(["__rows"], df.columns, "column_name", "null_count")
    cols = ["column_name", "null_count"] + (["row_count"] if with_rows else [])
    return out.withColumnRenamed("__rows", "row_count").select(*cols)


def _brackets(df: DataFrame, columns: list[str], probs: list[float]) -> list[tuple]:
    """``(column, prob, position, low, high)``: values below and above the wanted position of each column.

    A sketch per column, twice its error to either side, gives the bounds.
    """
    shares = [min(1.0, max(0.0, p + side * 2 * SKETCH_ERROR)) for p in probs for side in (-1, 1)]
    numbers = [F.col(c).cast("double") for c in columns]
    row = df.agg(*[F.struct(F.count(x), F.percentile_approx(x, shares, round(1 / SKETCH_ERROR))) for x in numbers]).first()
    found = []
    for column, (count, bounds) in zip(columns, row):
        for i, p in enumerate(probs if count else []):
            found.append((column, float(p), float(p * (count - 1)), bounds[2 * i], bounds[2 * i + 1]))
    return found


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """Exact quantiles by linear interpolation at position ``p * (n - 1)`` (0-based) of the ascending
    non-null values of each column, as ``(column_name, prob, quantile)``.

    A first pass brackets each wanted position between two values. A second one counts the values
    below the bracket and keeps only those inside, some ten-thousandths of the rows, with equal ones
    counted together. Columns without values have no rows.
    """
    brackets = _brackets(df, columns, probs)
    schema = "column_name string, prob double, position double, below bigint"
    if not brackets:
        return df.sparkSession.createDataFrame([], "column_name string, prob double, quantile double")
    value = lambda b: F.col(b[0]).cast("double")
    below = df.agg(*[F.count_if(value(b) < b[3]) for b in brackets]).first()
    wanted = df.sparkSession.createDataFrame([(*b[:3], n) for b, n in zip(brackets, below)], schema)
    near = [
        F.when(value(b).between(b[3], b[4]), F.struct(F.lit(b[0]).alias("column_name"), F.lit(b[1]).alias("prob"), value(b).alias("value")))
        for b in brackets
    ]
    inside = df.select(F.inline(F.array_compact(F.array(*near)))).groupBy("column_name", "prob", "value").agg(F.count(F.lit(1)).alias("w"))
    upto = F.col("below") + F.sum("w").over(Window.partitionBy("column_name", "prob").orderBy("value"))
    ranked = inside.join(F.broadcast(wanted), ["column_name", "prob"]).withColumn("upto", upto)
    # The values at the whole positions before and after the wanted one.
    at = lambda position: F.min(F.when(F.col("upto") > position, F.col("value")))
    low, high = at(F.floor("position")), at(F.ceil("position"))
    part = F.first("position") - F.floor(F.first("position"))
    return ranked.groupBy("column_name", "prob").agg((low + part * (high - low)).alias("quantile"))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max per column, as
    doubles over the non-null values (dates are not accepted; convert them first)."""
    figures = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("count"),
            F.avg(F.col(c).cast("double")).alias("mean"),
            F.stddev_samp(F.col(c).cast("double")).alias("std"),
            F.min(F.col(c).cast("double")).alias("min"),
            F.max(F.col(c).cast("double")).alias("max"),
        )
        for c in columns
    ]
    moments = df.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    wide = exact_quantiles(df, columns, list(quartiles.values())).groupBy("column_name")
    wide = wide.agg(*[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name) for name, p in quartiles.items()])
    return moments.join(wide, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def describe_text(df: DataFrame, col: str) -> DataFrame:
    """Count, distinct count, commonest value (ties: smallest) and its frequency."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col(col).alias("v")))
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        top.alias("top"),
    ).select("count", "unique", F.col("top.v").alias("top"), (-F.col("top.neg")).alias("freq"))


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per exact non-null value of ``col``."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
