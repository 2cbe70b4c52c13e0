"""CSV part files with a header row that round-trip every value, nulls included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 4180 quoting: a quote inside a value is doubled. Leading and trailing spaces are data.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
}
# Values may hold line breaks, so a part file cannot be split: one task reads it whole.
ROWS_IN_A_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header and no index column, of at most ``ROWS_IN_A_FILE`` rows.

    The files are compressed with gzip, which :func:`read_csv` and other CSV readers undo by their names.
    NULL becomes an empty field and the empty string a quoted empty field, so the two stay apart.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_IN_A_FILE).option("compression", "gzip")
    for key, value in _CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


# Stands for a quoted empty field while reading, so that it is not taken for NULL (an unquoted
# empty field); a private-use character that product text does not carry.
_EMPTY_MARK = "\ue000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV part files written by :func:`write_csv` with a declared schema."""
    reader = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST")
    for key, value in _CSV_OPTIONS.items():
        if key != "emptyValue":
            reader = reader.option(key, value)
    df = reader.option("emptyValue", _EMPTY_MARK).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
