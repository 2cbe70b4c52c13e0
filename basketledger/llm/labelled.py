"""The split of labelled documents into rows to learn from and rows held out, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketledger.llm.scratch import Scratch, sent_whole_if_small

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from; a null id counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(True))


def bounded_sample(rows: DataFrame, label: str, per_label: int, scratch: Scratch, id: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of ``id``.

    Reruns choose the same rows. Labels with fewer rows keep them all.
    """
    counts = rows.groupBy(F.col(label).alias("_label")).agg((F.lit(per_label) / F.count("*")).alias("_share"))
    counts = sent_whole_if_small(scratch.land(counts))
    draw = F.pmod(F.xxhash64(id, F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return rows.join(counts, F.col(label) == F.col("_label")).where(draw < F.col("_share")).select(*rows.columns)
