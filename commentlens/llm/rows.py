"""Leave out single rows by a verdict on them, also where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key(id_col: str, *judged: str) -> Column:
    """What names a row for a verdict: its id and a hash of the columns that the verdict depends on."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(*judged).alias("content"))


def without(docs: DataFrame, rejected: DataFrame, id_col: str, *judged: str) -> DataFrame:
    """The rows of ``docs`` whose :func:`key` is not in the column ``key`` of ``rejected``."""
    rejected = rejected.select(F.col("key.id").alias("_id"), F.col("key.content").alias("_content"))
    return docs.join(rejected, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(*judged) == F.col("_content")), "left_anti")
