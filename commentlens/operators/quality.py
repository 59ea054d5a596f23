"""Shape, null audits and cleaning of comment tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions import calendar, text


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, lower-case Spark type and the row count."""
    layout = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)])
    return (df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.inline(layout), "n_rows"))


def row_null_count(cols: Sequence[str]) -> Column:
    """Number of null cells among ``cols`` in a row."""
    flags = [F.when(F.col(c).isNull(), 1).otherwise(0) for c in cols]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total


def any_null(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def null_row_audit(df: DataFrame) -> DataFrame:
    """Rows, rows with at least one null and their share, in one pass."""
    return (df.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(any_null(df.columns)).alias("n_rows_with_null"))
            .select("n_rows", "n_rows_with_null",
                    F.try_divide(F.col("n_rows_with_null").cast("double"), F.col("n_rows")).alias("null_share")))


def null_column_audit(df: DataFrame) -> DataFrame:
    """Null count of every column, as (column_name, n_null) rows, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_null"))
                      for i, c in enumerate(df.columns)])
    return counts.select(F.inline(pairs))


def complete_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``cols`` (all columns by default).

    Written as a conjunction of ``isNotNull`` so the predicate reaches the scan.
    """
    cols = list(cols or df.columns)
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def clean_comments(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Complete rows with calendar parts and the comment's word and punctuation counts.

    ``extra`` names further input columns to keep after the standard ones.
    """
    ts = F.col("created_utc")
    return (complete_rows(df)
            .select("id", "label", "comment", "parent_comment", "subreddit", "score", *extra,
                    calendar.utc_month(ts).alias("month"),
                    calendar.utc_day_of_week(ts).alias("day_of_week"),
                    calendar.utc_hour(ts).alias("hour"),
                    text.word_count("comment").alias("word_count"),
                    text.punctuation_count("comment").alias("total_punctuation")))
