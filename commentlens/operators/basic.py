"""Single-call DataFrame helpers with the names used across the library."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, cols: Sequence[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keeps ``cols`` in order and renames some of them."""
    out = df.select(*cols)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def filter_label(df: DataFrame, value: int, label: str = "label") -> DataFrame:
    """Rows of one class; a null label belongs to no class."""
    return df.filter(F.col(label) == value)


def filter_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows matching a SQL predicate, e.g. ``"label = 1 AND prediction = 1.0"``."""
    return df.filter(predicate)


def sort_rows(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """Global sort; range-partitioned by Spark, so no single task sorts everything."""
    order = [F.desc(k) if descending else F.asc(k) for k in keys]
    return df.orderBy(*order)


def union_cohorts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenates two subsets with the same columns, keeping duplicates."""
    return a.unionByName(b)
