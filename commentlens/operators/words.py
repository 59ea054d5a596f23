"""Long-word frequencies of comments, overall and per class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.text import long_tokens


def word_frequency(df: DataFrame, col: str = "comment", longer_than: int = 8) -> DataFrame:
    """Occurrences of each long token over all rows, repeats included."""
    tokens = df.select(F.explode(long_tokens(col, longer_than)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_frequency_by_label(df: DataFrame, col: str = "comment", longer_than: int = 8,
                            label: str = "label") -> DataFrame:
    """Occurrences of each long token per non-null class, in one aggregation."""
    tokens = (df.filter(F.col(label).isNotNull())
              .select(label, F.explode(long_tokens(col, longer_than)).alias("word")))
    return tokens.groupBy(label, "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(df: DataFrame, col: str = "comment", k: int = 10, longer_than: int = 8) -> DataFrame:
    """The k most frequent long words, ties by word ascending, ranked from 1."""
    top = word_frequency(df, col, longer_than).orderBy(F.desc("n"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")


def top_words_by_label(df: DataFrame, col: str = "comment", k: int = 10, longer_than: int = 8,
                       label: str = "label") -> DataFrame:
    """The k most frequent long words of each class."""
    counts = word_frequency_by_label(df, col, longer_than, label)
    w = Window.partitionBy(label).orderBy(F.desc("n"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(label, "rank", "word", "n"))
