"""Named Parquet tables in a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reads are lazy, so Catalyst pushes filters and column selections of each job
down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of a comment extract (training, held-out or parsed delivery).
COMMENT_COLUMNS = [
    "id", "label", "comment", "author", "subreddit", "score", "ups", "downs",
    "date", "created_utc", "parent_comment",
]

COMMENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("parent_comment", T.StringType()),
])

# Text statistics columns, comment first and then parent, in model order.
TEXT_STAT_COLUMNS = [
    "capital_letters_count", "word_count", "total_punctuation",
    "parent_capital_letters_count", "parent_word_count", "parent_total_punctuation",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training extract."""
    return read_table(spark, data_dir, "labelled_comments")


def heldout_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled held-out extract (same columns, disjoint ids)."""
    return read_table(spark, data_dir, "heldout_comments")


def comment_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files, one row per physical line."""
    return read_table(spark, data_dir, "comment_drops")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored class-1 probabilities and predictions of scoring runs."""
    return read_table(spark, data_dir, "model_scores")


def sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType = COMMENT_SCHEMA,
             header: bool = True, null_value: str | None = None) -> DataFrame:
    """Typed, permissive read of comment CSV files.

    Fields bind by position; an unparsable field becomes null. Quoted fields may
    span lines. With ``header=False`` a header line is read as data and gets null
    numbers, so a later null filter removes it. An empty field is null unless
    ``null_value`` names another marker for nulls, in which case it is ''.
    """
    reader = spark.read
    if null_value is not None:
        reader = reader.option("nullValue", null_value).option("emptyValue", "")
    return (reader
            .option("header", str(header).lower())
            .option("multiLine", "true")
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("enforceSchema", "true")
            .option("timestampFormat", "yyyy-MM-dd[ HH:mm:ss]")
            .schema(schema)
            .csv(path))


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in a folder: path, file_name, block, line_no and line.

    Large files are read in blocks, side by side. ``line_no`` orders the lines of a file
    but skips numbers between blocks, since no task knows how many lines other blocks have.
    """
    escaped = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))  # names come as in a URL, but + means itself
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.url_decode(escaped).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("_read"), F.col("value").alias("line"))
    in_block = Window.partitionBy("path", "block").orderBy("_read")
    return lines.withColumn("line_no", F.col("block") + F.row_number().over(in_block)).drop("_read")
