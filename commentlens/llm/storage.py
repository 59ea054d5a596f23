"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens import session


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks and no step runs twice.
    """
    path = session.fresh_output_path(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def buckets(spark: SparkSession, per_partition: int = 8) -> int:
    """How many buckets to deal packed rows into; follows the shuffle width of the session."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder on the storage that ``path`` names, through Spark's file systems."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
