"""Fitted category positions as a pipeline stage that never holds them on the driver.

The fitted state is a table of (value, position), written to shared storage and joined
to the rows to encode, so it may hold as many categories as the training rows do.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable,
                             MLWriter)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.operators.explore import group_counts
from commentlens.session import checkpoint_dir, fresh_output_path


def category_index(df: DataFrame, col: str) -> DataFrame:
    """(value, n, index) over non-null values, most frequent first, ties by value.

    The ranking is distributed: the counts are range-sorted, each row is tagged
    with its partition and its position inside it (checkpointed, so every use
    sees the same tagging), and an index is the row's position plus the sizes
    of all earlier partitions, a prefix over one row per partition.
    """
    checkpoint_dir(df.sparkSession)
    counts = group_counts(df.filter(F.col(col).isNotNull()), [col])
    tagged = (counts.orderBy(F.desc("n"), F.asc(col))
              .select(col, "n", F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().alias("_pos"))
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(col, "n", (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int").alias(f"{col}_index")))


class CategoryPositions(Estimator, HasInputCol, HasOutputCol):
    """Positions of a string column's values, most frequent first, ties alphabetical.

    Values with fewer than ``minCount`` training rows share the last position.
    """

    minCount = Param(Params._dummy(), "minCount", "training rows that a value needs for a position of its own",
                     TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str, outputCol: str, minCount: int = 1):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(minCount=1)

    def _fit(self, df: DataFrame) -> CategoryPositionsModel:
        spark, col = df.sparkSession, self.getInputCol()
        ranked = category_index(df, col)
        own = F.col("n") >= self.getOrDefault(self.minCount)
        n_own = ranked.filter(own).count()
        path = fresh_output_path(spark, "categories", col)
        (ranked.select(F.col(col).alias("value"), F.least(f"{col}_index", F.lit(n_own)).alias("position"))
         .write.parquet(path))
        table = spark.read.parquet(path)
        size = (table.agg(F.max("position")).first()[0] or 0) + 1
        return CategoryPositionsModel._of(table, size, col, self.getOutputCol())


class CategoryPositionsModel(Model, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """Adds each row's position; null and values without training rows get ``size``."""

    size = Param(Params._dummy(), "size", "number of positions", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self.table: DataFrame | None = None

    @classmethod
    def _of(cls, table: DataFrame, size: int, input_col: str, output_col: str) -> CategoryPositionsModel:
        model = cls()
        model._set(inputCol=input_col, outputCol=output_col, size=size)
        model.table = table
        return model

    def _transform(self, df: DataFrame) -> DataFrame:
        size, out = self.getOrDefault(self.size), self.getOutputCol()
        table = self.table.select(F.col("value").alias("_value"), F.col("position").alias("_position"))
        # The encoder that follows reads the number of positions from the column's metadata.
        nominal = {"ml_attr": {"type": "nominal", "name": out, "num_vals": size + 1}}
        position = F.coalesce("_position", F.lit(size)).cast("double").alias(out, metadata=nominal)
        return (df.join(table, F.col(self.getInputCol()) == F.col("_value"), "left")
                .select(*[F.col(f"`{c}`") for c in df.columns], position))

    def write(self) -> MLWriter:
        return _PositionsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PositionsReader()


class _PositionsWriter(MLWriter):
    def __init__(self, model: CategoryPositionsModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.table.write.parquet(f"{path}/positions")


class _PositionsReader(MLReader):
    def load(self, path: str) -> CategoryPositionsModel:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = CategoryPositionsModel()
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        model.table = spark.read.parquet(f"{path}/positions")
        return model
