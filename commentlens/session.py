"""Session construction and shared storage locations.

Jobs never invent machine-local folders on a cluster: intermediate tables,
checkpoints, saved models and written results all live under the folder the
cluster names in ``spark.checkpoint.dir`` (or ``spark.commentlens.outputDir``
when set). Only a local-mode session without such a setting gets a fresh
temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.commentlens.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "commentlens", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session tuned for the comment workload.

    Adaptive execution stays on: it coalesces small shuffle partitions, splits
    skewed join partitions (one community can hold a large share of rows) and
    switches a join to broadcast only after measuring the real size of a side.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set to a fresh temporary folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="commentlens-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables, saved models and stream progress."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    base = shared if shared else checkpoint_dir(spark)
    root = base.rstrip("/") + "/commentlens-output"
    spark.conf.set(OUTPUT_DIR_CONF, root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below :func:`output_root` (same path on every call)."""
    return "/".join([output_root(spark), *parts])


def fresh_output_path(spark: SparkSession, *parts: str) -> str:
    """A new, never-used path below :func:`output_root`, for one run's results."""
    return "/".join([output_root(spark), *parts, uuid.uuid4().hex])


def local_path(path: str) -> str | None:
    """The filesystem path for a ``file:`` or plain path, else None (remote storage)."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; any other failure to look is raised."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def mark_saved(spark: SparkSession, path: str) -> None:
    """Note that everything under ``path`` has been written."""
    spark.range(1).selectExpr("'saved' AS value").write.mode("overwrite").text(f"{path}/saved")


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether :func:`mark_saved` has run for ``path``; a save that was cut short doesn't count."""
    return exists(spark, f"{path}/saved/_SUCCESS")


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stable location of a model fitted on the tables in ``data_dir``.

    Keyed by a digest of the table folder, so a model saved for one set of
    tables is never loaded to score another.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return output_path(spark, "models", name, key)
