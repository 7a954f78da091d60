"""Checkpoint and scratch storage for intermediate results.

Results are stored in the shared directory set by ``spark.checkpoint.dir``, so they survive executor
loss. The setting is optional only in local mode, which falls back to a temporary directory.
"""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stridemill.frames import table_writer
from stridemill.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, registering it for ``checkpoint()`` on first use."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _local_folder(spark))
    return configured_dir or sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def _local_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="stridemill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint to avoid recomputing results that are read repeatedly."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so reads of wide DataFrames benefit from column pruning."""
    path = scratch_path(rows.sparkSession, "table")
    table_writer(rows, codec).parquet(path)
    files.remove_at_exit(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
