"""Staging of intermediate results on shared storage, and size-based repartition and broadcast.

This module never deletes files: DataFrames are lazy and may be read long after a job has
returned. Set a lifecycle rule on the scratch directory instead.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from pageledger.files import input_bytes

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"
TINY_FILE_BYTES = 1024**2
SMALL_FILE_BYTES = 4 * 1024**2


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pageledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return (
        f"{get_scratch_dir(spark).rstrip('/')}/pageledger/{prefix}-{uuid.uuid4().hex}"
    )


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast when small and shuffled when large.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan across all cores if its files are too small to split.

    Use before expensive per-row work: JSON compresses so well that a few megabytes on disk are a
    lot for one task. Tiny and large inputs are returned unchanged, so any shuffle stays small.
    Passing nearly unique ``partition_cols`` avoids the sort that round-robin partitioning needs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        TINY_FILE_BYTES < input_bytes(df, cores - 1) <= cores * SMALL_FILE_BYTES
    )
    return df.repartition(cores, *partition_cols) if should_repartition else df


def is_small(df: DataFrame, max_bytes: int = SMALL_FILE_BYTES) -> bool:
    """Return whether a table scan's input files are small enough to broadcast."""
    return input_bytes(df, max_files=64) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Add a broadcast hint to a table scan if it ``is_small``; otherwise return it unchanged."""
    return broadcast(df) if is_small(df, max_bytes) else df
