"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tickloom.session import session_settings

# Without this, shuffle files stay on the executors until their query plan is garbage collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Choosing and applying an encoding for each cached column costs more than a second Parquet scan.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage and return the checkpointed DataFrame."""
    _ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` as Parquet under the checkpoint folder and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning, which suits large
    results. The files remain after the session ends.
    """
    spark = rows.sparkSession
    folder = new_work_folder(spark, prefix)
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed.

    Unlike a checkpoint, this leaves no files behind, which matters when run for every micro-batch.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but disk-only, for DataFrames with as many rows as the input."""
    with session_settings(rows.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS):
        try:
            yield rows.persist(StorageLevel.DISK_ONLY)
        finally:
            rows.unpersist()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{_ensure_checkpoint_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def _ensure_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`, and make sure checkpoints can be taken.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tickloom-")
    if not current_folder:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")
