"""Publish output folders through a staging path so that partial output is never visible."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickloom.files import HadoopPath

_PUBLISH_MARKER = "_PUBLISHED"


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that is renamed to `folder` if the block exits without an error.

    Previous output is kept alongside it as `_<name>.replaced-<id>`, a name that Spark ignores. A
    non-empty folder without a publish marker raises `FileExistsError` before the block runs.
    """
    target = HadoopPath(spark, folder)
    if not (target / _PUBLISH_MARKER).exists() and target.children():
        raise FileExistsError(f"{folder} is neither empty nor an earlier result")
    run_id = uuid4().hex[:12]
    staging_path = target.parent / f"_{target.name}.draft-{run_id}"
    yield str(staging_path)
    (staging_path / _PUBLISH_MARKER).create()
    if target.exists():
        target.move_to(target.parent / f"_{target.name}.replaced-{run_id}")
    staging_path.move_to(target)


def publish_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a DataFrame as a Parquet table and return the written data."""
    spark = df.sparkSession
    with publishing(spark, folder) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(str(folder)).select(*df.columns)
