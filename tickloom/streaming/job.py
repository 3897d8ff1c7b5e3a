"""Shared tick source, trigger configuration and checkpointing for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom import schemas
from tickloom.sources.lines import create_file_stream_reader
from tickloom.streaming.changes import ChangeLog, RetractableRows


def watch_ticks(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed ticks from Parquet files in `folder` and its subdirectories."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(schemas.TICKS)
    return reader.parquet(str(folder), recursiveFileLookup=True)


class StreamingJob(ABC):
    """Base streaming job. Its output and checkpoint share one directory to keep them in sync."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, str(folder)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every `interval`, or stop once caught up if unset."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self._folder}/progress"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return the stream writer."""


class IncrementalMergeJob(StreamingJob):
    """A job that keeps its state in day-partitioned tables and appends each batch's changes.

    The tables persist the job's `settings` and reject attempts to resume with different ones.
    """

    # Required input columns. Spark cannot push column pruning through `foreachBatch`.
    _COLUMNS: tuple[str, ...] = ("*",)

    def __init__(self, spark: SparkSession, folder: str, **settings: float):
        super().__init__(spark, folder)
        self._settings = settings

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one batch. Must be idempotent, as Spark may replay the last batch on restart."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(*self._COLUMNS).writeStream.foreachBatch(self.apply)

    def _log(
        self,
        name: str,
        schema: str,
        time_col: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> ChangeLog:
        return ChangeLog(
            self._spark,
            f"{self._folder}/{name}",
            schema,
            time_col,
            self._settings,
            merge_fn,
        )

    def _revisable(self, name: str, schema: str, time_col: Column) -> RetractableRows:
        return RetractableRows(
            self._spark, f"{self._folder}/{name}", schema, time_col, self._settings
        )
