"""Streaming jobs that build bars from ticks, tick lines and bar lines."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions import times
from tickloom.jobs.quarantine import quarantine_rejected_rows, with_rejection
from tickloom.operators.ohlcv import (
    DEFAULT_TICK_COLUMNS,
    TickColumns,
    merge_bars,
    build_partial_bars,
    partial_schema,
)
from tickloom.operators.resample import Instrument, instrument_keys, resample_windows
from tickloom.operators.rollups import rebucket, require_multiple
from tickloom.operators.suppliers import latest_revisions
from tickloom.operators.ticks import filter_usable_ticks
from tickloom.plans.workspace import cached
from tickloom.schemas import BAR_FIELDS, BARS, SERIES_BARS
from tickloom.session import session_settings
from tickloom.sources.lines import LINE_ORDER_SCHEMA, line_span, read_micro_batch
from tickloom.sources.parsing import check_file_type, parse_bars, parse_ticks
from tickloom.sources.tick_files import FILE_TICKS
from tickloom.streaming.job import IncrementalMergeJob, StreamingJob

_YEAR_ONE_TO_EPOCH_MICROS = 62_135_596_800 * times.MICROS_PER_SECOND
_LINE_GROUP_COLUMNS = ["symbol", "file_name", "block", "rejection"]


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge partial bars into one per symbol and window."""
    return merge_bars(partials, ["timestamp", "symbol"])


class FinalizedBarsJob(StreamingJob):
    """Appends each bar of a tick stream exactly once, when its window has closed.

    A window closes when the maximum event time seen so far is `wait_seconds` past its end. Ticks
    that arrive for it later are dropped. State is one row per open window and instrument.
    Instrument columns are written as strings.

    Spark's watermark starts at 1970, which would make all earlier ticks late. Event times are
    therefore shifted forward by whole windows for watermarking, and progress reports show the
    shifted times. If no tick predates 1970, disable `from_year_one` to report actual times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: float = times.FIVE_MINUTES,
        wait_seconds: float = times.MINUTE,
        instrument: Instrument = "symbol",
        columns: TickColumns = DEFAULT_TICK_COLUMNS,
        from_year_one: bool = True,
    ):
        super().__init__(spark, folder)
        self._window_seconds = window_seconds
        self._wait_seconds = wait_seconds
        self._keys = instrument_keys(instrument)
        self._columns = columns
        window_micros = times.window_micros(window_seconds)
        self._shift = (
            (_YEAR_ONE_TO_EPOCH_MICROS // window_micros + 1) * window_micros
            if from_year_one
            else 0
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # To chain stateful operators, Spark filters late rows by the previous batch's watermark,
        # so dropping a tick would depend on no-data batches. This query has only one such operator.
        single_operator_conf = {
            "spark.sql.streaming.statefulOperator.allowMultiple": "false"
        }
        with session_settings(stream.sparkSession, single_operator_conf):
            return super().start(stream, trigger_interval)

    def read(self) -> DataFrame:
        schema = ", ".join([SERIES_BARS, *(f"{key} string" for key in self._keys)])
        return self._spark.read.schema(schema).parquet(f"{self._folder}/bars")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        time_col = self._columns.time
        key_cols = {key: F.col(key).cast("string") for key in self._keys}
        ticks = (
            filter_usable_ticks(stream, self._columns)
            .withColumns(
                {**key_cols, time_col: times.add_micros(time_col, self._shift)}
            )
            .withWatermark(time_col, f"{self._wait_seconds} seconds")
        )
        bars = resample_windows(ticks, self._window_seconds, self._keys, self._columns)
        bars = bars.withColumn("timestamp", times.add_micros("timestamp", -self._shift))
        return bars.writeStream.format("parquet").option("path", f"{self._folder}/bars")


class LineIngestionJob(IncrementalMergeJob):
    """Consumes a `watch_files` stream and quarantines invalid lines and files per micro-batch."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.apply_lines(read_micro_batch(batch), batch_id)

    @abstractmethod
    def apply_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Merge the lines from one micro-batch of files."""

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines from all micro-batches so far."""
        return self._spark.read.parquet(f"{self._folder}/quarantine/[0-9]*")

    def _set_aside(self, df: DataFrame, batch_id: int) -> DataFrame:
        return quarantine_rejected_rows(df, f"{self._folder}/quarantine/{batch_id}")


class LiveBarsJob(LineIngestionJob):
    """Incrementally updates a bar table from streamed tick lines, including open and late bars."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_type: str = "json",
        instrument_field: str | None = "symbol",
        window_seconds: float = times.FIVE_MINUTES,
    ):
        check_file_type(file_type)
        super().__init__(spark, folder, window=times.window_micros(window_seconds))
        self._file_type = file_type
        self._instrument_field = instrument_field
        self._window_seconds = window_seconds
        schema = partial_schema(LINE_ORDER_SCHEMA)
        self._bars = self._log("bars", schema, F.col("timestamp"), merge_partials)

    def read(self) -> DataFrame:
        keys = ["symbol"] if self._instrument_field else []
        return self._bars.read().select(*BAR_FIELDS, *keys)

    def apply_lines(self, lines: DataFrame, batch_id: int) -> None:
        parsed = with_rejection(
            parse_ticks(lines, self._file_type, self._instrument_field)
        )
        if not self._instrument_field:
            parsed = parsed.withColumn("symbol", F.lit(None).cast("string"))
        seconds = self._window_seconds
        partials = build_partial_bars(
            parsed, seconds, _LINE_GROUP_COLUMNS, FILE_TICKS, measures=line_span()
        )
        with cached(partials):
            self._bars.append(self._set_aside(partials, batch_id), batch_id)


class ResampledBarsJob(LineIngestionJob):
    """Incrementally updates coarse bars from streamed fine bar lines that may revise earlier ones.

    A revision can lower a high, so the latest fine bars are also stored with their position in
    file order, and the coarse bars of the affected slots are recomputed from them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_type: str = "csv",
        from_seconds: float = times.MINUTE,
        to_seconds: float = times.HOUR,
    ):
        check_file_type(file_type)
        require_multiple(from_seconds, to_seconds)
        super().__init__(
            spark, folder, from_seconds=from_seconds, to_seconds=to_seconds
        )
        self._file_type = file_type
        self._from_seconds = from_seconds
        self._to_seconds = to_seconds
        window_start = times.window_start("timestamp", to_seconds)
        self._fine = self._log(
            "fine", f"{BARS}, {LINE_ORDER_SCHEMA}", window_start, latest_revisions
        )
        self._coarse = self._revisable("coarse", f"{BARS}, bars bigint", window_start)

    def read(self) -> DataFrame:
        """Return the coarse bars, with the count of underlying fine bars in `bars`."""
        return self._coarse.read()

    def apply_lines(self, lines: DataFrame, batch_id: int) -> None:
        parsed = with_rejection(parse_bars(lines, self._file_type, self._from_seconds))
        with cached(
            latest_revisions(parsed, _LINE_GROUP_COLUMNS, line_span())
        ) as latest_per_block:
            valid_bars = self._set_aside(latest_per_block, batch_id)
            affected_slots = self._fine.slots_of(valid_bars)
            self._fine.append(valid_bars, batch_id)
        fine_bars = self._fine.read(affected_slots)
        count_aggs = [F.count("*").alias("bars")]
        coarse_bars = rebucket(
            fine_bars, self._from_seconds, self._to_seconds, "symbol", count_aggs
        )
        self._coarse.revise(self._coarse.read(affected_slots), coarse_bars, batch_id)
