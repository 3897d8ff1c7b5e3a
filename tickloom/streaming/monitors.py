"""Streaming detection of quote gaps and breakouts. Ticks that arrive later may retract results."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators.indicators import find_breakouts
from tickloom.operators.ohlcv import build_partial_bars, partial_schema
from tickloom.operators.ticks import filter_priced_ticks, filter_usable_ticks
from tickloom.plans.workspace import cached
from tickloom.streaming.bars import merge_partials
from tickloom.streaming.changes import SLOT_SECONDS
from tickloom.streaming.job import IncrementalMergeJob

# Sentinels, in epoch microseconds, for an unbounded interval start and end.
_ALWAYS, _FOR_EVER = -(2**61), 2**61
_MAX_TIMESTAMP = "9999-12-31 00:00:00Z"
_ALERT_SCHEMA = (
    "timestamp timestamp, symbol string, direction string, close double, level double"
)


class QuoteGapsJob(IncrementalMergeJob):
    """Tracks gaps longer than `max_gap_seconds` between a symbol's consecutive ticks.

    The gaps table also serves as the job's state. It includes the unbounded gaps before a symbol's
    first tick and after its last, so a new tick either splits a stored gap or has no effect. Gaps
    are partitioned by end time. Each batch reads the gaps that overlap its time range and writes
    only those that change.
    """

    _COLUMNS = ("symbol", "ts", "ask")

    def __init__(
        self, spark: SparkSession, folder: str, max_gap_seconds: float = 1_800
    ):
        super().__init__(spark, folder, silence=times.window_micros(max_gap_seconds))
        self._seconds = max_gap_seconds
        end = F.least(
            F.timestamp_micros("until"), F.lit(_MAX_TIMESTAMP).cast("timestamp")
        )
        self._silences = self._revisable(
            "gaps", "symbol string, since bigint, until bigint", end
        )

    def read(self) -> DataFrame:
        is_bounded = (F.col("since") > _ALWAYS) & (F.col("until") < _FOR_EVER)
        gaps_df = self._silences.read().filter(is_bounded)
        return gaps_df.select(
            "symbol",
            F.timestamp_micros("since").alias("gap_start"),
            F.timestamp_micros("until").alias("gap_end"),
            (F.col("until") - F.col("since")).alias("gap_micros"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_usable_ticks(batch_df).filter(F.col("symbol").isNotNull())
        # A threshold-sized window cannot contain a gap, so only its first and last ticks matter.
        activity_df = valid_df.groupBy(
            "symbol", times.window_start("ts", self._seconds)
        ).agg(
            F.unix_micros(F.min("ts")).alias("first"),
            F.unix_micros(F.max("ts")).alias("last"),
        )
        with cached(activity_df):
            min_ts, max_ts = activity_df.agg(F.min("first"), F.max("last")).first()
            if min_ts is not None:
                gaps_df = self._silences.read_from(
                    min_ts // times.window_micros(SLOT_SECONDS)
                )
                # Include each symbol's trailing gap, which shows that it has been seen before.
                candidates_df = gaps_df.filter(
                    (F.col("since") < max_ts) | (F.col("until") == _FOR_EVER)
                )
                self._silences.revise(
                    candidates_df, self._split(candidates_df, activity_df), batch_id
                )

    def _split(self, gaps_df: DataFrame, activity_df: DataFrame) -> DataFrame:
        """Recompute gaps from the new activity intervals and those between the stored gaps.

        Each set of intervals has at most one row per symbol per gap-threshold period.
        """
        prev_end = F.lag("until", 1, _ALWAYS).over(
            Window.partitionBy("symbol").orderBy("since")
        )
        existing_df = gaps_df.select(
            "symbol", prev_end.alias("first"), F.col("since").alias("last")
        )
        intervals_df = existing_df.union(activity_df.select(*existing_df.columns))
        bounds_df = intervals_df.select(
            "symbol", F.explode(F.lit([_ALWAYS, _FOR_EVER])).alias("end")
        )
        intervals_df = intervals_df.union(
            bounds_df.distinct().select("symbol", "end", "end")
        )

        symbol_window = Window.partitionBy("symbol").orderBy("first")
        gap_start = F.max("last").over(
            symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_gaps_df = intervals_df.select(
            "symbol", gap_start.alias("since"), F.col("first").alias("until")
        )
        exceeds_threshold = F.col("until") - F.col("since") > times.window_micros(
            self._seconds
        )
        return new_gaps_df.filter(exceeds_threshold)


class BreakoutAlertsJob(IncrementalMergeJob):
    """Maintains a table of bars that close outside their symbol's lookback price range.

    After each batch, alerts are recomputed from the stored bars for every slot that contains a
    changed bar or has one in its lookback period. Alerts that no longer apply are retracted.
    """

    _COLUMNS = ("seq", "symbol", "ts", "ask")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: float = times.FIVE_MINUTES,
        lookback_seconds: float = times.HOUR,
    ):
        if not 0 < window_seconds <= lookback_seconds <= times.DAY:
            raise ValueError("The lookback must be between one window and one day")
        super().__init__(
            spark, folder, window=window_seconds, lookback=lookback_seconds
        )
        self._window_seconds = window_seconds
        self._lookback_seconds = lookback_seconds
        self._bars = self._log(
            "bars", partial_schema(), F.col("timestamp"), merge_partials
        )
        self._alerts = self._revisable("alerts", _ALERT_SCHEMA, F.col("timestamp"))

    def read(self) -> DataFrame:
        return self._alerts.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partials_df = build_partial_bars(
            filter_priced_ticks(batch_df), self._window_seconds, ["symbol"]
        )
        with cached(partials_df):
            changed_slots = self._bars.slots_of(partials_df)
            self._bars.append(partials_df, batch_id)
        lookback_offsets = range(math.ceil(self._lookback_seconds / SLOT_SECONDS) + 1)
        slots = {slot + offset for slot in changed_slots for offset in lookback_offsets}
        bars_df = self._bars.read(
            {slot - offset for slot in slots for offset in lookback_offsets}
        )
        alerts_df = find_breakouts(
            bars_df, self._window_seconds, self._lookback_seconds
        )
        self._alerts.revise(
            self._alerts.read(slots), self._alerts.within(alerts_df, slots), batch_id
        )
