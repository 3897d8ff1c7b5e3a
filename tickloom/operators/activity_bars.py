"""Activity-based bars, bounded by an inactivity gap, tick count, quoted size or price range."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.numbers import floor_divide, round_half_up
from tickloom.operators.ohlcv import merge_bars, build_partial_bars
from tickloom.operators.resample import ohlcv_by
from tickloom.operators.series import chunk_daily_series, chunk_tick_series
from tickloom.operators.ticks import filter_usable_ticks
from tickloom.plans.pieces import BARS_PER_CHUNK, ChunkedSeries, chunk_bars
from tickloom.plans.segments import Band, split_into_segments
from tickloom.schemas import OHLCV

_BAR_COLUMNS = ("open_ts", "close_ts", *OHLCV)
_MAX_QUOTED_LOTS = 1e6


def by_burst(
    ticks: DataFrame,
    silence_seconds: float = times.MINUTE,
    bars_per_piece: int = BARS_PER_CHUNK,
) -> DataFrame:
    """Build one bar per symbol and burst, a session of ticks at most `silence_seconds` apart.

    A window as long as the gap threshold cannot contain a session boundary, so ticks are
    pre-aggregated into such windows. These are sessionized within each chunk of a series, and only
    the first and last burst of each chunk are then merged across chunks.
    """
    max_gap_micros = times.window_micros(silence_seconds)
    partials = build_partial_bars(
        filter_usable_ticks(ticks), silence_seconds, ["symbol"]
    )
    bars = merge_bars(partials, ["timestamp", "symbol"])
    chunks = chunk_bars(bars, silence_seconds, bars_per_piece)
    bursts = _sessionize_bars(chunks.rows, ["symbol", "piece"], max_gap_micros)
    last_burst = F.max("burst").over(Window.partitionBy("symbol", "piece"))
    bursts = bursts.withColumn("is_inner", F.col("burst").between(1, last_burst - 1))
    boundary_bursts = _sessionize_bars(
        bursts.filter("NOT is_inner"), ["symbol"], max_gap_micros
    )
    return (
        bursts.filter("is_inner")
        .select("symbol", *_BAR_COLUMNS)
        .union(boundary_bursts.select("symbol", *_BAR_COLUMNS))
    )


def _sessionize_bars(
    bars: DataFrame, keys: Sequence[str], max_gap_micros: int
) -> DataFrame:
    """Merge bars at most `max_gap_micros` apart into sessions, numbered from 0 in `burst`."""
    window = Window.partitionBy(*keys).orderBy("open_ts")
    prev_close_ts = F.max("close_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = times.micros_between(prev_close_ts, "open_ts") > max_gap_micros
    numbered = bars.withColumn("begins", is_session_start)
    numbered = numbered.withColumn("burst", F.count_if("begins").over(window))
    return merge_bars(numbered, [*keys, "burst"])


def by_tick_count(
    ticks: DataFrame, ticks_per_bar: int = 100, piece_rows: int | None = None
) -> DataFrame:
    """Build bars of `ticks_per_bar` ticks, including duplicates, numbered from 0 per symbol."""
    _require_positive(ticks_per_bar)
    series = chunk_tick_series(
        filter_usable_ticks(ticks), ["ask"], piece_rows=piece_rows, total=F.count("*")
    )
    return _build_bars_by_amount(series, F.lit(1), ticks_per_bar).drop("amount")


def by_quoted_size(
    ticks: DataFrame, lots_per_bar: float = 250, piece_rows: int | None = None
) -> DataFrame:
    """Start a new bar when a symbol's cumulative quoted size crosses a multiple of `lots_per_bar`.

    Ticks are deduplicated. Sizes are summed exactly, in hundredths of a lot; missing, negative or
    implausibly large sizes count as 0. A large tick can leave gaps in the bar numbers.
    """
    hundredths_per_bar = round(lots_per_bar * 100)
    _require_positive(hundredths_per_bar)
    lots = F.when(
        F.col("volume").between(0, _MAX_QUOTED_LOTS), F.col("volume")
    ).otherwise(0.0)
    sized_ticks = filter_usable_ticks(ticks).withColumn(
        "size", round_half_up(lots * 100)
    )
    series = chunk_tick_series(
        sized_ticks, ["ask", "size"], distinct=True, piece_rows=piece_rows
    )
    bars = _build_bars_by_amount(series, F.col("size"), hundredths_per_bar)
    return bars.withColumnRenamed("amount", "size_hundredths")


def _build_bars_by_amount(
    series: ChunkedSeries, amount: Column, amount_per_bar: int
) -> DataFrame:
    numbered = series.with_total_before("before", amount)
    numbered = numbered.withColumn("bar_no", floor_divide("before", amount_per_bar))
    bars = ohlcv_by(numbered, ["symbol", "bar_no"], totals={"amount": amount})
    return bars.select("symbol", "bar_no", *_BAR_COLUMNS, "amount")


def by_price_range(
    ticks: DataFrame, ratio: float = 1.002, piece_rows: int | None = None
) -> DataFrame:
    """Build range bars, each closing on the tick at which its high reaches `ratio` times its low.

    Bars are numbered from 0 per symbol and UTC `day`. Any ticks remaining at the end of a day form
    a bar with `complete` set to false. Ticks are deduplicated.
    """
    _require_positive(ratio - 1)
    segments = split_into_segments(
        chunk_daily_series(ticks, piece_rows), _RangeRule(ratio)
    )
    return segments.groupBy("symbol", "day", F.col("segment").alias("bar_no")).agg(
        F.min("open_ts").alias("open_ts"),
        F.max("close_ts").alias("close_ts"),
        F.min_by("open", "piece").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.min_by("close", F.struct(-F.unix_micros("close_ts"), "piece")).alias("close"),
        F.sum("volume").alias("volume"),
        F.bool_or("is_cut").alias("complete"),
    )


@dataclass(frozen=True)
class _RangeRule:
    """Segmentation rule for range bars. The band holds the current bar's low and high."""

    ratio: float
    initial: Band = (math.inf, -math.inf)

    def breaks(self, band: Band, low: float, high: float) -> bool:
        return max(band[1], high) >= min(band[0], low) * self.ratio

    def absorb(self, band: Band, low: float, high: float) -> Band:
        return min(band[0], low), max(band[1], high)

    def restart(self, price: float) -> Band:
        return self.initial

    def breaks_any_band(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= low * self.ratio


def _require_positive(bar_size: float) -> None:
    if not bar_size > 0:
        raise ValueError("A bar must cover a positive amount")
