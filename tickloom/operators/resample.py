"""Resample ticks into bars over fixed, epoch-aligned windows or arbitrary grouping keys."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.operators.ohlcv import (
    DEFAULT_TICK_COLUMNS,
    TickColumns,
    merge_bars,
    build_partial_bars,
    single_tick_bar,
)
from tickloom.operators.ticks import filter_priced_ticks, filter_usable_ticks
from tickloom.schemas import BAR_FIELDS, OHLCV, TICK_FIELDS

Instrument = str | Sequence[str] | None


def instrument_keys(instrument: Instrument) -> list[str]:
    """Return the instrument columns as a list, rejecting reserved tick and bar field names."""
    keys = (
        [instrument]
        if instrument and isinstance(instrument, str)
        else list(instrument or ())
    )
    for key in keys:
        if key.lower() in (*TICK_FIELDS, *BAR_FIELDS):
            raise ValueError(f"The instrument column cannot be named {key!r}")
    return keys


def resample(
    ticks: DataFrame,
    window_seconds: float = times.FIVE_MINUTES,
    instrument: Instrument = None,
    columns: TickColumns = DEFAULT_TICK_COLUMNS,
    strict: bool = False,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build one bar per instrument and non-empty, epoch-aligned window [start, end).

    Args:
        ticks: Any DataFrame with a timestamp and a price.
        window_seconds: The window size, which may be fractional.
        instrument: The column or columns that identify a series. None treats all ticks as one.
        columns: The timestamp and price columns, and the tiebreaker for equal timestamps.
        strict: Fail on a tick without a timestamp or a finite price, instead of dropping it.
        totals: Additional expressions to sum over each bar's ticks, keyed by output name.

    Returns:
        `timestamp` (the window's start), `open`, `high`, `low`, `close`, `volume` (the number of
        ticks), the instrument columns and the totals.
    """
    keys, totals = instrument_keys(instrument), totals or {}
    usable_ticks = filter_usable_ticks(ticks, columns, strict)
    partial_bars = build_partial_bars(
        usable_ticks, window_seconds, keys, columns, totals
    )
    bars = merge_bars(
        partial_bars,
        ["timestamp", *keys],
        *(F.sum(name).alias(name) for name in totals),
    )
    return bars.select(*BAR_FIELDS, *keys, *totals)


def build_price_bars(
    ticks: DataFrame, window_seconds: float = times.FIVE_MINUTES
) -> DataFrame:
    """Build bars per symbol from positive asks, as input for indicators and models."""
    return resample(filter_priced_ticks(ticks), window_seconds, "symbol")


def resample_prices(
    ticks: DataFrame,
    prices: Mapping[str, ColumnOrName],
    window_seconds: float = times.FIVE_MINUTES,
    instrument: Instrument = None,
    columns: TickColumns = DEFAULT_TICK_COLUMNS,
) -> DataFrame:
    """Build bars for several price definitions in one scan, labelled by name in `side`."""
    keys = instrument_keys(instrument)
    side_structs = [
        F.struct(
            F.lit(name).alias("side"), to_column(price).cast("double").alias("_price")
        )
        for name, price in prices.items()
    ]
    unpivoted_ticks = ticks.select("*", F.inline(F.array(*side_structs)))
    bars = resample(
        unpivoted_ticks,
        window_seconds,
        ["side", *keys],
        replace(columns, price="_price"),
    )
    return bars.select("side", *BAR_FIELDS, *keys)


def ohlcv_by(
    ticks: DataFrame,
    keys: Sequence[str],
    columns: TickColumns = DEFAULT_TICK_COLUMNS,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build one bar per `keys` over all time, with the timestamps of its first and last tick."""
    totals = totals or {}
    partial_bars = build_partial_bars(
        filter_usable_ticks(ticks, columns), times.DAY, keys, columns, totals
    )
    bars = merge_bars(partial_bars, keys, *(F.sum(name).alias(name) for name in totals))
    return bars.select(*keys, *OHLCV, "open_ts", "close_ts", *totals)


def tumbling_window(time: ColumnOrName, window_seconds: float) -> Column:
    """Return Spark's native `window` struct of `start` and `end`, which supports watermarks."""
    return F.window(time, f"{times.window_micros(window_seconds)} microseconds")


def resample_windows(
    ticks: DataFrame,
    window_seconds: float = times.FIVE_MINUTES,
    instrument: Instrument = None,
    columns: TickColumns = DEFAULT_TICK_COLUMNS,
) -> DataFrame:
    """Build the same bars as `resample` using event-time windows, in batch or streaming mode.

    Streaming input requires a single aggregation. Batch input is hash-aggregated first.
    """
    keys = instrument_keys(instrument)
    usable_ticks = filter_usable_ticks(ticks, columns)
    if ticks.isStreaming:
        window = tumbling_window(columns.time, window_seconds)
        partial_bars = usable_ticks.select(window, *keys, *single_tick_bar(columns))
    else:
        partial_bars = build_partial_bars(usable_ticks, window_seconds, keys, columns)
        partial_bars = partial_bars.select(
            "*", tumbling_window("timestamp", window_seconds)
        )
    bars = merge_bars(partial_bars, ["window", *keys])
    return bars.select(F.col("window.start").alias("timestamp"), *OHLCV, *keys)


def present_bars(
    bars: DataFrame, time_pattern: str = times.BAR_TIME_FORMAT
) -> DataFrame:
    """Format the bars' `timestamp` as a UTC string, as written to bar files."""
    return bars.withColumn("timestamp", times.format_utc("timestamp", time_pattern))
