"""Late-arriving tick analysis: bar versions across loads and ticks dropped by a watermark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators.ohlcv import (
    PARTIAL_AGGREGATES,
    merge_bars,
    build_partial_bars,
    with_open_and_close,
)
from tickloom.operators.ticks import filter_usable_ticks
from tickloom.plans.balancing import split_into_balanced_chunks
from tickloom.schemas import BAR_FIELDS


def build_bar_versions(
    ticks: DataFrame, window_seconds: float = times.FIVE_MINUTES
) -> DataFrame:
    """Build a point-in-time version of each bar for every load that added ticks to it.

    A version is valid from load `known_from` (inclusive) to `known_until` (exclusive, null for the
    current version). A backtest can select the version as of its date to avoid look-ahead bias.
    """
    partials = build_partial_bars(
        filter_usable_ticks(ticks), window_seconds, ["symbol", "load_date"]
    )
    bars_by_load = merge_bars(partials, ["timestamp", "symbol", "load_date"])
    load_window = Window.partitionBy("timestamp", "symbol").orderBy("load_date")
    versions = bars_by_load.select(
        "timestamp",
        "symbol",
        *(
            merge(name).over(load_window).alias(name)
            for name, merge in PARTIAL_AGGREGATES.items()
        ),
        F.col("load_date").alias("known_from"),
        F.lead("load_date").over(load_window).alias("known_until"),
    )
    return with_open_and_close(versions).select(
        *BAR_FIELDS, "symbol", "known_from", "known_until"
    )


def closing_losses(
    ticks: DataFrame,
    waits: Sequence[int],
    window_seconds: float = times.FIVE_MINUTES,
    piece_rows: int | None = None,
) -> DataFrame:
    """Count the ticks a live stream would drop, per feed and watermark delay in `waits` (seconds).

    Each load is replayed in capture order. A tick is `lost` if a previously captured tick from any
    feed has an event time at least `wait_seconds` past the end of this tick's window.
    """
    usable_ticks = filter_usable_ticks(ticks).select("load_date", "seq", "ts", "feed")
    series = split_into_balanced_chunks(
        usable_ticks, ["load_date"], ["seq"], piece_rows=piece_rows
    )
    window_end = times.add_seconds(
        times.window_start("ts", window_seconds), window_seconds
    )
    lateness = times.micros_between(window_end, "newest") / times.MICROS_PER_SECOND
    dropped_counts = [
        F.struct(
            F.lit(delay).alias("wait_seconds"),
            F.count_if(lateness >= delay).alias("lost"),
        )
        for delay in waits
    ]
    by_feed = series.with_running_max("newest", F.col("ts")).groupBy("feed")
    counts = by_feed.agg(
        F.count("*").alias("tick_count"), F.array(*dropped_counts).alias("losses")
    )
    return counts.select("feed", "tick_count", F.inline("losses"))
