"""Volatility, drawdown, top-mover and activity reports, all computed from bars."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.plans.pieces import BARS_PER_CHUNK, chunk_bars
from tickloom.plans.workspace import checkpoint


def compute_realized_volatility(bars: DataFrame) -> DataFrame:
    """Estimate close-to-close and range-based volatility per symbol and UTC day.

    Range-based volatility uses Parkinson's estimator. Neither is annualised.
    """
    dated_bars = bars.withColumn("day", times.utc_date("timestamp"))
    prev_close = F.lag("close").over(
        Window.partitionBy("symbol", "day").orderBy("timestamp")
    )
    log_returns = dated_bars.withColumn("move", F.log(F.col("close") / prev_close))
    log_range = F.log(F.col("high") / F.col("low"))
    return log_returns.groupBy("symbol", "day").agg(
        F.count("*").alias("bars"),
        F.sqrt(F.sum(F.col("move") ** 2)).alias("close_volatility"),
        F.sqrt(F.sum(log_range**2) / (4 * math.log(2))).alias("range_volatility"),
    )


def deepest_drawdowns(
    bars: DataFrame,
    window_seconds: float = times.FIVE_MINUTES,
    bars_per_piece: int = BARS_PER_CHUNK,
) -> DataFrame:
    """Compute each symbol's maximum drawdown on closes, with peak, trough and recovery times.

    Tied peaks and tied troughs resolve to the earliest. The times are null if there is no drawdown.
    """
    closes = checkpoint(bars.select("timestamp", "symbol", "close"))
    tiebreaker = (-F.unix_micros("timestamp")).alias("earliness")
    series = chunk_bars(closes, window_seconds, bars_per_piece)
    running_peaks = series.with_running_max("peak", F.struct("close", tiebreaker))
    drawdown = F.struct(
        (1 - F.col("close") / F.col("peak.close")).alias("depth"), tiebreaker, "peak"
    )
    has_drawdown = F.col("fall.depth") > 0
    max_drawdowns = running_peaks.groupBy("symbol").agg(F.max(drawdown).alias("fall"))
    max_drawdowns = max_drawdowns.select(
        "symbol",
        F.col("fall.depth").alias("max_drawdown"),
        F.when(has_drawdown, F.timestamp_micros(-F.col("fall.peak.earliness"))).alias(
            "peak_at"
        ),
        F.when(has_drawdown, F.timestamp_micros(-F.col("fall.earliness"))).alias(
            "trough_at"
        ),
        F.col("fall.peak.close").alias("peak"),
    )
    has_recovered = (F.col("timestamp") > F.col("trough_at")) & (
        F.col("close") >= F.col("peak")
    )
    return (
        closes.join(max_drawdowns, "symbol")
        .groupBy("symbol", "max_drawdown", "peak_at", "trough_at")
        .agg(F.min(F.when(has_recovered, F.col("timestamp"))).alias("recovered_at"))
    )


def rank_top_movers(
    daily_bars: DataFrame, instruments: DataFrame, places: int = 5
) -> DataFrame:
    """Return the top listed symbols per day and asset class by absolute open-to-close return."""
    daily_returns = daily_bars.join(
        instruments.select("symbol", "asset_class"), "symbol"
    ).withColumns(
        {
            "day": times.utc_date("timestamp"),
            "change": F.col("close") / F.col("open") - 1,
        }
    )
    rank_window = Window.partitionBy("day", "asset_class").orderBy(
        F.abs("change").desc(), "symbol"
    )
    top_movers = daily_returns.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= places)
    return top_movers.select(
        "day", "asset_class", "place", "symbol", "open", "close", "change"
    )


def compute_activity_profile(bars: DataFrame) -> DataFrame:
    """Compute tick activity and the median log range of bars per symbol and UTC hour of day.

    The exact median buffers one value per bar in its group, regardless of the tick count.
    """
    bar_metrics = bars.select(
        "symbol",
        times.utc_hour("timestamp").alias("hour_of_day"),
        times.utc_date("timestamp").alias("day"),
        "volume",
        F.log(F.col("high") / F.col("low")).alias("width"),
    )
    hourly_stats = bar_metrics.groupBy("symbol", "hour_of_day").agg(
        F.size(F.collect_set("day")).cast("long").alias("active_days"),
        F.count("*").alias("bars"),
        F.sum("volume").alias("tick_count"),
        F.median("width").alias("median_range"),
    )
    tick_share = F.col("tick_count") / F.sum("tick_count").over(
        Window.partitionBy("symbol")
    )
    base_columns = ["symbol", "hour_of_day", "active_days", "bars", "tick_count"]
    return hourly_stats.select(
        *base_columns, tick_share.alias("tick_share"), "median_range"
    )
