"""Technical indicators over each symbol's bars. Empty windows have no bars and are skipped."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import FIVE_MINUTES, HOUR, bucket_key, window_micros
from tickloom.plans.pieces import chunk_bars
from tickloom.plans.recurrences import smooth_exponentially


def with_lagged_values(
    bars: DataFrame, window_seconds: float, **values: Column
) -> DataFrame:
    """Add each of `values` lagged by one bar per symbol; null for a symbol's first bar."""

    def build_lag_columns(window: WindowSpec) -> dict:
        return {name: F.lag(value).over(window) for name, value in values.items()}

    return chunk_bars(bars, window_seconds).with_neighbours(build_lag_columns, before=1)


def compute_heikin_ashi(
    bars: DataFrame, window_seconds: float = FIVE_MINUTES
) -> DataFrame:
    """Compute Heikin-Ashi candles: close is the OHLC mean, open the previous body's midpoint."""
    ha_close = (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4
    df = with_lagged_values(bars, window_seconds, earlier=ha_close).select(
        "timestamp",
        "symbol",
        "high",
        "low",
        ha_close.alias("ha_close"),
        F.coalesce("earlier", (F.col("open") + F.col("close")) / 2).alias("ha_open"),
    )
    return smooth_exponentially(df, window_seconds, {"ha_open": 0.5}).select(
        "timestamp",
        "symbol",
        "ha_open",
        F.greatest("high", "ha_open", "ha_close").alias("ha_high"),
        F.least("low", "ha_open", "ha_close").alias("ha_low"),
        "ha_close",
    )


def compute_rolling_bands(
    bars: DataFrame,
    window_seconds: float = FIVE_MINUTES,
    length: int = 20,
    deviations: float = 2,
) -> DataFrame:
    """Compute the mean close, Bollinger Bands and Donchian channel over the last `length` bars.

    The bands are `deviations` population standard deviations from the mean. All five indicators are
    null until a symbol has `length` bars.
    """

    def build_rolling_stats(window: WindowSpec) -> dict:
        frame = window.rowsBetween(1 - length, 0)
        is_full = F.count("*").over(frame) == length
        aggregates = {
            "mean_close": F.avg("close"),
            "deviation": F.stddev_pop("close"),
            "channel_high": F.max("high"),
            "channel_low": F.min("low"),
        }
        return {
            name: F.when(is_full, value.over(frame))
            for name, value in aggregates.items()
        }

    df = chunk_bars(bars, window_seconds).with_neighbours(
        build_rolling_stats, before=length - 1
    )
    band_offset = deviations * F.col("deviation")
    return df.select(
        "timestamp",
        "symbol",
        "close",
        "mean_close",
        (F.col("mean_close") + band_offset).alias("upper_band"),
        (F.col("mean_close") - band_offset).alias("lower_band"),
        "channel_high",
        "channel_low",
    )


def compute_smoothed_indicators(
    bars: DataFrame,
    window_seconds: float = FIVE_MINUTES,
    ema_lengths: tuple[int, ...] = (12, 26),
    wilder_length: int = 14,
) -> DataFrame:
    """Compute exponential moving averages of the close, average true range and RSI.

    The columns are `ema_<length>`, `atr_<length>` and `rsi_<length>`. The relative strength index
    is null until the close first changes.
    """
    close = F.col("close")
    prev_close = F.col("earlier")
    ema_alphas = {f"ema_{length}": 2 / (length + 1) for length in ema_lengths}
    atr_name = f"atr_{wilder_length}"
    df = with_lagged_values(bars, window_seconds, earlier=close).select(
        "timestamp",
        "symbol",
        *(close.alias(name) for name in ema_alphas),
        (F.greatest("high", prev_close) - F.least("low", prev_close)).alias(atr_name),
        (F.greatest(close, prev_close) - prev_close).alias("rise"),
        (prev_close - F.least(close, prev_close)).alias("fall"),
    )
    alphas = ema_alphas | dict.fromkeys([atr_name, "rise", "fall"], 1 / wilder_length)
    rsi = F.try_divide(100 * F.col("rise"), F.col("rise") + F.col("fall"))
    smoothed = smooth_exponentially(df, window_seconds, alphas)
    return smoothed.withColumn(f"rsi_{wilder_length}", rsi).drop("rise", "fall")


def find_breakouts(
    bars: DataFrame,
    window_seconds: float = FIVE_MINUTES,
    lookback_seconds: float = HOUR,
    min_bars: int = 3,
) -> DataFrame:
    """Find bars that close above ("up") or below ("down") the preceding lookback period's range.

    `level` is the high or low that was broken. The lookback must contain at least `min_bars` bars.
    """
    lookback = window_micros(lookback_seconds) // window_micros(window_seconds)

    def build_lookback_stats(window: WindowSpec) -> dict:
        frame = window.orderBy(bucket_key("timestamp", window_seconds)).rangeBetween(
            -lookback, -1
        )
        return {
            "history": F.count("*").over(frame),
            "ceiling": F.max("high").over(frame),
            "floor": F.min("low").over(frame),
        }

    series = chunk_bars(
        bars.select("timestamp", "symbol", "high", "low", "close"), window_seconds
    )
    df = series.with_neighbours(build_lookback_stats, before=lookback).filter(
        F.col("history") >= min_bars
    )
    is_up = F.col("close") > F.col("ceiling")
    return df.filter(is_up | (F.col("close") < F.col("floor"))).select(
        "timestamp",
        "symbol",
        F.when(is_up, "up").otherwise("down").alias("direction"),
        "close",
        F.when(is_up, F.col("ceiling")).otherwise(F.col("floor")).alias("level"),
    )
