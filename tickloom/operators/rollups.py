"""Roll up fine-grained bars into coarser or overlapping bars, so ticks are scanned only once."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators.ohlcv import merge_bars, build_partial_bars
from tickloom.operators.resample import Instrument, instrument_keys
from tickloom.operators.ticks import filter_usable_ticks
from tickloom.plans.joins import lookup_join
from tickloom.schemas import BAR_FIELDS, OHLCV, PRICES

ROLLUP_WINDOW_SECONDS = (60, 300, 900, 3_600, 86_400, 604_800)

_MINUTES_PER_DAY = 1_440
# 1973-01-01 in epoch seconds. Since then, all UTC offsets have been whole minutes.
_WHOLE_MINUTE_OFFSETS_SINCE = 94_694_400


def require_multiple(from_seconds: float, to_seconds: float) -> None:
    """Raise unless the target window is a multiple of the source window, so no bar is split."""
    if times.window_micros(to_seconds) % times.window_micros(from_seconds):
        raise ValueError(
            f"{to_seconds} seconds are not a multiple of {from_seconds} seconds"
        )


def rebucket(
    bars: DataFrame,
    from_seconds: float,
    to_seconds: float,
    instrument: Instrument = None,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Roll up completed bars, one per instrument and `timestamp`, to a multiple of their window."""
    require_multiple(from_seconds, to_seconds)
    keys = instrument_keys(instrument)
    coarse_bars = bars.groupBy(
        times.window_start("timestamp", to_seconds).alias("_start"), *keys
    ).agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timestamp").alias("close"),
        F.sum("volume").alias("volume"),
        *measures,
    )
    extra_columns = coarse_bars.drop("_start", *OHLCV).columns
    return coarse_bars.select(
        F.col("_start").alias("timestamp"), *OHLCV, *extra_columns
    )


def build_multi_resolution_bars(
    ticks: DataFrame, window_sizes: Sequence[int] = ROLLUP_WINDOW_SECONDS
) -> DataFrame:
    """Build bars per symbol at several whole-second window sizes, labelled by `window_seconds`."""
    partial_bars = build_partial_bars(
        filter_usable_ticks(ticks), math.gcd(*window_sizes), ["symbol"]
    )
    window_structs = [
        F.struct(
            F.lit(size).alias("window_seconds"),
            times.window_start("timestamp", size).alias("start"),
        )
        for size in dict.fromkeys(window_sizes)
    ]
    exploded = partial_bars.select("*", F.inline(F.array(*window_structs)))
    bars = merge_bars(
        exploded, [F.col("start").alias("timestamp"), "window_seconds", "symbol"]
    )
    return bars.select("window_seconds", *BAR_FIELDS, "symbol")


def build_sliding_bars(
    ticks: DataFrame, window_seconds: float, step_seconds: float
) -> DataFrame:
    """Build sliding-window bars per symbol, one starting at every multiple of `step_seconds`."""
    window_micros = times.window_micros(window_seconds)
    step_micros = times.window_micros(step_seconds)
    pane_seconds = math.gcd(window_micros, step_micros) / times.MICROS_PER_SECOND
    panes = build_partial_bars(filter_usable_ticks(ticks), pane_seconds, ["symbol"])
    window = F.window(
        "timestamp", f"{window_micros} microseconds", f"{step_micros} microseconds"
    )
    exploded = panes.select("*", window).withColumn(
        "window_start", F.col("window.start")
    )
    end = times.add_seconds("window_start", window_seconds).alias("window_end")
    bars = merge_bars(exploded, ["window_start", "symbol"])
    return bars.select("window_start", end, *OHLCV, "symbol")


def calendar(ticks: DataFrame, periods: Sequence[str] = ("week", "month")) -> DataFrame:
    """Build bars per symbol and UTC "week" (starting Monday), "month", "quarter" or "year"."""
    if unknown_periods := set(periods) - {"week", "month", "quarter", "year"}:
        raise ValueError(f"Unknown calendar periods: {sorted(unknown_periods)}")
    daily_bars = build_partial_bars(filter_usable_ticks(ticks), times.DAY, ["symbol"])
    exploded = daily_bars.withColumn("period", F.explode(F.lit(sorted(set(periods)))))
    start = F.call_function("trunc", times.utc_date("timestamp"), F.col("period"))
    active_days = F.size(F.collect_set("timestamp")).cast("long").alias("active_days")
    bars = merge_bars(
        exploded, ["period", start.alias("period_start"), "symbol"], active_days
    )
    return bars.select("period", "period_start", *OHLCV, "symbol", "active_days")


def build_trading_day_bars(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build daily bars for listed symbols, ending at `day_end_minute` in the time zone `tz_name`.

    An unknown time zone defaults to UTC, and a null day end to midnight. A UTC minute falls within
    one trading day, so time zones are looked up per minute bar instead of per tick.
    """
    epoch_second = times.bucket_key("ts", 1)
    pre_1973_second = F.when(epoch_second < _WHOLE_MINUTE_OFFSETS_SINCE, epoch_second)
    usable_ticks = filter_usable_ticks(ticks).withColumn(
        "early_second", pre_1973_second
    )
    minute_bars = build_partial_bars(
        usable_ticks, times.MINUTE, ["symbol", "early_second"]
    )

    market_hours = instruments.select(
        "symbol",
        times.zone_or_utc("tz_name").alias("zone"),
        F.coalesce("day_end_minute", F.lit(_MINUTES_PER_DAY)).alias("day_end"),
    )
    local_time = times.to_wall_clock(
        F.timestamp_micros("first_tick.rank"), F.col("zone")
    )
    localised_bars = lookup_join(minute_bars, market_hours, ["symbol"]).withColumn(
        "local", local_time
    )
    is_after_end = F.hour("local") * 60 + F.minute("local") >= F.col("day_end")
    trading_day = F.date_add(F.col("local").cast("date"), is_after_end.cast("int"))
    bars = merge_bars(localised_bars, [trading_day.alias("trading_day"), "symbol"])
    return bars.select("trading_day", *OHLCV, "symbol")


def fill_gaps(
    bars: DataFrame, window_seconds: float, instrument: Instrument = None
) -> DataFrame:
    """Forward-fill the empty windows between bars within each UTC date.

    Added bars use the previous close for all prices, have zero volume and are flagged as `filled`.
    """
    keys = instrument_keys(instrument)
    day_window = Window.partitionBy(times.utc_date("timestamp"), *keys).orderBy(
        "timestamp"
    )
    bucket = times.bucket_key("timestamp", window_seconds)
    slot_ranges = bars.withColumns(
        {
            "_own": bucket,
            "_last": F.coalesce(F.lead(bucket).over(day_window) - 1, bucket),
        }
    )
    slots = slot_ranges.withColumn("_slot", F.explode(F.sequence("_own", "_last")))
    is_filled = F.col("_slot") > F.col("_own")
    return slots.select(
        times.bucket_start("_slot", window_seconds).alias("timestamp"),
        *(
            F.when(is_filled, F.col("close")).otherwise(F.col(name)).alias(name)
            for name in PRICES
        ),
        F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
        *keys,
        is_filled.alias("filled"),
    )
