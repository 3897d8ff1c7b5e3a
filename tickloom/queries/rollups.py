"""Queries for multi-resolution, sliding-window, calendar and gap-filled bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import FIVE_MINUTES
from tickloom.operators import rollups
from tickloom.operators.resample import resample
from tickloom.plans.workspace import new_work_folder
from tickloom.queries import sql
from tickloom.sinks.publish import publish_table
from tickloom.sources.tables import read_instruments, read_ticks


def bar_ladder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish bars at six resolutions (one minute to seven days), partitioned by window size."""
    bars = rollups.build_multi_resolution_bars(read_ticks(spark, sf_dir))
    return publish_table(
        bars, f"{new_work_folder(spark, 'ladder')}/bars", ["window_seconds"]
    )


BAR_LADDER_SQL = " UNION ALL ".join(
    f"SELECT {window_seconds} AS window_seconds, * FROM {sql.bars(seconds=window_seconds)}"
    for window_seconds in rollups.ROLLUP_WINDOW_SECONDS
)


def sliding_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build bars over a fifteen-minute window that slides every five minutes."""
    return rollups.build_sliding_bars(
        read_ticks(spark, sf_dir), window_seconds=900, step_seconds=FIVE_MINUTES
    )


SLIDING_BARS_SQL = f"""
    SELECT window_start, window_start + INTERVAL 900 SECONDS AS window_end, {sql.ohlcv()}, symbol
    FROM (
        SELECT *, {sql.start(300)} - to_seconds(unnest([0, 300, 600])) AS window_start
        FROM {sql.USABLE_TICKS})
    GROUP BY ALL"""


def calendar_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build weekly and monthly bars aligned to UTC calendar boundaries."""
    return rollups.calendar(read_ticks(spark, sf_dir), ["week", "month"])


CALENDAR_BARS_SQL = f"""
    SELECT period, date_trunc(period, {sql.DAY})::DATE AS period_start, {sql.ohlcv()}, symbol,
        count(DISTINCT {sql.DAY}) AS active_days
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM {sql.USABLE_TICKS})
    GROUP BY ALL"""


def trading_day_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build daily bars that end at each market's local closing time."""
    return rollups.build_trading_day_bars(
        read_ticks(spark, sf_dir), read_instruments(spark, sf_dir)
    )


TRADING_DAY_BARS_SQL = f"""
    WITH placed AS (
        SELECT *, timezone(coalesce(zones.name, 'UTC'), ts) AS clock
        FROM {sql.USABLE_TICKS} JOIN instruments USING (symbol)
        LEFT JOIN pg_timezone_names() AS zones ON zones.name = tz_name)
    SELECT clock::DATE + (hour(clock) * 60 + minute(clock) >= coalesce(day_end_minute, 1440))::INT
        AS trading_day, {sql.ohlcv()}, symbol
    FROM placed GROUP BY ALL"""


def gap_filled_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars per instrument and day, forward-filling gaps with the last close."""
    bars = resample(read_ticks(spark, sf_dir), FIVE_MINUTES, "symbol")
    return rollups.fill_gaps(bars, FIVE_MINUTES, "symbol")


GAP_FILLED_BARS_SQL = f"""
    WITH quoted AS (
        SELECT *, lead("timestamp") OVER (
            PARTITION BY symbol, "timestamp"::DATE ORDER BY "timestamp") AS following
        FROM {sql.bars()})
    SELECT * EXCLUDE (following), false AS filled FROM quoted
    UNION ALL
    SELECT unnest(range("timestamp" + INTERVAL 5 MINUTES, following, INTERVAL 5 MINUTES)),
        "close", "close", "close", "close", 0, symbol, true
    FROM quoted"""
