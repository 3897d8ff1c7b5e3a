"""Tick timestamp conversions and window labels, with one output row per tick and no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators.resample import tumbling_window
from tickloom.operators.ticks import select_columns, with_event_time, with_windows
from tickloom.queries import sql
from tickloom.sources.tables import read_ticks

_WEEK = 7 * times.DAY


def assign_tick_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the five-minute window key, bounds and label to each tick that has a timestamp."""
    return with_windows(
        read_ticks(spark, sf_dir).select("seq", "symbol", "ts"), times.FIVE_MINUTES
    )


ASSIGN_TICK_WINDOWS_SQL = f"""
    SELECT seq, symbol, make_timestamp(us) AS ts, epoch_us(begins) // 300000000 AS time_group_key,
        begins AS window_start, begins + INTERVAL 300 SECONDS AS window_end,
        strftime(begins, '%Y-%m-%d %H:%M:%S') AS window_label
    FROM (SELECT *, {sql.start(300)} AS begins FROM {sql.TIMED_TICKS})"""


def quote_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select tick columns in a consumer's order, filling the missing quote condition with null."""
    return select_columns(read_ticks(spark, sf_dir), ["symbol", "seq", "feed", "cond"])


QUOTE_COLUMNS_SQL = "SELECT symbol, seq, feed, NULL::VARCHAR AS cond FROM ticks"


def minute_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each tick's bucket key as whole minutes since the epoch."""
    key = times.bucket_key("ts", times.MINUTE)
    return read_ticks(spark, sf_dir).select("seq", key.alias("time_group_key"))


MINUTE_NUMBERS_SQL = f"""
    SELECT seq, epoch_us({sql.start(60, "epoch_us(ts)")}) // 60000000 AS time_group_key
    FROM ticks"""


def seven_day_starts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each tick's seven-day bucket key back to the bucket's start timestamp."""
    start = times.bucket_start(times.bucket_key("ts", _WEEK), _WEEK)
    return read_ticks(spark, sf_dir).select("seq", start.alias("timestamp"))


SEVEN_DAY_STARTS_SQL = (
    f'SELECT seq, {sql.start(_WEEK, "epoch_us(ts)")} AS "timestamp" FROM ticks'
)


def readable_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each tick's timestamp as a UTC string."""
    return read_ticks(spark, sf_dir).select(
        "seq", times.format_utc("ts").alias("timestamp")
    )


READABLE_TIMES_SQL = sql.format_bars(
    '(SELECT seq, make_timestamp(epoch_us(ts)) AS "timestamp" FROM ticks)'
)


def arrival_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each tick's event time from its arrival time in epoch seconds."""
    arrivals = read_ticks(spark, sf_dir).select("seq", "recv_epoch")
    return with_event_time(arrivals, "recv_epoch", "event_time", drop_source=True)


ARRIVAL_TIMES_SQL = (
    f"SELECT seq, make_timestamp({sql.ARRIVAL_MICROS}) AS event_time FROM ticks"
)


def hourly_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the one-hour event-time window bounds for each tick that has a timestamp."""
    windowed = read_ticks(spark, sf_dir).select(
        "seq", tumbling_window("ts", times.HOUR)
    )
    return windowed.selectExpr(
        "seq", "window.start AS window_start", "window.end AS window_end"
    )


HOURLY_WINDOWS_SQL = f"""
    SELECT seq, {sql.start(3600)} AS window_start, window_start + INTERVAL 1 HOUR AS window_end
    FROM {sql.TIMED_TICKS}"""


def window_starts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five-minute event-time window start for each tick that has a timestamp."""
    window = tumbling_window("ts", times.FIVE_MINUTES)
    windowed = read_ticks(spark, sf_dir).select("seq", "symbol", window)
    return windowed.select("seq", "symbol", F.col("window.start").alias("timestamp"))


WINDOW_STARTS_SQL = (
    f'SELECT seq, symbol, {sql.start(300)} AS "timestamp" FROM {sql.TIMED_TICKS}'
)
