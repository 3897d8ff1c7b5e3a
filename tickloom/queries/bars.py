"""Basic OHLCV bars built from typed ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, FIVE_MINUTES, HOUR, get_bar_time_format
from tickloom.operators.ohlcv import TickColumns
from tickloom.operators.resample import (
    ohlcv_by,
    present_bars,
    resample,
    resample_prices,
    resample_windows,
)
from tickloom.operators.ticks import with_event_time
from tickloom.queries import sql
from tickloom.sources.tables import read_table, read_ticks


def resample_by_instrument(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute ask bars per instrument."""
    return resample(read_ticks(spark, sf_dir), FIVE_MINUTES, "symbol")


RESAMPLE_BY_INSTRUMENT_SQL = f"SELECT * FROM {sql.bars()}"


def pooled_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars, treating all ticks as one series."""
    return resample(read_ticks(spark, sf_dir), FIVE_MINUTES)


POOLED_BARS_SQL = f"SELECT * FROM {sql.bars(more='')}"


def presented_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars per instrument in bar file format, with UTC timestamp strings."""
    return present_bars(resample_by_instrument(spark, sf_dir))


PRESENTED_BARS_SQL = sql.format_bars(sql.bars())


def window_bars_by_instrument(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars per instrument using event-time windows, as a stream would."""
    return resample_windows(read_ticks(spark, sf_dir), FIVE_MINUTES, "symbol")


WINDOW_BARS_BY_INSTRUMENT_SQL = RESAMPLE_BY_INSTRUMENT_SQL


def window_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars using event-time windows, treating all ticks as one series."""
    return resample_windows(read_ticks(spark, sf_dir), FIVE_MINUTES)


WINDOW_BARS_SQL = POOLED_BARS_SQL


def resample_event_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build hourly bars from a non-price measure, the `value` column of an event log."""
    columns = TickColumns(
        time="ts", price="value", tie_break=("event_id",), sequence=None
    )
    return resample(read_table(spark, sf_dir, "events"), HOUR, columns=columns)


_EVENTS = "(SELECT *, epoch_us(ts) AS us FROM events WHERE ts IS NOT NULL AND isfinite(value))"
RESAMPLE_EVENT_VALUES_SQL = f"""
    SELECT * FROM {sql.bars(_EVENTS, HOUR, more="", price="value", ties="event_id, value")}"""


def arrival_time_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars by arrival time, as a live consumer would have seen them."""
    # An arrival time over 300 years from the Unix epoch indicates a wrong unit or a faulty clock.
    arrivals = with_event_time(read_ticks(spark, sf_dir), "recv_epoch", limit=1e10)
    return resample(arrivals, FIVE_MINUTES, "symbol")


_ARRIVALS = f"""(
    SELECT *, {sql.ARRIVAL_MICROS} AS us
    FROM ticks WHERE isfinite(ask) AND abs(recv_epoch) <= 1e10)"""
ARRIVAL_TIME_BARS_SQL = f"SELECT * FROM {sql.bars(_ARRIVALS)}"


def subsecond_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build half-second bars per instrument, with milliseconds in the formatted timestamp."""
    return present_bars(
        resample(read_ticks(spark, sf_dir), 0.5, "symbol"), get_bar_time_format(0.5)
    )


SUBSECOND_BARS_SQL = sql.format_bars(sql.bars(seconds=0.5), "%Y-%m-%d %H:%M:%S.%g")


def mid_price_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars per instrument from a custom price, the bid-ask midpoint."""
    columns = TickColumns(price=(F.col("ask") + F.col("bid")) / 2)
    return resample(read_ticks(spark, sf_dir), FIVE_MINUTES, "symbol", columns)


_MIDS = f"(SELECT *, (ask + bid) / 2 AS mid FROM {sql.TIMED_TICKS} WHERE isfinite(mid))"
MID_PRICE_BARS_SQL = f"SELECT * FROM {sql.bars(_MIDS, price='mid')}"


def bars_by_price_side(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars per instrument for each of the ask, bid and mid prices."""
    prices = {"ask": "ask", "bid": "bid", "mid": (F.col("ask") + F.col("bid")) / 2}
    return resample_prices(read_ticks(spark, sf_dir), prices, FIVE_MINUTES, "symbol")


BARS_BY_PRICE_SIDE_SQL = f"""
    WITH sides AS (
        SELECT *, unnest(['ask', 'bid', 'mid']) AS side,
            unnest([ask, bid, (ask + bid) / 2]) AS price
        FROM {sql.TIMED_TICKS}),
    finite AS (SELECT * FROM sides WHERE isfinite(price))
    SELECT side, * EXCLUDE (side) FROM {sql.bars("finite", more="symbol, side", price="price")}"""


def ohlcv_by_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one bar per instrument and feed over the full history."""
    return ohlcv_by(read_ticks(spark, sf_dir), ["symbol", "feed"])


OHLCV_BY_FEED_SQL = f"SELECT symbol, feed, {sql.ohlcv()}, {sql.TIME_SPAN_AGGREGATES} FROM {sql.USABLE_TICKS} GROUP BY ALL"


def ohlcv_by_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one bar per instrument and load date, including late-arriving ticks."""
    return ohlcv_by(read_ticks(spark, sf_dir), ["symbol", "load_date"])


OHLCV_BY_LOAD_SQL = f"""
    SELECT symbol, load_date, {sql.ohlcv()}, {sql.TIME_SPAN_AGGREGATES} FROM {sql.USABLE_TICKS} GROUP BY ALL"""


def _daily_measure(spark: SparkSession, sf_dir: str, measure: str) -> DataFrame:
    """Select one measure from the daily bars. Spark prunes the unused aggregates and columns."""
    return resample(read_ticks(spark, sf_dir), DAY, "symbol").select(
        "timestamp", measure, "symbol"
    )


def daily_opens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the opening ask per instrument and UTC day."""
    return _daily_measure(spark, sf_dir, "open")


def daily_highs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the highest ask per instrument and UTC day."""
    return _daily_measure(spark, sf_dir, "high")


def daily_lows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lowest ask per instrument and UTC day."""
    return _daily_measure(spark, sf_dir, "low")


def daily_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the closing ask per instrument and UTC day."""
    return _daily_measure(spark, sf_dir, "close")


def daily_tick_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tick count per instrument and UTC day."""
    return _daily_measure(spark, sf_dir, "volume")


DAILY_OPENS_SQL = f'SELECT "timestamp", "open", symbol FROM {sql.bars(seconds=DAY)}'
DAILY_HIGHS_SQL = f'SELECT "timestamp", high, symbol FROM {sql.bars(seconds=DAY)}'
DAILY_LOWS_SQL = f'SELECT "timestamp", low, symbol FROM {sql.bars(seconds=DAY)}'
DAILY_CLOSES_SQL = f'SELECT "timestamp", "close", symbol FROM {sql.bars(seconds=DAY)}'
DAILY_TICK_COUNTS_SQL = (
    f'SELECT "timestamp", volume, symbol FROM {sql.bars(seconds=DAY)}'
)
