"""Queries that measure how late-arriving ticks affect bars and how much lateness to allow."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.lateness import build_bar_versions, closing_losses
from tickloom.queries import sql
from tickloom.sources.tables import read_ticks

_WAITS = [0, 10, 60, 600, 3_600, 86_400]


def point_in_time_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Version five-minute bars by load date range so backtests can avoid look-ahead bias."""
    return build_bar_versions(read_ticks(spark, sf_dir))


POINT_IN_TIME_BARS_SQL = f"""
    WITH placed AS (SELECT *, {sql.start(300)} AS begins FROM {sql.USABLE_TICKS}),
    versions AS (
        SELECT begins AS "timestamp", symbol AS series, load_date AS known_from,
            lead(load_date) OVER (PARTITION BY begins, symbol ORDER BY load_date) AS known_until
        FROM (SELECT DISTINCT begins, symbol, load_date FROM placed))
    SELECT "timestamp", {sql.ohlcv()}, symbol, known_from, known_until
    FROM versions JOIN placed
    ON begins = "timestamp" AND symbol IS NOT DISTINCT FROM series AND load_date <= known_from
    GROUP BY ALL"""


def closing_wait_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the ticks per feed that five-minute bars would drop at each watermark delay."""
    return closing_losses(read_ticks(spark, sf_dir), _WAITS)


CLOSING_WAIT_LOSSES_SQL = f"""
    WITH replayed AS (
        SELECT feed, max(us) OVER (PARTITION BY load_date ORDER BY seq)
                     - epoch_us({sql.start(300)}) - 300000000 AS overdue
        FROM {sql.USABLE_TICKS})
    SELECT feed, count(*) AS tick_count, wait_seconds,
        count(*) FILTER (overdue >= wait_seconds::BIGINT * 1000000) AS lost
    FROM (SELECT *, unnest({_WAITS}) AS wait_seconds FROM replayed) GROUP BY ALL"""
