"""Bars and tick series sampled by market activity instead of fixed time intervals."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import activity_bars
from tickloom.operators.thinning import thin
from tickloom.queries import sql
from tickloom.sources.tables import read_ticks


def burst_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one bar per burst of quotes, splitting on inactivity gaps longer than a minute."""
    return activity_bars.by_burst(read_ticks(spark, sf_dir), silence_seconds=60)


BURST_BARS_SQL = f"""
    WITH paused AS (
        SELECT *, us - lag(us) OVER (PARTITION BY symbol ORDER BY us) AS pause FROM {sql.USABLE_TICKS}),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY symbol ORDER BY us) AS burst
        FROM paused)
    SELECT symbol, {sql.TIME_SPAN_AGGREGATES}, {sql.ohlcv()} FROM numbered GROUP BY symbol, burst"""


def tick_count_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build bars of 100 ticks each, so that busy periods get more bars than quiet ones."""
    return activity_bars.by_tick_count(read_ticks(spark, sf_dir), ticks_per_bar=100)


TICK_COUNT_BARS_SQL = f"""
    SELECT symbol, bar_no, {sql.TIME_SPAN_AGGREGATES}, {sql.ohlcv()}
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY us, seq) - 1) // 100 AS bar_no
        FROM {sql.USABLE_TICKS})
    GROUP BY ALL"""


def quoted_size_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build bars that each cover about 250 lots of quoted size."""
    return activity_bars.by_quoted_size(read_ticks(spark, sf_dir), lots_per_bar=250)


QUOTED_SIZE_BARS_SQL = f"""
    WITH sized AS (
        SELECT DISTINCT symbol, us, seq, ask,
            CASE WHEN isfinite(volume) AND volume BETWEEN 0 AND 1e6
                 THEN round(volume * 100)::BIGINT ELSE 0 END AS size
        FROM {sql.USABLE_TICKS}),
    numbered AS (
        SELECT *, (sum(size) OVER (PARTITION BY symbol ORDER BY us, seq) - size) // 25000 AS number
        FROM sized)
    SELECT symbol, number::BIGINT AS bar_no, {sql.TIME_SPAN_AGGREGATES}, {sql.ohlcv()},
        sum(size)::BIGINT AS size_hundredths
    FROM numbered GROUP BY ALL"""


def range_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build bars that close once the ask has covered a range of 0.2%."""
    return activity_bars.by_price_range(read_ticks(spark, sf_dir), ratio=1.002)


def thin_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample ticks while preserving each instrument's price path to within 0.1%."""
    return thin(read_ticks(spark, sf_dir), tolerance=0.001)
