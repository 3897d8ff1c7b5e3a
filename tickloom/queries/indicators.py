"""Per-instrument technical indicators and reports computed from bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import DAY
from tickloom.operators import indicators, reports
from tickloom.operators.resample import build_price_bars
from tickloom.queries import sql
from tickloom.sources.tables import read_instruments, read_ticks

_BARS = sql.bars(sql.PRICED_TICKS)


def heikin_ashi_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute five-minute Heikin-Ashi candles, each opening at the previous candle's midpoint."""
    return indicators.compute_heikin_ashi(build_price_bars(read_ticks(spark, sf_dir)))


def smoothed_bar_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exponential moving averages, ATR and RSI over all five-minute bars."""
    return indicators.compute_smoothed_indicators(
        build_price_bars(read_ticks(spark, sf_dir))
    )


def rolling_bar_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 20-bar moving average with Bollinger Bands and a price channel."""
    return indicators.compute_rolling_bands(
        build_price_bars(read_ticks(spark, sf_dir)), length=20, deviations=2
    )


ROLLING_BAR_BANDS_SQL = f"""
    WITH framed AS (
        SELECT "timestamp", symbol, "close", if(count(*) OVER frame = 20, 1, NULL) AS if_full,
            avg("close") OVER frame AS mean, stddev_pop("close") OVER frame AS deviation,
            max(high) OVER frame AS highest, min(low) OVER frame AS lowest
        FROM {_BARS}
        WINDOW frame AS (PARTITION BY symbol ORDER BY "timestamp" ROWS 19 PRECEDING))
    SELECT "timestamp", symbol, "close", if_full * mean AS mean_close,
        mean_close + 2 * deviation AS upper_band, mean_close - 2 * deviation AS lower_band,
        if_full * highest AS channel_high, if_full * lowest AS channel_low
    FROM framed"""


def daily_realized_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily realized volatility per instrument from five-minute closes and ranges."""
    return reports.compute_realized_volatility(
        build_price_bars(read_ticks(spark, sf_dir))
    )


DAILY_REALIZED_VOLATILITY_SQL = f"""
    WITH moves AS (
        SELECT *, ln("close" / lag("close") OVER (
            PARTITION BY symbol, "timestamp"::DATE ORDER BY "timestamp")) AS move
        FROM {_BARS})
    SELECT symbol, "timestamp"::DATE AS "day", count(*) AS bars,
        sqrt(sum(move * move)) AS close_volatility,
        sqrt(sum(ln(high / low) ** 2 / (4 * ln(2)))) AS range_volatility
    FROM moves GROUP BY ALL"""


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown from a peak close, and its recovery time."""
    return reports.deepest_drawdowns(build_price_bars(read_ticks(spark, sf_dir)))


MAX_DRAWDOWN_SQL = f"""
    WITH peaks AS (
        SELECT *, max("close") OVER (PARTITION BY symbol ORDER BY "timestamp") AS peak
        FROM {_BARS}),
    worst AS (
        SELECT symbol, 1 - "close" / peak AS max_drawdown,
            if(max_drawdown > 0, "timestamp", NULL) AS trough_at,
            if(max_drawdown > 0, peak, NULL) AS level
        FROM peaks
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown DESC, "timestamp") = 1)
    SELECT symbol, max_drawdown, min("timestamp") FILTER ("close" = level) AS peak_at, trough_at,
        min("timestamp") FILTER ("close" >= level AND "timestamp" > trough_at) AS recovered_at
    FROM peaks JOIN worst USING (symbol) GROUP BY ALL"""


def daily_top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top five instruments per asset class and day by absolute open-to-close return."""
    daily_bars = build_price_bars(read_ticks(spark, sf_dir), DAY)
    return reports.rank_top_movers(
        daily_bars, read_instruments(spark, sf_dir), places=5
    )


DAILY_TOP_MOVERS_SQL = f"""
    SELECT "timestamp"::DATE AS "day", asset_class,
        row_number() OVER (
            PARTITION BY "timestamp", asset_class
            ORDER BY abs("close" / "open" - 1) DESC, symbol)::INT AS place,
        symbol, "open", "close", "close" / "open" - 1 AS change
    FROM {sql.bars(sql.LISTED_TICKS, DAY, "symbol, asset_class")} QUALIFY place <= 5"""


def intraday_activity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each instrument's tick activity and volatility by UTC hour of day."""
    return reports.compute_activity_profile(build_price_bars(read_ticks(spark, sf_dir)))


INTRADAY_ACTIVITY_PROFILE_SQL = f"""
    SELECT symbol, hour("timestamp")::INT AS hour_of_day,
        count(DISTINCT "timestamp"::DATE) AS active_days, count(*) AS bars,
        sum(volume)::BIGINT AS tick_count,
        sum(volume) / sum(sum(volume)) OVER (PARTITION BY symbol) AS tick_share,
        median(ln(high / low)) AS median_range
    FROM {_BARS} GROUP BY symbol, hour_of_day"""
