"""Queries for bids, spreads, quote sizes and the market state at each tick."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import quotes
from tickloom.queries import sql
from tickloom.sources.tables import read_ticks

_TWO_SIDED = (
    f"(SELECT * FROM {sql.USABLE_TICKS} WHERE ask > 0 AND isfinite(bid) AND bid > 0)"
)


def ticks_with_last_closed_bar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """As-of join each tick to its instrument's latest closed five-minute bar."""
    return quotes.with_last_closed_bar(read_ticks(spark, sf_dir))


TICKS_WITH_LAST_CLOSED_BAR_SQL = f"""
    WITH quotes AS (SELECT DISTINCT seq, symbol, make_timestamp(us) AS ts, ask FROM {sql.PRICED_TICKS}),
    closed AS (SELECT *, "timestamp" + INTERVAL 5 MINUTES AS ends FROM {sql.bars(sql.PRICED_TICKS)})
    SELECT quotes.*, "timestamp" AS bar_start, high AS bar_high, low AS bar_low,
        "close" AS bar_close
    FROM quotes ASOF LEFT JOIN closed ON quotes.symbol = closed.symbol AND ts >= ends"""


def best_quote_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each instrument's best bid and ask across feeds at the end of each active minute."""
    return quotes.best_quotes(
        read_ticks(spark, sf_dir), every_seconds=60, valid_seconds=300
    )


BEST_QUOTE_SNAPSHOTS_SQL = f"""
    WITH quotes AS (SELECT * FROM {_TWO_SIDED} WHERE symbol IS NOT NULL AND feed IS NOT NULL),
    minutes AS (SELECT DISTINCT {sql.start(60)} AS "timestamp", symbol FROM quotes),
    standing AS (
        SELECT minutes.*, feed, bid, ask
        FROM minutes JOIN quotes ON minutes.symbol = quotes.symbol
            AND us - epoch_us("timestamp") BETWEEN -240000000 AND 59999999
        QUALIFY row_number() OVER (
            PARTITION BY "timestamp", minutes.symbol, feed ORDER BY us DESC, seq) = 1)
    SELECT "timestamp", symbol,
        max(bid) AS best_bid, first(feed ORDER BY bid DESC, feed) AS bid_feed,
        min(ask) AS best_ask, first(feed ORDER BY ask, feed) AS ask_feed, count(*) AS feeds
    FROM standing GROUP BY ALL"""


def weighted_price_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the VWAP and TWAP of the ask for each five-minute bar."""
    return quotes.weighted_prices(read_ticks(spark, sf_dir))


WEIGHTED_PRICE_BARS_SQL = f"""
    WITH instants AS (
        SELECT {sql.start(300)} AS "timestamp", symbol, us, first(ask ORDER BY seq) AS price,
            count(*) AS quotes, sum(size) AS size, sum(size * ask) AS worth
        FROM (SELECT *, if(isfinite(volume) AND volume > 0, volume, NULL) AS size FROM {sql.PRICED_TICKS})
        GROUP BY ALL),
    holdings AS (
        SELECT *, coalesce(lead(us) OVER (PARTITION BY "timestamp", symbol ORDER BY us),
                           epoch_us("timestamp") + 300000000) - us AS held
        FROM instants)
    SELECT "timestamp", symbol, sum(quotes)::BIGINT AS tick_count,
        coalesce(sum(size), 0) AS quoted_volume, sum(worth) / sum(size) AS vwap,
        sum(price * held) / sum(held) AS twap
    FROM holdings GROUP BY ALL"""


def tick_direction_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars with uptick and downtick counts."""
    return quotes.tick_directions(read_ticks(spark, sf_dir))


TICK_DIRECTION_BARS_SQL = f"""
    WITH moves AS (
        SELECT *, lag(ask) OVER (PARTITION BY symbol ORDER BY us, seq) AS earlier
        FROM (SELECT DISTINCT symbol, us, seq, ask FROM {sql.PRICED_TICKS}))
    SELECT {sql.start(300)} AS "timestamp", {sql.ohlcv()}, symbol,
        count(*) FILTER (ask > earlier) AS upticks, count(*) FILTER (ask < earlier) AS downticks
    FROM moves GROUP BY ALL"""


def spread_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly bid-ask spread statistics per instrument and feed."""
    return quotes.summarise_spreads(read_ticks(spark, sf_dir))


SPREAD_BARS_SQL = f"""
    SELECT {sql.start(3600)} AS "timestamp", symbol, feed, count(*) AS tick_count,
        count(*) FILTER (bid > ask) AS crossed, min(spread) AS min_spread,
        max(spread) AS max_spread, avg(spread) AS mean_spread, median(spread) AS median_spread
    FROM (SELECT *, if(bid > ask, NULL, ask - bid) AS spread FROM {_TWO_SIDED})
    GROUP BY ALL"""
