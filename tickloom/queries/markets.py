"""Cross-instrument queries for currency conversion rates and return correlations."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import DAY, HOUR
from tickloom.models.factors import compute_principal_factors
from tickloom.operators.correlations import (
    find_correlated_groups,
    compute_log_returns,
    compute_pairwise_correlations,
)
from tickloom.operators.currencies import (
    compute_cross_rates,
    compute_home_currency_rates,
    compute_triangular_deviations,
)
from tickloom.operators.resample import build_price_bars
from tickloom.queries import sql
from tickloom.sources.tables import read_instruments, read_ticks

HOME_CURRENCY = "ORV"

_LEGS = f"""(
    SELECT base_ccy AS currency, min(symbol) AS leg_symbol
    FROM instruments WHERE quote_ccy = '{HOME_CURRENCY}' GROUP BY ALL)"""


def cross_rate_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars in the home currency, converting each tick at its as-of rate."""
    return compute_cross_rates(
        read_ticks(spark, sf_dir), read_instruments(spark, sf_dir), HOME_CURRENCY
    )


CROSS_RATE_BARS_SQL = f"""
    WITH legs AS {_LEGS},
    rates AS (
        SELECT symbol AS leg, us AS quoted, first(ask ORDER BY seq) AS rate
        FROM {sql.PRICED_TICKS} GROUP BY ALL),
    crosses AS (
        SELECT * FROM {sql.LISTED_TICKS} JOIN legs ON currency = quote_ccy
        WHERE quote_ccy <> '{HOME_CURRENCY}'),
    converted AS MATERIALIZED (
        SELECT *, ask * rate AS price
        FROM crosses ASOF JOIN rates ON leg_symbol = leg AND us >= quoted),
    fresh AS (SELECT * FROM converted WHERE us - quoted <= 300000000)
    SELECT * FROM {sql.bars("fresh", more="symbol, leg_symbol", price="price")}"""


def triangular_rate_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare five-minute cross pair closes with rates implied by their legs to find bad prices."""
    bars = build_price_bars(read_ticks(spark, sf_dir))
    return compute_triangular_deviations(
        bars, read_instruments(spark, sf_dir), HOME_CURRENCY
    )


TRIANGULAR_RATE_GAPS_SQL = f"""
    WITH closes AS {sql.bars(sql.PRICED_TICKS)},
    rates AS (SELECT * FROM closes JOIN {_LEGS} ON symbol = leg_symbol)
    SELECT own."timestamp", own.symbol, own."close", base."close" / quote."close" AS implied,
        own."close" / implied - 1 AS gap
    FROM closes AS own JOIN instruments USING (symbol)
    JOIN rates AS base ON base."timestamp" = own."timestamp" AND base.currency = base_ccy
    JOIN rates AS quote ON quote."timestamp" = own."timestamp" AND quote.currency = quote_ccy
    WHERE quote_ccy <> '{HOME_CURRENCY}'"""


def home_currency_closes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each currency's daily home currency rate via the shortest path of currency pairs."""
    daily_bars = build_price_bars(read_ticks(spark, sf_dir), DAY)
    return compute_home_currency_rates(
        daily_bars, read_instruments(spark, sf_dir), HOME_CURRENCY
    )


def _listed_hourly_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    listed_symbols = read_instruments(spark, sf_dir).select("symbol")
    return build_price_bars(read_ticks(spark, sf_dir), HOUR).join(
        listed_symbols, "symbol"
    )


def return_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of hourly returns for listed instruments."""
    correlations = compute_pairwise_correlations(
        compute_log_returns(_listed_hourly_bars(spark, sf_dir)), fewest_common=3
    )
    return correlations.withColumnRenamed("common", "hours")


RETURN_CORRELATIONS_SQL = f"""
    WITH hourly AS {sql.bars(sql.LISTED_TICKS, HOUR)},
    moves AS (
        SELECT now.symbol, now."timestamp", ln(now."close" / earlier."close") AS move
        FROM hourly AS now JOIN hourly AS earlier
        ON now.symbol = earlier.symbol AND now."timestamp" = earlier."timestamp" + INTERVAL 1 HOUR)
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
        if(min(a.move) < max(a.move) AND min(b.move) < max(b.move), corr(a.move, b.move), NULL)
        AS correlation
    FROM moves AS a JOIN moves AS b ON a."timestamp" = b."timestamp" AND a.symbol < b.symbol
    GROUP BY ALL HAVING count(*) >= 3"""


def correlated_symbol_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group instruments into connected components of the return correlation graph."""
    return find_correlated_groups(
        _listed_hourly_bars(spark, sf_dir), threshold=0.5, fewest_common=24
    )


CORRELATED_SYMBOL_GROUPS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([symbol_a, symbol_b]) AS one, unnest([symbol_b, symbol_a]) AS other
        FROM ({RETURN_CORRELATIONS_SQL}) WHERE hours >= 24 AND round(correlation, 6) >= 0.5),
    reached AS (
        SELECT DISTINCT symbol, symbol AS member FROM {sql.LISTED_TICKS}
        UNION
        SELECT symbol, other FROM reached JOIN links ON member = one)
    SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY ALL"""


def return_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the top three principal components of the listed instruments' hourly returns."""
    return compute_principal_factors(
        compute_log_returns(_listed_hourly_bars(spark, sf_dir)), factors=3
    )
