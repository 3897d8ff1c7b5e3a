"""Data quality checks on raw ticks, and bars built from cleaned ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import cleaning
from tickloom.operators.quality import audit_feed_quality
from tickloom.plans.workspace import new_work_folder
from tickloom.queries import sql
from tickloom.sinks.publish import publish_table
from tickloom.sources.tables import read_instruments, read_ticks


def feed_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the ticks that would break or distort bars, per load date and feed."""
    return audit_feed_quality(
        read_ticks(spark, sf_dir), read_instruments(spark, sf_dir)
    )


FEED_QUALITY_REPORT_SQL = """
    SELECT load_date, feed, count(*) AS row_count, count(*) - count(DISTINCT seq) AS repeated,
        count(*) FILTER (ts IS NULL) AS no_time,
        count(*) FILTER (ask IS NULL OR NOT isfinite(ask) OR ask <= 0) AS bad_ask,
        count(*) FILTER (isfinite(ask) AND isfinite(bid) AND bid > ask) AS crossed,
        count(*) FILTER (asset_class IS NULL) AS unlisted,
        count(*) FILTER (make_timestamp(epoch_us(ts))::DATE < load_date) AS late
    FROM ticks LEFT JOIN instruments USING (symbol) GROUP BY ALL"""


def deduplicated_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars, dropping duplicate rows and re-sent quotes that inflate volume."""
    return cleaning.build_deduplicated_bars(read_ticks(spark, sf_dir))


DEDUPLICATED_BARS_SQL = f"""
    WITH quotes AS (
        SELECT symbol, feed, us, ask, bid, volume, min(seq) AS seq, count(*) - 1 AS repeats
        FROM {sql.USABLE_TICKS} GROUP BY ALL)
    SELECT * FROM {sql.bars("quotes", more="symbol, sum(repeats)::BIGINT AS dropped")}"""


def canonical_symbol_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars per canonical symbol and quarantine ticks with unlisted symbols."""
    ticks = read_ticks(spark, sf_dir)
    instruments = read_instruments(spark, sf_dir)
    unlisted_ticks = cleaning.find_unlisted_ticks(ticks, instruments).hint("rebalance")
    publish_table(unlisted_ticks, f"{new_work_folder(spark, 'symbols')}/quarantine")
    return cleaning.build_bars_by_listed_symbol(ticks, instruments)


CANONICAL_SYMBOL_BARS_SQL = f"""
    WITH alphabets AS (
        SELECT string_agg(chr(code::INT + 65248), '' ORDER BY code) AS wide,
            string_agg(chr(code::INT), '' ORDER BY code) AS narrow
        FROM range(33, 127) AS codes(code)),
    cleaned AS (
        SELECT us, seq, ask, symbol AS spelling,
            translate(translate(translate(symbol, wide, narrow), narrow, upper(narrow)), ' /', '')
            AS symbol
        FROM {sql.USABLE_TICKS}, alphabets),
    listed AS (SELECT * FROM cleaned JOIN instruments USING (symbol))
    SELECT *
    FROM {sql.bars("listed", more="symbol, count(*) FILTER (spelling <> symbol) AS respelled")}"""


def spike_filtered_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute bars, excluding asks more than 0.5% from the centred rolling median."""
    return cleaning.bars_without_spikes(
        read_ticks(spark, sf_dir), tolerance=0.005, reach=5
    )


SPIKE_FILTERED_BARS_SQL = f"""
    WITH levelled AS (
        SELECT *, median(ask) OVER (
            PARTITION BY symbol ORDER BY us, seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS level
        FROM (SELECT DISTINCT symbol, us, seq, ask FROM {sql.PRICED_TICKS})),
    flagged AS (SELECT *, abs(ask - level) > 0.005 * level AS is_spike FROM levelled),
    counted AS (
        SELECT {sql.start(300)} AS "timestamp", symbol, count(*) FILTER (is_spike) AS spikes
        FROM flagged GROUP BY ALL)
    SELECT "timestamp", "open", high, low, "close", coalesce(volume, 0) AS volume, symbol, spikes
    FROM counted
    LEFT JOIN {sql.bars("(SELECT * FROM flagged WHERE NOT is_spike)")}
    USING ("timestamp", symbol)"""
