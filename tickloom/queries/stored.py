"""Queries that publish bars and update stored bars with new loads, late ticks and corrections."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.history import BarHistory
from tickloom.jobs.loads import IncrementalBars, merge_source_bars, store_source_bars
from tickloom.operators.ticks import is_late
from tickloom.plans.workspace import checkpoint, new_work_folder
from tickloom.queries import bars, sql
from tickloom.sinks.bar_files import ENCODINGS, publish_bars
from tickloom.sources.tables import read_corrections, read_ticks

_LOADS_PER_RUN = 7


def literal_bar_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish five-minute bars as one dictionary literal per line and read them back."""
    output_dir = f"{new_work_folder(spark, 'export')}/literal"
    return publish_bars(bars.presented_bars(spark, sf_dir), output_dir, "literal")


LITERAL_BAR_FILES_SQL = sql.format_bars(sql.bars())


def export_bar_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish five-minute bars in every encoding, then read back and union the outputs."""
    work_dir = new_work_folder(spark, "export")
    formatted_bars = checkpoint(bars.presented_bars(spark, sf_dir))
    exports = [
        publish_bars(formatted_bars, f"{work_dir}/{encoding}", encoding).select(
            F.lit(encoding).alias("encoding"), "*"
        )
        for encoding in ENCODINGS
    ]
    return reduce(DataFrame.union, exports)


EXPORT_BAR_FILES_SQL = f"""
    SELECT unnest({list(ENCODINGS)}) AS encoding, * FROM ({sql.format_bars(sql.bars())})"""


def merge_partial_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write partial bars for each feed's daily load, then merge them into five-minute bars."""
    partials_dir = f"{new_work_folder(spark, 'partials')}/bars"
    return merge_source_bars(store_source_bars(read_ticks(spark, sf_dir), partials_dir))


MERGE_PARTIAL_BARS_SQL = f"""
    SELECT *
    FROM {sql.bars(more=f"symbol, {sql.TIME_SPAN_AGGREGATES}, count(DISTINCT (load_date, feed)) AS partials")}"""


def incremental_bar_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert up to seven daily loads per run into a bar table until no new loads remain."""
    ticks = read_ticks(spark, sf_dir)
    work_dir = new_work_folder(spark, "incremental")
    applied = True
    while applied:
        table = IncrementalBars(spark, work_dir)
        applied = table.apply(ticks, most_loads=_LOADS_PER_RUN)
    return table.read()


INCREMENTAL_BAR_UPSERT_SQL = f"""
    SELECT *
    FROM {sql.bars(more="symbol, min(load_date) AS first_load, max(load_date) AS last_load")}"""


def backfill_late_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a bar history from on-time ticks, backfill late ticks and return the changed bars."""
    ticks = read_ticks(spark, sf_dir)
    history = BarHistory(spark, new_work_folder(spark, "backfill"))
    history.build(ticks.filter(~is_late()))
    return history.backfill(ticks)


BACKFILL_LATE_TICKS_SQL = f"""
    SELECT {sql.start(300)} AS "timestamp", {sql.ohlcv()}, symbol,
        first(ask ORDER BY us DESC, seq) FILTER (NOT is_late) AS old_close,
        count(*) FILTER (NOT is_late) AS old_volume
    FROM (SELECT *, load_date > {sql.DAY} AS is_late FROM {sql.USABLE_TICKS})
    GROUP BY ALL HAVING bool_or(is_late)"""


def restate_corrected_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored bar history after applying tick cancellations and amendments."""
    ticks = read_ticks(spark, sf_dir)
    history = BarHistory(spark, new_work_folder(spark, "restate"))
    history.build(ticks)
    history.restate(ticks, read_corrections(spark, sf_dir))
    return history.read()


RESTATE_CORRECTED_BARS_SQL = f"""
    WITH notices AS (
        SELECT * FROM tick_corrections WHERE fix_type IN ('cancel', 'amend')
        QUALIFY row_number() OVER (PARTITION BY seq ORDER BY issued_at DESC, fix_id DESC) = 1),
    corrected AS (
        SELECT symbol, us, seq, coalesce(new_ask, ask) AS price
        FROM {sql.TIMED_TICKS} LEFT JOIN notices USING (seq)
        WHERE fix_type IS DISTINCT FROM 'cancel' AND isfinite(price))
    SELECT * FROM {sql.bars("corrected", price="price")}"""
