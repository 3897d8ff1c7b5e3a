"""Queries that audit suppliers' one-minute bars and reconcile or merge them with internal bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import MINUTE
from tickloom.operators.quality import audit_bars
from tickloom.operators.resample import resample
from tickloom.operators.suppliers import (
    latest_revisions,
    reconcile,
    backfill_from_supplier,
)
from tickloom.queries import sql
from tickloom.sources.parsing import parse_bars, filter_valid_lines
from tickloom.sources.tables import read_line_table, read_ticks

_OWN_BARS = f"(SELECT * FROM {sql.bars(seconds=MINUTE)} WHERE symbol IS NOT NULL)"


def _read_bar_lines(spark: SparkSession, sf_dir: str, file_type: str) -> DataFrame:
    return parse_bars(
        read_line_table(spark, sf_dir, f"bar_{file_type}_lines"), file_type, MINUTE
    )


def audit_bar_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count malformed lines, inconsistent bars, duplicates and revisions per supplier CSV file."""
    return audit_bars(_read_bar_lines(spark, sf_dir, "csv"))


AUDIT_BAR_FILES_SQL = f"""
    WITH compared AS (
        SELECT *, ["open", high, low, "close", volume] AS numbers,
            row_number() OVER latest_first > 1 AS has_successor,
            first(["open", high, low, "close", volume]) OVER latest_first AS final_numbers
        FROM {sql.bar_lines("bar_csv_lines", "csv")}
        WINDOW latest_first AS (
            PARTITION BY "valid", symbol, "timestamp" ORDER BY file_name DESC, line_id DESC))
    SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT "valid") AS invalid,
        count(*) FILTER ("valid" AND NOT (
            "open" BETWEEN low AND high AND "close" BETWEEN low AND high)) AS incoherent,
        count(*) FILTER ("valid" AND volume = 0) AS zero_volume,
        count(*) FILTER ("valid" AND has_successor) AS superseded,
        count(*) FILTER ("valid" AND numbers <> final_numbers) AS revised
    FROM compared GROUP BY ALL"""


def reconcile_supplier_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile internal and CSV supplier one-minute closes, flagging gaps and mismatches."""
    supplier_bars = latest_revisions(
        filter_valid_lines(_read_bar_lines(spark, sf_dir, "csv"))
    )
    return reconcile(
        resample(read_ticks(spark, sf_dir), MINUTE, "symbol"), supplier_bars
    )


RECONCILE_SUPPLIER_BARS_SQL = f"""
    SELECT "timestamp", symbol, own."close" AS own_close, supplied."close" AS supplier_close,
        CASE WHEN supplier_close IS NULL THEN 'own_only'
             WHEN own_close IS NULL THEN 'supplier_only'
             WHEN abs(own_close - supplier_close) <= 0.001 * abs(supplier_close) THEN 'agree'
             ELSE 'differ' END AS status
    FROM {_OWN_BARS} AS own
    FULL JOIN {sql.supplier_bars("bar_csv_lines", "csv")} AS supplied USING ("timestamp", symbol)"""


def splice_supplier_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill internal one-minute bars from the JSON supplier and roll up to fifteen minutes."""
    internal_bars = resample(read_ticks(spark, sf_dir), MINUTE, "symbol")
    supplier_bars = latest_revisions(
        filter_valid_lines(_read_bar_lines(spark, sf_dir, "json"))
    )
    bars = backfill_from_supplier(
        internal_bars, supplier_bars, from_seconds=MINUTE, to_seconds=900
    )
    return bars.withColumnsRenamed(
        {"own_bars": "own_minutes", "supplier_bars": "supplier_minutes"}
    )


_SOURCE_COUNTS = """symbol,
    count(*) FILTER (is_own) AS own_minutes, count(*) FILTER (NOT is_own) AS supplier_minutes"""
SPLICE_SUPPLIER_BARS_SQL = f"""
    WITH own AS {_OWN_BARS},
    patched AS (
        SELECT *, true AS is_own FROM own
        UNION ALL
        SELECT *, false FROM {sql.supplier_bars("bar_json_lines", "json")}
        ANTI JOIN own USING ("timestamp", symbol) WHERE symbol IS NOT NULL)
    SELECT * FROM {sql.rollup_bars("patched", 900, _SOURCE_COUNTS)}"""
