"""Queries that parse and validate tick files stored as tables of raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import FIVE_MINUTES, TICK_TIME_FORMAT
from tickloom.jobs.normalize import normalize_tick_lines
from tickloom.jobs.per_file import convert_each_file
from tickloom.jobs.quarantine import diagnose_tick_lines
from tickloom.operators.resample import present_bars, resample
from tickloom.operators.ticks import with_doubles, with_parsed_time
from tickloom.plans.workspace import new_work_folder
from tickloom.queries import sql
from tickloom.schemas import TICK_FIELDS
from tickloom.sources.parsing import parse_ticks, split_fields, filter_valid_lines
from tickloom.sources.tables import read_line_table
from tickloom.sources.tick_files import FILE_TICKS

_NUMBERS = ("ask", "bid", "volume")
_CSV_FIELDS = sql.fields("tick_csv_lines", "csv")
_TYPED = 'line_id, make_timestamp(us) AS "timestamp", ask, bid, volume'


def _split(spark: SparkSession, sf_dir: str, file_type: str) -> DataFrame:
    lines = read_line_table(spark, sf_dir, f"tick_{file_type}_lines")
    return split_fields(lines, file_type, [*TICK_FIELDS, "symbol"])


def _read_text_fields(spark: SparkSession, sf_dir: str, file_type: str) -> DataFrame:
    return filter_valid_lines(_split(spark, sf_dir, file_type)).select(
        "line_id", "fields.*"
    )


def csv_tick_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each CSV line with exactly five fields into string columns, named by position."""
    return _read_text_fields(spark, sf_dir, "csv")


def json_tick_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the raw timestamp, numeric fields and symbol from JSON objects with all five keys."""
    return with_doubles(_read_text_fields(spark, sf_dir, "json"), *_NUMBERS)


CSV_TICK_FIELDS_SQL = f"""
    SELECT line_id, f[1] AS "timestamp", f[2] AS ask, f[3] AS bid, f[4] AS volume, f[5] AS symbol
    FROM {_CSV_FIELDS} WHERE misshapen IS NULL"""
JSON_TICK_FIELDS_SQL = f"""
    SELECT line_id, f[1] AS "timestamp", ask, bid, volume, symbol
    FROM {sql.tick_lines("tick_json_lines", "json")} WHERE misshapen IS NULL"""


def field_count_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines in each CSV file that do not have exactly five fields."""
    lines_by_file = _split(spark, sf_dir, "csv").groupBy("file_name")
    return lines_by_file.agg(
        F.count("*").alias("line_count"), F.count("reason").alias("wrong_field_count")
    )


FIELD_COUNT_FAULTS_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(misshapen) AS wrong_field_count
    FROM {_CSV_FIELDS} GROUP BY ALL"""


def csv_tick_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast ask, bid and volume in each five-field CSV line to double, or null if malformed."""
    return with_doubles(csv_tick_fields(spark, sf_dir), *_NUMBERS).select(
        "line_id", *_NUMBERS
    )


CSV_TICK_NUMBERS_SQL = f"""
    SELECT line_id, ask, bid, volume
    FROM {sql.tick_lines("tick_csv_lines", "csv")} WHERE misshapen IS NULL"""


def csv_tick_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the timestamp of each five-field CSV line, returning null if it is malformed."""
    raw_timestamps = csv_tick_fields(spark, sf_dir).select("line_id", "timestamp")
    return with_parsed_time(raw_timestamps, "timestamp", TICK_TIME_FORMAT)


CSV_TICK_TIMES_SQL = f"""
    SELECT line_id, make_timestamp(us) AS "timestamp"
    FROM {sql.tick_lines("tick_csv_lines", "csv")} WHERE misshapen IS NULL"""


def series_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the valid lines of a single instrument's CSV files into typed ticks."""
    parsed = parse_ticks(read_line_table(spark, sf_dir, "series_csv_lines"), "csv")
    return filter_valid_lines(parsed).select("line_id", *TICK_FIELDS)


SERIES_TICKS_SQL = (
    f"SELECT {_TYPED} FROM {sql.valid_ticks('series_csv_lines', 'csv', False)}"
)


def _normalize_ticks(
    spark: SparkSession, sf_dir: str, file_type: str, *optional: str
) -> DataFrame:
    work_dir = new_work_folder(spark, "normalize")
    lines = read_line_table(spark, sf_dir, f"tick_{file_type}_lines")
    table = normalize_tick_lines(
        lines,
        f"{work_dir}/ticks",
        file_type,
        "symbol",
        optional,
        f"{work_dir}/quarantine",
    )
    return table.select("line_id", *TICK_FIELDS, "symbol", *optional)


def normalize_csv_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write CSV tick lines once to a typed, date-partitioned table, quarantining invalid lines."""
    return _normalize_ticks(spark, sf_dir, "csv")


NORMALIZE_CSV_TICKS_SQL = (
    f"SELECT {_TYPED}, symbol FROM {sql.valid_ticks('tick_csv_lines', 'csv')}"
)


def normalize_json_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write JSON ticks to a typed, date-partitioned table with the optional `feed` and `cond`."""
    return _normalize_ticks(spark, sf_dir, "json", "feed", "cond")


NORMALIZE_JSON_TICKS_SQL = f"""
    SELECT {_TYPED}, symbol, document ->> 'feed' AS feed, document ->> 'cond' AS cond
    FROM {sql.valid_ticks("tick_json_lines", "json")}"""


def diagnose_bad_tick_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each CSV or JSON tick line that fails strict validation, with the reason."""
    lines_by_type = {
        file_type: read_line_table(spark, sf_dir, f"tick_{file_type}_lines")
        for file_type in ("csv", "json")
    }
    return diagnose_tick_lines(
        lines_by_type, f"{new_work_folder(spark, 'diagnose')}/quarantine"
    )


DIAGNOSE_BAD_TICK_LINES_SQL = f"""
    SELECT 'csv' AS file_type, line_id, file_name, reason, line_text
    FROM {sql.tick_lines("tick_csv_lines", "csv")} WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'json', line_id, file_name, reason, line_text
    FROM {sql.tick_lines("tick_json_lines", "json")} WHERE reason IS NOT NULL"""


def local_time_ticks_to_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build five-minute UTC bars from CSV ticks timestamped in New York local time."""
    lines = read_line_table(spark, sf_dir, "tick_csv_lines")
    ticks = filter_valid_lines(
        parse_ticks(lines, "csv", "symbol", source_zone="America/New_York")
    )
    return present_bars(resample(ticks, FIVE_MINUTES, "symbol", FILE_TICKS))


# Resolve timestamps in a DST gap or overlap using the UTC offset from one hour earlier in local
# time, which is the offset in effect before the transition.
_NEW_YORK_TICKS = f"""(
    SELECT * REPLACE (
        epoch_us(CASE WHEN timezone('America/New_York', earlier_offset) = make_timestamp(us)
                      THEN earlier_offset ELSE timezone('America/New_York', make_timestamp(us)) END)
        AS us)
    FROM (
        SELECT *, timezone('America/New_York', make_timestamp(us) - INTERVAL 1 HOUR)
                  + INTERVAL 1 HOUR AS earlier_offset
        FROM {sql.valid_ticks("tick_csv_lines", "csv")}))"""
LOCAL_TIME_TICKS_TO_BARS_SQL = sql.format_bars(
    sql.bars(_NEW_YORK_TICKS, ties=sql.FILE_ORDER)
)


def strict_tick_file_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each CSV tick file and report its status. Any invalid line rejects its whole file."""
    work_dir = new_work_folder(spark, "per-file")
    lines = read_line_table(spark, sf_dir, "tick_csv_lines")
    return convert_each_file(
        lines, f"{work_dir}/bars", f"{work_dir}/rejected", "csv", "symbol"
    )


STRICT_TICK_FILE_CONVERSION_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(reason) AS invalid_count,
        min(place) FILTER (reason IS NOT NULL) AS first_invalid, invalid_count = 0 AS accepted,
        CASE WHEN accepted THEN count(DISTINCT (symbol, {sql.start(300)})) ELSE 0 END AS bar_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place
        FROM {sql.tick_lines("tick_csv_lines", "csv")})
    GROUP BY file_name"""
