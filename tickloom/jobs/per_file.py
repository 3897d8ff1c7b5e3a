"""Convert each tick file independently, accepting or rejecting the file as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import FIVE_MINUTES
from tickloom.jobs.quarantine import with_rejection
from tickloom.operators.ohlcv import merge_bars, build_partial_bars
from tickloom.plans.joins import lookup_join
from tickloom.plans.workspace import checkpoint
from tickloom.schemas import BAR_FIELDS
from tickloom.sinks.publish import publish_table
from tickloom.sources.lines import LINE_ORDER
from tickloom.sources.parsing import parse_ticks
from tickloom.sources.tick_files import FILE_TICKS


def convert_each_file(
    lines: DataFrame,
    output: str,
    rejections_path: str,
    file_type: str = "json",
    instrument_field: str | None = None,
    window_seconds: float = FIVE_MINUTES,
) -> DataFrame:
    """Build bars separately for each file, rejecting files that contain an invalid line.

    Bars from accepted files are published to `output` with a `file_name` column. Rejected files
    are reported in `rejections_path` with their first invalid line.

    Returns:
        One row per `file_name` with `line_count`, `invalid_count`, `first_invalid` (a 1-based line
        number), `accepted` and `bar_count`.
    """
    keys = ["symbol", "file_name"] if instrument_field else ["file_name"]
    parsed = with_rejection(parse_ticks(lines, file_type, instrument_field))
    partials = checkpoint(
        build_partial_bars(
            parsed,
            window_seconds,
            [*keys, "rejection"],
            FILE_TICKS,
            {"lines": F.lit(1)},
        )
    )
    file_stats = checkpoint(
        partials.groupBy("file_name").agg(
            F.sum("lines").alias("line_count"),
            F.count("rejection").alias("invalid_count"),
            F.min("rejection").alias("rejection"),
        )
    )
    rejected_files = file_stats.filter("invalid_count > 0")
    report = rejected_files.join(_add_line_numbers(lines, rejected_files), "file_name")
    report = report.select(
        "file_name", "first_invalid", "rejection.reason", "rejection.line_text"
    )
    report = publish_table(report, rejections_path)

    accepted = lookup_join(
        partials, rejected_files.select("file_name"), ["file_name"], "left_anti"
    )
    bars = merge_bars(accepted, ["timestamp", *keys]).select(*BAR_FIELDS, *keys)
    bar_counts = publish_table(bars, output).groupBy("file_name").count()
    return (
        file_stats.join(report, "file_name", "left")
        .join(bar_counts, "file_name", "left")
        .select(
            "file_name",
            "line_count",
            "invalid_count",
            "first_invalid",
            (F.col("invalid_count") == 0).alias("accepted"),
            F.coalesce("count", F.lit(0)).alias("bar_count"),
        )
    )


def _add_line_numbers(lines: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Compute each file's first invalid line number by counting lines up to it, avoiding a sort."""
    position = F.struct("rejection.block", "rejection.line_id").alias("place")
    error_positions = rejected_files.select("file_name", position)
    joined = lookup_join(lines.select(*LINE_ORDER), error_positions, ["file_name"])
    is_at_or_before_error = F.struct("block", "line_id") <= F.col("place")
    return joined.groupBy("file_name").agg(
        F.count_if(is_at_or_before_error).alias("first_invalid")
    )
