"""Batch job that downsamples bar files to a larger window."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import get_bar_time_format
from tickloom.jobs.quarantine import quarantine_rejected_rows, with_rejection
from tickloom.operators.resample import instrument_keys, present_bars
from tickloom.operators.rollups import rebucket, require_multiple
from tickloom.operators.suppliers import latest_revisions
from tickloom.plans.workspace import checkpoint
from tickloom.schemas import BAR_FIELDS
from tickloom.sinks.bar_files import check_encoding, publish_bars
from tickloom.sources.lines import line_span, read_lines
from tickloom.sources.parsing import check_file_type, parse_bars, require_valid


def rebucket_bar_files(
    spark: SparkSession,
    input_pattern: str,
    output: str,
    file_type: str,
    from_seconds: float,
    to_seconds: float,
    *,
    compression: str | None = "auto",
    instrument_column: str | None = None,
    encoding: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Roll up bar files to a multiple of their window size, and return the bars as written.

    Bars are deduplicated by keeping the last record, ordered by file name and line position. The
    output uses the input file type unless `encoding` is set. See `convert_tick_files` for the
    other arguments.
    """
    encoding = encoding or file_type
    check_file_type(file_type)
    check_encoding(encoding)
    require_multiple(from_seconds, to_seconds)
    output_keys = instrument_keys(instrument_column)
    keys = ["symbol"] if output_keys else []

    lines = read_lines(spark, input_pattern, compression)
    parsed = parse_bars(lines, file_type, from_seconds, instrument_column)
    if quarantine is None:
        accepted = require_valid(parsed)
    else:
        group_keys = [*keys, "file_name", "block", "rejection"]
        latest_per_block = latest_revisions(
            with_rejection(parsed), group_keys, line_span()
        )
        accepted = quarantine_rejected_rows(checkpoint(latest_per_block), quarantine)
    bars = rebucket(latest_revisions(accepted, keys), from_seconds, to_seconds, keys)
    formatted = present_bars(bars, get_bar_time_format(to_seconds)).toDF(
        *BAR_FIELDS, *output_keys
    )
    return publish_bars(formatted, output, encoding, quoted=False)
