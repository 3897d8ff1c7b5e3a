"""Main batch job that converts tick files to bar files."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import FIVE_MINUTES, TICK_TIME_FORMAT, get_bar_time_format
from tickloom.jobs.quarantine import quarantine_rejected_rows, with_rejection
from tickloom.operators.ohlcv import merge_bars, build_partial_bars
from tickloom.operators.resample import instrument_keys, present_bars, resample
from tickloom.plans.workspace import checkpoint
from tickloom.schemas import BAR_FIELDS
from tickloom.sinks.bar_files import check_encoding, publish_bars
from tickloom.sources.lines import line_span
from tickloom.sources.parsing import require_valid
from tickloom.sources.tick_files import FILE_TICKS, TickFiles


def convert_tick_files(
    spark: SparkSession,
    input_pattern: str,
    output: str,
    file_type: str = "json",
    compression: str | None = "auto",
    instrument_column: str | None = None,
    window_seconds: float = FIVE_MINUTES,
    *,
    source_zone: str = "UTC",
    time_pattern: str = TICK_TIME_FORMAT,
    price: ColumnOrName = "ask",
    encoding: str = "json",
    quarantine: str | None = None,
) -> DataFrame:
    """Convert tick files to a directory of bar files, and return the bars as written.

    A failed run publishes no bars, and a rerun overwrites the previous output.

    Args:
        input_pattern: Input file, directory or glob pattern.
        output: Output directory.
        file_type: "json" for JSON Lines, or "csv" for headerless CSV.
        compression: "auto" (by extension), "uncompressed", "gzip", "bzip2" or "deflate".
        instrument_column: The JSON key, or a name for the fifth CSV field, that identifies the
            instrument. If omitted, all ticks form one series.
        window_seconds: Size of the epoch-aligned windows.
        source_zone: Time zone of the tick timestamps. Bar timestamps are in UTC.
        time_pattern: Format of the tick timestamps, such as "yyyy-MM-dd'T'HH:mm:ss.SSS".
        price: "ask", "bid" or any expression over the tick fields.
        encoding: "json", "csv", "parquet" or "literal". CSV is unquoted, like the input, so an
            instrument that is null or contains a comma or line feed fails the run.
        quarantine: Directory for invalid lines and undecodable files. If omitted, they fail the
            run, even if only an unused field is invalid.
    """
    source = TickFiles(input_pattern, file_type, compression, source_zone, time_pattern)
    return convert_deliveries(
        spark,
        [source],
        output,
        instrument_column,
        window_seconds,
        price=price,
        encoding=encoding,
        quarantine=quarantine,
    )


def convert_deliveries(
    spark: SparkSession,
    sources: Sequence[TickFiles],
    output: str,
    instrument_column: str | None = None,
    window_seconds: float = FIVE_MINUTES,
    *,
    price: ColumnOrName = "ask",
    encoding: str = "json",
    quarantine: str | None = None,
) -> DataFrame:
    """Like `convert_tick_files`, but union sources that differ in format, codec or time zone.

    When tick timestamps tie, the source listed first takes precedence.
    """
    check_encoding(encoding)
    time_pattern = get_bar_time_format(window_seconds)
    output_keys = instrument_keys(instrument_column)
    keys = ["symbol"] if output_keys else []
    columns = replace(
        FILE_TICKS, price=price, tie_break=("delivery", *FILE_TICKS.tie_break)
    )
    parsed = reduce(
        DataFrame.union,
        (
            source.parse(spark, instrument_column).withColumn("delivery", F.lit(index))
            for index, source in enumerate(sources)
        ),
    )

    if quarantine is None:
        bars = resample(require_valid(parsed), window_seconds, keys, columns)
    else:
        file_keys = ["delivery", "file_name"]
        columns = replace(
            columns, price=finite_or_null(to_column(price).cast("double"))
        )
        lines = with_rejection(parsed)
        group_keys = [*keys, *file_keys, "block", "rejection"]
        partials = build_partial_bars(
            lines, window_seconds, group_keys, columns, measures=line_span()
        )
        accepted = quarantine_rejected_rows(
            checkpoint(partials), quarantine, file_keys
        ).filter("volume > 0")
        bars = merge_bars(accepted, ["timestamp", *keys]).select(*BAR_FIELDS, *keys)
    formatted = present_bars(bars, time_pattern).toDF(*BAR_FIELDS, *output_keys)
    return publish_bars(formatted, output, encoding, quoted=False)
