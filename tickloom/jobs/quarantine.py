"""Quarantine invalid lines without reading and parsing the input twice.

A job's first aggregation preserves invalid lines by including `rejection` in its grouping key. Only
the aggregate, which is much smaller than the raw text, is materialized and read for both outputs.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.plans.joins import lookup_join
from tickloom.sinks.publish import publish_table
from tickloom.sources.lines import line_number_offset
from tickloom.sources.parsing import filter_invalid_lines, parse_ticks


def with_rejection(parsed: DataFrame) -> DataFrame:
    """Add `rejection`, a struct that describes an invalid line and is null for a valid one.

    Undecodable lines get a null position, so a binary file is reported only once.
    """
    has_text = F.col("line_text").isNotNull()
    position = [
        F.when(has_text, F.col(name)).alias(name) for name in ("block", "line_id")
    ]
    details = F.struct(*position, "reason", "line_text")
    return parsed.withColumn("rejection", F.when(F.col("reason").isNotNull(), details))


def quarantine_rejected_rows(
    df: DataFrame, quarantine: str, file_keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Publish rows with a `rejection` to `quarantine`, and return the accepted rows.

    `df` holds lines aggregated within each `block`, with the `line_span` used to compute each
    invalid line's number in its file. It is read several times, so checkpoint or cache it. A
    corrupt file is reported once and all of its rows are dropped. `file_keys` lists the columns
    that identify a file.
    """
    is_undecodable = (
        F.col("rejection").isNotNull() & F.col("rejection.line_text").isNull()
    )
    blocks = df.groupBy(*file_keys, "block").agg(
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
        F.bool_or(is_undecodable).alias("is_damaged"),
    )
    is_corrupt_file = (
        F.bool_or("is_damaged").over(Window.partitionBy(*file_keys)).alias("is_damaged")
    )
    blocks = blocks.select(
        *file_keys,
        "block",
        line_number_offset(file_keys).alias("shift"),
        is_corrupt_file
    )
    rejected = df.filter(F.col("rejection").isNotNull()).join(
        blocks, [*file_keys, "block"]
    )
    line_number = (F.col("rejection.line_id") + F.col("shift")).alias("line_id")
    rejected = rejected.filter(is_undecodable | ~F.col("is_damaged"))
    rejected = rejected.select(
        *file_keys, line_number, "rejection.reason", "rejection.line_text"
    )
    quarantined = publish_table(rejected.distinct(), quarantine)
    corrupt_files = quarantined.filter(F.col("line_text").isNull()).select(*file_keys)
    accepted = df.filter(F.col("rejection").isNull()).drop("rejection")
    if corrupt_files.isEmpty():
        return accepted
    return lookup_join(accepted, corrupt_files, file_keys, "left_anti")


def diagnose_tick_lines(
    lines_by_file_type: Mapping[str, DataFrame],
    quarantine: str,
    instrument_field: str | None = "symbol",
) -> DataFrame:
    """Publish and return every line that fails strict validation, with its first failure reason."""
    reports = [
        filter_invalid_lines(parse_ticks(lines, file_type, instrument_field)).select(
            F.lit(file_type).alias("file_type"),
            "line_id",
            "file_name",
            "reason",
            "line_text",
        )
        for file_type, lines in lines_by_file_type.items()
    ]
    return publish_table(reduce(DataFrame.union, reports).hint("rebalance"), quarantine)
