"""Parse CSV or JSON lines into typed ticks and bars.

Spark's built-in CSV and JSON sources skip blank lines and do not validate columns that a query does
not use. This module validates every field of every line. Parsing keeps all lines and adds a
`reason`, null for a valid line, so that callers can either fail on or quarantine invalid lines.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.columns import ColumnOrName
from tickloom.functions.json_text import has_keys, is_json_string, parse_json_object
from tickloom.functions.numbers import parse_count, parse_decimal
from tickloom.schemas import PRICES, TICK_FIELDS
from tickloom.sources.lines import HIDDEN_NAME_PATTERN, LINE_ORDER

FILE_TYPES = ("json", "csv")

_LINE_COLUMNS = (*LINE_ORDER, "line_text")
_MAYBE_NON_STRING_PATTERN = r"\A(?:[-0-9\[{\"]|true\z|false\z)"


def check_file_type(file_type: str) -> None:
    if file_type not in FILE_TYPES:
        raise ValueError(f"The file type must be one of {FILE_TYPES}: {file_type!r}")


def split_fields(
    lines: DataFrame,
    file_type: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Add a `fields` struct of strings, and a `reason` if the line is malformed.

    A CSV line is split on commas, without quoting, into exactly the `required` fields. A JSON line
    is one object that has at least those keys. `optional` fields are null where absent.
    """
    check_file_type(file_type)
    text = F.col("line_text")
    read_error = F.when(
        F.col("file_name").rlike(HIDDEN_NAME_PATTERN), "hidden_name"
    ).otherwise("undecodable")
    reason = F.when(text.isNull(), read_error).when(text == "", "blank")
    if file_type == "csv":
        tokenized = lines.withColumn("fields", F.split(text, ","))
        values = [
            F.get("fields", index).alias(name) for index, name in enumerate(required)
        ]
        values += [F.lit(None).cast("string").alias(name) for name in optional]
        reason = reason.when(F.array_size("fields") != len(required), "field_count")
    else:
        tokenized = lines.withColumn(
            "fields", parse_json_object(text, [*required, *optional])
        )
        values = [F.col("fields")[name].alias(name) for name in (*required, *optional)]
        # Only lines with a null value are parsed again to check whether the key is missing.
        has_null = F.greatest(
            F.lit(False), *(F.col("fields")[name].isNull() for name in required)
        )
        reason = reason.when(F.col("fields").isNull(), "not_object")
        reason = reason.when(has_null & ~has_keys(text, required), "missing_key")
    return _with_pushdown_barrier(
        tokenized, F.struct(*values).alias("fields"), reason.alias("reason")
    )


def parse_ticks(
    lines: DataFrame,
    file_type: str = "json",
    instrument_field: str | None = None,
    optional: Sequence[str] = (),
    source_zone: str = "UTC",
    time_pattern: str = times.TICK_TIME_FORMAT,
) -> DataFrame:
    """Add `timestamp`, `ask`, `bid`, `volume`, the `optional` string fields and `reason` to lines.

    If `instrument_field` is set (a fifth CSV field or a JSON key), its raw value becomes `symbol`.
    Timestamps are parsed as local times in `source_zone` using the Spark `time_pattern`.
    """
    parsers = dict.fromkeys(TICK_FIELDS, parse_decimal)
    parsers["timestamp"] = partial(
        times.parse_time, pattern=time_pattern, zone=source_zone
    )
    required = [*parsers, *filter(None, [instrument_field])]
    tokenized = split_fields(lines, file_type, required, optional)
    return _parse_fields(tokenized, parsers, instrument_field, optional)


def parse_bars(
    lines: DataFrame,
    file_type: str,
    window_seconds: float = times.MINUTE,
    instrument_field: str | None = "symbol",
) -> DataFrame:
    """Add the six typed bar fields, `symbol` if `instrument_field` is set, and `reason`.

    The timestamp must be aligned to `window_seconds`. Prices are not validated against each other.
    """
    parsers = {
        "timestamp": partial(times.parse_bar_time, window_seconds=window_seconds),
        **dict.fromkeys(PRICES, parse_decimal),
        "volume": parse_count,
    }
    tokenized = split_fields(
        lines, file_type, [*parsers, *filter(None, [instrument_field])]
    )
    if file_type == "json" and instrument_field:
        maybe_non_string = F.col("fields")[instrument_field].rlike(
            _MAYBE_NON_STRING_PATTERN
        )
        is_non_string = maybe_non_string & ~is_json_string(
            "line_text", instrument_field
        )
        tokenized = tokenized.withColumn(
            "reason", F.coalesce("reason", F.when(is_non_string, "bad_symbol"))
        )
    return _parse_fields(tokenized, parsers, instrument_field)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines, without their raw text."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "line_text")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the position, rejection reason and raw text of each invalid line."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *LINE_ORDER, "reason", "line_text"
    )


def require_valid(parsed: DataFrame) -> DataFrame:
    """Return all lines without their raw text, failing the job on any invalid line.

    The check is a generator expression, which the optimiser cannot prune or move after a filter.
    """
    message = F.format_string(
        "Invalid line (%s) in %s: %s", "reason", "file_name", "line_text"
    )
    row = F.struct(*parsed.drop("reason", "line_text").columns)
    validated = F.when(F.col("reason").isNull(), F.array(row)).otherwise(
        F.raise_error(message)
    )
    return parsed.select(F.inline(validated))


def _parse_fields(
    tokenized: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]],
    instrument_field: str | None,
    optional: Sequence[str] = (),
) -> DataFrame:
    fields = F.col("fields")
    values = {name: parse(fields[name]) for name, parse in parsers.items()}
    if instrument_field:
        values["symbol"] = fields[instrument_field]
    values |= {name: fields[name] for name in optional}
    parse_errors = [F.when(F.col(name).isNull(), f"bad_{name}") for name in parsers]
    reason = F.coalesce("reason", *parse_errors).alias("reason")
    return _with_pushdown_barrier(tokenized.withColumns(values), *values, reason)


def _with_pushdown_barrier(lines: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the line columns plus `columns`, using a generator to block predicate pushdown.

    A downstream filter would be pushed below a plain projection and re-parse the line for each of
    its conditions. It cannot be pushed below a generator.
    """
    return lines.select(*_LINE_COLUMNS, F.inline(F.array(F.struct(*columns))))
