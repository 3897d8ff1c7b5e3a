"""Row-level filtering, validation and labelling of ticks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tickloom.functions import times
from tickloom.functions.columns import to_column
from tickloom.functions.numbers import is_finite, is_positive, parse_decimal
from tickloom.operators.ohlcv import DEFAULT_TICK_COLUMNS, TickColumns


def filter_usable_ticks(
    ticks: DataFrame, columns: TickColumns = DEFAULT_TICK_COLUMNS, strict: bool = False
) -> DataFrame:
    """Keep ticks with a timestamp and a finite price. With `strict`, fail on any other tick.

    A TIMESTAMP_NTZ time column is interpreted as UTC.
    """
    if isinstance(ticks.select(columns.time).schema[0].dataType, TimestampNTZType):
        ticks = ticks.withColumn(columns.time, times.from_utc_wall_clock(columns.time))
    time = F.col(columns.time)
    price = to_column(columns.price).cast("double")
    is_usable = time.isNotNull() & is_finite(price)
    if not strict:
        return ticks.filter(is_usable)
    # Embed the check in the time column: as a filter, it could run after one that drops nulls.
    message = F.format_string(
        "Unusable tick: time %s, price %s", times.format_utc(time), price
    )
    return ticks.withColumn(
        columns.time, F.when(is_usable, time).otherwise(F.raise_error(message))
    )


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a timestamp, a symbol and a positive ask, as ratios and returns require."""
    return ticks.filter(
        F.col("ts").isNotNull() & F.col("symbol").isNotNull() & is_positive("ask")
    )


def is_late() -> Column:
    """Return whether a tick's `load_date` is after its UTC event date."""
    return times.utc_date("ts") < F.col("load_date")


def select_columns(
    rows: DataFrame, names: Sequence[str], missing_type: str = "string"
) -> DataFrame:
    """Select the named columns in the given order, filling missing ones with null."""
    missing_columns = {
        name: F.lit(None).cast(missing_type)
        for name in names
        if name not in rows.columns
    }
    return rows.withColumns(missing_columns).select(*names)


def with_doubles(rows: DataFrame, *names: str, strict: bool = False) -> DataFrame:
    """Parse the named string columns as finite doubles, in place.

    A malformed or missing value becomes null, or fails the job if `strict` is set.
    """
    return _apply_conversions(
        rows, {name: parse_decimal(name) for name in names}, strict
    )


def with_parsed_time(
    rows: DataFrame,
    text_column: str,
    pattern: str,
    time_column: str | None = None,
    zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Parse a string column as a timestamp, in place or renamed to `time_column`.

    A malformed or missing timestamp becomes null, or fails the job if `strict` is set.
    """
    parsed = _apply_conversions(
        rows, {text_column: times.parse_time(text_column, pattern, zone)}, strict
    )
    if time_column in (None, text_column):
        return parsed
    return parsed.withColumn(time_column, F.col(text_column)).drop(text_column)


def _apply_conversions(
    rows: DataFrame, values: dict[str, Column], strict: bool
) -> DataFrame:
    """Replace columns with their converted values, failing on nulls if `strict` is set.

    The strict check is a filter, so it runs even if the column is never used.
    """
    for name, value in values.items() if strict else ():
        message = F.format_string("Malformed %s: %s", F.lit(name), name)
        rows = rows.filter(
            F.when(value.isNotNull(), True).otherwise(F.raise_error(message))
        )
    return rows.withColumns(values)


def with_event_time(
    rows: DataFrame,
    epoch_column: str,
    time_column: str = "ts",
    drop_source: bool = False,
    limit: float = math.inf,
) -> DataFrame:
    """Set `time_column` from epoch seconds, to the nearest microsecond; null beyond `limit`."""
    timestamped = rows.withColumn(
        time_column, times.from_epoch_seconds(epoch_column, limit)
    )
    return (
        timestamped.drop(epoch_column)
        if drop_source and epoch_column != time_column
        else timestamped
    )


def with_windows(
    ticks: DataFrame,
    window_seconds: float = times.FIVE_MINUTES,
    time_column: str = "ts",
) -> DataFrame:
    """Add the bucket key, bounds and label of each tick's window, dropping null timestamps."""
    start = times.window_start(time_column, window_seconds)
    return ticks.filter(F.col(time_column).isNotNull()).withColumns(
        {
            "time_group_key": times.bucket_key(time_column, window_seconds),
            "window_start": start,
            "window_end": times.add_seconds(start, window_seconds),
            "window_label": times.format_utc(
                start, times.get_bar_time_format(window_seconds)
            ),
        }
    )
