"""Timestamp parsing, bucketing and formatting.

Spark's date functions depend on the session time zone. These helpers use epoch microseconds or an
explicit time zone, so a job produces the same bars in any session.
"""

import math
from decimal import Decimal
from functools import cache
from numbers import Real
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, to_column
from tickloom.functions.numbers import floor_divide, round_half_up

MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Tick file timestamps, e.g. "20240301 113947815". The last 1 to 6 digits are fractional seconds.
TICK_TIME_FORMAT = "yyyyMMdd HHmmssSSSSSS"
_TICK_TIME_PATTERN = r"\A(?!0000)[0-9]{8} [0-9]{7,12}\z"

# Bar file timestamps, e.g. "2024-03-01 11:35:00".
BAR_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_BAR_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"
)

# Spark's supported timestamp range: the start of year 1 to the end of year 9999.
_EPOCH_SECONDS_RANGE = -62_135_596_800, 253_402_300_799
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def window_micros(window_seconds: float) -> int:
    """Convert a window size to microseconds, raising unless the result is a positive integer."""
    if not isinstance(window_seconds, Real) or not 0 < window_seconds < math.inf:
        raise ValueError(
            f"The window must be a positive number of seconds: {window_seconds!r}"
        )
    micros = Decimal(str(float(window_seconds))) * MICROS_PER_SECOND
    if micros != int(micros):
        raise ValueError(
            f"The window must be a whole number of microseconds: {window_seconds!r}"
        )
    return int(micros)


def bucket_key(timestamp: ColumnOrName, window_seconds: float) -> Column:
    """Return the index of the epoch-aligned window containing `timestamp`; negative before 1970."""
    return floor_divide(F.unix_micros(timestamp), window_micros(window_seconds))


def bucket_start(key: ColumnOrName, window_seconds: float) -> Column:
    """Return the start timestamp of the window with index `key`."""
    return F.timestamp_micros(
        to_column(key).cast("long") * window_micros(window_seconds)
    )


def window_start(timestamp: ColumnOrName, window_seconds: float) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned window."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(window_micros(window_seconds)))
    )


def add_micros(timestamp: ColumnOrName, micros: int) -> Column:
    """Add elapsed microseconds to a timestamp, unaffected by DST transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def add_seconds(timestamp: ColumnOrName, seconds: float) -> Column:
    """Add elapsed seconds to a timestamp."""
    return add_micros(timestamp, round(seconds * MICROS_PER_SECOND))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(bucket_key(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(bucket_key(timestamp, HOUR), F.lit(24)).cast("int")


@cache
def zone_names() -> frozenset[str]:
    """Return the IANA time zone names, excluding tz database entries that are not real zones."""
    return frozenset(available_timezones() - {"Factory", "localtime", "posixrules"})


def zone_or_utc(name: ColumnOrName) -> Column:
    """Return `name` if it exactly matches an IANA time zone, falling back to "UTC"."""
    name = to_column(name)
    is_valid_zone = F.array_contains(
        F.split(F.lit(" ".join(sorted(zone_names()))), " "), name
    )
    # "ROC" is the only IANA name that Java does not support.
    return (
        F.when(name == "ROC", "Asia/Taipei").when(is_valid_zone, name).otherwise("UTC")
    )


def to_wall_clock(timestamp: ColumnOrName, zone: Column | None = None) -> Column:
    """Convert a timestamp to local time in `zone` (UTC by default), as a TIMESTAMP_NTZ."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr(_EPOCH_NTZ)
    )
    return utc_ntz if zone is None else F.convert_timezone(F.lit("UTC"), zone, utc_ntz)


def from_utc_wall_clock(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to a timestamp, interpreting it as UTC."""
    seconds = (to_column(timestamp_ntz) - F.expr(_EPOCH_NTZ)).cast("decimal(18,6)")
    return F.timestamp_seconds(seconds)


def from_epoch_seconds(seconds: ColumnOrName, limit: float = math.inf) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond.

    Returns null outside the years 1 to 9999, or more than `limit` seconds from the epoch. The
    fractional part is scaled separately, because scaling the full value would round twice.
    """
    seconds = to_column(seconds).cast("double")
    seconds = F.when(
        seconds.between(*_EPOCH_SECONDS_RANGE) & (F.abs(seconds) <= limit), seconds
    )
    whole_seconds = F.floor(seconds)
    fraction_micros = round_half_up((seconds - whole_seconds) * MICROS_PER_SECOND)
    return F.timestamp_micros(whole_seconds * MICROS_PER_SECOND + fraction_micros)


def parse_time(text: ColumnOrName, pattern: str, zone: str = "UTC") -> Column:
    """Parse a local time string into a timestamp using a Spark datetime pattern; null if invalid.

    Times in a DST gap or overlap in `zone` use the offset before the transition. Input for
    `TICK_TIME_FORMAT` must match it exactly, since Spark alone would accept a sign or year 0.
    """
    text = to_column(text)
    parsed_as_utc = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    timestamp = (
        parsed_as_utc if zone == "UTC" else F.to_utc_timestamp(parsed_as_utc, zone)
    )
    return (
        F.when(text.rlike(_TICK_TIME_PATTERN), timestamp)
        if pattern == TICK_TIME_FORMAT
        else timestamp
    )


def parse_tick_time(text: ColumnOrName, zone: str = "UTC") -> Column:
    """Parse a tick timestamp; null if malformed."""
    return parse_time(text, TICK_TIME_FORMAT, zone)


def parse_bar_time(text: ColumnOrName, window_seconds: float) -> Column:
    """Parse a bar timestamp; null if malformed or not aligned to a window boundary."""
    text = to_column(text)
    timestamp = F.when(
        text.rlike(_BAR_TIME_PATTERN),
        parse_time(text, get_bar_time_format(window_seconds)),
    )
    return F.when(timestamp == window_start(timestamp, window_seconds), timestamp)


def get_bar_time_format(window_seconds: float) -> str:
    """Return a format with second, millisecond or microsecond precision, as the window requires."""
    micros = window_micros(window_seconds)
    if micros % MICROS_PER_SECOND == 0:
        return BAR_TIME_FORMAT
    return BAR_TIME_FORMAT + (".SSS" if micros % 1_000 == 0 else ".SSSSSS")


def format_utc(timestamp: ColumnOrName, pattern: str = BAR_TIME_FORMAT) -> Column:
    """Format a timestamp in UTC using a Spark datetime pattern.

    Uses `to_csv` because it accepts a time zone. `date_format` does not, and it shifts values that
    fall in a DST gap of the session time zone, even for TIMESTAMP_NTZ.
    """
    timestamp = to_column(timestamp)
    options = {
        "timeZone": "UTC",
        "timestampFormat": pattern,
        "sep": "\x01",
        "quote": "\x02",
    }
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))
