"""Edge-case tests for column functions."""

import math
from datetime import date, datetime
from functools import partial
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_rows
from tickloom.functions import numbers, times
from tickloom.functions.columns import scan_left
from tickloom.functions.symbols import normalize_symbol
from tickloom.operators.ticks import with_doubles, with_parsed_time


def evaluate(spark, expression, value, value_type):
    """Evaluate an expression on a single-row DataFrame with `value` in column `x`."""
    return collect_rows(
        make_df(spark, [(value,)], f"x {value_type}").select(expression)
    )[0][0]


@pytest.mark.parametrize(
    "time, seconds, start",
    [
        ("2020-01-01 17:05:00", 300, "2020-01-01 17:05:00"),
        ("2020-01-01 17:04:59.999999", 300, "2020-01-01 17:00:00"),
        ("2020-01-01 17:05:00", 7, "2020-01-01 17:04:54"),
        ("2020-01-01 17:05:00", 604_800, "2019-12-26 00:00:00"),
        ("2020-01-01 17:05:00.3", 0.1, "2020-01-01 17:05:00.3"),
        ("1969-12-31 23:59:59.7", 300, "1969-12-31 23:55:00"),
        ("1969-12-31 23:59:59.7", 0.5, "1969-12-31 23:59:59.5"),
    ],
)
def test_windows_are_epoch_aligned(spark, time, seconds, start):
    start_from_key = times.bucket_start(times.bucket_key("x", seconds), seconds)
    for expression in (times.window_start("x", seconds), start_from_key):
        actual = evaluate(spark, expression, datetime.fromisoformat(time), "timestamp")
        assert actual == datetime.fromisoformat(start)


@pytest.mark.parametrize("seconds", [0, -300, math.nan, math.inf, 1e-7, "300", None])
def test_rejects_invalid_window_sizes(seconds):
    with pytest.raises(ValueError, match="window"):
        times.window_micros(seconds)


@pytest.mark.parametrize(
    "text, zone, instant",
    [
        ("20200101 1715001", "UTC", "2020-01-01 17:15:00.1"),
        ("20200101 170459999999", "UTC", "2020-01-01 17:04:59.999999"),
        ("20240310 0230005", "UTC", "2024-03-10 02:30:00.5"),
        ("00010101 0000000", "UTC", "0001-01-01 00:00:00"),
        ("20240310 0130000", "America/New_York", "2024-03-10 06:30:00"),
        ("20240310 0230000", "America/New_York", "2024-03-10 07:30:00"),
        ("20240310 0330000", "America/New_York", "2024-03-10 07:30:00"),
        ("20241103 0130000", "America/New_York", "2024-11-03 05:30:00"),
        ("20240701 1200000", "EST", "2024-07-01 17:00:00"),
    ],
)
def test_parses_tick_times_in_source_time_zone(spark, text, zone, instant):
    actual = evaluate(spark, times.parse_tick_time("x", zone), text, "string")
    assert actual == datetime.fromisoformat(instant)


@pytest.mark.parametrize(
    "text",
    [
        "20200101 170045",
        "20200101 1700451234567",
        "20200230 1700000",
        "20230229 1700000",
        "20200101 2400000",
        "20200101 1760000",
        "20200101 1700600",
        "00000101 1700000",
        " 20200101 1700000",
        "20200101 1700000\n",
        "２0200101 1700000",
    ],
)
def test_malformed_tick_times_are_null(spark, text):
    assert evaluate(spark, times.parse_tick_time("x"), text, "string") is None


def test_parse_time_supports_custom_pattern(spark):
    parsed = times.parse_time("x", "dd.MM.yyyy HH:mm", "Europe/Berlin")
    assert evaluate(spark, parsed, "01.07.2024 12:30", "string") == datetime(
        2024, 7, 1, 10, 30
    )


def test_preserves_timestamps_in_session_time_zone_dst_gap(spark):
    time = datetime(2024, 3, 10, 2, 30, 0, 500_001)
    formatted = times.format_utc("x", 'dd MMM, "HH:mm:ss.SSS" XXX')
    assert (
        evaluate(spark, times.format_utc("x"), time, "timestamp")
        == "2024-03-10 02:30:00"
    )
    assert evaluate(spark, formatted, time, "timestamp") == '10 Mar, "02:30:00.500" Z'
    assert evaluate(spark, times.format_utc("x"), None, "timestamp") is None
    assert evaluate(spark, times.utc_date("x"), time, "timestamp") == date(2024, 3, 10)
    assert evaluate(spark, times.utc_hour("x"), time, "timestamp") == 2
    assert evaluate(spark, times.to_wall_clock("x"), time, "timestamp") == time
    assert (
        evaluate(spark, times.from_utc_wall_clock("x"), time, "timestamp_ntz") == time
    )


@pytest.mark.parametrize(
    "seconds, micros",
    [
        (1_709_078_400.609736, 1_709_078_400_609_736),
        (1_709_078_400 + 2**-21, 1_709_078_400_000_000),
        (-0.0000006, -1),
        (1e10, 10**16),
        (1.1e10, None),
        (math.nan, None),
    ],
)
def test_epoch_seconds_round_to_nearest_microsecond(spark, seconds, micros):
    converted = F.unix_micros(times.from_epoch_seconds("x", limit=1e10))
    assert evaluate(spark, converted, seconds, "double") == micros


@pytest.mark.parametrize("seconds, micros", [(1.1e10, 11 * 10**15), (-1e300, None)])
def test_converts_any_representable_epoch_without_limit(spark, seconds, micros):
    converted = F.unix_micros(times.from_epoch_seconds("x"))
    assert evaluate(spark, converted, seconds, "double") == micros


@pytest.mark.parametrize("text", ["00000301 1139478", "+120240301 1139478", None])
def test_invalid_cast_is_null_or_raises_in_strict_mode_even_if_unused(spark, text):
    df = make_df(
        spark, [("20240301 1139478", "1.5"), (text, text)], "time string, ask string"
    )
    casts = [
        (partial(with_parsed_time, df, "time", times.TICK_TIME_FORMAT, "ts"), "ts"),
        (partial(with_doubles, df, "ask"), "ask"),
    ]
    for (cast, name), expected in zip(
        casts, [datetime(2024, 3, 1, 11, 39, 47, 800_000), 1.5]
    ):
        assert collect_rows(cast().select(name)) == [(expected,), (None,)]
        with pytest.raises(Exception, match="Malformed"):
            cast(strict=True).count()
    assert with_doubles(df.limit(1), "ask", strict=True).first().ask == 1.5


def test_scan_left_returns_all_states_for_any_array_length(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 7, 8, 9, 27, 200_000)]
    states = scan_left("x", F.lit(0).cast("long"), lambda acc, x: acc + x)
    actual = collect_rows(
        make_df(spark, [(items,) for items in arrays], "x array<long>").select(states)
    )
    assert actual == [([0, *accumulate(items)],) for items in arrays]


def test_parse_decimal_accepts_only_finite_decimal_literals(spark):
    valid = {
        " +1.5 ": 1.5,
        "-.5": -0.5,
        "2.": 2.0,
        "1E+2": 100.0,
        "007": 7.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "1e",
        "nan",
        "Infinity",
        "1e999",
        "1.5d",
        "0x1p3",
        "1_0",
        "\t1",
        "1\n",
    ]
    expected = valid | dict.fromkeys(invalid)
    df = make_df(spark, [(text,) for text in expected], "x string")
    assert dict(df.select("x", numbers.parse_decimal("x")).collect()) == expected


@pytest.mark.parametrize(
    "value, whole", [(0.5, 1), (2.5, 3), (0.49999999999999994, 0), (0.0, 0)]
)
def test_rounds_half_up(spark, value, whole):
    assert evaluate(spark, numbers.round_half_up(F.col("x")), value, "double") == whole


@pytest.mark.parametrize(
    "spelling, symbol",
    [
        (" tal/orv ", "TALORV"),
        ("ｔａｌ／ＯＲＶ１", "TALORV1"),
        ("straße\u3000é", "STRAßE\u3000é"),
    ],
)
def test_normalizes_symbols(spark, spelling, symbol):
    assert evaluate(spark, normalize_symbol("x"), spelling, "string") == symbol
