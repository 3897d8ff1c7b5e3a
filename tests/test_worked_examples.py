"""Tests for reports and derived bars on small synthetic inputs with hand-computed results.

The inputs cover boundary values, timestamp ties, duplicates and null symbols.
"""

import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table, assert_rows, time_at, tick
from tickloom import schemas
from tickloom.operators.lateness import closing_losses
from tickloom.queries import (
    bars,
    cleaning,
    indicators,
    lateness,
    markets,
    quotes,
    rollups,
    suppliers,
)
from tickloom.sources.tables import read_ticks

DAY = 86_400
SUNDAY, MONDAY, TUESDAY = (date(2024, 3, day) for day in (10, 11, 12))
MICROSECOND = 0.000001


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables; `files` maps supplier file names to lines."""

    def run_query(query, ticks=(), instruments=(), files=None):
        file_lines = [
            (file_name, text)
            for file_name, lines in (files or {}).items()
            for text in lines
        ]
        line_rows = [(line_index, *line) for line_index, line in enumerate(file_lines)]
        tables = {
            "ticks": (ticks, schemas.TICKS),
            "instruments": (
                [(*row, None, None) for row in instruments],
                schemas.INSTRUMENTS,
            ),
            "bar_csv_lines": (line_rows, schemas.LINES),
            "bar_json_lines": (line_rows, schemas.LINES),
        }
        for name, table in tables.items():
            pq.write_table(make_arrow_table(*table), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def bar_line(minute: int, ohlcv: str, symbol: str = "A") -> str:
    return f"{time_at(60 * minute)},{ohlcv},{symbol}"


def test_feed_quality_report_counts_each_issue_independently(run):
    invalid_tick = tick(1, -MICROSECOND, 0.0, None)
    ticks = [invalid_tick, invalid_tick, tick(2, 0, 1.0), tick(3, None, math.nan, "a")]
    ticks.append(tick(4, 0, 1.0, feed=None, bid=math.inf))
    report = run(cleaning.feed_quality_report, ticks, [("A", "major", "A", "ORV")])
    assert_rows(
        report,
        [(SUNDAY, "f", 4, 1, 1, 3, 2, 3, 2), (SUNDAY, None, 1, 0, 0, 0, 0, 0, 0)],
    )


def test_audit_counts_line_as_revised_only_if_latest_version_differs(run):
    files = {
        "b": [
            bar_line(0, "1,2,1,2.0,5"),
            bar_line(1, "1,2,1,2,0"),
            bar_line(2, "3,2,1,2,1", "a"),
        ],
        "a": [
            bar_line(0, "1,2,1,2,5"),
            bar_line(0, "1,2,1,2,6"),
            bar_line(2, "1,2,1,0.5,1"),
            "",
        ],
    }
    expected = [("a", 4, 1, 1, 0, 2, 1), ("b", 3, 0, 1, 1, 0, 0)]
    assert_rows(run(suppliers.audit_bar_files, files=files), expected)


def test_reconciliation_matches_closes_within_relative_tolerance(run):
    ticks = [
        tick(2, 59, 5.0),
        tick(1, 59, 999.0),
        tick(3, 60, 1001.5),
        tick(4, 180, 7.0),
    ]
    files = {"a": [bar_line(minute, "1,1,1,1000,1") for minute in range(3)]}
    expected = [
        (time_at(0), "A", 999.0, 1000.0, "agree"),
        (time_at(60), "A", 1001.5, 1000.0, "differ"),
        (time_at(120), "A", None, 1000.0, "supplier_only"),
        (time_at(180), "A", 7.0, None, "own_only"),
    ]
    null_symbol_tick = tick(5, 0, 1.0, None)
    assert_rows(
        run(suppliers.reconcile_supplier_bars, [*ticks, null_symbol_tick], files=files),
        expected,
    )


def test_supplier_bars_fill_only_minutes_without_ticks(run):
    def make_json_line(minute: int, price: float, symbol: str | None = "A") -> str:
        ohlcv = dict.fromkeys(schemas.PRICES, price) | {"volume": 9}
        return json.dumps(
            {"timestamp": str(time_at(60 * minute)), **ohlcv, "symbol": symbol}
        )

    files = {
        "b": [
            make_json_line(0, 3),
            make_json_line(14, 99),
            make_json_line(15, 4),
            make_json_line(1, 1, None),
        ],
        "a": [make_json_line(0, 88)],
    }
    ticks = [tick(2, 899, 6.0), tick(1, 899, 5.0), tick(3, 0, 1.0, None)]
    expected = [
        (time_at(0), 3.0, 6.0, 3.0, 5.0, 11, "A", 1, 1),
        (time_at(900), *[4.0] * 4, 9, "A", 0, 1),
    ]
    assert_rows(run(suppliers.splice_supplier_bars, ticks, files=files), expected)


def test_deduplication_keeps_lowest_sequence_number(run):
    ticks = [
        tick(3, 0, 2.0, bid=math.nan),
        tick(2, 0, 3.0),
        tick(1, 0, 2.0, bid=math.nan),
    ]
    ticks += [tick(4, 0, 3.0, feed="F"), *[tick(5, 300, 1.0, None, volume=None)] * 2]
    expected = [
        (time_at(0), 2.0, 3.0, 2.0, 2.0, 3, "A", 1),
        (time_at(300), *[1.0] * 4, 1, None, 1),
    ]
    assert_rows(run(cleaning.deduplicated_bars, ticks), expected)


def test_symbol_variants_normalize_to_canonical_symbol(run):
    symbol_variants = ["ａ／Ｂ", "AB", " a/b ", "A-B", "A\tB", None]
    ticks = [
        tick(seq, 0, seq + 1.0, symbol) for seq, symbol in enumerate(symbol_variants)
    ]
    actual = run(cleaning.canonical_symbol_bars, ticks, [("AB", "major", "A", "B")])
    assert_rows(actual, [(time_at(0), 1.0, 3.0, 1.0, 1.0, 3, "AB", 2)])


def test_bars_are_epoch_aligned_at_every_resolution(run):
    ticks = [
        tick(3, 900 - MICROSECOND, 1.0, None),
        tick(2, 900, 3.0, None),
        tick(1, 900, 2.0, None),
    ]
    first_bar = (1.0, 1.0, 1.0, 1.0, 1, None)
    second_bar = (2.0, 3.0, 2.0, 2.0, 2, None)
    expected = [
        (interval, time_at(900 - interval), *first_bar) for interval in (60, 300, 900)
    ]
    expected += [(interval, time_at(900), *second_bar) for interval in (60, 300, 900)]
    window_starts = {3_600: time_at(0), DAY: time_at(0), 7 * DAY: time_at(-3 * DAY)}
    expected += [
        (interval, start, 1.0, 3.0, 1.0, 2.0, 3, None)
        for interval, start in window_starts.items()
    ]
    assert_rows(run(rollups.bar_ladder, ticks), expected)


def test_calendar_bars_start_on_monday_and_first_of_month(run):
    offsets = [-9 * DAY - MICROSECOND, -9 * DAY, DAY - MICROSECOND, DAY, DAY]
    ticks = [tick(seq, offset, seq + 1.0, None) for seq, offset in enumerate(offsets)]
    expected = [
        ("month", date(2024, 2, 1), 1.0, 1.0, 1.0, 1.0, 1, None, 1),
        ("month", date(2024, 3, 1), 2.0, 5.0, 2.0, 4.0, 4, None, 3),
        ("week", date(2024, 2, 26), 1.0, 2.0, 1.0, 2.0, 2, None, 2),
        ("week", date(2024, 3, 4), 3.0, 3.0, 3.0, 3.0, 1, None, 1),
        ("week", MONDAY, 4.0, 5.0, 4.0, 4.0, 2, None, 1),
    ]
    assert_rows(run(rollups.calendar_bars, ticks), expected)


def test_tick_contributes_to_each_valid_price_side(run):
    ticks = [tick(1, 0, None, None, bid=7.0), tick(2, 0, 2.0, None, bid=4.0)]
    ticks.append(tick(3, 300 - MICROSECOND, 5.0, None, bid=math.inf))
    expected = [
        ("ask", time_at(0), 2.0, 5.0, 2.0, 5.0, 2, None),
        ("bid", time_at(0), 7.0, 7.0, 4.0, 7.0, 2, None),
        ("mid", time_at(0), 3.0, 3.0, 3.0, 3.0, 1, None),
    ]
    assert_rows(run(bars.bars_by_price_side, ticks), expected)


def test_rolling_bands_use_full_twenty_bar_sliding_window(run):
    ticks = [
        tick(bar_index, bar_index * DAY, [2.0, 4.0][bar_index % 2])
        for bar_index in range(21)
    ]
    ticks += [tick(30, 0, 9.0), tick(31, 0, 1.0, None), tick(32, 5, -1.0)]
    expected = [
        (time_at(bar_index * DAY), "A", [2.0, 4.0][bar_index % 2], *[None] * 5)
        for bar_index in range(19)
    ]
    expected.append((time_at(19 * DAY), "A", 4.0, 3.0, 5.0, 1.0, 9.0, 2.0))
    expected.append((time_at(20 * DAY), "A", 2.0, 3.0, 5.0, 1.0, 4.0, 2.0))
    assert_rows(run(indicators.rolling_bar_bands, ticks), expected, 1e-12)


def test_realized_volatility_excludes_overnight_returns(run):
    log_prices = [(0, 0), (0, 2), (900, 3), (DAY - MICROSECOND, -1), (DAY, 9)]
    ticks = [
        tick(seq, offset, math.exp(log_price))
        for seq, (offset, log_price) in enumerate(log_prices)
    ]
    actual = run(indicators.daily_realized_volatility, [*ticks, tick(9, 0, 1.0, None)])
    expected = [("A", SUNDAY, 3, 5.0, math.log(2) ** -0.5), ("A", MONDAY, 1, None, 0.0)]
    assert_rows(actual, expected, 1e-12)


def test_top_movers_rank_by_absolute_return_then_symbol(run):
    closes = {
        "a": 6.0,
        "B": 2.0,
        "C": 1.0,
        "D": 5.0,
        "E": 4.5,
        "F": 4.0,
        "G": 4.0,
        "X": 40.0,
    }
    ticks = [tick(0, 0, 4.0, symbol) for symbol in closes] + [
        tick(2, DAY - MICROSECOND, 99.0, "F")
    ]
    ticks += [
        tick(1, DAY - MICROSECOND, close, symbol) for symbol, close in closes.items()
    ]
    instruments = [
        (symbol, "metal" if symbol == "G" else "major", "P", "Q")
        for symbol in "aBCDEFG"
    ]
    ranking = enumerate(zip("CBaDE", [-0.75, -0.5, 0.5, 0.25, 0.125]), 1)
    expected = [
        (SUNDAY, "major", rank, symbol, 4.0, closes[symbol], change)
        for rank, (symbol, change) in ranking
    ]
    expected.append((SUNDAY, "metal", 1, "G", 4.0, 4.0, 0.0))
    assert_rows(run(indicators.daily_top_movers, ticks, instruments), expected)


def test_intraday_profile_aggregates_by_hour_across_dates(run):
    log_prices = [
        (0, 0),
        (1, 1),
        (DAY + 3_300, 0),
        (DAY + 3_600 - MICROSECOND, 4),
        (DAY + 3_600, 7),
    ]
    ticks = [
        tick(seq, offset, math.exp(log_price))
        for seq, (offset, log_price) in enumerate(log_prices)
    ]
    actual = run(
        indicators.intraday_activity_profile,
        [*ticks, *ticks[:3], tick(9, 0, 1.0, None)],
    )
    assert_rows(
        actual, [("A", 0, 2, 2, 7, 0.875, 2.5), ("A", 1, 1, 1, 1, 0.125, 0.0)], 1e-12
    )


def test_asof_join_matches_last_bar_closed_at_or_before_tick(run):
    ticks = [
        tick(2, 300 - MICROSECOND, 3.0),
        tick(1, 300 - MICROSECOND, 2.0),
        *[tick(3, 300, 5.0)] * 2,
    ]
    ticks += [tick(4, 9 * DAY, 6.0), tick(5, 600, 1.0, None)]
    expected = [
        (1, "A", time_at(300 - MICROSECOND), 2.0, *[None] * 4),
        (2, "A", time_at(300 - MICROSECOND), 3.0, *[None] * 4),
        (3, "A", time_at(300), 5.0, time_at(0), 3.0, 2.0, 2.0),
        (4, "A", time_at(9 * DAY), 6.0, time_at(300), 5.0, 5.0, 5.0),
    ]
    assert_rows(run(quotes.ticks_with_last_closed_bar, ticks), expected)


def test_point_in_time_bars_exclude_later_loads(run):
    ticks = [tick(2, 5, 2.0, None), tick(1, 5, 3.0, None, load_date=TUESDAY)]
    expected = [
        (time_at(0), 2.0, 2.0, 2.0, 2.0, 1, None, SUNDAY, TUESDAY),
        (time_at(0), 3.0, 3.0, 2.0, 3.0, 2, None, TUESDAY, None),
    ]
    assert_rows(run(lateness.point_in_time_bars, ticks), expected)


def test_triangular_rate_gaps_require_bars_for_both_legs(run):
    instruments = [
        (symbol, "major", symbol[0], symbol[1:]) for symbol in ("AB", "AORV", "BORV")
    ]
    ticks = [
        tick(1, 0, 6.0, "AORV"),
        tick(2, 300 - MICROSECOND, 3.0, "BORV"),
        tick(4, 1, 9.0, "AB"),
    ]
    ticks += [tick(3, 1, 2.5, "AB"), tick(5, 300, 2.0, "AB"), tick(6, 300, 6.0, "AORV")]
    assert_rows(
        run(markets.triangular_rate_gaps, ticks, instruments),
        [(time_at(0), "AB", 2.5, 2.0, 0.25)],
    )


def test_tick_direction_uses_previous_tick_across_bar_boundaries(run):
    ticks = [
        tick(2, 0, 3.0),
        tick(1, 0, 2.0),
        *[tick(3, 300, 1.0)] * 2,
        tick(4, 301, 1.0),
    ]
    expected = [
        (time_at(0), 2.0, 3.0, 2.0, 2.0, 2, "A", 1, 0),
        (time_at(300), *[1.0] * 4, 2, "A", 0, 1),
    ]
    assert_rows(
        run(quotes.tick_direction_bars, [*ticks, tick(5, 0, 1.0, None)]), expected
    )


def test_late_ticks_are_dropped_by_per_load_watermark_across_feeds(run):
    ticks = [
        tick(1, 0, 1.0),
        tick(2, 360, 1.0, feed=None),
        tick(3, 300 - MICROSECOND, 1.0),
    ]
    ticks += [tick(4, 300, 1.0), tick(5, 0, 1.0, load_date=MONDAY)]
    actual = run(
        lambda spark, data_dir: closing_losses(read_ticks(spark, data_dir), [60, 61]),
        ticks,
    )
    assert_rows(
        actual, [("f", 4, 60, 1), ("f", 4, 61, 0), (None, 1, 60, 0), (None, 1, 61, 0)]
    )
