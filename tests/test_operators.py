"""Edge-case tests for individual operators with hand-computed results."""

import math
from datetime import date
from itertools import combinations

import pytest

from tests.helpers import EPOCH, assert_rows, time_at, make_df, tick
from tickloom import schemas
from tickloom.operators import (
    activity_bars,
    cleaning,
    indicators,
    quotes,
    reports,
    rollups,
)
from tickloom.operators.currencies import compute_cross_rates
from tickloom.operators.resample import build_price_bars
from tickloom.operators.thinning import thin

HOUR = 3_600


def make_ticks_df(spark, *pairs):
    """Build a single-symbol tick DataFrame from (seconds, ask) pairs in capture order."""
    return make_df(spark, [tick(seq, *pair) for seq, pair in enumerate(pairs)])


def make_bars_from_closes(spark, *closes):
    return build_price_bars(
        make_ticks_df(spark, *((300 * i, ask) for i, ask in enumerate(closes)))
    )


def test_gap_of_exactly_one_minute_continues_burst(spark):
    bursts = activity_bars.by_burst(
        make_ticks_df(spark, (-30, 1.0), (30, 2.0), (90.000001, 3.0))
    )
    assert_rows(
        bursts.select("open_ts", "volume"), [(time_at(-30), 2), (time_at(90.000001), 1)]
    )


def test_large_quote_skips_size_bar_numbers(spark):
    sizes = [249.995, 600.0, None, 1.0]
    ticks = make_df(
        spark, [tick(seq, seq, 1.0, volume=size) for seq, size in enumerate(sizes)]
    )
    bars = activity_bars.by_quoted_size(ticks).select("bar_no", "size_hundredths")
    assert_rows(bars, [(0, 25_000), (1, 60_000), (3, 100)])


def test_trading_day_boundary_follows_dst(spark):
    new_york_instrument = ("A", "major", "A", "B", "America/New_York", 17 * 60)
    instruments = make_df(spark, [new_york_instrument], schemas.INSTRUMENTS)
    ticks = make_ticks_df(
        spark, (-2 * HOUR - 1, 1.0), (-2 * HOUR, 2.0), (21 * HOUR, 3.0)
    )
    daily_bars = rollups.build_trading_day_bars(ticks, instruments).select(
        "trading_day", "open"
    )
    assert_rows(
        daily_bars,
        [(date(2024, 3, 9), 1.0), (date(2024, 3, 10), 2.0), (date(2024, 3, 11), 3.0)],
    )


def test_does_not_fill_gaps_across_midnight(spark):
    bars = build_price_bars(make_ticks_df(spark, (-900, 1.0), (300, 2.0), (900, 3.0)))
    filled = rollups.fill_gaps(bars, 300, "symbol").filter("filled")
    assert_rows(filled, [(time_at(600), 2.0, 2.0, 2.0, 2.0, 0, "A", True)])


def test_window_with_only_spikes_yields_empty_bar(spark):
    bars = cleaning.bars_without_spikes(
        make_ticks_df(spark, (0, 1.0), (300, 9.0), (600, 1.0))
    )
    assert_rows(
        bars.filter("spikes > 0"), [(time_at(300), None, None, None, None, 0, "A", 1)]
    )


def test_time_weighting_uses_first_ask_on_timestamp_tie(spark):
    bars = quotes.weighted_prices(
        make_ticks_df(spark, (100, 1.0), (100, 9.0), (250, 5.0))
    )
    assert_rows(bars, [(time_at(0), "A", 3, 3.0, 5.0, 2.0)])


def test_quote_expires_after_exactly_five_minutes(spark):
    rows = [
        tick(1, -0.000001, 1.0, feed="gone"),
        tick(2, 0, 2.0, feed="old"),
        tick(3, 240, 3.0),
    ]
    snapshots = quotes.best_quotes(make_df(spark, rows)).select(
        "timestamp", "ask_feed", "feeds"
    )
    assert_rows(
        snapshots,
        [(time_at(-60), "gone", 1), (time_at(0), "gone", 2), (time_at(240), "old", 2)],
    )


@pytest.mark.parametrize("valid_minutes", [1, 5, 150])
def test_quote_expiry_is_consistent_around_epoch(spark, valid_minutes):
    epoch_offset = (EPOCH - time_at(0)).total_seconds()
    steps = {"a": 2, "b": 3, "c": 7, "d": 170}
    minutes_by_feed = {feed: range(-200, 200, step) for feed, step in steps.items()}
    events = [
        (minute, feed)
        for feed, minutes in minutes_by_feed.items()
        for minute in minutes
    ]
    rows = [
        tick(
            seq,
            epoch_offset + 60 * minute,
            500.0 + minute,
            feed=feed,
            bid=400.0 + minute,
        )
        for seq, (minute, feed) in enumerate(events)
    ]
    expected = []
    for now in {minute for minute, _ in events}:
        active = {
            feed: minute
            for minute, feed in events
            if now - valid_minutes < minute <= now
        }
        newest_feed = max(active, key=active.get)
        oldest_feed = min(active, key=active.get)
        best_quote = (
            400.0 + active[newest_feed],
            newest_feed,
            500.0 + active[oldest_feed],
            oldest_feed,
        )
        expected.append(
            (time_at(epoch_offset + 60 * now), "A", *best_quote, len(active))
        )
    assert_rows(
        quotes.best_quotes(make_df(spark, rows), 60, 60 * valid_minutes), expected
    )


def test_active_quote_uses_lowest_sequence_on_timestamp_tie(spark):
    seq_numbers = [
        -(2**63),
        -(2**37) - 1,
        -(2**37),
        -1,
        0,
        1,
        2**37 - 1,
        2**37,
        2**63 - 1,
    ]
    rows, expected = [], []
    for low, high in combinations(seq_numbers, 2):
        tied_symbol = f"tied {low} {high}"
        later_symbol = f"later {low} {high}"
        rows += [tick(high, 0, 2.0, tied_symbol), tick(low, 0, 1.0, tied_symbol)]
        rows += [tick(high, 1, 3.0, later_symbol), tick(low, 0, 4.0, later_symbol)]
        expected += [(tied_symbol, 1.0), (later_symbol, 3.0)]
    assert_rows(
        quotes.best_quotes(make_df(spark, rows)).select("symbol", "best_ask"), expected
    )


def test_invalid_and_duplicate_ticks_do_not_replace_active_quote(spark):
    rows = [
        tick(1, 0, 2.0),
        tick(2, 1, 3.0, "", feed=""),
        tick(3, 60, 9.0, feed="g"),
        tick(4, 61, 1.0, None),
        tick(5, 62, 1.0, feed=None),
        tick(6, 63, 1.0, bid=None),
        tick(7, 64, math.nan),
        tick(8, 120, 0.0),
        tick(9, None, 1.0),
        tick(None, 65, 1.0),
    ]
    expected = [
        (time_at(0), "", 1.0, "", 3.0, "", 1),
        (time_at(0), "A", 1.0, "f", 2.0, "f", 1),
        (time_at(60), "A", 1.0, "f", 2.0, "f", 2),
    ]
    assert_rows(quotes.best_quotes(make_df(spark, rows * 2)), expected)


def test_exchange_rate_is_valid_for_five_minutes_inclusive(spark):
    pairs = [
        ("AH", "major", "A", "H", None, None),
        ("BA", "minor", "B", "A", None, None),
    ]
    cross_ticks = [
        tick(seq, seconds, 1.0, "BA")
        for seq, seconds in enumerate([-61, -60, 240, 240.000001])
    ]
    ticks = make_df(
        spark, [*cross_ticks, tick(8, -60, 2.0, "AH"), tick(9, -60, 7.0, "AH")]
    )
    bars = compute_cross_rates(ticks, make_df(spark, pairs, schemas.INSTRUMENTS), "H")
    assert_rows(
        bars.select("timestamp", "close", "volume"),
        [(time_at(-300), 2.0, 1), (time_at(0), 2.0, 1)],
    )


def test_max_drawdown_uses_earliest_peak_and_trough_on_tie(spark):
    drawdowns = reports.deepest_drawdowns(
        make_bars_from_closes(spark, 1.0, 4.0, 4.0, 2.0, 2.0, 4.0, 2.0)
    )
    assert_rows(drawdowns, [("A", 0.5, time_at(300), time_at(900), time_at(1_500))])


def test_rsi_is_null_until_close_changes(spark):
    df = indicators.compute_smoothed_indicators(
        make_bars_from_closes(spark, 1.0, 1.0, 2.0, 2.0)
    )
    assert [row.rsi_14 for row in df.orderBy("timestamp").collect()] == [
        None,
        None,
        100,
        100,
    ]


@pytest.mark.parametrize(
    "operator, setting",
    [
        (activity_bars.by_burst, 0),
        (activity_bars.by_tick_count, 0),
        (activity_bars.by_quoted_size, 0.001),
        (activity_bars.by_price_range, 1),
        (rollups.calendar, ["fortnight"]),
        (quotes.best_quotes, 7),
        (thin, 1),
    ],
)
def test_rejects_invalid_operator_settings(spark, operator, setting):
    with pytest.raises(ValueError):
        operator(make_df(spark, []), setting)
