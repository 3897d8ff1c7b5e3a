"""Property tests for OHLCV bar aggregation."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_rows, time_at, make_df, tick
from tickloom import TickColumns, rebucket, resample, resample_windows
from tickloom.operators import rollups
from tickloom.operators.ohlcv import merge_bars, build_partial_bars
from tickloom.operators.ticks import filter_usable_ticks
from tickloom.schemas import BAR_FIELDS
from tickloom.sources.tables import read_ticks

ticks_with_ties = st.lists(
    st.builds(
        tick,
        seq=st.integers(-(2**63), 2**63 - 1) | st.integers(2**34 - 5, 2**34 + 5),
        seconds=st.sampled_from(
            [None, 0, 0.5, 299.999999, 300, -1e-6, -1_710_028_800.25]
        ),
        ask=st.none() | st.floats(),
        symbol=st.sampled_from(["A", None]),
    ),
    max_size=40,
    unique_by=lambda row: row["seq"],
)


@settings(max_examples=30, deadline=None, database=None, derandomize=True)
@given(rows=ticks_with_ties, seconds=st.sampled_from([1e-6, 0.5, 7, 300, 604_800, 1e9]))
def test_resample_matches_reference_implementation(spark, rows, seconds):
    rows = rows + rows[:3]
    assert_rows(
        resample(make_df(spark, rows), seconds, "symbol"),
        brute_force.build_bars(rows, seconds),
    )


@pytest.mark.parametrize("seconds", [0.5, 7, 604_800])
def test_resample_windows_matches_resample_on_shuffled_input(
    spark, odd_market, seconds
):
    ticks = read_ticks(spark, odd_market)
    shuffled = ticks.repartition(13).sortWithinPartitions(F.hash("seq"))
    assert_rows(
        resample_windows(shuffled, seconds, "symbol"),
        resample(ticks, seconds, "symbol"),
    )


def test_partial_bar_merge_is_associative(spark, odd_market):
    ticks = filter_usable_ticks(read_ticks(spark, odd_market))
    partial_bars = build_partial_bars(ticks, 3_600, ["symbol", "feed", "load_date"])
    for group_col in ("feed", "load_date"):
        intermediate_bars = merge_bars(partial_bars, ["timestamp", "symbol", group_col])
        merged = merge_bars(intermediate_bars, ["timestamp", "symbol"]).select(
            *BAR_FIELDS, "symbol"
        )
        assert_rows(merged, resample(ticks, 3_600, "symbol"))


def test_rebucket_matches_direct_resample(spark, odd_market):
    ticks = read_ticks(spark, odd_market)
    keys = ["symbol", "feed"]
    fine_bars = resample(ticks, 300, keys)
    assert_rows(rebucket(fine_bars, 300, 3_600, keys), resample(ticks, 3_600, keys))


def test_lowest_price_breaks_ties_without_sequence_column(spark):
    ticks = make_df(
        spark,
        [(time_at(0), 3), (time_at(0), 2), (time_at(9), 5), (time_at(9), 4)],
        "t timestamp_ntz, p int",
    )
    bars = resample(ticks, columns=TickColumns(time="t", price="p", sequence=None))
    assert_rows(bars, [(time_at(0), 2.0, 5.0, 2.0, 4.0, 4)])


@pytest.mark.parametrize(
    "seconds, ask", [(None, 1.0), (1, None), (1, math.nan), (1, -math.inf)]
)
def test_strict_mode_raises_on_unusable_tick(spark, tmp_path, seconds, ask):
    make_df(spark, [tick(1, 0, 1.0), tick(2, seconds, ask)]).write.parquet(
        str(tmp_path / "ticks")
    )
    ticks = spark.read.parquet(str(tmp_path / "ticks"))
    expected = [(time_at(0), 1.0, 1.0, 1.0, 1.0, 1)]
    assert_rows(resample(ticks), expected)
    assert_rows(resample(ticks.filter("seq = 1"), strict=True), expected)
    with pytest.raises(Exception, match="Unusable tick"):
        resample(ticks, strict=True).count()


def test_sliding_window_allows_duration_not_multiple_of_slide(spark):
    bars = rollups.build_sliding_bars(
        make_df(spark, [tick(1, 0, 1.0), tick(2, 50, 2.0)]), 50, 20
    )
    expected = [
        (time_at(-40), 1.0),
        (time_at(-20), 1.0),
        (time_at(0), 1.0),
        (time_at(20), 2.0),
        (time_at(40), 2.0),
    ]
    assert_rows(bars.select("window_start", "close"), expected)
