"""Tests for maintaining stored bars across reruns, interruptions, late data and corrections."""

import math
from datetime import date

import pytest

from tests.helpers import assert_rows, time_at, make_df, stopping_before_commit, tick
from tickloom import resample, schemas
from tickloom.jobs.history import BarHistory
from tickloom.jobs.loads import IncrementalBars
from tickloom.operators.ticks import is_late
from tickloom.sources.tables import read_ticks


def test_loads_apply_exactly_once_across_failures_and_reruns(
    spark, odd_market, tmp_path
):
    ticks = read_ticks(spark, odd_market)
    initial_loads = IncrementalBars(spark, tmp_path).apply(ticks, most_loads=2)
    assert initial_loads == [date(2024, 3, 8), date(2024, 3, 9)]
    with stopping_before_commit():
        IncrementalBars(spark, tmp_path).apply(ticks)

    table = IncrementalBars(spark, tmp_path)
    assert table.applied_loads == initial_loads
    assert table.apply(ticks)[0] == date(2024, 3, 10)
    assert table.apply(ticks) == []
    assert_rows(
        table.read().drop("first_load", "last_load"), resample(ticks, 300, "symbol")
    )


def test_load_without_usable_ticks_is_marked_applied(spark, tmp_path):
    ticks = make_df(spark, [tick(1, None, 1.0)])
    table = IncrementalBars(spark, tmp_path)
    assert table.apply(ticks) == table.applied_loads == [date(2024, 3, 10)]


@pytest.mark.parametrize("seconds", [300, 7_000, 604_800])
def test_backfill_adds_late_ticks_and_is_idempotent(
    spark, odd_market, tmp_path, seconds
):
    ticks = read_ticks(spark, odd_market)
    history = BarHistory(spark, tmp_path, seconds)
    history.build(ticks.filter(~is_late()))
    for _ in range(2):
        history.backfill(ticks)
        assert_rows(history.read(), resample(ticks, seconds, "symbol"))


def test_backfill_rewrites_only_partitions_with_late_ticks(spark, tmp_path):
    on_time_ticks = [tick(1, -60, 1.0, load_date=date(2024, 3, 9)), tick(2, 60, 2.0)]
    history = BarHistory(spark, tmp_path)
    history.build(make_df(spark, on_time_ticks))
    changed_bars = history.backfill(make_df(spark, [*on_time_ticks, tick(3, -30, 3.0)]))
    assert_rows(changed_bars, [(time_at(-300), 1.0, 3.0, 1.0, 3.0, 2, "A", 1.0, 1)])
    written_partitions = sorted(
        partition_dir.name for partition_dir in tmp_path.glob("data/*/day=*")
    )
    assert written_partitions == ["day=2024-03-09", "day=2024-03-09", "day=2024-03-10"]


def test_corrections_update_insert_and_delete_bars(spark, tmp_path):
    rows = [
        tick(1, 0, 1.0),
        tick(2, 1, 9.0),
        tick(3, 300, math.nan, None),
        tick(4, 86_400, 4.0),
    ]
    ticks = make_df(spark, [*rows, tick(5, 600, 5.0, None)])
    corrections = [
        (1, 2, "cancel", None, None, time_at(0)),
        (2, 2, "amend", 2.0, None, time_at(0)),
        (3, 3, "amend", 3.0, None, time_at(0)),
        (4, 4, "cancel", None, None, time_at(9)),
        (5, 4, "amend", 7.0, None, time_at(0)),
        (6, 99, "cancel", None, None, time_at(0)),
    ]
    expected = [
        (time_at(0), 1.0, 2.0, 1.0, 2.0, 2, "A"),
        (time_at(300), 3.0, 3.0, 3.0, 3.0, 1, None),
        (time_at(600), 5.0, 5.0, 5.0, 5.0, 1, None),
    ]
    history = BarHistory(spark, tmp_path)
    history.build(ticks)
    for _ in range(2):
        history.restate(ticks, make_df(spark, corrections, schemas.CORRECTIONS))
        assert_rows(history.read(), expected)


def test_restate_aggregates_only_ticks_in_affected_bars(spark, tmp_path, monkeypatch):
    ticks = make_df(
        spark, [tick(seq, 30 * seq, 1.0, "AB"[seq % 2]) for seq in range(500)]
    )
    history = BarHistory(spark, tmp_path)
    aggregated_seqs = []
    history.build(ticks)

    def spy_resample(df, *args):
        aggregated_seqs.extend(row.seq for row in df.collect())
        return resample(df, *args)

    monkeypatch.setattr("tickloom.jobs.history.resample", spy_resample)
    correction = (1, 14, "cancel", None, None, time_at(0))
    history.restate(ticks, make_df(spark, [correction], schemas.CORRECTIONS))
    assert sorted(aggregated_seqs) == [10, 12, 14, 16, 18]
    assert_rows(history.read(), resample(ticks.filter("seq <> 14"), 300, "symbol"))
