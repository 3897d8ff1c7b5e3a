"""Tests for streaming jobs across micro-batches, restarts, replays and failures."""

import gzip
import math
import os
import random
from datetime import datetime
from itertools import pairwise
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    time_at,
    make_df,
    stopping_before_commit,
    tick,
)
from tickloom import TickColumns, schemas
from tickloom.sources.lines import LINE_ORDER_SCHEMA, watch_files
from tickloom.streaming import changes
from tickloom.streaming.bars import FinalizedBarsJob, LiveBarsJob, ResampledBarsJob
from tickloom.streaming.job import watch_ticks
from tickloom.streaming.monitors import BreakoutAlertsJob, QuoteGapsJob
from tickloom.streaming.quotes import LatestQuotesJob, QuoteArchiveJob


class Feed:
    """Test harness that writes one input file at a time and restarts the job to process it."""

    def __init__(self, spark, base_dir, job_type, read_stream=watch_ticks, **settings):
        self._inbox = base_dir / "inbox"
        self._inbox.mkdir()
        self._watch = lambda: read_stream(spark, self._inbox)
        self.job = lambda: job_type(spark, base_dir / "job", **settings)

    def ticks(self, *rows):
        file_name = f"{len(list(self._inbox.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, schemas.TICKS), self._inbox / file_name)
        return self.resume()

    def lines(self, file_name, *lines):
        (self._inbox / file_name).write_text("\n".join(lines))
        return self.resume()

    def resume(self):
        self.job().start(self._watch()).awaitTermination()
        return self.job().read()


def finite_or_none(value):
    return value if brute_force.is_finite(value) else None


def archived(ticks):
    get_key = itemgetter("symbol", "feed", "ts", "ask")
    valid_ticks = brute_force.filter_valid_ticks(ticks)
    return list(
        {
            (*get_key(row), finite_or_none(row["bid"]), finite_or_none(row["volume"]))
            for row in valid_ticks
        }
    )


def latest(ticks):
    ticks_by_key = brute_force.group_by(
        brute_force.filter_valid_ticks(ticks), lambda row: (row["symbol"], row["feed"])
    )
    result = []
    for key, rows in ticks_by_key.items():
        last = max(rows, key=lambda row: row["ts"])
        result.append(
            (
                *key,
                last["seq"],
                last["ts"],
                last["ask"],
                finite_or_none(last["bid"]),
                len(rows),
            )
        )
    return result


def gaps(ticks):
    ticks_by_symbol = brute_force.group_by(
        brute_force.filter_valid_ticks(ticks), lambda row: row["symbol"]
    )
    return [
        (symbol, prev["ts"], curr["ts"], round(gap_seconds * 1e6))
        for symbol, rows in ticks_by_symbol.items()
        for prev, curr in pairwise(rows)
        if symbol is not None
        and (gap_seconds := (curr["ts"] - prev["ts"]).total_seconds()) > 1_800
    ]


def alerts(ticks):
    result = []
    for symbol, bars in brute_force.build_bars_by_symbol(ticks).items():
        for start, _, _, _, close, *_ in bars:
            lookback_bars = [
                bar for bar in bars if 300 <= (start - bar[0]).total_seconds() <= 3_600
            ]
            if len(lookback_bars) >= 3:
                high = max(bar[2] for bar in lookback_bars)
                low = min(bar[3] for bar in lookback_bars)
                if close > high:
                    result.append((start, symbol, "up", close, high))
                elif close < low:
                    result.append((start, symbol, "down", close, low))
    return result


@pytest.mark.parametrize(
    "job_type, expected",
    [
        (QuoteArchiveJob, archived),
        (LatestQuotesJob, latest),
        (QuoteGapsJob, gaps),
        (BreakoutAlertsJob, alerts),
    ],
)
@pytest.mark.parametrize("in_time_order", [False, True])
def test_output_matches_reference_after_each_batch(
    spark, odd_market, tmp_path, job_type, expected, in_time_order
):
    ticks = list(brute_force.table(odd_market, "ticks"))
    random.Random(1).shuffle(ticks)
    if in_time_order:
        ticks.sort(key=lambda row: row["ts"] or datetime.min)
    feed = Feed(spark, tmp_path, job_type)
    batch_size = len(ticks) // 3 + 1
    assert_rows(feed.ticks(tick(0, None, None)), [])
    assert_rows(feed.ticks(*ticks[:batch_size]), expected(ticks[:batch_size]))
    with stopping_before_commit():
        feed.ticks(*ticks[batch_size : 2 * batch_size])
    assert_rows(feed.resume(), expected(ticks[: 2 * batch_size]))
    assert_rows(feed.ticks(*ticks[2 * batch_size :]), expected(ticks))
    assert expected(ticks)


@pytest.mark.parametrize(
    "job_type, expected",
    [(QuoteArchiveJob, archived), (QuoteGapsJob, gaps), (BreakoutAlertsJob, alerts)],
)
def test_batch_replay_is_idempotent(spark, odd_market, tmp_path, job_type, expected):
    ticks = brute_force.table(odd_market, "ticks")
    for _ in range(2):
        job = job_type(spark, tmp_path)
        job.apply(make_df(spark, ticks), batch_id=0)
        assert_rows(job.read(), expected(ticks))


def test_quote_archive_scans_source_once_per_batch(spark, tmp_path):
    for file_index in range(3):
        rows = [
            tick(seq, seq, 1.0) for seq in range(5 * file_index, 5 * file_index + 10)
        ]
        pq.write_table(
            make_arrow_table(rows, schemas.TICKS), tmp_path / f"{file_index}.parquet"
        )
    job = QuoteArchiveJob(spark, tmp_path / "_job")
    query = job.start(watch_ticks(spark, tmp_path, files_per_batch=1))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [10, 10, 10]
    assert job.read().count() == 20


@pytest.mark.parametrize("earlier", [[], [tick(9, 0, 9.0)]], ids=["empty", "filled"])
def test_quote_archive_deduplicates_edge_case_quotes(spark, tmp_path, earlier):
    rows = [
        tick(1, 0, 1.0, None, feed=None, bid=None, volume=math.inf),
        tick(2, 0, 1.0, None, feed=None, bid=math.nan, volume=None),
        tick(3, 0, 1.0, "", feed="", bid=None, volume=None),
        tick(4, 0, -0.0),
        tick(5, 0, 0.0),
        tick(6, 0, math.nan),
        tick(7, None, 1.0),
    ]
    job = QuoteArchiveJob(spark, tmp_path)
    for batch_id, batch in enumerate([earlier, rows * 2, [], rows]):
        job.apply(make_df(spark, batch), batch_id)
    expected = [(name, name, time_at(0), 1.0, None, None) for name in (None, "")]
    assert_rows(
        job.read(),
        [*archived(earlier), *expected, ("A", "f", time_at(0), 0.0, 1.0, 1.0)],
    )


def test_job_rejects_batch_id_reset_after_checkpoint_loss(spark, tmp_path):
    ticks = make_df(spark, [tick(1, 0, 1.0)])
    BreakoutAlertsJob(spark, tmp_path).apply(ticks, batch_id=5)
    with pytest.raises(ValueError, match="progress has been lost"):
        BreakoutAlertsJob(spark, tmp_path).apply(ticks, batch_id=0)


def test_finalized_bars_are_emitted_once_on_window_close(spark, tmp_path):
    feed = Feed(spark, tmp_path, FinalizedBarsJob)
    first_bar = (time_at(0), 3.0, 3.0, 1.0, 1.0, 2, "A")
    second_bar = (time_at(300), 2.0, 4.0, 2.0, 4.0, 2, "A")
    assert_rows(feed.ticks(tick(1, 60, 1.0), tick(2, 330, 2.0)), [])
    assert_rows(feed.ticks(tick(3, 10, 3.0), tick(4, 420, 4.0)), [first_bar])
    assert_rows(
        feed.ticks(tick(5, 120, 9.0), tick(6, 1_800, 5.0)), [first_bar, second_bar]
    )


def test_finalized_bars_support_no_instrument_key_and_custom_price_column(
    spark, tmp_path
):
    feed = Feed(
        spark,
        tmp_path,
        FinalizedBarsJob,
        instrument=None,
        columns=TickColumns(price="bid"),
    )
    rows = [
        tick(1, 0, None, "A", bid=2.0),
        tick(2, 1, 9.0, "B", bid=3.0),
        tick(3, 360, 9.0),
    ]
    assert_rows(feed.ticks(*rows), [(time_at(0), 2.0, 3.0, 2.0, 3.0, 2)])


def test_pre_epoch_bar_is_finalized_exactly_at_watermark(spark, tmp_path):
    epoch_offset = (datetime(1970, 1, 1) - time_at(0)).total_seconds()
    batches = [
        [
            tick(1, epoch_offset - 900, 1.0),
            tick(2, epoch_offset - 540.000001, 2.0),
            tick(3, 0, None),
        ],
        [tick(4, epoch_offset - 700, 4.0), tick(5, epoch_offset - 540, 5.0)],
        [tick(6, epoch_offset - 650, 6.0)],
    ]
    for file_index, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(rows, schemas.TICKS), tmp_path / f"{file_index}.parquet"
        )
        os.utime(tmp_path / f"{file_index}.parquet", (file_index + 1, file_index + 1))
    job = FinalizedBarsJob(spark, tmp_path / "_job")
    job.start(watch_ticks(spark, tmp_path, files_per_batch=1)).awaitTermination()
    assert_rows(
        job.read(), [(datetime(1969, 12, 31, 23, 45), 1.0, 4.0, 1.0, 4.0, 2, "A")]
    )


def test_late_ticks_split_and_close_gaps(spark, tmp_path):
    feed = Feed(spark, tmp_path, QuoteGapsJob)
    assert feed.ticks(tick(1, -1_800, 1.0), tick(2, 3_600, 1.0)).count() == 1
    assert_rows(
        feed.ticks(tick(3, 0, 1.0)), [("A", time_at(0), time_at(3_600), 3_600_000_000)]
    )
    assert_rows(feed.ticks(tick(4, 1_800, 1.0)), [])


def test_late_tick_retracts_next_day_alert(spark, tmp_path):
    feed = Feed(spark, tmp_path, BreakoutAlertsJob)
    baseline_ticks = [tick(bars_ago, -300 * bars_ago, 1.0) for bars_ago in (1, 2, 12)]
    assert_rows(
        feed.ticks(*baseline_ticks, tick(20, 0, 2.0)),
        [(time_at(0), "A", "up", 2.0, 1.0)],
    )
    with stopping_before_commit(after=1):
        feed.ticks(tick(21, -3_599, 2.0))
    assert_rows(feed.resume(), [])


def test_live_bars_accept_out_of_order_files_and_quarantine_malformed_lines(
    spark, tmp_path
):
    feed = Feed(
        spark,
        tmp_path,
        LiveBarsJob,
        watch_files,
        file_type="csv",
        instrument_field=None,
    )
    bars = feed.lines("b", "20240310 0000000,2,1,0", "20240310 0000000,1,1,0", "oops")
    assert_rows(bars, [(time_at(0), 2.0, 2.0, 1.0, 2.0, 2)])
    with stopping_before_commit():
        feed.lines("a", "", "20240310 0000000,3,1,0")
    assert_rows(feed.resume(), [(time_at(0), 3.0, 3.0, 1.0, 3.0, 3)])
    quarantined = feed.job().quarantined().select("file_name", "reason")
    assert_rows(quarantined, [("a", "blank"), ("b", "field_count")])


def test_undecodable_line_quarantines_entire_file(spark, tmp_path):
    feed = Feed(spark, tmp_path, LiveBarsJob, watch_files, file_type="csv")
    # Simulate corruption with an invalid UTF-8 byte sequence.
    (tmp_path / "inbox" / "bad").write_bytes(b"20240310 0000000,9,1,0,A\n\xe2\r\n")
    assert feed.lines("good", "20240310 0000000,2,1,0,A").first().high == 2
    assert_rows(
        feed.job().quarantined().select("file_name", "reason"), [("bad", "undecodable")]
    )


def test_file_is_ingested_regardless_of_modification_time(spark, tmp_path):
    feed = Feed(spark, tmp_path, LiveBarsJob, watch_files, file_type="csv")
    feed.lines("new", "20240310 0000000,2,1,0,A")
    (tmp_path / "inbox" / "old").write_text("20240310 0000000,2,1,0,A")
    os.utime(tmp_path / "inbox" / "old", (1, 1))
    assert feed.resume().first().volume == 2


def test_truncated_gzip_is_quarantined_without_failing_stream(spark, tmp_path):
    feed = Feed(spark, tmp_path, LiveBarsJob, watch_files, file_type="csv")
    compressed = gzip.compress(b"20240310 0000000,9,1,0,A\n")
    # Simulate a truncated gzip file.
    (tmp_path / "inbox" / "cut.gz").write_bytes(compressed[:-4])
    (tmp_path / "inbox" / "whole [1].gz").write_bytes(compressed)
    assert feed.resume().first().volume == 1
    assert (
        feed.lines("more", "\ufeff20240310 0000000,2,1,0,A", "oops\r").first().volume
        == 2
    )
    expected = [
        ("cut.gz", None, "undecodable", None),
        ("more", 2, "field_count", "oops"),
    ]
    assert_rows(feed.job().quarantined(), expected)


def make_lines_df(spark, file_name: str, lines: list[str]):
    rows = [(file_name, 0, line_index, text) for line_index, text in enumerate(lines)]
    return make_df(spark, rows, f"{LINE_ORDER_SCHEMA}, line_text string")


def test_line_batch_replay_is_idempotent(spark, tmp_path):
    lines = make_lines_df(spark, "a", ["20240310 0000000,2,1,0,A"])
    for _ in range(2):
        job = LiveBarsJob(spark, tmp_path, "csv")
        job.apply_lines(lines, batch_id=0)
        assert job.read().first().volume == 1


def feed_batch(spark, job, batch_id: int, minutes, price: float) -> None:
    """Apply a batch with one quote or bar for symbol A per given minute, in the job's input format."""
    line_templates = {
        LiveBarsJob: "{0:%Y%m%d %H%M%S}0,{1},1,0,A",
        ResampledBarsJob: "{0:%Y-%m-%d %H:%M:%S},{1},{1},{1},{1},1,A",
    }
    if template := line_templates.get(type(job)):
        lines = [template.format(time_at(60 * minute), price) for minute in minutes]
        job.apply_lines(make_lines_df(spark, str(batch_id), lines), batch_id)
    else:
        rows = [
            tick(minute - 9_999 * batch_id, 60 * minute, price) for minute in minutes
        ]
        job.apply(make_df(spark, rows), batch_id)


def count_stored_rows(job_dir) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in job_dir.glob("*/data/*/*/*.parquet")
    )


@pytest.mark.parametrize(
    "job_type, most_read, written",
    [
        (LiveBarsJob, 0, 1),
        (ResampledBarsJob, 62, 3),
        (QuoteArchiveJob, 5, 1),
        (QuoteGapsJob, 11, 0),
        (BreakoutAlertsJob, 26, 2),
    ],
)
def test_single_tick_update_has_bounded_read_and_write_amplification(
    spark, tmp_path, monkeypatch, job_type, most_read, written
):
    job = (
        job_type(spark, tmp_path, "csv")
        if job_type is LiveBarsJob
        else job_type(spark, tmp_path)
    )
    feed_batch(spark, job, 0, [*range(1_000), *range(1_000, 1_440, 40)], 1.0)
    initial_count = count_stored_rows(tmp_path)
    read_counts = []
    original_folded = changes.ChangeLog._folded

    def spy_folded(change_log, stored_df):
        read_counts.append(stored_df.count())
        return original_folded(change_log, stored_df)

    monkeypatch.setattr(changes.ChangeLog, "_folded", spy_folded)
    feed_batch(spark, job, 1, [604], 2.0)
    assert sum(read_counts) <= most_read
    assert count_stored_rows(tmp_path) - initial_count == written


def test_compaction_preserves_rows_and_merges_only_same_level_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "MOST_APPENDS", 1)
    job = ResampledBarsJob(spark, tmp_path)
    for batch_id in range(4):
        feed_batch(spark, job, batch_id, [0, batch_id + 1], batch_id + 1.0)
        price, bar_count = batch_id + 1.0, batch_id + 2
        assert_rows(
            job.read(),
            [(time_at(0), price, price, 1.0, price, bar_count, "A", bar_count)],
        )
    compaction_levels = sorted(
        data_dir.name[-1] for data_dir in (tmp_path / "coarse" / "data").iterdir()
    )
    assert compaction_levels == list("0000112")


def test_latest_revision_applies_regardless_of_arrival_order(spark, tmp_path):
    feed = Feed(spark, tmp_path, ResampledBarsJob, watch_files)
    feed.lines(
        "b", "2024-03-10 00:00:00,1,9,1,2,50,A", "2024-03-10 00:01:00,2,3,2,3,1,A"
    )
    revised_bars = [(time_at(0), 1.0, 4.0, 1.0, 3.0, 6, "A", 2)]
    with stopping_before_commit(after=1):
        feed.lines(
            "c", "2024-03-10 00:00:00,7,7,7,7,7,A", "2024-03-10 00:00:00,1,4,1,2,5,A"
        )
    assert_rows(feed.resume(), revised_bars)
    assert_rows(
        feed.lines("a", "2024-03-10 00:00:00,8,8,8,8,8,A", "oops"), revised_bars
    )
