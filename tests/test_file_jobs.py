"""Tests for file-to-file jobs with hand-computed results. Malformed lines are synthetic."""

import bz2
import gzip
import json
import zlib

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_rows, get_data_dir
from tickloom import (
    FILE_TICKS,
    TickFiles,
    convert_deliveries,
    convert_tick_files,
    present_bars,
    rebucket_bar_files,
    resample,
)
from tickloom.cli import main
from tickloom.jobs.normalize import normalize_tick_lines
from tickloom.jobs.per_file import convert_each_file
from tickloom.sources.lines import read_lines
from tickloom.streaming.bars import LiveBarsJob

TICKS_CSV = """\
20200101 170230500,1.12190,1.12170,7
20200101 170000065,1.12160,1.12140,0
20200101 170459999999,1.12175,1.12155,3
20200101 170100000,1.12120,1.12100,0
20200101 170500000,1.12200,1.12180,9
20200101 171730000,1.12050,1.12030,0
20200101 1715001,1.12100,1.12080,0
"""
FIVE_MINUTE_BARS = [
    ("2020-01-01 17:00:00", 1.1216, 1.1219, 1.1212, 1.12175, 4),
    ("2020-01-01 17:05:00", 1.122, 1.122, 1.122, 1.122, 1),
    ("2020-01-01 17:15:00", 1.121, 1.121, 1.1205, 1.1205, 2),
]
QUARTER_HOUR_BARS = [
    ("2020-01-01 17:00:00", 1.1216, 1.122, 1.1212, 1.122, 5),
    FIVE_MINUTE_BARS[2],
]
TWO_SYMBOL_TICKS_JSON = """\
{"timestamp": "20200101 170001000", "ask": 1.1216, "bid": 1.1214, "volume": 0, "symbol": "EURUSD"}
{"timestamp": "20200101 170002000", "ask": "108.75", "bid": "1", "volume": "5", "symbol": "USDJPY"}
{"symbol": "EURUSD", "volume": 2, "bid": 1.1217, "ask": 1.1219, "timestamp": "20200101 170300000"}
{"timestamp": "20200101 170400000", "ask": 108, "bid": 1, "volume": 0, "symbol": "USDJPY", "x": [1]}
"""
TWO_SYMBOL_BARS = [
    ("2020-01-01 17:00:00", 1.1216, 1.1219, 1.1216, 1.1219, 2, "EURUSD"),
    ("2020-01-01 17:00:00", 108.75, 108.75, 108.0, 108.0, 2, "USDJPY"),
]
BAD_LINES = [
    ("csv", "", "blank"),
    ("csv", "20200101 170000000,1.1,1.0", "field_count"),
    ("csv", "20200101 170000000,1.1,1.0,0,EURUSD", "field_count"),
    ("csv", "timestamp,ask,bid,volume", "bad_timestamp"),
    ("csv", "20200230 170000000,1.1,1.0,0", "bad_timestamp"),
    ("csv", "20200101 170045,1.1,1.0,0", "bad_timestamp"),
    ("csv", "20200101 170000000,,1.0,0", "bad_ask"),
    ("csv", '20200101 170000000,"1.1",1.0,0', "bad_ask"),
    ("csv", "20200101 170000000,nan,1.0,0", "bad_ask"),
    ("csv", "20200101 170000000,1.1,oops,0", "bad_bid"),
    ("csv", "20200101 170000000,1.1,1.0,-", "bad_volume"),
    ("json", "", "blank"),
    ("json", '{"timestamp": "20200101 170000000", "ask": 1.1', "not_object"),
    (
        "json",
        '{"timestamp": "20200101 170000000", "ask": 1, "bid": 1, "volume": 0}',
        "missing_key",
    ),
    (
        "json",
        TWO_SYMBOL_TICKS_JSON.splitlines()[0].replace('"bid"', '"Bid"'),
        "missing_key",
    ),
    (
        "json",
        TWO_SYMBOL_TICKS_JSON.splitlines()[0].replace("1.1216", "null"),
        "bad_ask",
    ),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "bars"


def read_json_output(output_dir) -> list[dict]:
    files = output_dir.glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_combines_csv_files_into_one_series(spark, inbox, output):
    lines = TICKS_CSV.splitlines()
    (inbox / "a.csv").write_text("\n".join(lines[::2]))
    (inbox / "b.csv").write_text("\n".join(lines[1::2]))
    (inbox / "c.csv").write_text("")
    (inbox / "notes.txt").write_text("not ticks")
    assert_rows(
        convert_tick_files(spark, f"{inbox}/*.csv", output, "csv"), FIVE_MINUTE_BARS
    )


def test_defaults_to_json_without_grouping_by_instrument(spark, inbox, output):
    (inbox / "ticks").write_text(TWO_SYMBOL_TICKS_JSON)
    expected = [("2020-01-01 17:00:00", 1.1216, 108.75, 1.1216, 108.0, 4)]
    assert_rows(convert_tick_files(spark, inbox, output), expected)


@pytest.mark.parametrize("name", ["symbol", "the.pair `x`", "file_name", "reason"])
def test_instrument_column_keeps_name_and_is_last(spark, inbox, output, name):
    (inbox / "ticks").write_text(TWO_SYMBOL_TICKS_JSON.replace("symbol", name))
    assert_rows(
        convert_tick_files(spark, inbox, output, instrument_column=name),
        TWO_SYMBOL_BARS,
    )
    keys = ["timestamp", "open", "high", "low", "close", "volume", name]
    assert [list(bar) for bar in read_json_output(output)] == [keys, keys]


def test_open_and_close_use_first_line_on_timestamp_tie(spark, inbox, output):
    asks = {
        "a": [("00", 1.2), ("00", 1.1), ("04", 1.4), ("04", 1.3)],
        "b": [("04", 1.5)] * 2,
    }
    for name, ticks in asks.items():
        (inbox / name).write_text(
            "".join(f"20200101 17{minute}00000,{ask},1,0\n" for minute, ask in ticks)
        )
    expected = [("2020-01-01 17:00:00", 1.2, 1.5, 1.1, 1.4, 6)]
    assert_rows(convert_tick_files(spark, inbox, output, "csv"), expected)


def test_timestamp_tie_across_formats_uses_first_delivery(spark, inbox, output):
    (inbox / "z.csv").write_text("20200101 170001000,7,1,0,EURUSD")
    (inbox / "a.json").write_text(TWO_SYMBOL_TICKS_JSON)
    deliveries = [TickFiles(f"{inbox}/*.csv", "csv"), TickFiles(f"{inbox}/*.json")]
    bars = convert_deliveries(spark, deliveries, output, "symbol")
    assert bars.filter("symbol = 'EURUSD'").select("open", "volume").first() == (7.0, 3)


def test_supports_time_zone_custom_price_and_subsecond_window(spark, inbox, output):
    (inbox / "ticks").write_text("20200101 1700004,3,1,0\n20200101 1700005,5,3,0")
    mid = (F.col("ask") + F.col("bid")) / 2
    bars = convert_tick_files(
        spark,
        inbox,
        output,
        "csv",
        window_seconds=0.5,
        source_zone="Asia/Tokyo",
        price=mid,
    )
    expected = [("2020-01-01 08:00:00.000", 2.0), ("2020-01-01 08:00:00.500", 4.0)]
    assert_rows(bars.select("timestamp", "close"), expected)


def test_file_ticks_work_with_downstream_transforms(spark, inbox):
    (inbox / "ticks").write_text(TICKS_CSV)
    ticks = TickFiles(inbox, "csv").read(spark)
    bars = ticks.transform(resample, 900, columns=FILE_TICKS).transform(present_bars)
    assert_rows(bars, QUARTER_HOUR_BARS)


@pytest.mark.parametrize("file_type, line, reason", BAD_LINES)
def test_single_invalid_line_fails_job(spark, inbox, output, file_type, line, reason):
    valid_text, instrument = (
        (TICKS_CSV, None) if file_type == "csv" else (TWO_SYMBOL_TICKS_JSON, "symbol")
    )
    (inbox / "ticks").write_text(f"{valid_text}{line}\n{valid_text}")
    with pytest.raises(Exception, match=rf"Invalid line \({reason}\) in ticks"):
        convert_tick_files(
            spark, inbox, output, file_type, instrument_column=instrument
        )
    assert not output.exists()


def test_undecodable_file_fails_job(spark, inbox, output):
    (inbox / "ticks.gz").write_text(TICKS_CSV)
    with pytest.raises(Exception, match=r"\(undecodable\) in ticks.gz"):
        convert_tick_files(spark, inbox, output, "csv")


def test_quarantines_invalid_lines(spark, inbox, output, tmp_path):
    invalid_rows = [
        ("ticks", reason, line)
        for file_type, line, reason in BAD_LINES
        if file_type == "csv"
    ]
    (inbox / "ticks").write_text(
        TICKS_CSV + "\n".join(line for *_, line in invalid_rows)
    )
    quarantine = str(tmp_path / "quarantine")
    assert_rows(
        convert_tick_files(spark, inbox, output, "csv", quarantine=quarantine),
        FIVE_MINUTE_BARS,
    )
    assert_rows(
        spark.read.parquet(quarantine).select("file_name", "reason", "line_text"),
        invalid_rows,
    )


def test_quarantine_records_source_line_numbers(
    spark, inbox, output, tmp_path, split_size
):
    content = f"\ufeff{TICKS_CSV}early\n{TICKS_CSV * 40}last\r".encode()
    (inbox / "ticks").write_bytes(content)
    (inbox / "ticks.gz").write_bytes(
        gzip.compress(content[:999]) + gzip.compress(content[999:])
    )
    quarantine = str(tmp_path / "quarantine")
    bars = convert_tick_files(spark, inbox, output, "csv", quarantine=quarantine)
    assert bars.agg(F.sum("volume")).first()[0] == 2 * 41 * 7
    invalid_lines = [(8, "field_count", "early"), (289, "field_count", "last")]
    expected = [
        (name, *line) for name in ("ticks", "ticks.gz") for line in invalid_lines
    ]
    assert_rows(spark.read.parquet(quarantine).drop("delivery"), expected)


@pytest.mark.parametrize(
    "name, payload, reason",
    [
        ("a b.deflate", zlib.compress(TICKS_CSV.encode()) + b"junk", "undecodable"),
        ("a.bz2", bz2.compress(TICKS_CSV.encode()) + b"BZh9 spoilt", "undecodable"),
        ("a.gz", b"", "undecodable"),
        ("_x.csv", TICKS_CSV.encode(), "hidden_name"),
    ],
    ids=["junk", "second stream", "zero bytes", "hidden"],
)
def test_corrupt_or_hidden_file_fails_job_or_is_quarantined(
    spark, inbox, output, tmp_path, name, payload, reason
):
    (inbox / "good").write_text(TICKS_CSV)
    (inbox / name).write_bytes(payload)
    with pytest.raises(Exception, match=rf"\({reason}\) in {name}"):
        convert_tick_files(spark, f"{inbox}/*", output, "csv")
    quarantine = str(tmp_path / "quarantine")
    bars = convert_tick_files(spark, f"{inbox}/*", output, "csv", quarantine=quarantine)
    assert_rows(bars, FIVE_MINUTE_BARS)
    assert_rows(
        spark.read.parquet(quarantine).drop("delivery"), [(name, None, reason, None)]
    )


def test_cli_supports_custom_timestamp_pattern(spark, inbox, output):
    (inbox / "ticks").write_text(
        "2020-01-01T18:02:30.5,2,1,0\n2020-01-01T18:00:00,3,1,0"
    )
    time_args = [
        "--time-pattern",
        "yyyy-MM-dd'T'HH:mm:ss[.SSS]",
        "--source-zone",
        "Europe/Berlin",
    ]
    main(["bars", "-i", str(inbox), "-o", str(output), "-ft", "csv", *time_args])
    expected = [("2020-01-01 17:00:00", 3.0, 3.0, 2.0, 2.0, 2)]
    assert [tuple(bar.values()) for bar in read_json_output(output)] == expected


def test_symbols_round_trip_through_csv_bars(spark, inbox, tmp_path):
    symbols = ["", 'A"B', '""', " a\\", "é\r"]
    (inbox / "ticks").write_text(
        "".join(f"20200101 1700000,1,1,0,{s}\r\n" for s in symbols)
    )
    fine_dir = tmp_path / "fine"
    coarse_dir = tmp_path / "coarse"
    kwargs = {"instrument_column": "symbol"}
    convert_tick_files(spark, inbox, fine_dir, "csv", encoding="csv", **kwargs)
    rebucket_bar_files(spark, fine_dir, coarse_dir, "csv", 300, 900, **kwargs)
    hourly_bars = rebucket_bar_files(
        spark, coarse_dir, tmp_path / "hours", "csv", 900, 3_600, **kwargs
    )
    assert_rows(hourly_bars.select("symbol"), [(symbol,) for symbol in symbols])


@pytest.mark.parametrize("symbol", ["null", '"a,b"', '"a\\nb"'])
def test_rejects_symbol_not_representable_in_csv(spark, inbox, output, symbol):
    (inbox / "ticks").write_text(TWO_SYMBOL_TICKS_JSON.replace('"EURUSD"', symbol))
    with pytest.raises(Exception, match="CSV cannot hold"):
        convert_tick_files(
            spark, inbox, output, instrument_column="symbol", encoding="csv"
        )
    assert not output.exists()


@pytest.mark.parametrize("compression", ["auto", "gzip"])
def test_excludes_corrupt_files_from_bars(
    spark, odd_market, inbox, output, tmp_path, compression
):
    files = brute_force.table(odd_market, "tick_archives")
    for file in files:
        (inbox / file["file_name"]).write_bytes(file["payload"])
    quarantine = str(tmp_path / "quarantine")
    bars = convert_tick_files(
        spark, inbox, output, "csv", compression, "symbol", quarantine=quarantine
    )
    assert_rows(bars, brute_force.build_bars_from_archives(files, compression))
    corrupt_files = [
        (file["file_name"],)
        for file in files
        if brute_force.decode_file_lines(
            file["file_name"], file["payload"], compression
        )
        is None
    ]
    quarantined = spark.read.parquet(quarantine).filter("reason = 'undecodable'")
    assert_rows(quarantined.select("file_name"), corrupt_files)


def test_rerun_overwrites_output_only_on_success(spark, inbox, output):
    (inbox / "ticks").write_text(TICKS_CSV)
    convert_tick_files(spark, inbox, output, "csv", window_seconds=900)
    convert_tick_files(spark, inbox, output, "csv")
    (inbox / "more").write_text("oops")
    with pytest.raises(Exception, match="Invalid line"):
        convert_tick_files(spark, inbox, output, "csv")
    assert_rows(
        [tuple(bar.values()) for bar in read_json_output(output)], FIVE_MINUTE_BARS
    )


def test_does_not_overwrite_non_output_files(spark, inbox):
    (inbox / "ticks").write_text(TICKS_CSV)
    for target in (inbox, inbox / "ticks"):
        with pytest.raises(FileExistsError):
            convert_tick_files(spark, inbox, target, "csv")
    assert (inbox / "ticks").read_text() == TICKS_CSV


@pytest.mark.parametrize(
    "settings",
    [
        {"file_type": "xml"},
        {"compression": "rar"},
        {"window_seconds": 0},
        {"instrument_column": "Close"},
        {"encoding": "yaml"},
        {"source_zone": "Mars/Olympus"},
    ],
)
def test_rejects_invalid_settings_before_reading(spark, output, settings):
    with pytest.raises(ValueError):
        convert_tick_files(spark, "nowhere", output, **settings)


@pytest.mark.parametrize("file_type", ["csv", "json"])
@pytest.mark.parametrize("seconds", [300, 0.5])
def test_rebucketing_matches_direct_resampling(
    spark, inbox, tmp_path, file_type, seconds
):
    (inbox / "ticks").write_text(TICKS_CSV)
    fine_dir = tmp_path / "fine"
    coarse_dir = tmp_path / "coarse"
    convert_tick_files(
        spark, inbox, fine_dir, "csv", window_seconds=seconds, encoding=file_type
    )
    assert_rows(
        rebucket_bar_files(spark, fine_dir, coarse_dir, file_type, seconds, 900),
        QUARTER_HOUR_BARS,
    )


def test_rebucketing_uses_latest_valid_revision(spark, inbox, output, tmp_path):
    (inbox / "day").write_text(
        "2020-01-01 17:00:00,1,9,1,2,50,A\n2020-01-01 17:01:00,2,3,2,3,1,A"
    )
    (inbox / "redone").write_text(
        "2020-01-01 17:00:00,1,4,1,2,5,A\n2020-01-01 17:01:00,7,7,7,7,,A"
    )
    quarantine = str(tmp_path / "quarantine")
    args = spark, inbox, output, "csv", 60, 900
    bars = rebucket_bar_files(*args, instrument_column="pair", quarantine=quarantine)
    assert_rows(bars, [("2020-01-01 17:00:00", 1.0, 4.0, 1.0, 3.0, 6, "A")])
    assert spark.read.parquet(quarantine).first().reason == "bad_volume"
    with pytest.raises(Exception, match=r"\(bad_volume\) in redone"):
        rebucket_bar_files(*args, instrument_column="pair")


def test_rebucketing_requires_multiple_of_source_window(spark, output):
    with pytest.raises(ValueError, match="multiple"):
        rebucket_bar_files(spark, "nowhere", output, "csv", 300, 420)


def test_normalized_ticks_are_partitioned_by_date(spark, inbox, output, tmp_path):
    (inbox / "ticks").write_text(f"{TICKS_CSV}oops\n19691231 2359599,1,1,1")
    lines = read_lines(spark, inbox)
    quarantine = str(tmp_path / "quarantine")
    assert (
        normalize_tick_lines(lines, output, "csv", quarantine=quarantine).count() == 8
    )
    assert sorted(day.name for day in output.glob("day=*")) == [
        "day=1969-12-31",
        "day=2020-01-01",
    ]
    assert spark.read.parquet(quarantine).first().line_text == "oops"
    with pytest.raises(Exception, match="Invalid line"):
        normalize_tick_lines(lines, output, "csv")


def test_conversion_is_atomic_per_file(spark, inbox, output, tmp_path):
    (inbox / "good").write_text(TICKS_CSV)
    (inbox / "bad").write_text(f"{TICKS_CSV}oops\n\n{TICKS_CSV}")
    rejections = str(tmp_path / "rejections")
    report = convert_each_file(read_lines(spark, inbox), output, rejections, "csv")
    assert_rows(report, [("good", 7, 0, None, True, 3), ("bad", 16, 2, 8, False, 0)])
    assert_rows(
        present_bars(spark.read.parquet(str(output))),
        [(*b, "good") for b in FIVE_MINUTE_BARS],
    )
    assert_rows(spark.read.parquet(rejections), [("bad", 8, "field_count", "oops")])


def test_cli_runs_bars_rebucket_and_watch_commands(spark, inbox, output, tmp_path):
    (inbox / "ticks").write_text(TWO_SYMBOL_TICKS_JSON)
    main(["bars", "-i", str(inbox), "-o", str(output), "-ic", "symbol", "-w", "60"])
    window_args = ["--from-seconds", "60", "--to-seconds", "300"]
    main(
        [
            "rebucket",
            "-i",
            str(output),
            "-o",
            str(tmp_path / "coarse"),
            "-ic",
            "symbol",
            *window_args,
        ]
    )
    assert_rows(
        [tuple(bar.values()) for bar in read_json_output(tmp_path / "coarse")],
        TWO_SYMBOL_BARS,
    )
    export_args = ["--export", str(output)]
    main(
        [
            "watch",
            "-i",
            str(inbox),
            "-o",
            str(tmp_path / "live"),
            "-ic",
            "symbol",
            *export_args,
        ]
    )
    assert_rows(
        [tuple(bar.values()) for bar in read_json_output(output)], TWO_SYMBOL_BARS
    )
    assert_rows(
        present_bars(LiveBarsJob(spark, tmp_path / "live").read()), TWO_SYMBOL_BARS
    )


def test_cli_reports_invalid_line(spark, inbox, output):
    (inbox / "ticks").write_text("oops")
    with pytest.raises(SystemExit, match=r"Invalid line \(not_object\) in ticks: oops"):
        main(["bars", "-i", str(inbox), "-o", str(output)])


def test_cli_lists_and_runs_queries(spark, output, capsys):
    main(["list"])
    assert "calendar_bars: Weekly and monthly" in capsys.readouterr().out
    main(["query", "calendar_bars", "-t", get_data_dir("sf0.001"), "-o", str(output)])
    assert spark.read.parquet(str(output)).count() > 0
