"""A small market dataset of edge cases. All test data, including malformed text, is synthetic."""

import bz2
import gzip
import json
import math
import random
import zlib
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import EPOCH, BASE_TIME, make_arrow_table, time_at, tick
from tickloom import schemas

_EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, value double"
_BAD_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)
_MALFORMED_SYMBOLS = (None, "", " AORV", "aorv", "A/ORV", "ＡＯＲＶ")
_EDGE_CASE_SYMBOLS = (*_MALFORMED_SYMBOLS, "ßORV", 'it\'s "a", \\N', "None", "😀")
_EPOCH_OFFSET_SECONDS = (EPOCH - BASE_TIME).total_seconds()

INSTRUMENTS = [
    ("AORV", "major", "A", "ORV", "America/New_York", 1020),
    ("AORV2", "major", "A", "ORV", "Asia/Kolkata", 0),
    ("BA", "major", "B", "A", "Africa/Monrovia", 1395),
    ("BC", "major", "B", "C", "asia/tokyo", None),
    ("DC", "major", "D", "C", "+05:00", 600),
    ("ORVE", "major", "ORV", "E", None, 1440),
    ("ORVA", "major", "ORV", "A", "Mars/Olympus", 2000),
    ("XY", "token", "X", "Y", "Australia/Lord_Howe", -5),
    ("FLAT", "token", "F", "F", "UTC", 1),
    ("UNQUOTED", "metal", "U", "ORV", "UTC", 1440),
]


def write_market_tables(
    output_dir: Path, most_rows: int | None = None, seed: int = 7
) -> str:
    """Write each table as Parquet, limited to `most_rows` rows, and return the output directory."""
    rng = random.Random(seed)
    ticks = make_ticks(rng)
    tables = {
        "ticks": (ticks, schemas.TICKS),
        "instruments": (INSTRUMENTS, schemas.INSTRUMENTS),
        "tick_corrections": (_make_corrections(rng, ticks), schemas.CORRECTIONS),
        "events": (
            [(rng.randrange(9), row["ts"], row["ask"]) for row in ticks],
            _EVENTS_SCHEMA,
        ),
        "tick_csv_lines": (
            _assign_lines_to_files(rng, _make_csv_lines(rng, _make_tick_fields(rng))),
            schemas.LINES,
        ),
        "series_csv_lines": (
            _assign_lines_to_files(
                rng, _make_csv_lines(rng, _make_tick_fields(rng, False))
            ),
            schemas.LINES,
        ),
        "tick_json_lines": (
            _assign_lines_to_files(rng, _make_json_lines(rng, _make_tick_fields(rng))),
            schemas.LINES,
        ),
        "bar_csv_lines": (
            _assign_lines_to_files(rng, _make_csv_lines(rng, _make_bar_fields(rng))),
            schemas.LINES,
        ),
        "bar_json_lines": (
            _assign_lines_to_files(rng, _make_json_lines(rng, _make_bar_fields(rng))),
            schemas.LINES,
        ),
        "tick_archives": (_make_archives(rng), schemas.ARCHIVES),
    }
    for name, (rows, schema) in tables.items():
        table = make_arrow_table(rows[:most_rows], schema)
        # Parquet statistics exclude NaN, which causes DuckDB to optimize away its NaN checks.
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


def make_ticks(rng: random.Random) -> list[dict]:
    """Generate six days of ticks with ties, spikes, duplicates, late loads and near-epoch times."""
    seq_numbers = iter(rng.sample(range(-(2**61), 2**61), 20_000))
    market_returns = [rng.gauss(0, 0.002) for _ in range(6 * 24)]
    ticks = []
    for i, (symbol, *_) in enumerate(INSTRUMENTS[:-1]):
        log_price = 0.0
        for hour, market_return in enumerate(market_returns):
            log_price += (market_return if i < 3 else rng.gauss(0, 0.002)) + rng.gauss(
                0, 0.001
            )
            for _ in range(rng.choice([0, 1, 2, 2, 3, 9])):
                seconds = (hour - 48) * 3_600 + rng.choice(
                    [0, 60, 120, 299.999999, 300, 360, 900]
                )
                ask = round(math.exp(log_price + rng.gauss(0, 0.0007)), 4) * rng.choice(
                    [1] * 40 + [2]
                )
                ticks.append(
                    tick(
                        next(seq_numbers),
                        seconds,
                        1.5 if symbol == "FLAT" else ask,
                        symbol,
                    )
                )
    for _ in range(200):
        seconds = (
            rng.choice([0, 7_200, _EPOCH_OFFSET_SECONDS])
            + rng.randrange(-1_200, 1_200) / 2
        )
        symbol = rng.choice([*_EDGE_CASE_SYMBOLS, "AORV", "BA", "BA"])
        ticks.append(
            tick(next(seq_numbers), seconds, rng.randrange(990, 1_010) / 1_000, symbol)
        )
    ticks += [tick(-(2**63), 0, 1.25, "AORV"), tick(2**63 - 1, 0, 0.75, "AORV")]

    for row in ticks:
        row["bid"] = row["ask"] - rng.choice([0.0002, 0.0003, 0.0005, 0.0, -0.0001])
        row["volume"] = rng.choice([0.0, 0.005, 1.005, 40.0, 700.0, 2e6])
        row["feed"] = rng.choice(["a", "b", "B", "é", None])
        row["recv_epoch"] = (
            (row["ts"] - EPOCH).total_seconds() + rng.expovariate(0.02) - 1
        )
        arrival_date = max(row["ts"].date(), date(2024, 3, 8))
        row["load_date"] = arrival_date + timedelta(rng.choice([0] * 20 + [1, 2]))
        for column in ("ask", "bid", "volume", "recv_epoch"):
            if rng.random() < 0.02:
                row[column] = rng.choice(_BAD_NUMBERS)
        if rng.random() < 0.01:
            row["ts"] = None
    resent_ticks = [row | {"seq": next(seq_numbers)} for row in rng.sample(ticks, 100)]
    ticks += resent_ticks + rng.sample(ticks, 100) + [ticks[5]] * 250
    rng.shuffle(ticks)
    return ticks


def _make_corrections(rng: random.Random, ticks: list[dict]) -> list[tuple]:
    target_seqs = [row["seq"] for row in rng.sample(ticks, 300)] + [12_345]
    corrections = [
        (
            correction_id,
            rng.choice(target_seqs),
            rng.choice(["cancel", "amend", "amend", "Cancel"]),
            rng.choice([1.5, 0.5, 1.1, None, math.nan]),
            None,
            time_at(rng.randrange(3)),
        )
        for correction_id in range(500)
    ]
    return corrections + corrections[:20]


def _make_tick_fields(rng: random.Random, with_symbol: bool = True) -> list[dict]:
    hours = ["20240310 01", "20240310 02", "20240310 03", "20241103 01", "19691231 23"]
    offsets = ["00000", "0000000", "0459999999", "05005", "5959123"]
    rows = []
    for _ in range(400):
        timestamp = rng.choice(hours) + rng.choice(offsets)
        row = {
            "timestamp": timestamp,
            "ask": rng.randrange(1, 99) / 8,
            "bid": " +1.5e0 ",
            "volume": 0,
        }
        if rng.random() < 0.1:
            row[rng.choice(list(row))] = rng.choice(
                ["", "nan", "1e999", "20240230 0000000", "0x1"]
            )
        rows.append(
            row | {"symbol": rng.choice(_MALFORMED_SYMBOLS)} if with_symbol else row
        )
    return rows


def _make_bar_fields(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        start = time_at(
            rng.choice([0, 7_200, _EPOCH_OFFSET_SECONDS]) + 60 * rng.randrange(-8, 8)
        )
        row = {"timestamp": f"{start:%Y-%m-%d %H:%M:%S}"}
        row |= {column: rng.choice([0.99, 1.0, "1.0"]) for column in schemas.PRICES}
        row["volume"] = rng.choice([0, 3, "007", 999_999_999])
        if rng.random() < 0.1:
            row[rng.choice(list(row))] = rng.choice(
                ["", "nan", "2024-03-10 00:00:30", 1.5, -1]
            )
        rows.append(row | {"symbol": rng.choice(["AORV", "BA", "", None])})
    return rows


def _make_csv_lines(rng: random.Random, rows: list[dict]) -> list[str]:
    lines = [
        ",".join("" if value is None else str(value) for value in row.values())
        for row in rows
    ]
    return (
        lines + rng.sample(lines, 20) + ["", ",".join(rows[0]), lines[0] + ",", "1,2"]
    )


def _make_json_lines(rng: random.Random, rows: list[dict]) -> list[str]:
    extra_fields = [
        {},
        {"feed": "é"},
        {"cond": None, "meta": {"ask": 9}},
        {"Feed": "x", "cond": "firm"},
    ]
    lines = [json.dumps(row | rng.choice(extra_fields)) for row in rows]
    missing_key_lines = [
        json.dumps({k: v for k, v in rows[1].items() if k != key}) for key in rows[1]
    ]
    valid_json = lines[0]
    malformed_lines = [
        "",
        " ",
        "{}",
        "null",
        valid_json[:-3],
        valid_json * 2,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    return lines + rng.sample(lines, 20) + missing_key_lines + malformed_lines


def _assign_lines_to_files(rng: random.Random, lines: list[str]) -> list[tuple]:
    file_names = [
        "a",
        "a.1",
        "a b",
        "B",
        "_a",
        "dir/x:y",
        "é",
        "😀",
        "ｚ",
        "",
        "n" * 300,
    ]
    assigned_files = [rng.choice(file_names) for _ in lines]
    assigned_files[:12] = [f"short{i % 6}" for i in range(12)]
    return list(
        zip(rng.sample(range(-(2**50), 2**50), len(lines)), assigned_files, lines)
    )


def _make_archives(rng: random.Random) -> list[tuple]:
    def make_csv(line_sep: str = "\n") -> bytes:
        return line_sep.join(
            rng.sample(_make_csv_lines(rng, _make_tick_fields(rng)), 40)
        ).encode()

    return [
        ("a.csv", make_csv()),
        ("b.csv", make_csv("\r\n") + b"\r\n"),
        (
            "c.csv.gz",
            gzip.compress(make_csv() + b"\n") + gzip.compress(make_csv("\r\n")),
        ),
        ("d.csv.bz2", bz2.compress(make_csv())),
        ("e.csv.deflate", zlib.compress(make_csv() + b"\n\n")),
        ("f.bin", gzip.compress(make_csv())),
        ("g.csv.gz", gzip.compress(make_csv())[:-5]),
        ("h.csv.bz2", bz2.compress(make_csv())[:-5]),
        ("i.csv.deflate", zlib.compress(make_csv())[:-2]),
        ("j.csv", make_csv() + b"\n\xff\n" + make_csv()),
        ("k.csv.gz", gzip.compress(make_csv() + b"\xff")),
        ("l.csv.gz", gzip.compress(b"")),
        ("m.csv", b""),
        ("n.csv.gz", make_csv()),
        ("o.csv.bz2", gzip.compress(make_csv())),
        ("p.csv", make_csv() + b"\rmore\n"),
        ("q.csv", make_csv() + b"\xe2\r\n"),
    ]
