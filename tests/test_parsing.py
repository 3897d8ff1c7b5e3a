"""Tests comparing line parsing with Python's parsers. Malformed lines are synthetic."""

import random

import pytest

from tests import brute_force
from tests.helpers import make_df, collect_rows
from tickloom import schemas
from tickloom.sources.lines import table_to_lines
from tickloom.sources.parsing import parse_bars, parse_ticks, require_valid

CSV_TICK_LINE = "20240310 023000065,1.1216,+1.1214e0, 0,EURUSD"
JSON_TICK_LINE = '{"timestamp": "20240310 0230005", "ask": 1.5, "bid": "1e0", "volume": 0, "symbol": "A\\u00e9"}'
JSON_BAR_TEMPLATE = '{"timestamp": "2024-03-10 02:30:00", "open": 1, "high": 1, "low": 1, "close": 1, %s}'


def make_lines_df(spark, texts):
    rows = [(line_id, "file", text) for line_id, text in enumerate(texts)]
    return table_to_lines(make_df(spark, rows, schemas.LINES))


def assert_matches_reference_parser(spark, texts, file_type):
    parsed = parse_ticks(make_lines_df(spark, texts), file_type, "symbol")
    columns = ["line_text", "reason", *schemas.TICK_FIELDS, "symbol"]
    for text, reason, *values in collect_rows(parsed.select(*columns)):
        expected = brute_force.parse_tick(text, file_type)
        assert (reason or dict(zip(["ts", *columns[3:]], values))) == expected, text


def test_json_line_must_be_exactly_one_valid_object(spark):
    prefix = JSON_TICK_LINE[:-1]
    texts = [
        JSON_TICK_LINE,
        f" \t{JSON_TICK_LINE}\r",
        *(
            JSON_TICK_LINE + suffix
            for suffix in (
                JSON_TICK_LINE,
                f",{JSON_TICK_LINE}",
                "]",
                "] ",
                ",",
                " x",
                ",{}]",
                "//",
                "\0",
            )
        ),
        *(
            f"{prefix}, {pair}}}"
            for pair in ('"ask": 2', '"ask": null', '"ask": "x", "ask": 3')
        ),
        *(
            f"{prefix}, {pair}}}"
            for pair in ('"symbol": null', '"ASK": 9', '"\\u0061sk": 4')
        ),
        *(
            f'{prefix}, "bid": {value}}}'
            for value in ("true", "[1]", "{}", "1e999", "NaN", "+1")
        ),
        *(
            f'{prefix}, "x": {value}}}'
            for value in ("NaN", "01", "[1,]", '"\\q"', '"\t"', "'a'")
        ),
        f'{prefix}, "meta": {{"ask": 7, "ask": 8}}}}',
        f"{prefix},}}",
        JSON_TICK_LINE.replace("symbol", "Symbol"),
        JSON_TICK_LINE.replace('"20240310 0230005"', "202403100230005"),
        *(
            "",
            " ",
            "{}",
            "null",
            "1",
            '""',
            "[]",
            f"[{JSON_TICK_LINE}]",
            f"\ufeff{JSON_TICK_LINE}",
        ),
    ]
    assert_matches_reference_parser(spark, texts, "json")


@pytest.mark.parametrize(
    "file_type, line", [("csv", CSV_TICK_LINE), ("json", JSON_TICK_LINE)]
)
def test_fuzzed_lines_match_reference_parser(spark, file_type, line):
    rng = random.Random(3)
    texts = []
    for _ in range(20_000):
        text = line
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"0169 ,.+-eE\"'\\{}[]:x\t"])
            text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
        texts.append(text)
    assert_matches_reference_parser(spark, texts, file_type)


def test_tick_instrument_accepts_any_json_value(spark):
    texts = [
        JSON_TICK_LINE.replace('"A\\u00e9"', value)
        for value in ("12", "true", "null", '""')
    ]
    ticks = require_valid(parse_ticks(make_lines_df(spark, texts), "json", "symbol"))
    assert [row.symbol for row in ticks.orderBy("line_id").collect()] == [
        "12",
        "true",
        None,
        "",
    ]


def test_missing_optional_fields_are_null(spark):
    for file_type, text in (("json", JSON_TICK_LINE), ("csv", CSV_TICK_LINE)):
        parsed = parse_ticks(
            make_lines_df(spark, [text]), file_type, "symbol", ["cond"]
        )
        assert require_valid(parsed).first().cond is None


def test_json_bars_require_integer_volume_and_string_symbol(spark):
    expected = {
        '"volume": "12", "symbol": "12"': None,
        '"volume": 0, "symbol": null': None,
        '"volume": 1, "symbol": 12, "symbol": "true"': None,
        '"volume": 1, "symbol": 12': "bad_symbol",
        '"volume": 1, "symbol": ["A"]': "bad_symbol",
        '"volume": 1.0, "symbol": "A"': "bad_volume",
        '"volume": 1000000000, "symbol": "A"': "bad_volume",
        '"volume": 1': "missing_key",
    }
    parsed = parse_bars(
        make_lines_df(spark, [JSON_BAR_TEMPLATE % fields for fields in expected]),
        "json",
    )
    assert [row.reason for row in parsed.orderBy("line_id").collect()] == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "use",
    [
        lambda ticks: ticks.count(),
        lambda ticks: ticks.filter("ask > 9").select("symbol").collect(),
    ],
)
def test_strict_validation_runs_despite_column_pruning_and_filters(spark, use):
    parsed = parse_ticks(
        make_lines_df(spark, [CSV_TICK_LINE, CSV_TICK_LINE.replace("+", "?")]),
        "csv",
        "symbol",
    )
    with pytest.raises(Exception, match=r"Invalid line \(bad_bid\) in file"):
        use(require_valid(parsed))
