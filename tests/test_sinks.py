"""Tests for the bar file and stored table sinks."""

import ast
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, make_df
from tickloom.sinks.bar_files import ENCODINGS, publish_bars
from tickloom.sinks.table import StoredTable

BARS_SCHEMA = (
    "timestamp string, close double, volume bigint, symbol string, None string"
)
SYMBOL_FRAGMENTS = [
    "",
    " ",
    "'",
    '"',
    "\\",
    ",",
    "\n",
    "\r",
    "None",
    "\\N",
    "#",
    "é😀",
    "\t",
    "\0",
    "\u2028",
]
SYMBOLS = [None, *dict.fromkeys(map("".join, product(SYMBOL_FRAGMENTS, repeat=3)))]
PRICES = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 0.0005, 1e7]
EDGE_CASE_BARS = [
    (
        "2024-03-01 17:00:00",
        PRICES[index % len(PRICES)],
        index,
        symbol,
        SYMBOLS[index % 3],
    )
    for index, symbol in enumerate(SYMBOLS)
]
ROWS_SCHEMA = "value int, day date"
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_encoding_round_trip_is_lossless(spark, tmp_path, encoding):
    published_df = publish_bars(
        make_df(spark, EDGE_CASE_BARS, BARS_SCHEMA), tmp_path / "bars", encoding
    )
    assert_rows(published_df, EDGE_CASE_BARS)


def test_literal_encoding_writes_python_dicts(spark, tmp_path):
    bars = make_df(spark, EDGE_CASE_BARS, BARS_SCHEMA)
    publish_bars(bars, tmp_path, "literal")
    text = "".join(file.read_text() for file in sorted(tmp_path.glob("part-*")))
    lines = text.split("\n")[:-1]
    assert lines[0] == repr(dict(zip(bars.columns, EDGE_CASE_BARS[0])))
    assert_rows(
        [tuple(ast.literal_eval(line).values()) for line in lines], EDGE_CASE_BARS
    )


def test_table_persists_appends_replacements_and_progress(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ROWS_SCHEMA)
    assert table.read().collect() == []
    table.append(make_df(spark, [(1, MONDAY), (2, TUESDAY)], ROWS_SCHEMA), batch=0)
    snapshot_df = table.read()
    table.append(make_df(spark, [(3, MONDAY)], ROWS_SCHEMA), batch=1)
    table.replace([str(TUESDAY)], make_df(spark, [], ROWS_SCHEMA))

    reopened = StoredTable(spark, tmp_path, ROWS_SCHEMA)
    assert (reopened.progress["batch"], reopened.partitions) == (1, [str(MONDAY)])
    assert_rows(reopened.read(), [(1, MONDAY), (3, MONDAY)])
    assert_rows(snapshot_df, [(1, MONDAY), (2, TUESDAY)])


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(
    spark, tmp_path
):
    table = StoredTable(spark, tmp_path, ROWS_SCHEMA)
    for value in range(3):
        table.append(make_df(spark, [(value, MONDAY)], ROWS_SCHEMA))
        assert table.unused_folders() == []
        table.compact(most_folders=2)
    assert len(table.unused_folders()) == 3
    assert_rows(table.read(), [(value, MONDAY) for value in range(3)])


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ROWS_SCHEMA)
    df = make_df(spark, [(1, MONDAY)], ROWS_SCHEMA)
    table.append(df, batch=0)
    failing_df = table.read().withColumn("value", F.raise_error("lost").cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.replace([str(MONDAY)], failing_df, batch=1)
    for reader in (table, StoredTable(spark, tmp_path, ROWS_SCHEMA)):
        assert reader.progress["batch"] == 0
        assert_rows(reader.read(), df)


def test_table_rejects_commit_from_stale_writer(spark, tmp_path):
    writer = StoredTable(spark, tmp_path, ROWS_SCHEMA)
    stale_writer = StoredTable(spark, tmp_path, ROWS_SCHEMA)
    writer.append(make_df(spark, [(1, MONDAY)], ROWS_SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_df(spark, [(2, MONDAY)], ROWS_SCHEMA))


def test_table_rejects_mismatched_settings(spark, tmp_path):
    StoredTable(spark, tmp_path, ROWS_SCHEMA, settings={"window": 60}).append(
        make_df(spark, [], ROWS_SCHEMA)
    )
    with pytest.raises(ValueError, match="was built with"):
        StoredTable(spark, tmp_path, ROWS_SCHEMA, settings={"window": 300})
