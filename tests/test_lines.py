"""Tests for reading plain and compressed files. Corrupt files are synthetic."""

import bz2
import gzip
import random
import zlib

import pytest

from tests import brute_force
from tickloom.session import session_settings
from tickloom.sources.lines import (
    LINE_ORDER,
    number_lines,
    read_lines,
    collapse_corrupt_files,
)

COMPRESSORS = {
    "gzip": gzip.compress,
    "bzip2": bz2.compress,
    "deflate": zlib.compress,
    "uncompressed": bytes,
}


def texts_by_file(lines) -> dict:
    rows_by_file = brute_force.group_by(
        lines.orderBy(*LINE_ORDER).collect(), lambda row: row.file_name
    )
    return {
        name: [row.line_text for row in rows] for name, rows in rows_by_file.items()
    }


@pytest.mark.parametrize("compression", ["auto", "gzip"])
def test_files_are_fully_decoded_or_flagged_corrupt(
    spark, odd_market, tmp_path, compression, split_size
):
    files = brute_force.table(odd_market, "tick_archives")
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["payload"])
    actual = texts_by_file(read_lines(spark, f"{tmp_path}/*", compression))
    for file in files:
        expected = brute_force.decode_file_lines(
            file["file_name"], file["payload"], compression
        )
        texts = actual.get(file["file_name"], [])
        assert None in texts if expected is None else texts == expected


@pytest.mark.parametrize("compression", COMPRESSORS)
def test_explicit_codec_overrides_file_extension(spark, tmp_path, compression):
    names = ["ticks.bin", "ticks.bz2", "ticks.gz", "ticks.zst"]
    for name in names:
        (tmp_path / name).write_bytes(COMPRESSORS[compression]("a\r\né\n\nz".encode()))
    lines = read_lines(spark, tmp_path, compression)
    assert texts_by_file(lines) == dict.fromkeys(names, ["a", "é", "", "z"])


@pytest.mark.parametrize("compression", ["gzip", "deflate"])
def test_large_archive_never_yields_partial_data(spark, tmp_path, compression):
    compressed = COMPRESSORS[compression](("é" * 500 + "x\r\n").encode() * 45_000)
    (tmp_path / "whole").write_bytes(compressed)
    (tmp_path / "cut").write_bytes(compressed[:-3])
    lines = collapse_corrupt_files(read_lines(spark, tmp_path, compression))
    assert lines.select("block").distinct().count() > 10
    counts = lines.groupBy("file_name", "line_text").count()
    assert sorted(counts.collect()) == [
        ("cut", None, 1),
        ("whole", "é" * 500 + "x", 45_000),
    ]


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    line_counts = {"a": 3_000, "b": 90}
    expected = {
        name: [f"{name} {n}" for n in range(count)]
        for name, count in line_counts.items()
    }
    for name, texts in expected.items():
        (tmp_path / name).write_text("\r\n".join(texts))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, tmp_path)
        assert lines.select("block").distinct().count() > 10
        assert texts_by_file(lines) == expected


@pytest.mark.parametrize(
    "pattern, names",
    [
        ("*/t*.csv", ["a b+%é/ticks.csv", "c/ticks.csv"]),
        ("*", ["a b+%é/ticks.csv", "c/other.txt", "c/ticks.csv"]),
        ("c/{ticks,none}.csv", ["ticks.csv"]),
        ("c/ticks.csv", ["ticks.csv"]),
        ("c/", ["other.txt", "ticks.csv"]),
    ],
)
def test_file_names_are_relative_to_glob_base_path(spark, tmp_path, pattern, names):
    root = tmp_path / "in put"
    for name in ("a b+%é/ticks.csv", "c/ticks.csv", "c/other.txt"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("line")
    assert list(texts_by_file(read_lines(spark, f"{root}/{pattern}"))) == names


@pytest.mark.parametrize("compression", ["auto", "gzip"])
def test_lines_are_independent_of_compression_and_split_size(
    spark, tmp_path, compression, split_size
):
    filler_lines = [random.Random(seed).randbytes(20).hex() for seed in range(300)]
    content = "\ufeffa\r\n\n{}\n\ufeffb\r\r\nc\r".format(
        "\n".join(filler_lines)
    ).encode()
    (tmp_path / "ticks").write_bytes(
        content if compression == "auto" else gzip.compress(content)
    )
    (tmp_path / "ticks.gz").write_bytes(gzip.compress(content))
    lines = number_lines(read_lines(spark, tmp_path, compression)).orderBy(*LINE_ORDER)
    expected = list(enumerate(["a", "", *filler_lines, "\ufeffb\r", "c"], 1))
    assert lines.select("line_id", "line_text").collect() == expected * 2


@pytest.mark.parametrize("compression", ["gzip", "bzip2", "deflate"])
def test_multistream_archive_is_fully_read_or_flagged_corrupt(
    spark, tmp_path, compression
):
    first, second = (COMPRESSORS[compression](part) for part in (b"a\nb", b"c\nd\n"))
    corrupt_files = {
        "junk": first + b"junk",
        "line feed": first + b"\n",
        "marked": "\ufeff".encode() + first,
        "second cut": first + second[:-2],
        "second spoilt": first + second[:4] + bytes(len(second) - 4),
        "zero bytes": b"",
    }
    for name, payload in {"two streams": first + second, **corrupt_files}.items():
        (tmp_path / name).write_bytes(payload)
    actual = texts_by_file(
        collapse_corrupt_files(read_lines(spark, tmp_path, compression))
    )
    assert actual == {
        "two streams": ["a", "bc", "d"],
        **dict.fromkeys(corrupt_files, [None]),
    }


@pytest.mark.parametrize("pattern", ["", "*"])
def test_flags_hidden_files_and_skips_only_metadata_and_staging(
    spark, tmp_path, pattern
):
    hidden_files = [".y.csv", "_x.csv", "sub/_z.csv"]
    for name in [
        *hidden_files,
        "a[1].csv",
        "sub/b.csv",
        "_SUCCESS",
        "_bars.draft-0a1b/c",
        "_more/d",
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("line")
    expected = {"a[1].csv": ["line"], "sub/b.csv": ["line"], "_more": [None]}
    actual = texts_by_file(read_lines(spark, f"{tmp_path}/{pattern}"))
    assert actual == expected | dict.fromkeys(hidden_files, [None])


def test_file_glob_is_not_recursive(spark, tmp_path):
    (tmp_path / "old").mkdir()
    for name in ("a.csv", "old/b.csv"):
        (tmp_path / name).write_text("line")
    assert texts_by_file(read_lines(spark, f"{tmp_path}/*.csv")) == {"a.csv": ["line"]}
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{tmp_path}/*.json")


def test_reads_archives_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"line"))
    (tmp_path / "b.gz").touch()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lines.link./box", tmp_path.as_uri()
    )
    actual = texts_by_file(read_lines(spark, "viewfs://lines/box/*.gz"))
    assert actual == {"a.gz": ["line"], "b.gz": [None]}


def test_rejects_unknown_codec(spark):
    with pytest.raises(ValueError, match="compression"):
        read_lines(spark, "nowhere", "rar")
