"""Helpers for building small test inputs and comparing results regardless of row order."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.files import HadoopPath

EPOCH = datetime(1970, 1, 1)
# DST gap: 02:00-03:00 does not exist on this date in New York, the test session's time zone.
BASE_TIME = datetime(2024, 3, 10)


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def time_at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def tick(
    seq: int,
    seconds: float | None,
    ask: float | None,
    symbol: str | None = "A",
    **other,
):
    """Build one row of the tick table."""
    row = {
        "seq": seq,
        "ts": None if seconds is None else time_at(seconds),
        "ask": ask,
        "bid": 1.0,
    }
    row |= {"volume": 1.0, "symbol": symbol, "feed": "f", "recv_epoch": None}
    return row | {"load_date": BASE_TIME.date()} | other


def make_arrow_table(rows: Iterable[dict | Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from dictionaries or tuples, treating naive timestamps as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable, schema: str = schemas.TICKS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return [dict(zip(result.schema.names, row)) for row in collect_rows(result)]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert that rows match in any order, comparing doubles within a relative `tolerance`."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        rows_match = len(got) == len(wanted) and all(
            map(_values_match, got, wanted, [tolerance] * len(got))
        )
        assert rows_match, f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def stopping_before_commit(after: int = 0) -> Iterator[None]:
    """Allow `after` table commits, then inject a commit failure and expect the block to raise."""
    original_move_to, commits = HadoopPath.move_to, []

    def failing_move_to(source: HadoopPath, target: HadoopPath) -> None:
        if target.parent.name == "commits":
            commits.append(target)
            if len(commits) > after:
                raise OSError("stopped for the test")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(HadoopPath, "move_to", failing_move_to)
        yield


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    doubles = [
        (math.isnan(v), 0.0 if math.isnan(v) else v)
        for v in row
        if isinstance(v, float)
    ]
    return exact_values, [value is None for value in row], doubles


def _values_match(got, wanted, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=tolerance, abs_tol=tolerance / 1_000
        )
    return got == wanted and type(got) is type(wanted)
