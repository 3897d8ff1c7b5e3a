"""Comparing a result with what DuckDB makes of the same tables."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.helpers import assert_rows


def assert_matches_sql(result: DataFrame, statement: str, folder: str) -> None:
    """Check column names and rows against a statement over the tables of `folder`."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table)).create_view(table.stem)
        expected = connection.sql(statement).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows(result, expected, tolerance=1e-9)
