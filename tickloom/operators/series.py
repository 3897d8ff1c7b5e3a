"""Split each symbol's ticks into ordered chunks, so no task has to hold an entire series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tickloom.functions.times import utc_date
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.plans.balancing import split_into_balanced_chunks
from tickloom.plans.pieces import ChunkedSeries

_ORDER_COLUMNS = ("ts", "seq")


def chunk_tick_series(
    ticks: DataFrame,
    values: Sequence[str],
    distinct: bool = False,
    piece_rows: int | None = None,
    total: Column | None = None,
) -> ChunkedSeries:
    """Chunk each symbol's full tick history in `ts`, `seq` order, keeping the `values` columns."""
    df = ticks.select("symbol", *_ORDER_COLUMNS, *values)
    return split_into_balanced_chunks(
        df, ["symbol"], _ORDER_COLUMNS, distinct, piece_rows, total
    )


def chunk_daily_series(
    ticks: DataFrame, piece_rows: int | None = None
) -> ChunkedSeries:
    """Chunk deduplicated ticks with positive asks per symbol and UTC date, in `ts`, `seq` order."""
    df = filter_priced_ticks(ticks).select(
        "symbol", utc_date("ts").alias("day"), *_ORDER_COLUMNS, "ask"
    )
    return split_into_balanced_chunks(
        df, ["symbol", "day"], _ORDER_COLUMNS, distinct=True, piece_rows=piece_rows
    )
