"""Balanced chunking for series whose rows, unlike bars, can be arbitrarily skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tickloom.functions.numbers import floor_divide
from tickloom.functions.times import DAY, window_start
from tickloom.plans.joins import lookup_join
from tickloom.plans.pieces import UNSPLIT, ChunkedSeries, chunk_key
from tickloom.plans.workspace import checkpoint
from tickloom.session import get_shuffle_partitions

_MIN_CHUNK_ROWS = 100_000
_MAX_CHUNK_ROWS = 4_000_000
# Split oversized chunks this many times finer than the limit. Chunks are hash-partitioned, which
# balances the load only if each task gets several.
_OVERSPLIT_FACTOR = 4
# Stop splitting by time after this many passes fail to halve the largest chunk.
_MAX_STALLED_PASSES = 2
_BURST_SLOTS = 256
_MIN_SLOT_ROWS = 4_000
# A shuffle of all rows costs far more than a large broadcast.
_STATS_BROADCAST_BYTES = 256 * 1024 * 1024


def split_into_balanced_chunks(
    df: DataFrame,
    series_keys: Sequence[str],
    order_columns: Sequence[str],
    distinct: bool = False,
    piece_rows: int | None = None,
    total: Column | None = None,
) -> ChunkedSeries:
    """Split each series into consecutive chunks of at most `piece_rows` rows.

    Strategies are applied as needed, cheapest first, with a counting pass after each:

    1. Split time-ordered series into UTC days, leaving any other series unsplit.
    2. Split oversized chunks into shorter time slots, repeating until progress stalls.
    3. Range-partition and sort any chunk that is still oversized, such as a single hot timestamp.

    `piece_rows` defaults to half the average rows per shuffle partition, clamped to fixed bounds.
    `df` is read more than once, so checkpoint it if it is expensive or non-deterministic. `total`
    is an aggregate, including duplicates, that the first counting pass computes for
    `ChunkedSeries.totals`.
    """
    is_time_ordered = isinstance(df.schema[order_columns[0]].dataType, TimestampType)
    time = F.col(order_columns[0]) if is_time_ordered else F.timestamp_seconds(F.lit(0))
    df = df.withColumn(
        "piece", chunk_key(series_keys, F.unix_micros(window_start(time, DAY)))
    )
    total_aggs = [] if total is None else [total.alias("total")]
    chunk_stats, total_rows, max_size = _compute_chunk_stats(df, time, *total_aggs)
    row_limit = piece_rows or _default_chunk_rows(
        total_rows, get_shuffle_partitions(df.sparkSession)
    )
    has_oversized = max_size > row_limit
    is_oversized = F.col("size") > row_limit
    totals = (
        chunk_stats.filter(~is_oversized).select("piece", "total")
        if total_aggs
        else None
    )

    stalled_passes = 0
    while (
        is_time_ordered
        and max_size > row_limit
        and stalled_passes < _MAX_STALLED_PASSES
    ):
        df, prev_max_size = (
            _split_oversized_chunks(
                df, chunk_stats.filter(is_oversized), time, row_limit
            ),
            max_size,
        )
        chunk_stats, _, max_size = _compute_chunk_stats(
            df.filter(_was_oversized()), time
        )
        stalled_passes += max_size > prev_max_size / 2

    if max_size > row_limit:
        oversized_chunks = chunk_stats.filter(is_oversized).select("piece")
        balanced_rows, skewed_rows = (
            lookup_join(df, oversized_chunks, ["piece"], how, _STATS_BROADCAST_BYTES)
            for how in ("left_anti", "left_semi")
        )
        df = balanced_rows.unionByName(
            _split(
                skewed_rows,
                order_columns,
                distinct,
                math.ceil(row_limit / _OVERSPLIT_FACTOR),
            )
        )
    split_rows = df.filter(_was_oversized()) if has_oversized else None
    if total_aggs and has_oversized:
        totals = totals.union(split_rows.groupBy("piece").agg(*total_aggs))
    return ChunkedSeries(df, order_columns, distinct, split_rows, totals)


def _was_oversized() -> Column:
    return F.col("piece.part") != UNSPLIT


def _compute_chunk_stats(
    df: DataFrame, time: Column, *extra_aggs: Column
) -> tuple[DataFrame, int, int]:
    """Return per-chunk `size` and time range (`start`, `length`), plus the total and max size."""
    min_micros = F.unix_micros(F.min(time))
    max_micros = F.unix_micros(F.max(time))
    base_aggs = (
        F.count("*").alias("size"),
        min_micros.alias("start"),
        (max_micros - min_micros + 1).alias("length"),
    )
    chunk_stats = checkpoint(df.groupBy("piece").agg(*base_aggs, *extra_aggs))
    total_rows, max_size = chunk_stats.agg(F.sum("size"), F.max("size")).first()
    return chunk_stats, total_rows or 0, max_size or 0


def _split_oversized_chunks(
    df: DataFrame, oversized_chunks: DataFrame, time: Column, row_limit: int
) -> DataFrame:
    """Split each oversized chunk's time range into equal-width slots.

    A large chunk gets more slots than a uniform distribution would need, in case its rows are
    concentrated in one short burst.
    """
    size = F.col("size")
    burst_slot_count = F.least(size / _MIN_SLOT_ROWS, F.lit(_BURST_SLOTS))
    slot_count = F.greatest(size * _OVERSPLIT_FACTOR / row_limit, burst_slot_count)
    slot_spec = F.struct(
        "start", F.ceil(F.col("length") / slot_count).alias("width")
    ).alias("_grid")
    slot_specs = oversized_chunks.select("piece", slot_spec)
    df = lookup_join(df, slot_specs, ["piece"], "left", _STATS_BROADCAST_BYTES)
    micros = F.unix_micros(time)
    slot_start = micros - (micros - F.col("_grid.start")) % F.col("_grid.width")
    subchunk_key = (
        F.col("piece")
        .withField("slot", slot_start)
        .withField("part", F.lit(0).cast("long"))
    )
    new_chunk_key = F.when(F.col("_grid").isNull(), F.col("piece")).otherwise(
        subchunk_key
    )
    return df.withColumn("piece", new_chunk_key).drop("_grid")


def _default_chunk_rows(total_rows: int, num_partitions: int) -> int:
    return min(
        max(total_rows // (2 * num_partitions), _MIN_CHUNK_ROWS), _MAX_CHUNK_ROWS
    )


def _split(
    df: DataFrame, order_columns: Sequence[str], distinct: bool, max_part_rows: int
) -> DataFrame:
    """Range-partition and sort rows, then assign them to parts of at most `max_part_rows`.

    The result is checkpointed because range boundaries are sampled and may change on recomputation.
    """
    keys = ["piece", *order_columns]
    if distinct:
        df = df.distinct()
    else:
        # Give duplicate rows unique IDs so they can be split too. Sorting first keeps the IDs
        # deterministic across task retries.
        df = df.sortWithinPartitions(*order_columns, "piece")
        df = df.withColumn("_copy", F.monotonically_increasing_id())
        keys = [*keys, "_copy"]
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys
    ).drop("_copy")
    numbered = partitioned.sortWithinPartitions("piece", *order_columns)
    numbered = numbered.withColumn("_row", F.monotonically_increasing_id())
    new_chunk_key = F.col("piece").withField(
        "part", floor_divide("_row", max_part_rows)
    )
    return checkpoint(numbered.withColumn("piece", new_chunk_key).drop("_row"))
