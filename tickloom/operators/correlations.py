"""Pairwise return correlations between listed instruments.

A self-join on the hour would produce a row for every pair of symbols in every hour. Instead,
symbols are hash-partitioned into blocks. Each task takes a pair of blocks (a *tile*) and processes
their returns one time chunk (the `slab` column) at a time. Only pairs that pass the requested
thresholds are emitted as rows.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.numbers import floor_divide
from tickloom.operators.indicators import with_lagged_values
from tickloom.plans.components import connected_components
from tickloom.plans.workspace import checkpoint
from tickloom.session import get_shuffle_partitions

SYMBOLS_PER_BLOCK = 128
WINDOWS_PER_CHUNK = 2_048

_MOMENT_COLUMNS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")
_PAIR_SCHEMA = "symbol_a string, symbol_b string, common bigint, correlation double"


def compute_log_returns(
    bars: DataFrame, window_seconds: float = times.HOUR
) -> DataFrame:
    """Return `symbol`, `slot` (window index) and `move` (log return since the previous window).

    A bar that follows an empty window has no return.
    """
    indexed = bars.withColumn("slot", times.bucket_key("timestamp", window_seconds))
    lagged = with_lagged_values(
        indexed, window_seconds, earlier=F.col("close"), last_slot=F.col("slot")
    )
    log_return = F.log(F.col("close") / F.col("earlier")).alias("move")
    return lagged.where("slot = last_slot + 1").select("symbol", "slot", log_return)


def compute_pairwise_correlations(
    returns: DataFrame,
    fewest_common: int = 3,
    min_correlation: float | None = None,
    symbols_per_block: int = SYMBOLS_PER_BLOCK,
    windows_per_chunk: int = WINDOWS_PER_CHUNK,
) -> DataFrame:
    """Compute the Pearson `correlation` of each pair's returns over their `common` windows.

    `symbol_a` sorts before `symbol_b`. The correlation is null if either series is constant over
    those windows. If `min_correlation` is set, only pairs whose correlation reaches it after
    rounding to six decimals are returned.
    """

    def correlate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = (vector for batch in batches for vector in batch.itertuples())
        for _, tile in groupby(vectors, attrgetter("tile")):
            chunk_moments = (
                _compute_chunk_moments(chunk)
                for _, chunk in groupby(tile, attrgetter("slab"))
            )
            moments = reduce(_merge_moments, chunk_moments)
            scale = np.sqrt(moments.squares_a) * np.sqrt(moments.squares_b)
            correlation = (moments.products / scale.where(scale > 0)).clip(-1, 1)
            mask = moments.n >= fewest_common
            if min_correlation is not None:
                mask &= correlation.round(6) >= min_correlation
            pairs = pd.DataFrame(
                {"common": moments.n.astype("int64"), "correlation": correlation}
            )
            yield pairs[mask].reset_index()

    tiles = _build_tiles(returns, symbols_per_block, windows_per_chunk)
    # Tiles are small but CPU-intensive, so their partitions must not be coalesced by size.
    tiles = tiles.repartition(get_shuffle_partitions(returns.sparkSession), "tile")
    return tiles.sortWithinPartitions("tile", "slab").mapInPandas(
        correlate, _PAIR_SCHEMA
    )


def find_correlated_groups(
    bars: DataFrame,
    window_seconds: float = times.HOUR,
    threshold: float = 0.5,
    fewest_common: int = 24,
) -> DataFrame:
    """Group symbols into connected components, with correlations of at least `threshold` as edges.

    Returns one row per symbol in `bars`. Each group is identified by its minimum symbol.
    """
    closes = checkpoint(bars.select("timestamp", "symbol", "close"))
    edges = compute_pairwise_correlations(
        compute_log_returns(closes, window_seconds), fewest_common, threshold
    )
    components = connected_components(checkpoint(edges.select("symbol_a", "symbol_b")))
    symbols = closes.select("symbol").distinct()
    members = symbols.join(components, F.col("symbol") == F.col("node"), "left")
    members = members.select(
        "symbol", F.coalesce("root", "symbol").alias("group_symbol")
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )


def _build_tiles(
    returns: DataFrame, symbols_per_block: int, windows_per_chunk: int
) -> DataFrame:
    """Collect each symbol's returns per chunk and replicate them to every `tile` of its `block`."""
    chunks = returns.groupBy(
        "symbol", floor_divide("slot", windows_per_chunk).alias("slab")
    )
    vectors = checkpoint(
        chunks.agg(F.collect_list(F.struct("slot", "move")).alias("moves"))
    )
    num_symbols = vectors.agg(F.approx_count_distinct("symbol")).first()[0]
    num_blocks = max(1, math.ceil(num_symbols / symbols_per_block))
    paired = vectors.withColumn(
        "block", F.pmod(F.xxhash64("symbol"), F.lit(num_blocks))
    )
    paired = paired.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    tile = (
        F.least("block", "other") * num_blocks + F.greatest("block", "other")
    ).alias("tile")
    return paired.select(
        tile, "slab", "block", "other", "symbol", "moves.slot", "moves.move"
    )


def _compute_chunk_moments(vectors: Iterable[tuple]) -> pd.DataFrame:
    """Compute `_MOMENT_COLUMNS` for each pair that shares a window in one chunk of a tile."""
    chunk = pd.DataFrame(vectors).sort_values("symbol")
    slots, col_indices = np.unique(
        np.concatenate(chunk.slot.tolist()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(chunk)), chunk.slot.map(len))
    matrix = np.full((len(chunk), len(slots)), np.nan)
    matrix[row_indices, col_indices] = np.concatenate(chunk.move.tolist())

    is_pair = np.triu(chunk.other.to_numpy()[:, None] == chunk.block.to_numpy(), k=1)
    pairs = pd.MultiIndex(
        [chunk.symbol] * 2, np.nonzero(is_pair), names=["symbol_a", "symbol_b"]
    )
    values = np.vstack(
        [_compute_moments(row, matrix[mask]) for row, mask in zip(matrix, is_pair)]
    )
    moments = pd.DataFrame(values, pairs, _MOMENT_COLUMNS)
    return moments[moments.n > 0]


def _compute_moments(row: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Compute `_MOMENT_COLUMNS` for `row` against each of `other_rows`, skipping NaNs pairwise.

    Values are shifted by the pair's first shared observation. This avoids catastrophic cancellation
    and makes the sum of squares of a constant series exactly 0.
    """
    is_shared = ~np.isnan(row + other_rows)
    first_index = is_shared.argmax(axis=1)
    n = is_shared.sum(axis=1)
    shift_a = row[first_index]
    shift_b = other_rows[np.arange(len(other_rows)), first_index]
    a = np.where(is_shared, row - shift_a[:, None], 0.0)
    b = np.where(is_shared, other_rows - shift_b[:, None], 0.0)
    mean_a = a.sum(axis=1) / np.maximum(n, 1)
    mean_b = b.sum(axis=1) / np.maximum(n, 1)
    return np.column_stack(
        [
            n,
            shift_a + mean_a,
            shift_b + mean_b,
            np.einsum("ij,ij->i", a, a) - n * mean_a * mean_a,
            np.einsum("ij,ij->i", b, b) - n * mean_b * mean_b,
            np.einsum("ij,ij->i", a, b) - n * mean_a * mean_b,
        ]
    )


def _merge_moments(earlier: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
    """Merge the moments of two time ranges (Chan, Golub and LeVeque, 1979)."""
    earlier, later = earlier.align(later, axis=0, fill_value=0.0)
    pooled, delta = earlier + later, later - earlier
    weight = later.n / pooled.n
    return pooled.assign(
        mean_a=earlier.mean_a + delta.mean_a * weight,
        mean_b=earlier.mean_b + delta.mean_b * weight,
        squares_a=pooled.squares_a + delta.mean_a * delta.mean_a * earlier.n * weight,
        squares_b=pooled.squares_b + delta.mean_b * delta.mean_b * earlier.n * weight,
        products=pooled.products + delta.mean_a * delta.mean_b * earlier.n * weight,
    )
