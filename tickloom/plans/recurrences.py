"""Parallel exponential smoothing over a symbol's full bar history.

The recurrence is linear: the final state of a block of n bars is its incoming state times
(1 - weight)^n, plus its final state when started from zero. Blocks are therefore summarised
independently, a prefix scan over each symbol's summaries gives every block's incoming state, and
each block is then evaluated from that state. The history is never truncated.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import scan_left
from tickloom.plans.pieces import chunk_bars
from tickloom.plans.workspace import checkpoint

BARS_PER_BLOCK = 512


def group_bars_into_blocks(
    bars: DataFrame, window_seconds: float, bars_per_block: int
) -> DataFrame:
    """Return one row per `piece` with `bars`, a time-ordered array of bounded length."""
    fields = ["timestamp", *(name for name in bars.columns if name != "timestamp")]
    chunked_bars = chunk_bars(bars, window_seconds, bars_per_block).rows
    sorted_bars = F.sort_array(F.collect_list(F.struct(*fields)))
    return chunked_bars.groupBy("piece").agg(sorted_bars.alias("bars"))


def with_incoming_state(
    blocks: DataFrame,
    summary: Column,
    initial: Column,
    step: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `incoming` by folding `step` over the preceding blocks' summaries, from `initial`."""
    summaries = blocks.select("piece", summary.alias("summary"))
    series_df = summaries.groupBy("piece.series").agg(
        F.sort_array(F.collect_list(F.struct("piece", "summary"))).alias("links")
    )
    series_df = series_df.select(
        F.col("links.piece").alias("piece"),
        F.slice(scan_left("links.summary", initial, step), 1, F.size("links")).alias(
            "incoming"
        ),
    )
    return blocks.join(
        series_df.select(F.inline(F.arrays_zip("piece", "incoming"))), "piece"
    )


def smooth_exponentially(
    bars: DataFrame,
    window_seconds: float,
    weights: Mapping[str, float],
    bars_per_block: int = BARS_PER_BLOCK,
) -> DataFrame:
    """Replace each column named in `weights` with its exponential moving average (EMA) per symbol.

    The EMA is seeded with the first non-null value and updated as
    `weight * value + (1 - weight) * previous`. Null values leave it unchanged.
    """
    null_double = F.lit(None).cast("double")
    values = {name: F.col("bars")[name] for name in weights}
    steps = {name: _smoothing_step(weight) for name, weight in weights.items()}

    def summarise_block(name: str) -> Column:
        count = F.size(F.array_compact(values[name]))
        return F.struct(
            F.pow(F.lit(1 - weights[name]), count).alias("decay"),
            F.aggregate(values[name], F.lit(0.0), steps[name]).alias("from_zero"),
            F.aggregate(values[name], null_double, steps[name]).alias("from_start"),
        )

    def update_state(state: Column, summary: Column) -> Column:
        def apply_block(incoming: Column, block: Column) -> Column:
            return F.coalesce(
                incoming * block["decay"] + block["from_zero"], block["from_start"]
            )

        return F.struct(
            *(apply_block(state[name], summary[name]).alias(name) for name in weights)
        )

    def compute_ema(name: str) -> Column:
        states = scan_left(values[name], F.col("incoming")[name], steps[name])
        return F.slice(states, 2, F.size("bars"))

    blocks = with_incoming_state(
        checkpoint(group_bars_into_blocks(bars, window_seconds, bars_per_block)),
        summary=F.struct(*(summarise_block(name).alias(name) for name in weights)),
        initial=F.struct(*(null_double.alias(name) for name in weights)),
        step=update_state,
    )
    ema_df = blocks.select("bars", *(compute_ema(name).alias(name) for name in weights))
    ema_df = ema_df.select(F.inline(F.arrays_zip("bars", *weights)))
    return ema_df.select(
        *(name if name in weights else f"bars.{name}" for name in bars.columns)
    )


def _smoothing_step(weight: float) -> Callable[[Column, Column], Column]:
    return lambda prev, value: F.coalesce(
        weight * value + (1 - weight) * prev, prev, value
    )
