"""Per-symbol GARCH(1, 1) volatility model with variance targeting.

The long-run variance is fixed at the sample mean square v. The conditional variance of return t
(zero-based) is

    v * (beta^t + (1 - alpha - beta) * (1 - beta^t) / (1 - beta)) + alpha * memory(t),

where memory(t) is the sum of earlier squared returns, decayed by beta per step. This sum is linear
and independent of alpha, so a series can be fitted in blocks: each block receives the preceding
decayed sum for every beta, then evaluates all (alpha, beta) candidates on its own returns.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import FIVE_MINUTES
from tickloom.operators.indicators import with_lagged_values
from tickloom.plans.recurrences import group_bars_into_blocks, with_incoming_state
from tickloom.plans.workspace import checkpoint
from tickloom.session import get_shuffle_partitions

BARS_PER_BLOCK = 2_048

# Parameter grid in hundredths: step 5, or 1 for the low alphas and high betas typical of markets.
_ALPHAS = (*range(25), *range(25, 100, 5))
_BETAS = (*range(0, 70, 5), *range(70, 100))
_CANDIDATES = [
    (alpha, beta) for beta in _BETAS for alpha in _ALPHAS if alpha + beta < 100
]
_SCORE_SCHEMA = (
    "symbol string, return_count bigint, mean_square double, before bigint,"
    " alpha double, beta double, loss double, next_variance double"
)


def fit_volatility(
    bars: DataFrame,
    window_seconds: float = FIVE_MINUTES,
    min_returns: int = 50,
    bars_per_block: int = BARS_PER_BLOCK,
) -> DataFrame:
    """Fit `alpha` and `beta` to each symbol's percent log returns and forecast `next_variance`.

    A grid search minimizes `loss`, the mean of ln(variance) + return^2 / variance.
    Symbols with fewer than `min_returns` returns or a constant close are omitted.
    """
    log_return = 100 * F.log(F.col("close") / F.col("earlier"))
    returns = with_lagged_values(bars, window_seconds, earlier=F.col("close")).dropna(
        subset=["earlier"]
    )
    squared_returns = returns.select(
        "timestamp", "symbol", (log_return * log_return).alias("square")
    )
    blocks = group_bars_into_blocks(squared_returns, window_seconds, bars_per_block)
    blocks = checkpoint(
        blocks.selectExpr("piece", "piece.series.symbol", "bars.square AS squares")
    )

    return_count = F.sum(F.size("squares"))
    symbol_stats = blocks.groupBy("symbol").agg(
        return_count.alias("return_count"),
        (F.sum(_decayed_sum(F.lit(1.0))) / return_count).alias("mean_square"),
    )
    symbol_stats = symbol_stats.where(
        (F.col("return_count") >= min_returns) & (F.col("mean_square") > 0)
    )
    block_scores = (
        _with_incoming_decayed_sums(blocks)
        .join(symbol_stats, "symbol")
        # Blocks are small but CPU-intensive, so prevent AQE from coalescing partitions by size.
        .repartition(get_shuffle_partitions(bars.sparkSession), "piece")
        .select(*symbol_stats.columns, "incoming.*", "squares")
        .mapInPandas(_score_blocks, _SCORE_SCHEMA)
    )
    candidates = block_scores.groupBy(*symbol_stats.columns, "alpha", "beta").agg(
        F.sum("loss").alias("loss"),
        F.max_by("next_variance", "before").alias("next_variance"),
    )
    fit = F.struct("alpha", "beta", "loss", "next_variance")
    best_fit = F.min_by(fit, F.struct("loss", "alpha", "beta")).alias("best")
    return (
        candidates.groupBy(*symbol_stats.columns)
        .agg(best_fit)
        .select(*symbol_stats.columns, "best.*")
    )


def _decayed_sum(beta: Column) -> Column:
    return F.aggregate("squares", F.lit(0.0), lambda acc, x: beta * acc + x)


def _with_incoming_decayed_sums(blocks: DataFrame) -> DataFrame:
    """Add `incoming`: the count (`before`) and per-beta decayed sum (`memory`) of prior squares."""
    betas = F.lit([beta / 100 for beta in _BETAS])

    def build_state(return_count: Column, decayed_sums: Column) -> Column:
        return F.struct(
            return_count.cast("long").alias("before"), decayed_sums.alias("memory")
        )

    def merge_states(acc: Column, block: Column) -> Column:
        def merge_decayed_sum(beta: Column, index: Column) -> Column:
            return (
                acc["memory"][index] * F.pow(beta, block["before"])
                + block["memory"][index]
            )

        return build_state(
            acc["before"] + block["before"], F.transform(betas, merge_decayed_sum)
        )

    return with_incoming_state(
        blocks,
        summary=build_state(F.size("squares"), F.transform(betas, _decayed_sum)),
        initial=build_state(F.lit(0), F.array_repeat(F.lit(0.0), len(_BETAS))),
        step=merge_states,
    )


def _score_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each block's loss contribution and next-step variance for every candidate."""
    betas = np.array(_BETAS) / 100
    alpha, beta = np.array(_CANDIDATES).T / 100
    beta_indices = np.searchsorted(betas, beta)
    for batch in batches:
        for block in batch.itertuples():
            decayed_sums = [block.memory]
            for squared_return in block.squares:
                decayed_sums.append(betas * decayed_sums[-1] + squared_return)
            initial_weight = (
                betas ** (block.before + np.arange(len(decayed_sums)))[:, None]
            )
            initial_weight = initial_weight[:, beta_indices]
            decayed_sums = np.array(decayed_sums)[:, beta_indices]
            long_run_weight = initial_weight + (1 - alpha - beta) / (1 - beta) * (
                1 - initial_weight
            )
            variance = block.mean_square * long_run_weight + alpha * decayed_sums
            losses = np.log(variance[:-1]) + block.squares[:, None] / variance[:-1]
            yield pd.DataFrame(
                {
                    "symbol": block.symbol,
                    "return_count": block.return_count,
                    "mean_square": block.mean_square,
                    "before": block.before,
                    "alpha": alpha,
                    "beta": beta,
                    "loss": losses.sum(axis=0) / block.return_count,
                    "next_variance": variance[-1],
                }
            )
