"""Approximate statistics from mergeable sketches, whose size does not scale with the tick count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.numbers import is_finite
from tickloom.operators.ticks import filter_priced_ticks, filter_usable_ticks

PRICE_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
DELAY_QUANTILES = {"p50": 0.5, "p99": 0.99, "p999": 0.999}


def estimate_price_quantiles(ticks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate ask percentiles per UTC day and symbol, with rank error at most 1 / `accuracy`."""
    dated_ticks = filter_usable_ticks(ticks).withColumn("day", times.utc_date("ts"))
    volume = F.count("*").alias("volume")
    return _estimate_quantiles(
        dated_ticks, ["day", "symbol"], "ask", PRICE_QUANTILES, accuracy, [volume]
    )


def estimate_arrival_delays(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles of the quote-to-arrival delay in seconds per feed.

    The rank error is at most 1 / `accuracy`.
    """
    valid_ticks = ticks.filter(F.col("ts").isNotNull() & is_finite("recv_epoch"))
    delay = F.col("recv_epoch") - F.unix_micros("ts") / times.MICROS_PER_SECOND
    count_aggs = [
        F.count("*").alias("tick_count"),
        F.count_if(F.col("delay") > times.MINUTE).alias("over_minute"),
    ]
    delays = valid_ticks.withColumn("delay", delay)
    return _estimate_quantiles(
        delays, ["feed"], "delay", DELAY_QUANTILES, accuracy, count_aggs
    )


def estimate_distinct_prices(ticks: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate each symbol's distinct ask count per UTC date and overall (`period` "all").

    The overall estimate is the union of the daily HyperLogLog sketches, so ticks are scanned once.
    The default sketch size has a standard error below 1%.
    """
    dated_ticks = filter_priced_ticks(ticks).withColumn("day", times.utc_date("ts"))
    daily_sketches = dated_ticks.groupBy("symbol", "day").agg(
        F.count("*").alias("tick_count"),
        F.hll_sketch_agg(F.xxhash64("ask"), log2_registers).alias("sketch"),
    )
    period_labels = F.array(F.col("day").cast("string"), F.lit("all"))
    period_sketches = daily_sketches.withColumn("period", F.explode(period_labels))
    return period_sketches.groupBy("symbol", "period").agg(
        F.sum("tick_count").alias("tick_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_asks"),
    )


def _estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    accuracy: int,
    count_aggs: Sequence[Column],
) -> DataFrame:
    quantile_agg = F.percentile_approx(
        value_column, list(quantiles.values()), accuracy
    ).alias("quantiles")
    columns = {name: F.col("quantiles")[index] for index, name in enumerate(quantiles)}
    return (
        df.groupBy(*keys)
        .agg(*count_aggs, quantile_agg)
        .withColumns(columns)
        .drop("quantiles")
    )
