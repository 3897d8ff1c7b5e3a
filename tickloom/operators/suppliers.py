"""Deduplicate supplier bar revisions, and use them to reconcile and backfill our own bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.rollups import rebucket
from tickloom.schemas import BAR_FIELDS, OHLCV
from tickloom.sources.lines import LINE_ORDER


def latest_revisions(
    bar_lines: DataFrame,
    keys: Sequence[str] = ("symbol",),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest of each bar's valid lines, ordered by file name and position.

    `measures` are additional aggregates over all of the bar's lines.
    """
    order_columns = [name for name in LINE_ORDER if name not in keys]
    latest_revision = F.max(F.struct(*order_columns, *OHLCV)).alias("last")
    bars = bar_lines.groupBy("timestamp", *keys).agg(latest_revision, *measures)
    return bars.select("*", "last.*").drop("last")


def reconcile(
    own_bars: DataFrame, supplier_bars: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare the closes of two sets of bars with the same window size.

    `status` is "own_only" or "supplier_only" where one side has no bar, "agree" where the closes
    differ by at most `tolerance` relative to the supplier's close, and "differ" otherwise.
    """
    join_keys = ["timestamp", "symbol"]
    own_close = F.col("own_close")
    supplier_close = F.col("supplier_close")
    status = (
        F.when(supplier_close.isNull(), "own_only")
        .when(own_close.isNull(), "supplier_only")
        .when(
            F.abs(own_close - supplier_close) <= tolerance * F.abs(supplier_close),
            "agree",
        )
        .otherwise("differ")
    )
    left = _named(own_bars).select(*join_keys, F.col("close").alias("own_close"))
    right = _named(supplier_bars).select(
        *join_keys, F.col("close").alias("supplier_close")
    )
    return left.join(right, join_keys, "full").withColumn("status", status)


def backfill_from_supplier(
    own_bars: DataFrame,
    supplier_bars: DataFrame,
    from_seconds: float,
    to_seconds: float,
) -> DataFrame:
    """Backfill missing windows with supplier bars, then roll up the result.

    The output columns `own_bars` and `supplier_bars` count the bars taken from each source.
    """
    tagged_bars = _named(own_bars).withColumn("is_own", F.lit(True))
    tagged_bars = tagged_bars.union(
        _named(supplier_bars).withColumn("is_own", F.lit(False))
    )
    backfilled_bars = tagged_bars.groupBy("timestamp", "symbol").agg(
        *(F.max_by(name, "is_own").alias(name) for name in (*OHLCV, "is_own"))
    )
    source_counts = [
        F.count_if("is_own").alias("own_bars"),
        F.count_if(~F.col("is_own")).alias("supplier_bars"),
    ]
    return rebucket(backfilled_bars, from_seconds, to_seconds, "symbol", source_counts)


def _named(bars: DataFrame) -> DataFrame:
    """Drop bars with a null symbol, which cannot be matched between sources."""
    return bars.filter(F.col("symbol").isNotNull()).select(*BAR_FIELDS, "symbol")
