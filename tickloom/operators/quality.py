"""Data quality metrics for captured ticks and delivered bar files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite, is_positive
from tickloom.operators.ticks import is_late
from tickloom.plans.joins import lookup_join
from tickloom.plans.workspace import checkpoint
from tickloom.schemas import OHLCV
from tickloom.sources.lines import LINE_ORDER


def audit_feed_quality(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count, per load and feed, the ticks that would break or distort bars.

    Counts are pre-aggregated per symbol, so `instruments` is joined to counts instead of raw ticks.
    Duplicates share a symbol, so the per-symbol duplicate counts are additive.
    """
    metrics = {
        "row_count": F.count("*"),
        "repeated": F.count("*") - F.count_distinct("seq"),
        "no_time": F.count_if(F.col("ts").isNull()),
        "bad_ask": F.count("*") - F.count_if(is_positive("ask")),
        "crossed": F.count_if(
            is_finite("ask") & is_finite("bid") & (F.col("bid") > F.col("ask"))
        ),
        "late": F.count_if(is_late()),
    }
    by_symbol = ticks.groupBy("load_date", "feed", "symbol")
    by_symbol = by_symbol.agg(*(expr.alias(name) for name, expr in metrics.items()))
    listed_symbols = instruments.select("symbol", F.lit(True).alias("is_listed"))
    unlisted_count = F.when(F.col("is_listed"), 0).otherwise(F.col("row_count"))
    counts = by_symbol.join(listed_symbols, "symbol", "left").withColumn(
        "unlisted", unlisted_count
    )
    names = [
        "row_count",
        "repeated",
        "no_time",
        "bad_ask",
        "crossed",
        "unlisted",
        "late",
    ]
    return counts.groupBy("load_date", "feed").agg(
        *(F.sum(name).alias(name) for name in names)
    )


def audit_bars(parsed_lines: DataFrame) -> DataFrame:
    """Count each file's malformed, OHLC-inconsistent, zero-volume, superseded and revised lines.

    A line is superseded if a later line in any file has the same symbol and timestamp, and revised
    if the latest such line has different OHLCV values. Duplicate lines within a file are aggregated
    before the join.
    """
    is_valid = F.col("reason").isNull()
    bar_key = F.when(is_valid, F.struct("timestamp", "symbol")).alias("bar")
    ohlcv_values = F.when(is_valid, F.struct(*OHLCV)).alias("numbers")
    versions = checkpoint(
        parsed_lines.groupBy("file_name", bar_key, ohlcv_values).agg(
            F.count("*").alias("lines"), F.max(F.struct(*LINE_ORDER)).alias("place")
        )
    )
    latest_version = F.max(F.struct("place", "numbers")).alias("final")
    latest_by_bar = checkpoint(
        versions.filter("bar IS NOT NULL").groupBy("bar").agg(latest_version)
    )
    joined = lookup_join(versions, latest_by_bar, ["bar"], "left").select(
        "*", "numbers.*"
    )

    def count_lines(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("lines")).otherwise(0))

    latest_line_count = F.count_if(F.col("place") == F.col("final.place"))
    return joined.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        count_lines("bar IS NULL").alias("invalid"),
        count_lines("least(open, close) < low OR greatest(open, close) > high").alias(
            "incoherent"
        ),
        count_lines("volume = 0").alias("zero_volume"),
        (count_lines("bar IS NOT NULL") - latest_line_count).alias("superseded"),
        count_lines("numbers <> final.numbers").alias("revised"),
    )
