"""Tick cleaning for bars: deduplication, symbol normalization, spike filtering and corrections."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.numbers import median_of_sorted
from tickloom.functions.symbols import normalize_symbol
from tickloom.functions.times import FIVE_MINUTES
from tickloom.operators.ohlcv import TickColumns, merge_bars, build_partial_bars
from tickloom.operators.resample import resample
from tickloom.operators.series import chunk_tick_series
from tickloom.operators.ticks import filter_priced_ticks, filter_usable_ticks
from tickloom.plans.joins import lookup_join
from tickloom.plans.workspace import checkpoint
from tickloom.schemas import BAR_FIELDS

# Ticks that match on these columns are duplicates of one quote, regardless of `seq` or load.
QUOTE_DEDUP_KEYS = ("symbol", "feed", "ts", "ask", "bid", "volume")


def build_deduplicated_bars(
    ticks: DataFrame, window_seconds: float = FIVE_MINUTES
) -> DataFrame:
    """Build bars per symbol from each quote's first occurrence; count duplicates in `dropped`."""
    grouped = filter_usable_ticks(ticks).groupBy(*QUOTE_DEDUP_KEYS)
    quotes = grouped.agg(F.min("seq").alias("seq"), F.count("*").alias("sightings"))
    return resample(
        quotes, window_seconds, "symbol", totals={"dropped": F.col("sightings") - 1}
    )


def build_bars_by_listed_symbol(
    ticks: DataFrame, instruments: DataFrame, window_seconds: float = FIVE_MINUTES
) -> DataFrame:
    """Build bars per normalized, listed symbol; `respelled` counts ticks whose symbol changed."""
    partials = build_partial_bars(
        filter_usable_ticks(ticks), window_seconds, ["symbol"]
    )
    raw_partials = partials.withColumnRenamed("symbol", "spelling")
    normalized = raw_partials.withColumn("symbol", normalize_symbol("spelling"))
    listed = lookup_join(normalized, instruments.select("symbol"), ["symbol"])
    respelled = F.sum(
        F.when(F.col("spelling") != F.col("symbol"), F.col("volume")).otherwise(0)
    )
    bars = merge_bars(listed, ["timestamp", "symbol"], respelled.alias("respelled"))
    return bars.select(*BAR_FIELDS, "symbol", "respelled")


def find_unlisted_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the usable ticks whose normalized symbol has no match in `instruments`."""
    normalized = filter_usable_ticks(ticks).withColumn(
        "_listed", normalize_symbol("symbol")
    )
    listed_symbols = instruments.select(F.col("symbol").alias("_listed"))
    return lookup_join(normalized, listed_symbols, ["_listed"], "left_anti").drop(
        "_listed"
    )


def with_price_level(
    ticks: DataFrame,
    reach: int = 5,
    keep: Sequence[str] = (),
    piece_rows: int | None = None,
) -> DataFrame:
    """Deduplicate priced ticks and add `level`, the rolling median ask within `reach` ticks."""
    # Pad with infinity beyond the ends of a series. It sorts last, and avoiding nulls lets
    # Spark sort primitive doubles instead of objects.
    padding = F.lit(math.inf)

    def collect_nearby_asks(window: WindowSpec) -> dict:
        asks = [
            "ask",
            *(F.lag("ask", k).over(window) for k in range(-reach, reach + 1) if k),
        ]
        return {
            "nearby": F.sort_array(F.array(*(F.coalesce(ask, padding) for ask in asks)))
        }

    series = chunk_tick_series(
        filter_priced_ticks(ticks), ["ask", *keep], distinct=True, piece_rows=piece_rows
    )
    df = series.with_neighbours(collect_nearby_asks, before=reach, after=reach)
    padding_start = F.array_position("nearby", math.inf).cast("int")
    ask_count = F.when(padding_start > 0, padding_start - 1).otherwise(2 * reach + 1)
    return df.withColumn("level", median_of_sorted("nearby", ask_count)).drop("nearby")


def bars_without_spikes(
    ticks: DataFrame,
    window_seconds: float = FIVE_MINUTES,
    tolerance: float = 0.005,
    reach: int = 5,
    piece_rows: int | None = None,
) -> DataFrame:
    """Build bars per symbol, excluding price spikes and counting them in `spikes`.

    A spike is an ask whose relative deviation from the rolling median exceeds `tolerance`.
    A window containing only spikes produces a bar with null prices and volume 0.
    """
    ticks_with_level = with_price_level(ticks, reach, piece_rows=piece_rows)
    is_spike = F.abs(F.col("ask") - F.col("level")) > tolerance * F.col("level")
    flagged = ticks_with_level.withColumn("is_spike", is_spike)
    columns = TickColumns(price=F.when(~F.col("is_spike"), F.col("ask")))
    spike_totals = {"spikes": F.col("is_spike").cast("long")}
    partials = build_partial_bars(
        flagged, window_seconds, ["symbol"], columns, spike_totals
    )
    bars = merge_bars(
        partials, ["timestamp", "symbol"], F.sum("spikes").alias("spikes")
    )
    return bars.select(*BAR_FIELDS, "symbol", "spikes")


def with_corrections(ticks: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest cancellation or amendment per `seq`, and flag those ticks as `corrected`.

    Cancelled ticks are retained with a null ask so that the affected bars can still be identified.
    """
    latest_notice = F.max_by(
        F.struct("fix_type", "new_ask"), F.struct("issued_at", "fix_id")
    )
    applicable = corrections.filter(F.col("fix_type").isin("cancel", "amend"))
    latest_by_seq = checkpoint(
        applicable.groupBy("seq").agg(latest_notice.alias("notice"))
    )
    is_cancelled = F.col("notice.fix_type").eqNullSafe("cancel")
    updates = {
        "ask": F.when(~is_cancelled, F.coalesce("notice.new_ask", "ask")),
        "corrected": F.col("notice").isNotNull(),
    }
    return (
        lookup_join(ticks, latest_by_seq, ["seq"], "left")
        .withColumns(updates)
        .drop("notice")
    )
