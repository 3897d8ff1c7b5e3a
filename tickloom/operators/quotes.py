"""Quote analytics on bids, quoted sizes and feeds, complementing the ask-based bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.numbers import floor_divide, is_positive, midpoint
from tickloom.operators.resample import build_price_bars, resample
from tickloom.operators.rollups import require_multiple
from tickloom.operators.series import chunk_tick_series
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.plans.balancing import split_into_balanced_chunks
from tickloom.plans.joins import lookup_join
from tickloom.plans.pieces import chunk_bars
from tickloom.plans.workspace import checkpoint
from tickloom.session import get_shuffle_partitions

# Large enough that few quotes span chunks, small enough to spread a hot symbol across tasks.
_SLOTS_PER_CHUNK = 64


def with_last_closed_bar(
    ticks: DataFrame, window_seconds: float = times.FIVE_MINUTES
) -> DataFrame:
    """As-of join each distinct priced tick to its symbol's latest closed bar, with no age limit.

    That bar always precedes the tick's own bar, so the as-of lookup runs over bars and the ticks
    need only an equi-join.
    """
    source_columns = {
        "bar_start": "timestamp",
        "bar_high": "high",
        "bar_low": "low",
        "bar_close": "close",
    }

    def build_lag_columns(window_spec: WindowSpec) -> dict:
        return {
            name: F.lag(source).over(window_spec)
            for name, source in source_columns.items()
        }

    bars = chunk_bars(build_price_bars(ticks, window_seconds), window_seconds)
    closed_bars = bars.with_neighbours(build_lag_columns, before=1).select(
        "timestamp", "symbol", *source_columns
    )
    priced_ticks = filter_priced_ticks(ticks).select("seq", "symbol", "ts", "ask")
    start = times.window_start("ts", window_seconds).alias("timestamp")
    bucketed_ticks = priced_ticks.distinct().select("*", start)
    probe = priced_ticks.select("symbol", start)
    joined = lookup_join(
        bucketed_ticks,
        checkpoint(closed_bars),
        ["timestamp", "symbol"],
        "left",
        probe=probe,
    )
    return joined.select(*priced_ticks.columns, *source_columns)


def best_quotes(
    ticks: DataFrame,
    every_seconds: float = times.MINUTE,
    valid_seconds: float = times.FIVE_MINUTES,
) -> DataFrame:
    """Return each symbol's best bid and ask across feeds at the end of every non-empty window.

    A feed's latest quote stays valid for `valid_seconds`, which must be a multiple of the window.
    Price ties are broken by feed name.
    """
    require_multiple(every_seconds, valid_seconds)
    quotes = filter_priced_ticks(ticks).filter(
        F.col("feed").isNotNull() & is_positive("bid")
    )
    latest_quotes = _get_latest_quotes(quotes, every_seconds)
    book_keys = ["slot", "symbol", "piece"]
    quote = F.struct("ts", "high_bits", "bid", "ask")
    active_quotes = (
        _explode_valid_slots(latest_quotes, round(valid_seconds / every_seconds))
        .groupBy(*book_keys, "feed")
        .agg(F.max(quote).alias("quote"), F.max("quoted").alias("quoted"))
        .select(*book_keys, "feed", "quote.bid", "quote.ask", "quoted")
    )
    top_of_book = active_quotes.groupBy(*book_keys).agg(
        F.max("bid").alias("best_bid"),
        F.min_by("feed", F.struct(-F.col("bid"), "feed")).alias("bid_feed"),
        F.min("ask").alias("best_ask"),
        F.min_by("feed", F.struct("ask", "feed")).alias("ask_feed"),
        F.count("*").alias("feeds"),
        F.max("quoted").alias("quoted"),
    )
    start = times.bucket_start("slot", every_seconds).alias("timestamp")
    return (
        top_of_book.filter("quoted = slot")
        .select(start, "*")
        .drop("slot", "piece", "quoted")
    )


def _explode_valid_slots(quotes: DataFrame, valid_slots: int) -> DataFrame:
    """Explode each quote into one row per valid `slot`, partitioned by symbol and `piece`.

    `piece` identifies a chunk of consecutive slots. A quote is shuffled once per chunk it overlaps
    and only then exploded into slots. The partition count is explicit because Spark would otherwise
    coalesce partitions based on their size before the explode.
    """
    first_slot = F.col("quoted")
    last_slot = F.col("quoted") + valid_slots - 1
    chunk_ids = F.sequence(
        floor_divide(first_slot, _SLOTS_PER_CHUNK),
        floor_divide(last_slot, _SLOTS_PER_CHUNK),
    )
    chunk_start = F.col("piece") * _SLOTS_PER_CHUNK
    slots = F.sequence(
        F.greatest(first_slot, chunk_start),
        F.least(last_slot, chunk_start + _SLOTS_PER_CHUNK - 1),
    )
    return (
        quotes.withColumn("piece", F.explode(chunk_ids))
        .repartition(get_shuffle_partitions(quotes.sparkSession), "symbol", "piece")
        .withColumn("slot", F.explode(slots))
    )


def _get_latest_quotes(quotes: DataFrame, window_seconds: float) -> DataFrame:
    """Return each feed's latest-quote candidates per window, to rank by `ts`, then `high_bits`.

    As in `build_partial_bars`, the time and the low bits of `seq` are packed to allow a hash
    aggregate. The remaining quotes differ in the high bits, so those alone determine arrival order.
    """
    window_micros = times.window_micros(window_seconds)
    low_bit_count = 63 - window_micros.bit_length()
    inverted_seq = F.bitwise_not("seq")
    offset = F.pmod(F.unix_micros("ts"), F.lit(window_micros))
    sort_key = F.shiftleft(offset, low_bit_count) + inverted_seq.bitwiseAND(
        (1 << low_bit_count) - 1
    )
    high_bits = F.shiftright(inverted_seq, low_bit_count).alias("high_bits")
    bucket = times.bucket_key("ts", window_seconds).alias("quoted")
    grouped = quotes.groupBy(bucket, "symbol", "feed", high_bits)
    return grouped.agg(
        *(F.max_by(name, sort_key).alias(name) for name in ("ts", "bid", "ask"))
    )


def weighted_prices(
    ticks: DataFrame,
    window_seconds: float = times.FIVE_MINUTES,
    piece_rows: int | None = None,
) -> DataFrame:
    """Compute each bar's average ask weighted by quoted size (`vwap`) and by time (`twap`).

    An ask is in effect until the next tick or the end of its window. Ticks with equal timestamps
    are sorted by descending `seq`, so only the lowest `seq` gets a non-zero duration.
    """
    priced_ticks = filter_priced_ticks(ticks).select(
        "symbol",
        "ts",
        F.bitwise_not("seq").alias("seen_first"),
        "ask",
        F.when(is_positive("volume"), F.col("volume")).otherwise(0.0).alias("size"),
    )
    series = split_into_balanced_chunks(
        priced_ticks, ["symbol"], ["ts", "seen_first"], piece_rows=piece_rows
    )
    with_next_ts = series.with_neighbours(
        lambda window_spec: {"until": F.lead("ts").over(window_spec)}, after=1
    )

    start = times.window_start("ts", window_seconds)
    duration = times.micros_between(
        "ts", F.least("until", times.add_seconds(start, window_seconds))
    )
    return with_next_ts.groupBy(start.alias("timestamp"), "symbol").agg(
        F.count("*").alias("tick_count"),
        F.sum("size").alias("quoted_volume"),
        F.try_divide(F.sum(F.col("ask") * F.col("size")), F.sum("size")).alias("vwap"),
        (F.sum(F.col("ask") * duration) / F.sum(duration)).alias("twap"),
    )


def tick_directions(
    ticks: DataFrame,
    window_seconds: float = times.FIVE_MINUTES,
    piece_rows: int | None = None,
) -> DataFrame:
    """Build bars per symbol with `upticks` and `downticks`, a proxy for buying and selling.

    Ticks are deduplicated, then each ask is compared with the symbol's previous ask, including
    across bar boundaries.
    """
    series = chunk_tick_series(
        filter_priced_ticks(ticks), ["ask"], distinct=True, piece_rows=piece_rows
    )
    with_prev_ask = series.with_neighbours(
        lambda window_spec: {"earlier": F.lag("ask").over(window_spec)}, before=1
    )
    ask_change = F.col("ask") - F.coalesce("earlier", "ask")
    totals = {
        "upticks": (ask_change > 0).cast("int"),
        "downticks": (ask_change < 0).cast("int"),
    }
    return resample(with_prev_ask, window_seconds, "symbol", totals=totals)


def summarise_spreads(
    ticks: DataFrame, window_seconds: float = times.HOUR, piece_rows: int | None = None
) -> DataFrame:
    """Summarise bid-ask spreads per window, symbol and feed. Crossed quotes are only counted."""
    keys = ["timestamp", "symbol", "feed"]
    quotes = ticks.filter(
        F.col("ts").isNotNull() & is_positive("ask") & is_positive("bid")
    ).select(
        times.window_start("ts", window_seconds).alias("timestamp"),
        "symbol",
        "feed",
        F.when(F.col("bid") <= F.col("ask"), F.col("ask") - F.col("bid")).alias(
            "spread"
        ),
    )
    histogram = checkpoint(
        quotes.groupBy(*keys, "spread").agg(F.count("*").alias("ticks"))
    )
    return _compute_spread_statistics(histogram, keys, piece_rows)


def _compute_spread_statistics(
    histogram: DataFrame, keys: Sequence[str], piece_rows: int | None
) -> DataFrame:
    """Compute spread statistics from a histogram.

    The exact median uses cumulative counts because `median` would hold a whole group in memory.
    """
    spread = F.col("spread")
    tick_count = F.col("ticks")
    weight = F.when(spread.isNotNull(), tick_count).otherwise(0)
    series = split_into_balanced_chunks(
        histogram, keys, ["spread"], piece_rows=piece_rows
    )
    cumulative_counts = series.with_total_before("below", weight, whole="uncrossed")
    count_below = F.col("below")
    half_count = F.col("uncrossed") / 2
    median_candidate = F.when(
        (count_below <= half_count) & (count_below + weight >= half_count), spread
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.sum(tick_count).alias("tick_count"),
        F.sum(tick_count - weight).alias("crossed"),
        F.min(spread).alias("min_spread"),
        F.max(spread).alias("max_spread"),
        F.try_divide(F.sum(spread * weight), F.sum(weight)).alias("mean_spread"),
        midpoint(F.min(median_candidate), F.max(median_candidate)).alias(
            "median_spread"
        ),
    )
