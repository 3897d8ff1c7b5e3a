"""Price conversion to the home currency. Prices are units of `quote_ccy` per unit of `base_ccy`."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators.ohlcv import TickColumns, merge_bars, build_partial_bars
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.plans.balancing import split_into_balanced_chunks
from tickloom.plans.joins import lookup_join
from tickloom.plans.workspace import checkpoint
from tickloom.schemas import BAR_FIELDS


def compute_cross_rates(
    ticks: DataFrame,
    instruments: DataFrame,
    home_ccy: str,
    window_seconds: float = times.FIVE_MINUTES,
    max_age_seconds: float = times.FIVE_MINUTES,
    piece_rows: int | None = None,
) -> DataFrame:
    """Build bars in `home_ccy` for instruments quoted in another currency.

    Each ask is multiplied by the latest ask of its conversion leg, the pair of its quote currency
    and the home currency. A tick is dropped if that rate is more than `max_age_seconds` old.

    This is an as-of join: a leg's ticks are merged in time order with those of all instruments that
    use it, and the latest rate is forward-filled, so each tick matches at most one rate.
    """
    quotes = filter_priced_ticks(ticks).select("symbol", "ts", "seq", "ask")
    df = lookup_join(
        quotes, checkpoint(_map_symbols_to_legs(instruments, home_ccy)), ["symbol"]
    )
    rate_struct = F.struct("ts", F.bitwise_not("seq").alias("seen_first"), "ask")
    leg_rate = F.when(~F.col("is_cross"), rate_struct)
    sort_keys = ["ts", "is_cross", "seq"]
    series = split_into_balanced_chunks(
        df, ["leg_symbol"], sort_keys, piece_rows=piece_rows, total=F.max(leg_rate)
    )
    quotes_with_rate = series.with_running_max("rate", leg_rate)

    is_fresh = times.micros_between("rate.ts", "ts") <= times.window_micros(
        max_age_seconds
    )
    convertible = quotes_with_rate.filter(F.col("is_cross") & is_fresh)
    keys = ["symbol", "leg_symbol"]
    columns = TickColumns(price=F.col("ask") * F.col("rate.ask"))
    partials = build_partial_bars(convertible, window_seconds, keys, columns)
    return merge_bars(partials, ["timestamp", *keys]).select(*BAR_FIELDS, *keys)


def compute_triangular_deviations(
    bars: DataFrame, instruments: DataFrame, home_ccy: str
) -> DataFrame:
    """Compare each cross pair's close with the rate `implied` by its two legs in the same window.

    `gap` is their ratio minus one. Arbitrage keeps it near 0, so a large gap suggests a bad price.
    """
    closes = checkpoint(bars.select("timestamp", "symbol", "close"))
    rates = closes.join(
        _select_conversion_legs(instruments, home_ccy),
        F.col("symbol") == F.col("leg_symbol"),
    )
    crosses = closes.join(instruments.filter(F.col("quote_ccy") != home_ccy), "symbol")
    for side in ("base", "quote"):
        side_rates = rates.selectExpr(
            "timestamp", f"currency AS {side}_ccy", f"close AS {side}_rate"
        )
        crosses = crosses.join(side_rates, ["timestamp", f"{side}_ccy"])
    implied_rate = F.col("base_rate") / F.col("quote_rate")
    deviation = F.try_divide("close", implied_rate) - 1
    return crosses.select(
        *closes.columns, implied_rate.alias("implied"), deviation.alias("gap")
    )


def _select_conversion_legs(instruments: DataFrame, home_ccy: str) -> DataFrame:
    """Map each `currency` to the minimum `leg_symbol` that quotes it in the home currency."""
    direct_pairs = instruments.filter(F.col("quote_ccy") == home_ccy)
    by_currency = direct_pairs.groupBy(F.col("base_ccy").alias("currency"))
    return by_currency.agg(F.min("symbol").alias("leg_symbol"))


def _map_symbols_to_legs(instruments: DataFrame, home_ccy: str) -> DataFrame:
    """Map each cross pair (flagged `is_cross`) to its conversion leg, and that leg to itself."""
    legs = _select_conversion_legs(instruments, home_ccy).withColumnRenamed(
        "currency", "quote_ccy"
    )
    crosses = instruments.filter(F.col("quote_ccy") != home_ccy).join(legs, "quote_ccy")
    mapping = crosses.selectExpr(
        "explode(array(symbol, leg_symbol)) AS symbol", "leg_symbol"
    )
    return mapping.distinct().withColumn(
        "is_cross", F.col("symbol") != F.col("leg_symbol")
    )


def compute_home_currency_rates(
    daily_bars: DataFrame, instruments: DataFrame, home_ccy: str
) -> DataFrame:
    """Compute each currency's daily rate in `home_ccy` via the shortest path of that day's closes.

    This is a breadth-first search over all days at once, with one join per hop. If several edges
    reach a currency in the same number of hops, the one with the minimum symbol is used.
    """
    closes = daily_bars.join(instruments, "symbol").withColumn(
        "day", times.utc_date("timestamp")
    )
    directions = "stack(2, quote_ccy, base_ccy, true, base_ccy, quote_ccy, false)"
    edges = checkpoint(
        closes.selectExpr(
            "day", "symbol", "close", f"{directions} AS (source, currency, is_base)"
        )
    )
    days = edges.select("day").distinct()
    frontier = days.withColumns(
        {
            "currency": F.lit(home_ccy),
            "home_value": F.lit(1.0),
            "hops": F.lit(0),
            "via_symbol": F.lit(None).cast("string"),
        }
    )
    source_rate = F.col("home_value")
    close = F.col("close")
    target_rate = F.when(F.col("is_base"), close * source_rate).otherwise(
        source_rate / close
    )
    rates = last_two_levels = frontier
    for hops in count(1):
        # Edges are bidirectional, so any visited neighbour must be in the last two levels.
        neighbours = edges.join(
            frontier.withColumnRenamed("currency", "source"), ["day", "source"]
        )
        unvisited = neighbours.join(last_two_levels, ["day", "currency"], "left_anti")
        level = checkpoint(
            unvisited.groupBy("day", "currency").agg(
                F.min_by(target_rate, "symbol").alias("home_value"),
                F.lit(hops).alias("hops"),
                F.min("symbol").alias("via_symbol"),
            )
        )
        if level.isEmpty():
            break
        rates = rates.union(level)
        last_two_levels = frontier.union(level)
        frontier = level
    return rates
