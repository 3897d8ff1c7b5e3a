"""Tests that splitting skewed series and hot keys bounds task size without changing results."""

import math
import random
from functools import partial
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import assert_rows, time_at, make_df, get_query_plan, tick
from tickloom.operators import activity_bars, cleaning, quotes, reports
from tickloom.operators.correlations import compute_pairwise_correlations
from tickloom.operators.currencies import (
    compute_cross_rates,
    compute_home_currency_rates,
)
from tickloom.operators.lateness import closing_losses
from tickloom.operators.resample import build_price_bars
from tickloom.operators.series import chunk_tick_series
from tickloom.operators.thinning import thin
from tickloom.plans.balancing import split_into_balanced_chunks
from tickloom.plans.components import connected_components
from tickloom.plans.joins import lookup_join
from tickloom.plans.recurrences import smooth_exponentially
from tickloom.schemas import INSTRUMENTS
from tickloom.sources.tables import read_instruments, read_ticks

PRICE_PATHS = {
    "walk": lambda rng, prev_price, step: round(prev_price + rng.gauss(0, 0.0002), 4),
    "flat": lambda rng, prev_price, step: 1.0,
    "ramp": lambda rng, prev_price, step: prev_price * 1.000003,
    "swing": lambda rng, prev_price, step: 1 + 0.0007 * math.sin(step * math.pi / 2),
    "spikes": lambda rng, prev_price, step: rng.choice(
        [1.0] * 30 + [1.0009, 0.9992, 1.5, 0.7]
    ),
}


@pytest.mark.parametrize(
    "operator",
    [
        activity_bars.by_tick_count,
        activity_bars.by_quoted_size,
        activity_bars.by_price_range,
        thin,
        cleaning.bars_without_spikes,
        quotes.weighted_prices,
        quotes.tick_directions,
        partial(closing_losses, waits=[0, 3_600, 200_000]),
    ],
)
def test_tick_operators_are_independent_of_chunk_size(spark, odd_market, operator):
    ticks = read_ticks(spark, odd_market)
    assert_rows(operator(ticks, piece_rows=25), operator(ticks), 1e-12)


def test_cross_rates_are_independent_of_chunk_size(spark, odd_market):
    tables = read_ticks(spark, odd_market), read_instruments(spark, odd_market)
    assert_rows(
        compute_cross_rates(*tables, "ORV", piece_rows=9),
        compute_cross_rates(*tables, "ORV"),
    )


def test_median_spread_is_exact_across_chunks(spark):
    rng = random.Random(2)
    rows = [
        tick(n, n, 3.0, "AB"[n % 2], bid=rng.randrange(1, 300) / 100)
        for n in range(1_001)
    ]
    ticks = make_df(spark, rows)
    expected = ticks.groupBy("symbol").agg(F.median(F.col("ask") - F.col("bid")))
    assert_rows(
        quotes.summarise_spreads(ticks, piece_rows=20).select(
            "symbol", "median_spread"
        ),
        expected,
    )


@pytest.mark.parametrize("bars_per_piece", [1, 50])
def test_bar_operators_are_independent_of_chunk_size(spark, odd_market, bars_per_piece):
    ticks = read_ticks(spark, odd_market)
    for operator, df in (
        (activity_bars.by_burst, ticks),
        (reports.deepest_drawdowns, build_price_bars(ticks)),
    ):
        assert_rows(operator(df, bars_per_piece=bars_per_piece), operator(df))


@pytest.mark.parametrize("piece_rows", [60, 700])
def test_range_bars_and_thinning_match_reference_across_chunks(spark, piece_rows):
    rng, rows = random.Random(5), []
    for symbol, next_price in PRICE_PATHS.items():
        price = 1.0
        for step in range(2_000):
            price = next_price(rng, price, step)
            rows.append(tick(len(rows), step // 3, price, symbol))
    ticks = make_df(spark, rows + rows[::7])
    bars = activity_bars.by_price_range(ticks, piece_rows=piece_rows)
    assert_rows(bars, brute_force.range_bars(rows))
    assert_rows(thin(ticks, piece_rows=piece_rows), brute_force.thinned(rows))


@pytest.mark.parametrize("crowd", ["one instant", "one row"])
def test_chunk_size_is_bounded_for_tied_timestamps_and_duplicates(spark, crowd):
    seq = F.col("id") if crowd == "one instant" else F.lit(7)
    ticks = spark.range(60_000, numPartitions=1).select(
        F.lit("A").alias("symbol"),
        F.timestamp_seconds(F.lit(0)).alias("ts"),
        seq.alias("seq"),
    )
    chunked_df = chunk_tick_series(ticks, [], piece_rows=4_000).rows
    chunk_sizes = [
        row["count"] for row in chunked_df.groupBy("piece").count().collect()
    ]
    assert sum(chunk_sizes) == 60_000
    assert max(chunk_sizes) <= 4_000
    partition_counts = chunked_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) <= 60_000 / 4


def test_dense_day_with_burst_is_chunked_by_time_only(spark):
    micros = F.when(F.col("id") % 3 == 0, F.col("id") * 5_000).otherwise(
        F.col("id") * 1_000_000
    )
    df = spark.range(60_000).withColumns(
        {"key": F.lit("A"), "ts": F.timestamp_micros(micros)}
    )
    chunked_df = split_into_balanced_chunks(df, ["key"], ["ts"], piece_rows=6_000).rows
    assert "Union" not in get_query_plan(chunked_df)
    assert chunked_df.groupBy("piece").count().agg(F.max("count")).first()[0] <= 6_000


@pytest.mark.parametrize("before, after", [(1, 0), (0, 1), (5, 5), (19, 2)])
def test_window_frames_span_chunks_of_any_size(spark, before, after):
    day = F.timestamp_seconds(F.floor(F.cbrt("id") * 2) * 86_400).alias("ts")
    df = spark.range(900).select(
        "id", day, F.nullif(F.col("id") % 2, F.lit(0)).alias("key")
    )

    def collect_neighbours(window_spec):
        return {
            "nearby": F.collect_list("id").over(window_spec.rowsBetween(-before, after))
        }

    chunks = split_into_balanced_chunks(df, ["key"], ["ts", "id"])
    expected = df.withColumns(
        collect_neighbours(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows(chunks.with_neighbours(collect_neighbours, before, after), expected)


@pytest.mark.parametrize("bars_per_block", [1, 7, 512])
def test_exponential_smoothing_propagates_state_across_blocks(spark, bars_per_block):
    rng = random.Random(4)
    timestamps = [
        time_at(60 * minute) for minute in sorted(rng.sample(range(3_000), 400))
    ]
    values = [None] * 9 + [
        rng.choice([None, rng.random(), 1e200]) for _ in timestamps[9:]
    ]
    rows = [(timestamp, "A", value) for timestamp, value in zip(timestamps, values)]
    bars = make_df(spark, rows, "timestamp timestamp, symbol string, x double")
    smoothed = smooth_exponentially(bars, 60, {"x": 0.1}, bars_per_block).drop("symbol")
    assert_rows(
        smoothed,
        list(zip(timestamps, brute_force.exponential_moving_average(values, 0.1))),
        1e-12,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit, marker", [(10_000, "Broadcast"), (100, "SPARK_PARTITION_ID")]
)
def test_lookup_join_broadcasts_small_tables_and_salts_large_ones(
    spark, how, limit, marker
):
    join_key = F.when(F.col("id") % 3 == 0, 4).otherwise(
        F.nullif(F.col("id") % 50, F.lit(1))
    )
    df = spark.range(150_000).select(join_key.alias("key"))
    lookup_df = spark.range(0, 60, 2).selectExpr("nullif(id, 6) AS key", "-id AS value")
    joined = lookup_join(df, lookup_df, ["key"], how, limit)
    expected = df.join(lookup_df, "key", how)
    assert marker in get_query_plan(joined)
    assert_rows(
        *(result.groupBy(*result.columns).count() for result in (joined, expected))
    )


def test_lookup_join_does_not_match_on_hash_collision(spark):
    schema = "one string, other string"
    df, lookup_df = (
        make_df(spark, [key], schema).select(F.struct("*").alias("key"))
        for key in (("A", None), (None, "A"))
    )
    assert_rows(df.select(F.xxhash64("key")), lookup_df.select(F.xxhash64("key")))
    assert lookup_join(df, lookup_df, ["key"]).isEmpty()


@pytest.mark.parametrize(
    "symbols_per_block, windows_per_slab", [(128, 8_192), (3, 7), (1, 1_000)]
)
def test_tiled_pairwise_correlations_match_pandas(
    spark, symbols_per_block, windows_per_slab
):
    rng = random.Random(6)
    returns = [
        (
            f"S{symbol_index:02d}",
            slot,
            rng.gauss(symbol_index, 0.01) if symbol_index > 1 else 0.1,
        )
        for symbol_index in range(14)
        for slot in rng.sample(range(-20, 20), 6 + 2 * symbol_index)
    ]
    matrix = pd.DataFrame(returns).pivot(index=1, columns=0, values=2)
    expected = []
    for left in matrix:
        for right in matrix:
            if left < right and len(overlap := matrix[[left, right]].dropna()) >= 3:
                has_variance = overlap.nunique().min() > 1
                correlation = (
                    float(overlap[left].corr(overlap[right])) if has_variance else None
                )
                expected.append((left, right, len(overlap), correlation))
    returns_df = make_df(spark, returns, "symbol string, slot bigint, move double")
    tile_shape = symbols_per_block, windows_per_slab
    assert_rows(
        compute_pairwise_correlations(returns_df, 3, None, *tile_shape), expected, 1e-9
    )
    correlated_pairs = [pair for pair in expected if (pair[3] or 0) >= 0.2]
    assert_rows(
        compute_pairwise_correlations(returns_df, 3, 0.2, *tile_shape),
        correlated_pairs,
        1e-9,
    )


def test_connected_components_handles_long_chains_and_cliques(spark):
    rng = random.Random(8)
    nodes = rng.sample(range(1_000), 330)
    chain, clique = nodes[:300], nodes[300:]
    edges = [*pairwise(chain), *((src, dst) for src in clique for dst in clique)]
    expected = [
        (node, min(component))
        for component in (chain, clique)
        for node in component
        if node > min(component)
    ]
    assert_rows(
        connected_components(make_df(spark, edges, "one int, other int")), expected
    )


def test_home_currency_rates_resolve_long_conversion_chains(spark):
    currencies = ["ORV", *(f"C{hop}" for hop in range(1, 13))]
    pairs = [
        (base, "minor", base, quote, None, None) for quote, base in pairwise(currencies)
    ]
    ticks = make_df(
        spark, [tick(seq, 0, 2.0, pair[0]) for seq, pair in enumerate(pairs)]
    )
    rates = compute_home_currency_rates(
        build_price_bars(ticks, 86_400), make_df(spark, pairs, INSTRUMENTS), "ORV"
    )
    assert_rows(
        rates.select("hops", "home_value"), [(hop, 2.0**hop) for hop in range(13)]
    )
