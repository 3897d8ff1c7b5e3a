"""Test approximate aggregates against exact results and model predictions against actual outcomes."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    EPOCH,
    assert_rows,
    get_data_dir,
    make_df,
    collect_dicts,
    collect_rows,
    tick,
)
from tickloom import schemas
from tickloom.models.bad_ticks import score_holdout_loads
from tickloom.models.factors import compute_principal_factors
from tickloom.models.garch import fit_volatility
from tickloom.models.next_bar import forecast_direction, forecast_range
from tickloom.models.regimes import cluster_bars
from tickloom.operators.resample import build_price_bars
from tickloom.queries import estimates, markets
from tickloom.sources.tables import read_ticks

HOUR = timedelta(hours=1)
RETURNS_SCHEMA = "symbol string, slot bigint, move double"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample(request) -> str:
    return get_data_dir(request.param)


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_near_quantiles(
    values, estimates_by_quantile: dict, rank_error: float
) -> None:
    values = sorted(values)
    for quantile, estimate in estimates_by_quantile.items():
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = rank_error * len(values) + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def build_hourly_bars(data_dir: str) -> dict:
    bars = brute_force.build_bars(
        brute_force.filter_priced_ticks(brute_force.table(data_dir, "ticks")), 3_600
    )
    return {(bar[0], bar[-1]): dict(zip(schemas.BAR_FIELDS, bar)) for bar in bars}


def select_holdout_examples(examples: list[tuple], days: int = 3) -> list[tuple]:
    holdout_dates = sorted({example[0].date() for example in examples})[-days:]
    return [example for example in examples if example[0].date() in holdout_dates]


def test_price_quantiles_are_within_rank_error(spark, market):
    ticks = brute_force.filter_valid_ticks(brute_force.table(market, "ticks"))
    groups = brute_force.group_by(ticks, lambda row: (row["ts"].date(), row["symbol"]))
    rows = collect_rows(estimates.approx_quantile_bars(spark, market))
    assert_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for day, symbol, _, *quantiles in rows:
        asks = [row["ask"] for row in groups[day, symbol]]
        assert_near_quantiles(
            asks, dict(zip([0.05, 0.25, 0.5, 0.75, 0.95], quantiles)), 0.005
        )


def test_arrival_delay_quantiles_are_within_rank_error(spark, market):
    ticks = brute_force.table(market, "ticks")
    timestamped_ticks = (
        row for row in ticks if row["ts"] and brute_force.is_finite(row["recv_epoch"])
    )
    ticks_by_feed = brute_force.group_by(timestamped_ticks, lambda row: row["feed"])
    rows = collect_rows(estimates.approx_arrival_delays(spark, market))
    assert len(rows) == len(ticks_by_feed)
    for feed, count, over_minute_count, *quantiles in rows:
        delays = [
            row["recv_epoch"] - (row["ts"] - EPOCH).total_seconds()
            for row in ticks_by_feed[feed]
        ]
        assert (count, over_minute_count) == (
            len(delays),
            sum(delay > 60 for delay in delays),
        )
        assert_near_quantiles(delays, dict(zip([0.5, 0.99, 0.999], quantiles)), 0.0005)


def test_distinct_price_counts_are_within_tolerance(spark, market):
    ticks = brute_force.filter_priced_ticks(brute_force.table(market, "ticks"))
    groups = brute_force.group_by(
        ticks, lambda row: (row["symbol"], str(row["ts"].date()))
    )
    groups |= brute_force.group_by(ticks, lambda row: (row["symbol"], "all"))
    rows = collect_rows(estimates.approx_distinct_prices(spark, market))
    assert_rows(
        [row[:3] for row in rows], [(*key, len(group)) for key, group in groups.items()]
    )
    for symbol, period, _, estimate in rows:
        exact = len({row["ask"] for row in groups[symbol, period]})
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_direction_holdout_covers_last_three_days(spark, market):
    bars = build_hourly_bars(market)
    examples = [
        (start, symbol, bars[start + HOUR, symbol]["close"] > bar["close"])
        for (start, symbol), bar in bars.items()
        if (start - HOUR, symbol) in bars and (start + HOUR, symbol) in bars
    ]
    rows = collect_rows(estimates.next_bar_direction_model(spark, market))
    assert_rows([row[:3] for row in rows], select_holdout_examples(examples))
    assert all(0 < row[3] < 1 for row in rows)


def test_direction_model_is_comparable_to_momentum_baseline(spark, sample):
    bars = build_hourly_bars(sample)
    rows = collect_rows(estimates.next_bar_direction_model(spark, sample))
    starts, symbols, went_up, p_up = zip(*rows)
    momentum = [
        bars[start, symbol]["close"] / bars[start - HOUR, symbol]["close"]
        for start, symbol in zip(starts, symbols)
    ]
    assert -np.log(np.where(went_up, p_up, 1 - np.array(p_up))).mean() < math.log(2)
    assert roc_auc(went_up, p_up) >= roc_auc(went_up, momentum) - 0.03


def test_range_holdout_covers_last_three_days(spark, market):
    ranges = {
        key: math.log(bar["high"] / bar["low"])
        for key, bar in build_hourly_bars(market).items()
    }
    examples = [
        (start, symbol, ranges[start + HOUR, symbol])
        for start, symbol in ranges
        if (start + HOUR, symbol) in ranges
    ]
    rows = collect_rows(estimates.next_bar_range_forecast(spark, market))
    assert_rows([row[:3] for row in rows], select_holdout_examples(examples), 1e-12)
    assert all(0 <= row[3] < math.inf for row in rows)


def test_range_forecast_outperforms_persistence_baseline(spark, sample):
    bars = build_hourly_bars(sample)
    rows = collect_rows(estimates.next_bar_range_forecast(spark, sample))
    starts, symbols, actual, forecast = zip(*rows)
    baseline = [
        math.log(bars[key]["high"] / bars[key]["low"]) for key in zip(starts, symbols)
    ]

    def mean_abs_log_error(predictions) -> float:
        return np.abs(
            np.log((np.array(predictions) + 0.001) / (np.array(actual) + 0.001))
        ).mean()

    assert mean_abs_log_error(forecast) <= 0.95 * mean_abs_log_error(baseline)


@pytest.mark.parametrize("forecast", [forecast_direction, forecast_range])
def test_forecasts_have_no_lookahead_bias(spark, odd_market, tmp_path, forecast):
    bars_df = build_price_bars(read_ticks(spark, odd_market), 3_600)
    is_future = F.col("timestamp") >= F.lit("2024-03-12 12:00:00Z").cast("timestamp")
    perturbed_columns = {
        name: F.col(name) * F.when(is_future, 3).otherwise(1)
        for name in ("high", "close")
    }
    original_predictions, perturbed_predictions = (
        [
            (*row[:2], row[3])
            for row in collect_rows(forecast(df, tmp_path / "m").where(~is_future))
        ]
        for df in (bars_df, bars_df.withColumns(perturbed_columns))
    )
    assert original_predictions
    assert_rows(original_predictions, perturbed_predictions, 1e-6)


def test_bad_tick_holdout_covers_last_five_loads(spark, market):
    ticks = brute_force.filter_priced_ticks(brute_force.table(market, "ticks"))
    holdout_dates = sorted({row["load_date"] for row in ticks})[-5:]
    corrected_seqs = {
        row["seq"] for row in brute_force.table(market, "tick_corrections")
    }
    holdout_keys = {
        (row["seq"], row["symbol"])
        for row in ticks
        if row["load_date"] in holdout_dates
    }
    rows = collect_rows(estimates.bad_tick_model(spark, market))
    assert_rows(
        [row[:3] for row in rows],
        [(*key, key[0] in corrected_seqs) for key in holdout_keys],
    )
    assert all(0 <= row[3] <= 1 for row in rows)


@pytest.mark.parametrize("name, least_area", [("sf0.01", 0.65), ("sf0.1", 0.78)])
def test_bad_tick_model_meets_minimum_auc(spark, name, least_area):
    *_, labels, scores = zip(
        *collect_rows(estimates.bad_tick_model(spark, get_data_dir(name)))
    )
    assert roc_auc(labels, scores) >= least_area


def test_regime_clusters_are_compact(spark, sample):
    expected = [
        (
            *key,
            math.log(math.log(bar["high"] / bar["low"])),
            math.log(bar["volume"]),
            abs(bar["close"] - bar["open"]) / (bar["high"] - bar["low"]),
        )
        for key, bar in build_hourly_bars(sample).items()
        if bar["high"] > bar["low"]
    ]
    rows = collect_rows(estimates.bar_regime_clusters(spark, sample))
    assert_rows([row[:5] for row in rows], expected, 1e-9)

    features, labels = np.array([row[2:5] for row in rows]), np.array(
        [row[5] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("hours", [1, 3, 120])
def test_models_handle_small_and_constant_datasets(spark, tmp_path, hours):
    rows = [
        tick(2 * hour + step, 3_600 * hour + step, 1.0 + step)
        for hour in range(hours)
        for step in (0, 1)
    ]
    ticks_df = make_df(spark, [row | {"load_date": row["ts"].date()} for row in rows])
    bars_df = build_price_bars(ticks_df, 3_600)
    probabilities = {
        row.p_up
        for row in forecast_direction(bars_df, tmp_path / "direction").collect()
    }
    assert (
        probabilities == {0.5}
        if hours == 3
        else all(0 <= p < 0.5 for p in probabilities)
    )
    for row in forecast_range(bars_df, tmp_path / "range").collect():
        assert row.forecast == pytest.approx(math.log(2), rel=0.01)
    scored_df = score_holdout_loads(
        ticks_df, make_df(spark, [], schemas.CORRECTIONS), tmp_path / "ticks"
    )
    assert scored_df.where("score BETWEEN 0 AND 1").count() == 2 * hours
    assert [
        row.regime for row in cluster_bars(bars_df, tmp_path / "regimes").collect()
    ] == [0] * hours


def test_fitted_model_is_saved(spark, odd_market, tmp_path):
    forecast_direction(
        build_price_bars(read_ticks(spark, odd_market), 3_600), tmp_path / "model"
    )
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numClasses == 2


def assert_leading_eigenvectors(factors_df, returns: list[tuple]) -> None:
    returns_matrix = pd.DataFrame(returns).pivot(index=1, columns=0, values=2).fillna(0)
    correlations = returns_matrix.loc[:, returns_matrix.nunique() > 1].corr()
    factors_pdf = pd.DataFrame(collect_dicts(factors_df))
    eigenvectors = factors_pdf.pivot(index="symbol", columns="factor", values="loading")
    assert list(eigenvectors.index) == list(correlations.index)
    eigenvalues = factors_pdf.groupby(
        "factor"
    ).explained_share.first().to_numpy() * len(eigenvectors)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(correlations)[::-1][:3], abs=1e-8
    )
    assert np.allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-8
    )
    assert np.allclose(
        correlations @ eigenvectors, eigenvectors * eigenvalues, atol=1e-6
    )


def test_factors_match_leading_eigenvectors(spark, market):
    bars = build_hourly_bars(market)
    listed_symbols = {row["symbol"] for row in brute_force.table(market, "instruments")}
    returns = [
        (symbol, start, math.log(bar["close"] / bars[start - HOUR, symbol]["close"]))
        for (start, symbol), bar in bars.items()
        if symbol in listed_symbols and (start - HOUR, symbol) in bars
    ]
    assert_leading_eigenvectors(markets.return_factors(spark, market), returns)


@pytest.mark.parametrize("symbols, windows", [(1, 9), (2, 9), (70, 2), (500, 200)])
def test_factors_handle_random_and_degenerate_returns(spark, symbols, windows):
    noise = np.random.default_rng(1).normal(size=(symbols, windows))
    returns = [(f"S{row}", slot, value) for (row, slot), value in np.ndenumerate(noise)]
    returns += [("steady", slot, 0.1) for slot in range(windows)] + [("still", 0, 0.0)]
    assert_leading_eigenvectors(
        compute_principal_factors(make_df(spark, returns, RETURNS_SCHEMA)), returns
    )


def test_factors_scale_to_many_symbols(spark):
    returns_df = spark.range(60_000 * 3).selectExpr(
        "string(id div 3) AS symbol",
        "id % 3 AS slot",
        "double(id % 3 * (id div 3 + 1)) AS move",
    )
    agg_exprs = "count(*)", "min(explained_share)", "min(loading)", "max(loading)"
    actual = (
        compute_principal_factors(returns_df, factors=1).selectExpr(*agg_exprs).first()
    )
    assert tuple(actual) == pytest.approx((60_000, 1, 60_000**-0.5, 60_000**-0.5))


def test_factors_raise_when_not_converged(spark):
    noise = np.random.default_rng(1).normal(size=(80, 90))
    returns = [(f"S{row}", slot, value) for (row, slot), value in np.ndenumerate(noise)]
    with pytest.raises(ArithmeticError, match="not settled"):
        compute_principal_factors(
            make_df(spark, returns, RETURNS_SCHEMA), most_passes=1
        )


@pytest.mark.parametrize("bars_per_block", [100, 2_048])
def test_garch_fit_matches_reference_and_is_no_worse_than_grid_search(
    spark, market, bars_per_block
):
    returns_by_symbol = {
        symbol: [
            100 * math.log(bar[4] / prev_bar[4]) for prev_bar, bar in pairwise(bars)
        ]
        for symbol, bars in brute_force.build_bars_by_symbol(
            brute_force.table(market, "ticks")
        ).items()
    }
    returns_by_symbol = {
        symbol: returns
        for symbol, returns in returns_by_symbol.items()
        if len(returns) >= 50 and any(returns)
    }
    param_grid = np.array([(a, b) for a in range(20) for b in range(20 - a)]).T / 20
    fits_df = fit_volatility(
        build_price_bars(read_ticks(spark, market)), bars_per_block=bars_per_block
    )
    rows = fits_df.collect()
    assert sorted(row.symbol for row in rows) == sorted(returns_by_symbol)
    for row in rows:
        returns = returns_by_symbol[row.symbol]
        assert row.return_count == len(returns)
        assert row.mean_square == pytest.approx(np.mean(np.square(returns)))
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta <= 0.999
        expected = brute_force.evaluate_garch(returns, row.alpha, row.beta)
        assert (row.loss, row.next_variance) == pytest.approx(expected, rel=1e-9)
        assert (
            row.loss
            <= brute_force.evaluate_garch(returns, *param_grid, log=np.log)[0].min()
            + 1e-9
        )
