"""Approximate statistics and ML models. Their tests check accuracy rather than exact results."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import HOUR
from tickloom.models.bad_ticks import score_holdout_loads
from tickloom.models.garch import fit_volatility
from tickloom.models.next_bar import forecast_direction, forecast_range
from tickloom.models.regimes import cluster_bars
from tickloom.operators import sketches
from tickloom.operators.resample import build_price_bars
from tickloom.plans.workspace import new_work_folder
from tickloom.sources.tables import read_corrections, read_ticks


def approx_quantile_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily ask percentiles, which unlike the high and low are robust to spikes."""
    return sketches.estimate_price_quantiles(read_ticks(spark, sf_dir))


def approx_arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per feed, to help choose the allowed lateness for bars."""
    return sketches.estimate_arrival_delays(read_ticks(spark, sf_dir))


def approx_distinct_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct price count per instrument, to detect stale or coarse quotes."""
    return sketches.estimate_distinct_prices(read_ticks(spark, sf_dir))


def next_bar_direction_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that the next hourly close is higher, for the last three days."""
    return forecast_direction(
        build_price_bars(read_ticks(spark, sf_dir), HOUR), _new_model_folder(spark)
    )


def next_bar_range_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the price range of the next hourly bar, for the last three days."""
    return forecast_range(
        build_price_bars(read_ticks(spark, sf_dir), HOUR), _new_model_folder(spark)
    )


def bad_tick_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each tick in the last five loads will be corrected."""
    corrections = read_corrections(spark, sf_dir)
    return score_holdout_loads(
        read_ticks(spark, sf_dir), corrections, _new_model_folder(spark)
    )


def bar_regime_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster hourly bars into four market regimes by price range, activity and trend strength."""
    return cluster_bars(
        build_price_bars(read_ticks(spark, sf_dir), HOUR), _new_model_folder(spark)
    )


def garch_volatility_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a GARCH model to each instrument's five-minute returns and forecast next-bar variance."""
    return fit_volatility(build_price_bars(read_ticks(spark, sf_dir)))


def _new_model_folder(spark: SparkSession) -> str:
    return f"{new_work_folder(spark, 'fit')}/model"
