"""Next-bar direction and range forecasts from each symbol's bar history."""

import math
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.models.holdout import (
    feature_vector,
    fit_and_save,
    split_last_days,
    with_score,
)
from tickloom.plans.pieces import chunk_bars
from tickloom.plans.workspace import checkpoint

_MOMENTUM_BARS = 3
_SMOOTHING_FACTOR = 1 / 3
_RETURN_SCALE = 0.001

_HISTORY_BARS = 24
# Added to the range to avoid log(0) when a bar's high equals its low.
_RANGE_FLOOR = 0.001


def forecast_direction(
    bars: DataFrame,
    model_folder: str,
    window_seconds: float = times.HOUR,
    held_out_days: int = 3,
) -> DataFrame:
    """Train a model of `p_up`, the probability of a higher next close, and score the holdout days.

    Only bars with an adjacent bar on both sides are used. A logistic regression estimates whether,
    and how strongly, momentum persists. Momentum is an exponentially weighted sum of recent
    returns, each passed through arctan to limit the influence of outliers.
    """

    def build_window_columns(window: WindowSpec) -> dict:
        log_closes = [
            F.lag(F.log("close"), lag).over(window) for lag in range(_MOMENTUM_BARS + 1)
        ]
        log_returns = [
            F.coalesce(current - previous, F.lit(0.0))
            for current, previous in pairwise(log_closes)
        ]
        weighted_returns = (
            F.atan(log_return / _RETURN_SCALE) * _SMOOTHING_FACTOR**lag
            for lag, log_return in enumerate(log_returns)
        )
        return {
            "momentum": sum(weighted_returns),
            "previous_close": _adjacent_bar_value(
                F.col("close"), -1, window, window_seconds
            ),
            "next_close": _adjacent_bar_value(
                F.col("close"), 1, window, window_seconds
            ),
        }

    windowed_bars = chunk_bars(bars, window_seconds).with_neighbours(
        build_window_columns, _MOMENTUM_BARS, after=1
    )
    examples = windowed_bars.dropna(subset=["previous_close", "next_close"]).select(
        "timestamp",
        "symbol",
        times.utc_date("timestamp").alias("day"),
        (F.col("next_close") > F.col("close")).cast("double").alias("label"),
        feature_vector(F.col("momentum")),
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    train_df, holdout_df = split_last_days(checkpoint(examples), held_out_days)
    model = fit_and_save(estimator, train_df, model_folder)
    scored_df = with_score(holdout_df, model, fallback=F.lit(0.5))
    went_up = (F.col("label") == 1).alias("went_up")
    return scored_df.select(
        "timestamp", "symbol", went_up, F.col("score").alias("p_up")
    )


def forecast_range(
    bars: DataFrame,
    model_folder: str,
    window_seconds: float = times.HOUR,
    held_out_days: int = 3,
) -> DataFrame:
    """Train a model to `forecast` the next bar's range, ln(high / low), and score the holdout days.

    Only bars with an adjacent next bar are used. The log of the range is regressed on its rolling
    quartiles, which are robust to outliers, on features of the current bar and on the time of day.
    """
    log_range = F.log(F.log("high") - F.log("low") + _RANGE_FLOOR)
    bars_with_range = bars.withColumns(
        {"range": F.log(F.col("high") / F.col("low")), "scale": log_range}
    )

    def build_window_columns(window: WindowSpec) -> dict:
        rolling_window = window.rowsBetween(-_HISTORY_BARS, 0)
        return {
            "scales": F.sort_array(F.collect_list("scale").over(rolling_window)),
            "usual_activity": F.avg(F.log("volume")).over(rolling_window),
            "next_range": _adjacent_bar_value(
                F.col("range"), 1, window, window_seconds
            ),
            "label": F.lead("scale").over(window),
        }

    def quartile(n: int) -> Column:
        return F.get("scales", F.shiftright((F.size("scales") - 1) * n, 2))

    windowed_bars = chunk_bars(bars_with_range, window_seconds).with_neighbours(
        build_window_columns, _HISTORY_BARS, after=1
    )
    hour_angle = times.utc_hour("timestamp") * (2 * math.pi / 24)
    features = feature_vector(
        *(quartile(n) for n in (1, 2, 3)),
        F.least("scale", quartile(2) + 1),
        F.log("volume"),
        F.col("usual_activity"),
        *(
            trig_fn(hour_angle * harmonic)
            for trig_fn in (F.sin, F.cos)
            for harmonic in (1, 2)
        ),
    )
    examples = windowed_bars.dropna(subset=["next_range"]).select(
        "timestamp",
        "symbol",
        "next_range",
        quartile(2).alias("usual_scale"),
        times.utc_date("timestamp").alias("day"),
        "label",
        features,
    )
    estimator = LinearRegression(
        loss="huber", epsilon=1.1, regParam=1e-4, maxIter=40, tol=1e-4
    )
    train_df, holdout_df = split_last_days(checkpoint(examples), held_out_days)
    model = fit_and_save(estimator, train_df, model_folder)
    scored_df = with_score(holdout_df, model, fallback=F.col("usual_scale"))
    forecast = F.greatest(
        F.exp(F.least("score", F.lit(10.0))) - _RANGE_FLOOR, F.lit(0.0)
    )
    return scored_df.select(
        "timestamp", "symbol", "next_range", forecast.alias("forecast")
    )


def _adjacent_bar_value(
    value: Column, offset: int, window: WindowSpec, window_seconds: float
) -> Column:
    """Return `value` from the previous (-1) or next (1) interval, or null if it has no bar."""
    expected_timestamp = times.add_seconds("timestamp", offset * window_seconds)
    is_adjacent = F.lead("timestamp", offset).over(window) == expected_timestamp
    return F.when(is_adjacent, F.lead(value, offset).over(window))
