"""Bad tick detection, trained on historical correction notices.

Features are a tick's bucketized deviation from the median of its neighbours and its bucketized
bid-ask spread, which may be crossed.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_positive
from tickloom.models.holdout import (
    feature_vector,
    fit_and_save,
    split_last_days,
    with_score,
)
from tickloom.operators.cleaning import with_price_level
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.plans.workspace import checkpoint

# Bin edges for the ask's deviation from its price level and for the spread, as fractions of price.
_DEVIATION_BIN_EDGES = (0.002, 0.005, 0.008, 0.012, 0.05, 0.2)
_SPREAD_BIN_EDGES = (0.0, 0.003, 0.006, 0.012, 0.2)


def train(
    ticks: DataFrame, corrections: DataFrame, model_folder: str
) -> LogisticRegressionModel | None:
    """Fit, save and return a model that predicts corrections, or None if there are no ticks.

    There are few bin combinations, so the model is fitted on their aggregated counts. The ticks
    are scanned only once, regardless of the number of training iterations.
    """
    labelled_df = _with_corrected_flag(_bucketize_ticks(ticks), corrections)
    counts = checkpoint(labelled_df.groupBy("deviation", "spread", "corrected").count())
    examples = counts.select(
        _build_features(), F.col("corrected").cast("double").alias("label"), "count"
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-4, maxIter=30, tol=1e-5
    )
    return fit_and_save(estimator, examples, model_folder)


def score_ticks(ticks: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Return `seq`, `symbol` and `score` (correction probability) per distinct priced tick."""
    examples = _bucketize_ticks(ticks).select("seq", "symbol", _build_features())
    return with_score(examples, model, fallback=F.lit(0.5)).select(
        "seq", "symbol", "score"
    )


def score_holdout_loads(
    ticks: DataFrame, corrections: DataFrame, model_folder: str, held_out_loads: int = 5
) -> DataFrame:
    """Train on earlier loads and return `score` and the `corrected` label for the latest loads."""
    train_df, holdout_df = split_last_days(
        filter_priced_ticks(ticks), held_out_loads, "load_date"
    )
    scored_df = score_ticks(holdout_df, train(train_df, corrections, model_folder))
    return _with_corrected_flag(scored_df, corrections).select(
        "seq", "symbol", "corrected", "score"
    )


def _with_corrected_flag(ticks: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add the `corrected` flag. The join key `seq` is unique on both sides, so there is no skew."""
    corrected_seqs = corrections.select(
        "seq", F.lit(True).alias("corrected")
    ).distinct()
    return ticks.join(corrected_seqs, "seq", "left").fillna(False, "corrected")


def _bucketize_ticks(ticks: DataFrame) -> DataFrame:
    deviation = F.abs(F.try_divide("ask", "level") - 1)
    spread = F.when(is_positive("bid"), 1 - F.col("bid") / F.col("ask"))
    return with_price_level(ticks, keep=["bid"]).select(
        "seq",
        "symbol",
        _bucketize(deviation, _DEVIATION_BIN_EDGES).alias("deviation"),
        _bucketize(spread, _SPREAD_BIN_EDGES).alias("spread"),
    )


def _bucketize(value: Column, bin_edges: tuple[float, ...]) -> Column:
    """Return the bin index (the number of edges below `value`), or null if `value` is null."""
    return sum((value > edge).cast("int") for edge in bin_edges)


def _build_features() -> Column:
    return feature_vector(
        *(
            F.col("deviation") > bin_index
            for bin_index in range(len(_DEVIATION_BIN_EDGES))
        ),
        F.col("spread") == 0,
        *(
            F.col("spread") > bin_index
            for bin_index in range(1, len(_SPREAD_BIN_EDGES))
        ),
    )
