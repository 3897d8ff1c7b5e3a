"""Helpers for time-based holdout splits, model persistence and scoring."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sinks.publish import publishing


def feature_vector(*features: Column) -> Column:
    """Assemble numeric or boolean columns into a `features` vector, replacing nulls with 0."""
    values = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    return array_to_vector(F.array(*values)).alias("features")


def split_last_days(
    df: DataFrame, num_days: int, date_col: str = "day"
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, holdout), holding out the last `num_days` distinct dates in `date_col`."""
    holdout_dates = (
        df.select(date_col).distinct().orderBy(F.desc(date_col)).limit(num_days)
    )
    cutoff_date = holdout_dates.agg(F.min(date_col).cast("string")).first()[0]
    is_holdout = F.col(date_col) >= F.lit(cutoff_date).cast("date")
    return df.filter(~is_holdout), df.filter(is_holdout)


def save_and_reload_model(
    spark: SparkSession, model: Model, model_folder: str
) -> Model:
    """Publish a fitted model to `model_folder` and return the reloaded model."""
    with publishing(spark, model_folder) as staging_path:
        model.save(staging_path)
    return type(model).load(str(model_folder))


def fit_and_save(
    estimator: Estimator, examples: DataFrame, model_folder: str
) -> Model | None:
    """Fit, save and reload a model. Return None if there are no examples."""
    if examples.isEmpty():
        return None
    return save_and_reload_model(
        examples.sparkSession, estimator.fit(examples), model_folder
    )


def with_score(examples: DataFrame, model: Model | None, fallback: Column) -> DataFrame:
    """Add `score`: the positive-class probability if available, otherwise the prediction.

    Use `fallback` if `model` is None.
    """
    if model is None:
        return examples.withColumn("score", fallback)
    scored_df = model.transform(examples)
    if "probability" in scored_df.columns:
        return scored_df.withColumn("score", vector_to_array("probability")[1])
    return scored_df.withColumnRenamed("prediction", "score")
