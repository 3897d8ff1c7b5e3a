"""K-means clustering of bars into market regimes."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.models.holdout import feature_vector, save_and_reload_model
from tickloom.plans.workspace import checkpoint


def cluster_bars(
    bars: DataFrame, model_folder: str, num_regimes: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign a `regime` to each bar with high > low, using k-means on width, activity and trend.

    Features are standardized first. K-means can converge to a poor local optimum, so the best of
    `num_runs` runs is kept. The scaler and k-means model are saved as one pipeline in
    `model_folder`.
    """
    high, low = F.col("high"), F.col("low")
    feature_cols = {
        "width": F.log(F.log(high / low)),
        "activity": F.log("volume"),
        "trend": F.abs(F.col("close") - F.col("open")) / (high - low),
    }
    features_df = (
        bars.filter(high > low)
        .withColumns(feature_cols)
        .select("timestamp", "symbol", *feature_cols)
    )
    features_df = checkpoint(
        features_df.select("*", feature_vector(*map(F.col, feature_cols)))
    )
    if features_df.isEmpty():
        return features_df.drop("features").withColumn("regime", F.lit(0))

    scaler_model = StandardScaler(
        withMean=True, inputCol="features", outputCol="scaled"
    ).fit(features_df)
    scaled_df = scaler_model.transform(features_df).select("scaled")
    kmeans = KMeans(
        featuresCol="scaled",
        predictionCol="regime",
        k=num_regimes,
        maxIter=50,
        tol=0.01,
        solver="row",
    )
    candidate_models = [
        kmeans.fit(scaled_df, {kmeans.seed: seed}) for seed in range(num_runs)
    ]
    kmeans_model = min(
        candidate_models, key=lambda candidate: candidate.summary.trainingCost
    )
    model = save_and_reload_model(
        bars.sparkSession, PipelineModel([scaler_model, kmeans_model]), model_folder
    )
    return model.transform(features_df).drop("features", "scaled")
