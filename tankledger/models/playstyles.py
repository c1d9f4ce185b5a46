"""Cluster players into playstyles by their shooting, spotting and survival statistics."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit

from tankledger.functions.metrics import derived_metrics, safe_ratio
from tankledger.operators.snapshots import latest_snapshot, select_mode_counters
from tankledger.parallel import run_concurrently
from tankledger.schemas import PLAYER_KEY
from tankledger.sources.scratch import checkpoint_with_metrics

FEATURES = ["accuracy", "avg_survived", "avg_spotted", "avg_shots"]
# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4


def cluster_playstyles(
    players: DataFrame, k: int = 4, min_battles: int = 100
) -> DataFrame:
    """Run k-means on the four standardized features and return each experienced player's features and `style_id`."""
    features = (
        latest_snapshot(select_mode_counters(players), PLAYER_KEY)
        .filter(f"battles >= {min_battles} AND shots > 0")
        .dropna(subset=["hits", "survived_battles", "spotted"])
        .withColumns({**derived_metrics(), "avg_shots": safe_ratio("shots", "battles")})
        .select("player_id", *FEATURES)
    )
    stddevs = [
        f"if(min({name}) < max({name}), stddev_pop({name}), 0)" for name in FEATURES
    ]
    features, *stddevs = checkpoint_with_metrics(features, *stddevs)
    k = features.select(FEATURES).distinct().limit(k).count()
    if k < 2:
        return features.withColumn("style_id", lit(0))
    # Distances are translation-invariant, so the features only need scaling, not centering.
    scaled = [
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    ]
    vectors = features.withColumn("features", array_to_vector(array(*scaled))).persist()

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=k,
            seed=seed,
            initSteps=3,
            maxIter=100,
            tol=0.001,
            predictionCol="style_id",
        ).fit(vectors)

    try:
        models = run_concurrently(
            players.sparkSession,
            *[partial(fit_kmeans, seed) for seed in range(NUM_INITIALIZATIONS)],
        )
    finally:
        vectors.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def describe_styles(clusters: DataFrame) -> DataFrame:
    """Return the player count and feature means for each playstyle."""
    means = [avg(name).alias(name) for name in FEATURES]
    return clusters.groupBy("style_id").agg(expr("count(*) AS players"), *means)
