"""Client segmentation by recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    datediff,
    lit,
    log1p,
    stddev_pop,
)

from ledgerloom.functions import money
from ledgerloom.functions.identifiers import PLACEHOLDER_ID
from ledgerloom.operators.ordering import top
from ledgerloom.operators.reports import standard_measures
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import materialize

_SEEDS = (1, 2, 3)


def segment_clients(transactions: DataFrame, k: int = 5) -> DataFrame:
    """Return each client's activity and k-means `segment`, numbered by ascending mean revenue."""
    clients = _aggregate_client_activity(transactions)
    features = [log1p("transactions_count"), log1p("total_revenue"), col("idle_days")]
    feature_stats = clients.agg(
        *(array(avg(x), stddev_pop(x), F.max(x) - F.min(x)) for x in features)
    ).first()
    if not any(value_range for _, _, value_range in feature_stats):
        return clients.withColumn("segment", lit(1))

    scaled_features = [
        (feature - mean) / stddev if value_range else lit(0.0)
        for feature, (mean, stddev, value_range) in zip(features, feature_stats)
    ]
    points = clients.withColumn("point", array(*scaled_features))
    predictions = _fit_best_kmeans(points, k).transform(_with_feature_vectors(points))
    clusters = predictions.groupBy("prediction").agg(
        money.mean(col("total_revenue")).alias("mean")
    )
    ranked_clusters = top(clusters, ["mean", "prediction"], k, "segment")
    return predictions.join(broadcast(ranked_clusters), "prediction").select(
        *clients.columns, "segment"
    )


def _aggregate_client_activity(transactions: DataFrame) -> DataFrame:
    last_day = F.max("transaction_date").cast("date").alias("last_day")
    client_stats = materialize(
        transactions.groupBy("client_id").agg(*standard_measures(), last_day)
    )
    latest_day = client_stats.agg(F.max("last_day")).first()[0]
    idle_days = datediff(lit(latest_day).cast("date"), "last_day")
    return client_stats.filter(col("client_id") != PLACEHOLDER_ID).select(
        "client_id", "transactions_count", "total_revenue", idle_days.alias("idle_days")
    )


def _with_feature_vectors(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector("point"))


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit all points once per seed and select by fewest empty clusters, then lowest cost."""
    # Sort so that the seeded initialization, and therefore the segments, are reproducible.
    weighted_points = materialize(points.groupBy("point").count().orderBy("point"))
    # Spark's k-means fails if it samples fewer than k centers, and an init step may sample only one.
    k = min(k, weighted_points.count())
    estimator = KMeans(k=k, initSteps=k, weightCol="count", maxIter=50, tol=0.03)
    vectors_df = _with_feature_vectors(weighted_points)
    fit_jobs = [
        partial(estimator.copy().setSeed(seed).fit, vectors_df) for seed in _SEEDS
    ]

    def score_model(model: KMeansModel) -> tuple[int, float]:
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return k - n_non_empty, model.summary.trainingCost

    return min(run_concurrently(points.sparkSession, *fit_jobs), key=score_model)
