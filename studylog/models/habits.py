"""K-means clustering of users by study habits."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylog.functions.arithmetic import ratio_of_sums, sum_columns
from studylog.models import ConvergenceError
from studylog.scratch import stage
from studylog.session import run_concurrently
from studylog.sources.tables import read_table

N_CLUSTERS = 4
MIN_REVIEWS = 20
SLOW_ANSWER_MS = 10_000

# K-means converges to a local optimum, so run it with several seeds and keep the best model.
RESTARTS = 6
MAX_ITERATIONS = 1_000

_FEATURES = ("again", "hard", "easy", "slow", "regularity")


def habit_features(revlogs: DataFrame) -> DataFrame:
    """Compute again, hard, easy and slow answer rates and regularity per user with enough reviews.

    Regularity is the fraction of active days from the user's first review to their last.
    """
    conditions = {
        "again": F.col("rating") == 1,
        "hard": F.col("rating") == 2,
        "easy": F.col("rating") == 4,
        "slow": F.col("duration") > SLOW_ANSWER_MS,
    }
    span_days = F.max("day_offset") - F.min("day_offset") + 1
    return (
        revlogs.groupBy("user_id", "day_offset")
        .agg(
            F.count("*").alias("n_reviews"),
            *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
        )
        .groupBy("user_id")
        .agg(
            *sum_columns("n_reviews"),
            *(ratio_of_sums(name, "n_reviews").alias(name) for name in conditions),
            (F.count("*") / span_days).alias("regularity"),
        )
        .filter(F.col("n_reviews") >= MIN_REVIEWS)
    )


def cluster_users(revlogs: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Return each user's cluster and centroid distance, using standardised `habit_features`."""
    users = _standardise(stage(habit_features(revlogs)))
    if users.isEmpty():
        assignments = users.withColumn("cluster_id", F.lit(0))
    else:
        assignments = _assign_clusters(users, n_clusters)
    centroids = assignments.groupBy("cluster_id").agg(
        *(F.avg(name).alias(f"centre_{name}") for name in _FEATURES)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"centre_{name}")) ** 2 for name in _FEATURES)
    )
    # Safe to broadcast: there is one row per cluster, regardless of the number of users.
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "user_id", "n_reviews", "cluster_id", distance.alias("distance")
    )


def _standardise(users: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = users.agg(
        *(
            F.array(F.avg(n), F.when(F.min(n) < F.max(n), F.stddev_pop(n)))
            for n in _FEATURES
        )
    ).first()
    return users.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(_FEATURES, moments)
        }
    )


def _assign_clusters(users: DataFrame, n_clusters: int) -> DataFrame:
    features_df = users.withColumn("features", array_to_vector(F.array(*_FEATURES)))

    def fit_kmeans(seed: int) -> KMeansModel:
        estimator = KMeans(k=n_clusters, seed=seed, tol=0.01, maxIter=MAX_ITERATIONS)
        model = estimator.setPredictionCol("cluster_id").fit(features_df)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"The centres have not settled in {MAX_ITERATIONS} passes."
            )
        return model

    models = run_concurrently(users.sparkSession, fit_kmeans, range(RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _fill_empty_clusters(
        best_model.transform(features_df).drop("features"), n_clusters
    )


def _fill_empty_clusters(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Reassign one user from the largest cluster to each empty one. This never increases cost."""
    cluster_sizes = dict(assignments.groupBy("cluster_id").count().collect())
    largest_cluster = max(cluster_sizes, key=cluster_sizes.get)
    empty_clusters = [
        cluster for cluster in range(n_clusters) if cluster not in cluster_sizes
    ]
    cluster_id = F.col("cluster_id")
    if empty_clusters:
        candidates = (
            assignments.filter(cluster_id == largest_cluster)
            .orderBy("user_id")
            .take(len(empty_clusters) + 1)
        )
        for user, cluster in zip(candidates[1:], empty_clusters):
            cluster_id = F.when(F.col("user_id") == user.user_id, cluster).otherwise(
                cluster_id
            )
    return assignments.withColumn("cluster_id", cluster_id)


def cluster_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users into four clusters by their ratings, answer speed and regularity."""
    return cluster_users(read_table(spark, data_dir, "pub_revlogs"))
