"""K-means clustering of rules on three failure metrics, into groups such as clean, flaky and chronically failing."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulewatch.functions.numbers import EPSILON

FEATURES = ["mean_share", "peak_share", "failing_share"]
MIN_RUNS = 10


def build_rule_features(results: DataFrame) -> DataFrame:
    """Compute the mean and peak invalid rate and the share of failing runs (0 to 1) per rule with enough valid runs."""
    invalid_pct = F.col("col_invld_pct")
    feature_exprs = [
        F.avg(invalid_pct) / 100,
        F.max(invalid_pct) / 100,
        F.count_if(invalid_pct > 0) / F.count("*"),
    ]
    return (
        results.filter(F.col("rule_id").isNotNull() & invalid_pct.between(0, 100))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("runs"),
            *[expr.alias(name) for expr, name in zip(feature_exprs, FEATURES)]
        )
        .filter(F.col("runs") >= MIN_RUNS)
        .drop("runs")
    )


def assign_clusters(features: DataFrame, n_clusters: int) -> DataFrame:
    """Add each rule's ``cluster_no``. Clusters are numbered from 0 in ascending order of ``mean_share``."""
    # K-means needs at least two distinct points to initialize.
    feature_ranges = features.select(
        *[F.max(name) - F.min(name) for name in FEATURES]
    ).first()
    if not any(
        feature_range and feature_range > EPSILON for feature_range in feature_ranges
    ):
        return features.withColumn("cluster_no", F.lit(0))
    points = features.withColumn("features", array_to_vector(F.array(*FEATURES)))
    model = KMeans(k=n_clusters, seed=1, maxIter=50, tol=1e-3).fit(points)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    ranks = [sorted(centroids).index(centroid) for centroid in centroids]
    return model.transform(points).select(
        *features.columns, F.get(F.lit(ranks), "prediction").alias("cluster_no")
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the rule count (``rules``) and feature means for each cluster."""
    means = [F.avg(name).alias(name) for name in FEATURES]
    return assignments.groupBy("cluster_no").agg(F.count("*").alias("rules"), *means)
