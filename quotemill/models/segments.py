"""K-means clustering of coins by market cap, trading volume and price movement.

Centroids are initialized from market cap quantile buckets rather than random coins. Iterating can
only improve on those buckets, and the result does not depend on how the data is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.ratios import unrounded_mean
from quotemill.operators.series import Series
from quotemill.sources.files import materialize

FEATURES = ("log_cap", "log_volume", "log_move")
NUM_SEGMENTS = 5
# K-means has converged when at most this fraction of coins is reassigned in an iteration.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 100

Centroid = tuple[float, ...]


def build_coin_features(market: DataFrame) -> DataFrame:
    """Compute each coin's log-scaled mean market cap, volume and absolute price change.

    Coins missing any of the three features are dropped.
    """

    def log_mean_positive(column: str) -> Column:
        return F.log(unrounded_mean(F.when(F.col(column) > 0, F.col(column))))

    features_df = market.groupBy("coin_id").agg(
        log_mean_positive("market_cap").alias("log_cap"),
        log_mean_positive("volume").alias("log_volume"),
        F.log1p(unrounded_mean(F.abs("price_change_24h"))).alias("log_move"),
    )
    return features_df.dropna()


def cluster_coins(market: DataFrame, num_clusters: int = NUM_SEGMENTS) -> DataFrame:
    """Return each coin's features and zero-based ``segment``, using standardized distances."""
    features_df = materialize(build_coin_features(market), "coin-features")
    num_coins, *variances = features_df.agg(
        F.count("*"), *map(F.var_pop, FEATURES)
    ).first()
    if not num_coins:
        return features_df.withColumn("segment", F.lit(0))
    weights = [1 / variance if variance else 0.0 for variance in variances]

    single_key_df = features_df.withColumn("market", F.lit(0))
    by_market_cap = Series.of(single_key_df, ["market"], ["log_cap", "coin_id"])
    ranked_df = by_market_cap.with_running_totals(single_key_df, {"position": F.lit(1)})
    cap_bucket = F.floor((F.col("position") - 1) * num_clusters / num_coins)
    centroids, _ = _update_centroids(ranked_df, cap_bucket, cap_bucket)

    assignment = F.lit(-1)
    for _ in range(MAX_ITERATIONS):
        nearest = _nearest_centroid(
            _reseed_empty_clusters(features_df, centroids, weights, num_clusters),
            weights,
        )
        new_centroids, num_reassigned = _update_centroids(
            features_df, nearest, assignment
        )
        if num_reassigned <= CONVERGENCE_TOLERANCE * num_coins and len(
            new_centroids
        ) == len(centroids):
            return features_df.withColumn("segment", assignment)
        assignment, centroids = nearest, new_centroids
    raise RuntimeError(f"the segments did not settle in {MAX_ITERATIONS} passes")


def _squared_distances(
    centroids: Sequence[Centroid], weights: Sequence[float]
) -> Column:
    """Return an array of weighted squared distances from a coin to each centroid."""
    distance_exprs = (
        " + ".join(
            f"{weight!r}D * pow({feature} - {value!r}D, 2)"
            for feature, value, weight in zip(FEATURES, centroid, weights)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(
    centroids: Sequence[Centroid], weights: Sequence[float]
) -> Column:
    distances = _squared_distances(centroids, weights)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _update_centroids(
    features_df: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[list[Centroid], int]:
    """Return the centroids of non-empty clusters and the number of reassigned coins."""
    cluster_stats = (
        features_df.withColumn("segment", assignment)
        .groupBy("segment")
        .agg(
            F.count_if(F.col("segment") != prev_assignment),
            F.array(*map(F.avg, FEATURES)),
        )
        .collect()
    )
    # Round so that floating-point summation order does not affect the result.
    centroids = [
        tuple(round(value, 9) for value in mean) for _, _, mean in sorted(cluster_stats)
    ]
    return centroids, sum(num_reassigned for _, num_reassigned, _ in cluster_stats)


def _reseed_empty_clusters(
    features_df: DataFrame,
    centroids: list[Centroid],
    weights: Sequence[float],
    num_clusters: int,
) -> list[Centroid]:
    """Replace missing or duplicate centroids with the coins farthest from their nearest one."""
    centroids = list(dict.fromkeys(centroids))
    while len(centroids) < num_clusters:
        distance = F.array_min(_squared_distances(centroids, weights))
        max_distance, *features = features_df.agg(
            F.max(F.struct(distance, *FEATURES))
        ).first()[0]
        if math.isclose(max_distance, 0, abs_tol=1e-12):
            break
        centroids.append(tuple(features))
    return centroids
