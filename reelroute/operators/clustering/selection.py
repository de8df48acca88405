"""K-means model selection and evaluation, with automatic initialisation and stopping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from reelroute.operators.clustering.fitting import (
    fit_passes,
    fit_without_empty_clusters,
)
from reelroute.operators.clustering.passes import (
    Centroids,
    Pass,
    Points,
    assign_clusters,
    run_pass,
)
from reelroute.operators.clustering.seeding import Coreset, quantile_bin_means
from reelroute.operators.ranking import top_k_per_group
from reelroute.workspace import checkpoint, measured_checkpoint, create_local_frame

# Treat costs within this factor of the minimum as equal: they differ only by floating-point summation order.
_COST_TOLERANCE_FACTOR = 1.000001


def compare_starts(
    points: Points, initial_sets: Mapping[int, Centroids], n_passes: int
) -> DataFrame:
    """Return each initial centroid set's cost before and after ``n_passes`` iterations, flagging the best sets."""
    costs = {
        key: (history[0].cost, history[-1].cost)
        for key, history in fit_passes(points, initial_sets, n_passes + 1).items()
    }
    min_cost = min((final for _, final in costs.values()), default=0.0)
    rows = [
        (key, initial, min(initial, final), final <= min_cost * _COST_TOLERANCE_FACTOR)
        for key, (initial, final) in costs.items()
    ]
    schema = "config_id bigint, start_cost double, final_cost double, is_best boolean"
    return create_local_frame(points.frame.sparkSession, rows, schema)


def fit_with_sampling(
    points: Points,
    initial_centroids: Centroids,
    n_passes: int = 5,
    sample_size: int = 10_000,
    tolerance: float = 0.005,
) -> Pass:
    """Fit centroids that roughly match or improve on ``n_passes`` full iterations, usually in three scans.

    After one full iteration, the rest are predicted from about ``sample_size`` points, and all predictions are
    validated against the full dataset in a single scan. A prediction is accepted if using it instead of the exact
    means adds at most a fraction ``tolerance`` to the final cost. On the first rejection, fitting resumes from the
    exact means with a new sample, so an unrepresentative sample affects runtime, not accuracy. Include an id column,
    or duplicate points are sampled together. The result's ``before`` holds the fit, with exact sizes and costs.
    """
    result = run_pass(points, {0: initial_centroids})[0]
    n_remaining = n_passes - 1
    while result.cost > 0:
        coreset = Coreset.sampling(points, result, sample_size, seed=n_remaining)
        predictions = [
            centroids
            for centroids, _ in islice(coreset.passes(result.after), n_remaining + 1)
        ]
        *validations, converged = run_pass(
            points, dict(enumerate([*predictions, coreset.improve(predictions[-1])[0]]))
        ).values()
        for result, prediction in zip(validations, predictions[1:]):
            n_remaining -= 1
            excess_cost = result.sizes @ np.square(
                result.after.coordinates - prediction.coordinates
            ).sum(axis=1)
            if excess_cost > tolerance * validations[-1].cost:
                break
        else:
            return min(validations[-1], converged, key=lambda fit: fit.cost)
    return result


def fit_each_k(
    df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    seeding_rounds: int = 4,
    seeds_per_round: int = 250,
) -> dict[int, Pass]:
    """Fit ``k`` non-empty clusters for each ``k`` that does not exceed the number of distinct points.

    Each fit is initialised from k-means|| or quantile bin means, whichever has the lower cost, so it is never worse
    than the quantile baseline. It then iterates over the full dataset until convergence.
    """
    points, n_distinct, n_points = _distinct_points(df, features)
    k_values = sorted({k for k in k_values if k <= n_distinct})
    if not k_values:
        return {}
    baselines = quantile_bin_means(points, n_points, k_values)
    with points.cached() as cached:
        coreset = Coreset.summarising(cached, seeding_rounds, seeds_per_round)
        candidates, fitted = list(baselines.values()), None
        for k in k_values:
            fitted = coreset.best_start(k, attempts=8, extending=fitted)
            candidates.append(fitted)
        by_cost_desc = sorted(
            run_pass(cached, dict(enumerate(candidates))).values(),
            key=lambda result: -result.cost,
        )
        initial_sets = {len(result.after.ids): result.after for result in by_cost_desc}
        return fit_without_empty_clusters(cached, initial_sets, tolerance=1e-4)


def segment_users(
    profiles: DataFrame, k: int = 5, seeding_rounds: int = 4, seeds_per_round: int = 250
) -> DataFrame:
    """Add a ``segment`` from 0 to ``k - 1`` to user profiles, by clustering log activity and mean rating.

    Both features are standardised to give them equal weight. Most profiles are shared by many users, so the fit
    runs on deduplicated profiles weighted by count, from a k-means|| initialisation until convergence.
    """
    features = {"_activity": log("n_ratings"), "_generosity": col("avg_rating")}
    profiles = checkpoint(profiles)
    standardised = _standardise_features(profiles, features)
    points, n_distinct, _ = _distinct_points(standardised, list(features))
    fitted = {}
    if n_distinct:
        with points.cached() as cached:
            coreset = Coreset.summarising(cached, seeding_rounds, seeds_per_round)
            initial_centroids = coreset.best_start(min(k, n_distinct), attempts=24)
            fitted[0] = fit_without_empty_clusters(
                cached, {0: initial_centroids}, tolerance=1e-9
            )[0].before
    assigned = assign_clusters(Points(standardised, list(features)), fitted)
    return assigned.select(
        *profiles.columns, col("cluster_id").cast("int").alias("segment")
    )


def silhouettes(points: Points, centroids: Centroids) -> DataFrame:
    """Return each non-empty cluster's size and mean silhouette score, using squared Euclidean distance.

    Requires unweighted points with scalar features. No pairwise distances are needed: a point's mean squared
    distance to a cluster's members equals its squared distance to their mean plus their variance.
    """
    result = run_pass(points, {0: centroids})[0]
    variances = np.maximum(
        result.costs / np.maximum(result.sizes, 1) - result.moved**2, 0
    )
    null_dist = lit(None).cast("double")
    intra_dists = [null_dist]
    inter_dists = [null_dist, null_dist]
    for cluster_id, *mean, size, variance in result.after.rows(result.sizes, variances):
        diffs = [
            col(name) - coordinate for name, coordinate in zip(points.features, mean)
        ]
        mean_sq_dist = sum((diff * diff for diff in diffs), lit(variance))
        is_member = col("cluster_id") == cluster_id
        if size > 0:
            inter_dists.append(when(~is_member, mean_sq_dist))
        if size > 1:
            intra_dists.append(when(is_member, mean_sq_dist * (size / (size - 1))))

    intra_dist = col("_own")
    inter_dist = col("_other")
    score = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    return (
        assign_clusters(points, {0: centroids})
        .select(
            "cluster_id",
            coalesce(*intra_dists).alias("_own"),
            least(*inter_dists).alias("_other"),
        )
        .groupBy("cluster_id")
        .agg(count("*").alias("n_points"), avg(score).alias("silhouette"))
    )


def find_outliers(
    points: Points, centroids: Centroids, id_column: str, n: int = 5
) -> DataFrame:
    """Return each cluster's ``n`` points farthest from its centroid, with their ``distance`` and ``outlier_rank``."""
    assigned = assign_clusters(points, {0: centroids}).withColumn(
        "distance", sqrt("squared_distance")
    )
    outliers = top_k_per_group(
        assigned, ["cluster_id"], [desc("distance"), id_column], n, "outlier_rank"
    )
    return outliers.select(
        "cluster_id", "outlier_rank", *points.frame.columns, "distance"
    )


def _distinct_points(df: DataFrame, features: Sequence[str]) -> tuple[Points, int, int]:
    """Return the deduplicated points weighted by frequency, the distinct count and the total count."""
    deduplicated = measured_checkpoint(
        df.groupBy(*features).agg(count("*").alias("_copies")),
        n_points=F.sum("_copies"),
    )
    return (
        Points(deduplicated.frame, features, "_copies"),
        deduplicated.n_rows,
        deduplicated.totals["n_points"],
    )


def _standardise_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance. Constant features are set to 0."""
    stats = (
        struct(avg(value), stddev_pop(value), F.min(value) < F.max(value))
        for value in features.values()
    )
    scaled = {
        name: (value - mean) / stddev if has_variance else lit(0.0)
        for (name, value), (mean, stddev, has_variance) in zip(
            features.items(), df.agg(*stats).first()
        )
    }
    return df.withColumns(scaled)
