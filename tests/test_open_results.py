"""Check approximate queries and model fits against brute-force results using error bounds, as outputs can vary."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from reelroute.operators.synthetic import synthetic_points
from reelroute.operators.words import approx_frequent_words
from reelroute.plans import clustering, flights, neighbors, ratings, streams, words
from reelroute.plans.clustering_sql import KMEANS_BEST_START, LINE_POINTS
from reelroute.plans.flights_sql import FLIGHT_CONNECTIONS
from reelroute.plans.neighbors_sql import VALID_VECTORS
from reelroute.plans.ratings_sql import WITH_RATINGS
from reelroute.plans.words_sql import WORD_COUNTS
from tests.support import assert_rows, rows_of, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward", "single_row", "empty"], indirect=True
)

_POINTS_2D_SQL = "SELECT rating_year, avg_rating FROM train_points WHERE rating_year NOT NULL AND isfinite(avg_rating)"


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None] - centroids[None]).sum(axis=2)


def _assert_sizes_and_costs_are_exact(
    points: np.ndarray, clusters: list[tuple]
) -> float:
    """Check ``clusters``, given as (x, y, size, cost) rows ordered by id, and return the total cost."""
    distances = _squared_distances(points, np.array([row[:2] for row in clusters]))
    assignments = distances.argmin(axis=1)
    for cluster_idx, (_, _, size, cost) in enumerate(clusters):
        assert size == (assignments == cluster_idx).sum()
        assert cost == pytest.approx(
            distances[assignments == cluster_idx, cluster_idx].sum(), abs=1e-9
        )
    return distances.min(axis=1).sum()


@parametrize_datasets
def test_approx_distinct_raters_within_tolerance(spark, data_dir):
    sql = f"""{WITH_RATINGS}
        SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM (SELECT *, unnest([strftime(rating_date, '%Y-%m'), rating_year::VARCHAR, 'all']) AS period FROM rated)
        GROUP BY period"""
    estimated = rows_of(ratings.approx_distinct_raters(spark, data_dir))
    exact = rows_of(run_sql(sql, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.04, abs=1)


@parametrize_datasets
def test_profile_quantiles_within_rank_error_bound(spark, data_dir):
    rows = rows_of(ratings.approx_profile_quantiles(spark, data_dir))
    profiles = {
        kind: run_sql(f"{WITH_RATINGS} FROM {kind}s", data_dir)
        for kind in ("movie", "user")
    }
    assert len(rows) == (20 if profiles["user"].num_rows else 0)
    for kind, metric, pct, n_profiles, estimate in rows:
        values = profiles[kind][metric].to_numpy()
        assert n_profiles == len(values) and estimate in values
        assert (values < estimate).sum() <= (pct / 100 + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (pct / 100 - 0.001) * len(values) - 1


def _exact_delay_quantiles(data_dir: str) -> list[tuple]:
    sql = f"SELECT hub, list(total_delay) FROM ({FLIGHT_CONNECTIONS}) WHERE total_delay NOT NULL GROUP BY hub"
    return [
        (hub, pct, len(delays), sorted(delays)[math.ceil(pct * len(delays) / 100) - 1])
        for hub, delays in rows_of(run_sql(sql, data_dir))
        for pct in (50, 90, 99)
    ]


@parametrize_datasets
def test_delay_quantiles_are_exact(spark, data_dir):
    assert_rows(
        flights.approx_connection_delay_quantiles(spark, data_dir),
        _exact_delay_quantiles(data_dir),
    )


def test_delay_quantiles_are_exact_with_large_scale_settings(
    spark, awkward_dir, as_if_huge
):
    assert_rows(
        flights.approx_connection_delay_quantiles(spark, awkward_dir),
        _exact_delay_quantiles(awkward_dir),
    )


@parametrize_datasets
def test_frequent_words_are_complete_and_within_error_bounds(spark, data_dir):
    counts = dict(rows_of(run_sql(WORD_COUNTS, data_dir)))
    n_total = sum(counts.values())
    estimates = rows_of(words.approx_frequent_words(spark, data_dir))
    assert {word for word, n in counts.items() if n >= 0.001 * n_total} <= {
        row[0] for row in estimates
    }
    for word, n_estimate, total in estimates:
        assert total == n_total and counts[word] >= 0.0005 * n_total
        assert abs(n_estimate - counts[word]) <= 0.00025 * n_total


def test_frequent_words_within_error_bounds_after_sketch_eviction(spark):
    # The sketch tracks 1,400 words. Word n (1 to 20) has frequency n/1000, and 158,000 other words occur once.
    slot = col("id") % 1000
    word = (
        when(slot < 210, floor((1 + sqrt(1 + 8 * slot)) / 2))
        .otherwise(col("id") + 1000)
        .cast("string")
    )
    frequent_df = approx_frequent_words(
        spark.range(200_000).select(word.alias("word")), min_share=0.01
    )
    estimates = {int(word): n_estimate for word, n_estimate, _ in rows_of(frequent_df)}
    assert set(range(10, 21)) <= set(estimates) <= set(range(5, 21))
    assert all(
        abs(n_estimate - 200 * word) <= 500 for word, n_estimate in estimates.items()
    )


@parametrize_datasets
def test_approx_neighbors_meet_distance_and_recall_bounds(spark, data_dir):
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector, _ in rows_of(run_sql(VALID_VECTORS, data_dir))
    }
    rows = rows_of(neighbors.approx_vector_neighbors(spark, data_dir))
    k = min(5, len(vectors) - 1)
    assert [row[:2] for row in rows] == [
        (vec_id, rank + 1) for vec_id in sorted(vectors) for rank in range(k)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    assert len({(row[0], row[2]) for row in rows if row[0] != row[2]}) == len(rows)

    matrix = np.array(list(vectors.values()))
    exact = {
        vec_id: np.sort(np.linalg.norm(matrix - vector, axis=1))
        for vec_id, vector in vectors.items()
    }
    n_within_tolerance = n_true_positives = 0
    for vec_id, rank, neighbor_id, distance in rows:
        assert distance == pytest.approx(
            np.linalg.norm(vectors[vec_id] - vectors[neighbor_id]), rel=1e-12
        )
        n_within_tolerance += distance <= 1.1 * exact[vec_id][rank]
        n_true_positives += distance <= exact[vec_id][k] + 1e-12
    assert n_within_tolerance >= 0.95 * len(rows) and n_true_positives >= 0.6 * len(
        rows
    )


def test_approx_neighbors_recall_is_at_least_90_percent(spark, larger_dir):
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector, _ in rows_of(run_sql(VALID_VECTORS, larger_dir))
    }
    matrix = np.array(list(vectors.values()))
    kth_distance = {
        vec_id: np.sort(np.linalg.norm(matrix - vector, axis=1))[5]
        for vec_id, vector in vectors.items()
    }
    rows = rows_of(neighbors.approx_vector_neighbors(spark, larger_dir))
    recall = sum(
        distance <= kth_distance[vec_id] + 1e-12 for vec_id, _, _, distance in rows
    ) / (5 * len(vectors))
    assert recall >= 0.9


@parametrize_datasets
def test_approx_kmeans_cost_is_close_to_five_iteration_baseline(spark, data_dir):
    points = np.array(rows_of(run_sql(_POINTS_2D_SQL, data_dir))).reshape(-1, 2)
    clusters = rows_of(clustering.approx_kmeans(spark, data_dir))
    assert (
        tuple(row[0] for row in clusters)
        == clustering.read_first_centroid_set(spark, data_dir).ids
    )
    cost = _assert_sizes_and_costs_are_exact(points, [row[1:] for row in clusters])
    assert cost <= 1.05 * rows_of(run_sql(KMEANS_BEST_START, data_dir))[0][2] + 1e-9


@parametrize_datasets
def test_cost_for_each_k_does_not_exceed_sorted_split_baseline(spark, data_dir):
    points = np.array(sorted(rows_of(run_sql(_POINTS_2D_SQL, data_dir)))).reshape(-1, 2)
    rows = rows_of(clustering.kmeans_choose_k(spark, data_dir))
    k_values = [k for k in range(2, 9) if k <= len(np.unique(points, axis=0))]
    assert [row[:2] for row in rows] == [
        (k, cluster_id) for k in k_values for cluster_id in range(k)
    ]
    for k in k_values:
        clusters = [row[2:] for row in rows if row[0] == k]
        assert clusters == sorted(clusters) and all(size for _, _, size, _ in clusters)
        baseline_cost = sum(
            np.square(chunk - chunk.mean(axis=0)).sum()
            for chunk in np.array_split(points, k)
        )
        assert (
            _assert_sizes_and_costs_are_exact(points, clusters) <= baseline_cost + 1e-9
        )


@parametrize_datasets
def test_user_segments_converge_with_low_within_cluster_variance(spark, data_dir):
    result = clustering.user_segments(spark, data_dir).toArrow()
    assert_rows(
        result.drop("segment"), rows_of(run_sql(f"{WITH_RATINGS} FROM users", data_dir))
    )
    segments = result["segment"].to_numpy()
    features = np.column_stack([np.log(result["n_ratings"]), result["avg_rating"]])
    assert set(segments) == set(range(min(5, len(np.unique(features, axis=0)))))
    if len(features) > 1:
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        distances = _squared_distances(
            features, np.array([features[segments == s].mean(axis=0) for s in range(5)])
        )
        assert (distances.argmin(axis=1) == segments).mean() >= 0.999
        assert (
            distances[np.arange(len(segments)), segments].sum()
            <= 0.35 * np.square(features).sum()
        )


@parametrize_datasets
def test_online_kmeans_counts_all_points_and_reduces_initial_cost(spark, data_dir):
    points = np.array(
        [vector for _, vector in rows_of(run_sql(LINE_POINTS, data_dir))]
    ).reshape(-1, 2)
    rows = rows_of(streams.stream_kmeans_online(spark, data_dir))
    initial = clustering.read_first_centroid_set(spark, data_dir)
    assert tuple(row[0] for row in rows) == initial.ids and sum(
        row[3] for row in rows
    ) == len(points)
    updated = np.array([row[1:3] for row in rows])
    costs = [
        _squared_distances(points, centroids).min(axis=1).sum()
        for centroids in (updated, initial.coordinates)
    ]
    assert costs[0] < costs[1] or costs == [0, 0]


def test_synthetic_points_are_uniform_and_match_ratings_count(spark, sample_dir):
    rows = rows_of(clustering.synthetic_points(spark, sample_dir))
    n = run_sql("FROM ratings", sample_dir).num_rows
    assert [row[:2] for row in rows] == [
        (point_id, f"Movie{point_id}") for point_id in range(n)
    ]
    bin_counts = Counter((year, int(rating)) for _, _, year, rating in rows)
    assert set(bin_counts) == {
        (year, stars) for year in range(1996, 2008) for stars in range(1, 5)
    }
    assert all(
        abs(count - n / 48) <= 5 * math.sqrt(n / 48) for count in bin_counts.values()
    )
    correlations = np.corrcoef(
        np.array([(point_id, year, rating) for point_id, _, year, rating in rows]).T
    )
    assert np.abs(correlations - np.eye(3)).max() < 0.02


def test_synthetic_points_depend_on_seed_but_not_partitioning(spark):
    baseline_rows = rows_of(synthetic_points(spark, 50, seed=1))
    assert rows_of(synthetic_points(spark, 777, seed=1))[:50] == baseline_rows
    assert rows_of(synthetic_points(spark, 50, seed=2)) != baseline_rows
