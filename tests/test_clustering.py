"""Tests for k-means clustering on synthetic points."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, randn, when

from reelroute.operators.clustering import fitting, selection
from reelroute.operators.clustering.passes import (
    Centroids,
    Pass,
    Points,
    assign_clusters,
    run_pass,
)
from reelroute.operators.clustering.seeding import Coreset, quantile_bin_means
from reelroute.plans.clustering import read_first_centroid_set
from tests.support import assert_rows, rows_of, run_sql

_POINTS = [(1996.0, 1.0), (1998.0, 3.0), (2000.0, 2.0), (2004.0, 4.0), (2006.0, 4.0)]
_INITIAL_CENTROIDS = {
    0: Centroids.numbered([(1998, 2), (2002, 2), (2050, 5)]),
    1: Centroids((4, 9), np.array([(1996.0, 1.0), (1996.0, 1.0)])),
}


@pytest.fixture(params=["columns", "array"])
def points(request, frame):
    """Return the same points as two scalar columns (codegen path) or one array column (matrix path)."""
    points_df = frame(_POINTS, "x double, y double")
    if request.param == "columns":
        return Points(points_df, ["x", "y"])
    return Points(points_df.select(array("x", "y").alias("v")), ["v"])


def test_ties_resolve_to_lowest_id_and_empty_clusters_keep_centroids(points):
    tied, duplicate = run_pass(points, _INITIAL_CENTROIDS).values()
    assert tied.after.rows(tied.sizes, tied.costs) == [
        (0, 1998, 2, 3, 10),
        (1, 2005, 4, 2, 28),
        (2, 2050, 5, 0, 0),
    ]
    assert duplicate.after.rows(duplicate.sizes) == [
        (4, 2000.8, 2.8, 5),
        (9, 1996, 1, 0),
    ]


def test_assigns_every_point_for_each_centroid_set(points):
    assignments_df = assign_clusters(points, _INITIAL_CENTROIDS).select(
        "config_id", "cluster_id", "squared_distance"
    )
    expected = [(0, 0, 5.0), (0, 0, 1.0), (0, 0, 4.0), (0, 1, 8.0), (0, 1, 20.0)]
    assert_rows(
        assignments_df,
        expected
        + [(1, 4, sq_distance) for sq_distance in (0.0, 8.0, 17.0, 73.0, 109.0)],
    )


def test_weights_are_equivalent_to_duplicated_points(points):
    weighted_points = Points(
        points.frame.withColumn("copies", lit(3)), points.features, "copies"
    )
    base = run_pass(points, _INITIAL_CENTROIDS)[0]
    weighted = run_pass(weighted_points, _INITIAL_CENTROIDS)[0]
    assert weighted.after.rows(weighted.sizes, weighted.costs) == base.after.rows(
        3 * base.sizes, 3 * base.costs
    )


def test_many_clusters_match_numpy_reference_and_cost_decreases(frame):
    data = np.random.default_rng(1).normal(size=(400, 2))
    points_2d = Points(frame(data.tolist(), "x double, y double"), ["x", "y"])
    history = fitting.fit_passes(points_2d, {0: Centroids.numbered(data[:30])}, 3)[0]
    centroids = data[:30]
    for iteration in history:
        nearest = np.square(data[:, None] - centroids).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [data[nearest == cluster_id].mean(axis=0) for cluster_id in range(30)]
        )
        assert iteration.after.coordinates == pytest.approx(centroids)
    assert history[0].cost > history[1].cost > history[2].cost


def test_fit_respects_min_and_max_passes(frame):
    points_2d = Points(frame(_POINTS, "x double, y double"), ["x", "y"])
    full_run = fitting.fit_until_converged(points_2d, {0: _INITIAL_CENTROIDS[0]})[0]
    capped_run = fitting.fit_until_converged(
        points_2d, {0: _INITIAL_CENTROIDS[0]}, min_passes=1, max_passes=1
    )[0]
    assert (
        full_run.n_passes,
        full_run.converged,
        capped_run.n_passes,
        capped_run.converged,
    ) == (5, True, 1, False)
    assert not points_2d.frame.storageLevel.useMemory


def test_convergence_check_rounds_exact_double_value(frame):
    # The double nearest to 2.675 is slightly smaller, so it rounds to 2.67 at two decimal places.
    initial_centroids = {
        0: Centroids.numbered([[2.67]]),
        1: Centroids.numbered([[2.68]]),
    }
    runs = fitting.fit_until_converged(
        Points(frame([(2.675,)], "x double"), ["x"]), initial_centroids, 1, 1
    )
    assert [run.converged for run in runs.values()] == [True, False]


def test_reseeds_empty_clusters_from_points(points):
    fit = fitting.fit_without_empty_clusters(
        points, {0: Centroids.numbered([(0, 0)] * 3)}, tolerance=0
    )[0]
    assert fit.sizes.all() and fit.sizes.sum() == 5 and not fit.moved.any()


def test_rejects_more_centroids_than_distinct_points(frame):
    duplicate_points = Points(frame([(1.0,)] * 3, "x double"), ["x"])
    with pytest.raises(ValueError):
        fitting.fit_without_empty_clusters(
            duplicate_points, {0: Centroids.numbered([[0], [5]])}, 0
        )


def test_quantile_binning_splits_weighted_point_across_bins(frame, as_if_huge):
    rows = [
        (float(x), weight) for x, weight in ((4, 1), (1, 5), (2, 1), (9, 2), (7, 1))
    ]
    bin_means = quantile_bin_means(
        Points(frame(rows, "x double, copies bigint"), ["x"], "copies"), 10, [1, 3]
    )
    assert bin_means[1].coordinates.ravel() == pytest.approx([3.6])
    assert bin_means[3].coordinates.ravel() == pytest.approx([1, 7 / 3, 25 / 3])


def test_sampled_coreset_is_small_and_preserves_outliers_and_total_weight(spark):
    x = when(col("id") == 0, 1e5).otherwise(randn(1))
    points_1d = Points(spark.range(50_000).select(x.alias("x")), ["x"])
    coreset = Coreset.sampling(
        points_1d, run_pass(points_1d, {0: Centroids.numbered([[0]])})[0], size=2000
    )
    assert len(coreset.vectors) < 2200 and coreset.vectors.max() == 1e5
    assert coreset.weights.sum() == pytest.approx(50_000, rel=0.1)


def test_summary_coreset_preserves_total_weight_and_distant_clusters(spark):
    x = (
        when(col("id") == 0, 1e9)
        .when(col("id") == 1, -1e4)
        .otherwise(col("id") / 20_000)
    )
    points_1d = Points(
        spark.range(20_000).select(x.alias("x"), lit(2).alias("copies")),
        ["x"],
        "copies",
    )
    coreset = Coreset.summarising(points_1d, n_rounds=3, per_round=10)
    assert len(coreset.vectors) == 30 and coreset.weights.sum() == 40_000
    assert (coreset.vectors.min(), coreset.vectors.max()) == (-1e4, 1e9)


def _cost_after_iterations(
    data: np.ndarray, centroids: np.ndarray, n_iterations: int
) -> float:
    for _ in range(n_iterations):
        nearest = np.square(data[:, None] - centroids).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [
                data[nearest == n].mean(axis=0) if n in nearest else prev
                for n, prev in enumerate(centroids)
            ]
        )
    return np.square(data[:, None] - centroids).sum(axis=2).min(axis=1).sum()


def _load_points_with_outlier_years(data_dir: str) -> pd.DataFrame:
    sql = "SELECT rating_year, avg_rating FROM train_points WHERE rating_year NOT NULL AND isfinite(avg_rating)"
    rows = [*rows_of(run_sql(sql, data_dir)), (20050101, 3.0), *[(5, 3.0)] * 10]
    return pd.DataFrame(rows, columns=["x", "y"], dtype=float).reset_index()


@pytest.mark.parametrize("n_files", [1, 5])
def test_sampled_fit_handles_outlier_years_in_any_row_order(
    spark, larger_dir, tmp_path, n_files
):
    points_pdf = _load_points_with_outlier_years(larger_dir)
    initial_centroids = read_first_centroid_set(spark, larger_dir)

    def compute_cost(seed: int) -> float:
        (input_dir := tmp_path / str(seed)).mkdir()
        for i, indices in enumerate(
            np.array_split(
                np.random.default_rng(seed).permutation(len(points_pdf)), n_files
            )
        ):
            points_pdf.iloc[indices].to_parquet(input_dir / f"{i}.parquet", index=False)
        shuffled_df = spark.read.schema("index bigint, x double, y double").parquet(
            str(input_dir)
        )
        return selection.fit_with_sampling(
            Points(shuffled_df, ["x", "y"]), initial_centroids
        ).cost

    with ThreadPoolExecutor(5) as pool:
        costs = list(pool.map(compute_cost, range(10)))
    assert max(costs) <= 1.1 * _cost_after_iterations(
        points_pdf[["x", "y"]].to_numpy(), initial_centroids.coordinates, 5
    )
    assert min(costs) == pytest.approx(max(costs))


def test_full_data_passes_compensate_for_undersized_sample(spark, sample_dir):
    points_pdf = _load_points_with_outlier_years(sample_dir)
    initial_centroids = read_first_centroid_set(spark, sample_dir)
    fit = selection.fit_with_sampling(
        Points(spark.createDataFrame(pa.table(points_pdf)), ["x", "y"]),
        initial_centroids,
        sample_size=3,
    )
    assert fit.cost <= 1.1 * _cost_after_iterations(
        points_pdf[["x", "y"]].to_numpy(), initial_centroids.coordinates, 5
    )


def test_slow_fit_continues_until_convergence(frame, monkeypatch):
    def fake_run_pass(points, centroid_sets):
        (before,) = centroid_sets.values()
        distance = 150 - before.coordinates.item()
        after = Centroids(before.ids, before.coordinates + min(distance, 1))
        return {0: Pass(before, after, np.ones(1), np.array([1 + distance]))}

    monkeypatch.setattr(fitting, "run_pass", fake_run_pass)
    points_1d = Points(frame([(150.0,)], "x double"), ["x"])
    assert (
        fitting.fit_without_empty_clusters(
            points_1d, {0: Centroids.numbered([[0]])}, 1e-6
        )[0].before.coordinates
        == 150
    )


def test_segments_users_with_constant_feature_and_few_distinct_profiles(frame):
    profiles = [(user_id, 7, float(1 + user_id // 10)) for user_id in range(30)]
    segmented = rows_of(
        selection.segment_users(
            frame(profiles, "user_id bigint, n_ratings bigint, avg_rating double")
        )
    )
    assert segmented == [(*profile, profile[0] // 10) for profile in profiles]
