"""k-means queries. Unless noted otherwise, each point is a movie-year with rating year and mean rating as features."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, get, lit, sqrt

from reelroute.jobs import kmeans as jobs
from reelroute.operators.clustering import selection
from reelroute.operators.clustering.fitting import collect_centroid_sets, fit_passes
from reelroute.operators.clustering.passes import (
    Centroids,
    Points,
    assign_clusters,
    run_pass,
)
from reelroute.operators.clustering.seeding import first_points
from reelroute.operators.features import XY_FEATURES, to_xy_points
from reelroute.operators.ratings import user_profile
from reelroute.plans.archives import export_text_files
from reelroute.plans.neighbors import read_embeddings
from reelroute.plans.ratings import read_valid_ratings, yearly_average
from reelroute.sources.centroids import write_centroid_sets, write_centroids
from reelroute.sources.tables import read_table
from reelroute.workspace import checkpoint, new_work_folder, create_local_frame

N_ITERATIONS = 5
N_CLUSTERS = 5
CANDIDATE_KS = range(2, 9)


def read_initial_centroid_sets(
    spark: SparkSession, data_dir: str
) -> dict[int, Centroids]:
    """Read all initial centroid sets, keyed by ``config_id``."""
    return collect_centroid_sets(
        read_table(spark, data_dir, "start_centroids"), XY_FEATURES
    )


def read_first_centroid_set(spark: SparkSession, data_dir: str) -> Centroids:
    """Return the initial centroid set with the lowest ``config_id``, or an empty set if there is none."""
    initial_sets = read_initial_centroid_sets(spark, data_dir)
    return (
        initial_sets[min(initial_sets)]
        if initial_sets
        else Centroids((), np.empty((0, len(XY_FEATURES))))
    )


def kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations on raw point files and return the centroids checkpointed after each one."""
    return _run_checkpointed_kmeans(spark, data_dir, N_ITERATIONS).drop("run_no")


def kmeans_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery: interrupt an eight-iteration run while it writes the fourth checkpoint, then resume it."""
    return _run_checkpointed_kmeans(spark, data_dir, n_passes=8, stop_in_pass=4)


def kmeans_multi_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each initial centroid set to convergence on raw point files and return the final centroids."""
    initial_sets = read_initial_centroid_sets(spark, data_dir)
    initial_path = new_work_folder(spark, "starts")
    if not initial_sets:
        return create_local_frame(spark, [], jobs.RUN_SCHEMA)
    write_centroid_sets(spark, initial_sets.values(), initial_path)
    points_path = export_text_files(spark, data_dir, "point_lines")
    output_path = new_work_folder(spark, "centroids")
    centroids_df = jobs.cluster_from_many_starts(
        spark, points_path, output_path, initial_path
    ).rows
    cluster_id = array(
        *(
            _cluster_id_at(centroids.ids, "cluster_id")
            for centroids in initial_sets.values()
        )
    )[col("config_id")]
    return centroids_df.withColumns(
        {
            "config_id": _cluster_id_at(initial_sets, "config_id"),
            "cluster_id": cluster_id,
        }
    )


def synthetic_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible file of uniform random points, one per row of the ratings table."""
    n_points = read_table(spark, data_dir, "ratings").count()
    return jobs.generate_points(
        spark, n_points, seed=42, output=new_work_folder(spark, "points")
    ).rows


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every point to its nearest centroid in each initial centroid set."""
    assigned_df = assign_clusters(
        _read_training_points(spark, data_dir),
        read_initial_centroid_sets(spark, data_dir),
    )
    return assigned_df.select(
        "point_id",
        "config_id",
        "cluster_id",
        sqrt("squared_distance").alias("distance"),
    )


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration per initial centroid set and return the updated centroids and how far each moved."""
    results = run_pass(
        _read_training_points(spark, data_dir),
        read_initial_centroid_sets(spark, data_dir),
    )
    rows = [
        (config_id, *row)
        for config_id, result in results.items()
        for row in result.after.rows(result.sizes, result.moved)
    ]
    schema = "config_id bigint, cluster_id bigint, x double, y double, n_points bigint, moved double"
    return create_local_frame(spark, rows, schema)


def kmeans_best_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the initial centroid sets by their cost after five iterations."""
    return selection.compare_starts(
        _read_training_points(spark, data_dir),
        read_initial_centroid_sets(spark, data_dir),
        N_ITERATIONS,
    )


def kmeans_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's silhouette score after five iterations."""
    with _read_training_points(spark, data_dir).cached() as points:
        return selection.silhouettes(
            points, _fit_centroids(points, read_first_centroid_set(spark, data_dir))
        )


def kmeans_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's five farthest points after five iterations, to surface anomalous years and ratings."""
    points = _read_training_points(spark, data_dir)
    return selection.find_outliers(
        points,
        _fit_centroids(points, read_first_centroid_set(spark, data_dir)),
        "point_id",
    )


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted centroids, cluster sizes and costs for k from 2 to 8, for use with the elbow method."""
    results_by_k = selection.fit_each_k(
        _read_training_points(spark, data_dir).frame, XY_FEATURES, CANDIDATE_KS
    )
    rows = [
        (k, *row)
        for k, result in results_by_k.items()
        for row in result.before.rows(result.sizes, result.costs)
    ]
    return create_local_frame(
        spark,
        rows,
        "k int, cluster_id bigint, x double, y double, n_points bigint, cost double",
    )


def approx_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate centroids from a sample and evaluate them on all points for exact cluster sizes and costs."""
    result = selection.fit_with_sampling(
        _read_training_points(spark, data_dir),
        read_first_centroid_set(spark, data_dir),
        N_ITERATIONS,
    )
    schema = "cluster_id bigint, x double, y double, n_points bigint, cost double"
    return create_local_frame(
        spark, result.before.rows(result.sizes, result.costs), schema
    )


def ratings_to_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings into titled movie-years and return each with its centroid after five iterations."""
    movie_years_df = checkpoint(
        yearly_average(spark, data_dir).select("movie_id", "rating_year", "avg_rating")
    )
    points = Points(to_xy_points(movie_years_df), XY_FEATURES)
    centroids = _fit_centroids(points, read_first_centroid_set(spark, data_dir))
    centroid_index = (
        array_position(
            lit(list(centroids.ids)).cast("array<bigint>"), col("cluster_id")
        )
        - 1
    )
    x, y = (
        lit(axis).cast("array<double>")[centroid_index]
        for axis in centroids.coordinates.T.tolist()
    )
    assigned_df = assign_clusters(points, {0: centroids})
    return assigned_df.select(
        *movie_years_df.columns,
        "cluster_id",
        x.alias("centroid_x"),
        y.alias("centroid_y"),
    )


def vector_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings for five iterations, seeded with the first five; return a row per centroid coordinate."""
    points = Points(read_embeddings(spark, data_dir), ["embedding"])
    rows = []
    if initial_centroids := first_points(points, "vec_id", N_CLUSTERS):
        last_iteration = fit_passes(points, {0: initial_centroids}, N_ITERATIONS)[0][-1]
        for cluster_id, *coordinates, size in last_iteration.after.rows(
            last_iteration.sizes
        ):
            rows += (
                (cluster_id, feature_index, value, size)
                for feature_index, value in enumerate(coordinates)
            )
    return create_local_frame(
        spark,
        rows,
        "cluster_id bigint, feature_no int, coordinate double, n_points bigint",
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity and mean rating, instead of using fixed quadrant thresholds."""
    return selection.segment_users(
        user_profile(read_valid_ratings(spark, data_dir)), N_CLUSTERS
    )


def _read_training_points(spark: SparkSession, data_dir: str) -> Points:
    return Points(
        to_xy_points(read_table(spark, data_dir, "train_points")).select(
            "point_id", *XY_FEATURES
        ),
        XY_FEATURES,
    )


def _fit_centroids(points: Points, initial_centroids: Centroids) -> Centroids:
    return fit_passes(points, {0: initial_centroids}, N_ITERATIONS)[0][-1].after


def _run_checkpointed_kmeans(
    spark: SparkSession, data_dir: str, n_passes: int, stop_in_pass: int | None = None
) -> DataFrame:
    """Run the k-means job from the first centroid set, interrupting and resuming it at ``stop_in_pass`` if given."""
    initial_centroids = read_first_centroid_set(spark, data_dir)
    work_dir = new_work_folder(spark, "passes")
    if not initial_centroids.ids:
        return create_local_frame(spark, [], jobs.PASS_SCHEMA)
    write_centroids(spark, initial_centroids, f"{work_dir}/start")
    job_args = (
        export_text_files(spark, data_dir, "point_lines"),
        f"{work_dir}/pass-",
        n_passes,
        f"{work_dir}/start",
    )

    def inject_failure(iteration: int) -> None:
        if iteration == stop_in_pass:
            raise InterruptedError(iteration)

    if stop_in_pass:
        with suppress(InterruptedError):
            jobs.cluster(spark, *job_args, before_publish=inject_failure)
    return jobs.cluster(spark, *job_args).rows.withColumn(
        "cluster_id", _cluster_id_at(initial_centroids.ids, "cluster_id")
    )


def _cluster_id_at(ids: Iterable[int], index_col: str) -> Column:
    """Map the positional index used in centroid files back to the source table's ID."""
    return get(lit(list(ids)).cast("array<bigint>"), col(index_col).cast("int"))
