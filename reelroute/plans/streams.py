"""Replay a dataset's tables through the streaming jobs in several batches, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelroute.plans.archives import replay
from reelroute.plans.clustering import read_first_centroid_set
from reelroute.plans.neighbors import read_training_index
from reelroute.plans.ratings import read_movie_titles
from reelroute.plans.titles import read_title_updates
from reelroute.sources.tables import read_table
from reelroute.streaming import flights, learning, ratings, words


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of words that start with m to q."""
    return replay(
        read_table(spark, data_dir, "corpus_lines"), words.running_word_counts
    )


def stream_yearly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the yearly mean of each movie that has a title as ratings arrive."""
    titles_df = read_movie_titles(spark, data_dir)
    return replay(
        read_table(spark, data_dir, "ratings"),
        lambda df, path: ratings.yearly_average(df, titles_df, path),
    )


def stream_user_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's profile and quadrant as ratings arrive."""
    return replay(read_table(spark, data_dir, "ratings"), ratings.user_quadrants)


def stream_distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store incoming ratings."""
    return replay(read_table(spark, data_dir, "ratings"), ratings.distinct_ratings)


def stream_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly count, mean and late-arrival metrics of incoming ratings."""
    return replay(read_table(spark, data_dir, "ratings"), ratings.monthly_volume)


def stream_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of title changes into the lookup table. Loads may arrive out of order."""
    titles_df = read_table(spark, data_dir, "titles")
    return replay(
        read_title_updates(spark, data_dir),
        lambda df, path: ratings.apply_title_changes(df, titles_df, path),
    )


def stream_flight_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily mean ORD to JFK connection delay as flight records arrive."""
    return replay(read_table(spark, data_dir, "flights"), flights.daily_delay)


def stream_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify incoming query points against a fixed training set."""
    index = read_training_index(spark, data_dir)
    queries_df = read_table(spark, data_dir, "query_points")
    return replay(
        queries_df, lambda df, path: learning.classify_queries(df, index, path)
    )


def stream_cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each cluster's size, mean and cost as raw points arrive, using fixed centroids."""
    centroids = read_first_centroid_set(spark, data_dir)
    lines_df = read_table(spark, data_dir, "point_lines")
    return replay(
        lines_df, lambda df, path: learning.cluster_totals(df, centroids, path)
    )


def stream_kmeans_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update centroids with each batch of raw points and return them with their assigned point counts."""
    initial_centroids = read_first_centroid_set(spark, data_dir)
    lines_df = read_table(spark, data_dir, "point_lines")
    return replay(
        lines_df,
        lambda df, path: learning.online_centroids(df, initial_centroids, path),
    ).drop("weight")
