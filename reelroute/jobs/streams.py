"""Streaming jobs that incrementally update a table from files arriving in an input directory.

Without an ``interval``, a job processes the files added since its last run and exits, which suits scheduled runs.
With a trigger interval such as ``"1 minute"``, it runs until stopped. Read the output table with
:func:`reelroute.streaming.table_stream.read_result`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from reelroute.functions.classes import ACTIVE_USER_RATINGS, HIGH_MEAN
from reelroute.functions.words import DEFAULT_INITIALS
from reelroute.jobs.result import JobResult
from reelroute.operators.catalog import movie_titles
from reelroute.operators.features import build_title_index
from reelroute.operators.flight_legs import Period, Trip
from reelroute.sources.centroids import read_centroids
from reelroute.sources.tables import SCHEMAS, read_rows
from reelroute.streaming import flights, learning, ratings, words
from reelroute.streaming.inbox import read_text_stream, read_parquet_stream
from reelroute.streaming.table_stream import TableStream


def word_count(
    spark: SparkSession,
    inbox: str,
    table: str,
    initials: str = DEFAULT_INITIALS,
    interval: str = "",
) -> JobResult:
    """Maintain running word counts from a stream of text files."""
    return _run(
        words.running_word_counts(
            read_text_stream(spark, inbox), table, initials=initials
        ),
        interval,
    )


def yearly_average(
    spark: SparkSession, inbox: str, titles_path: str, table: str, interval: str = ""
) -> JobResult:
    """Maintain the yearly mean rating of each movie with a title from a Parquet stream of ratings."""
    titles = movie_titles(read_rows(spark, titles_path, "titles"))
    return _run(
        ratings.yearly_average(
            read_parquet_stream(spark, inbox, SCHEMAS["ratings"]), titles, table
        ),
        interval,
    )


def user_quadrants(
    spark: SparkSession,
    inbox: str,
    table: str,
    min_count: int = ACTIVE_USER_RATINGS,
    min_mean: float = HIGH_MEAN,
    interval: str = "",
) -> JobResult:
    """Maintain each user's profile and quadrant from a Parquet stream of ratings."""
    ratings_stream = read_parquet_stream(spark, inbox, SCHEMAS["ratings"])
    return _run(
        ratings.user_quadrants(ratings_stream, table, min_count, min_mean), interval
    )


def distinct_ratings(
    spark: SparkSession, inbox: str, table: str, interval: str = ""
) -> JobResult:
    """Deduplicate a Parquet stream of ratings, storing each rating once even if it is redelivered."""
    return _run(
        ratings.distinct_ratings(
            read_parquet_stream(spark, inbox, SCHEMAS["ratings"]), table
        ),
        interval,
    )


def monthly_ratings(
    spark: SparkSession, inbox: str, table: str, interval: str = ""
) -> JobResult:
    """Maintain monthly volume, mean rating and lateness from a Parquet stream of ratings."""
    return _run(
        ratings.monthly_volume(
            read_parquet_stream(spark, inbox, SCHEMAS["ratings"]), table
        ),
        interval,
    )


def title_changes(
    spark: SparkSession, inbox: str, titles_path: str, table: str, interval: str = ""
) -> JobResult:
    """Apply a Parquet stream of title updates to a keyed table initialized from ``titles_path``."""
    updates = read_parquet_stream(
        spark, inbox, SCHEMAS["title_updates"]
    ).withColumnRenamed("load_no", "version")
    return _run(
        ratings.apply_title_changes(
            updates, read_rows(spark, titles_path, "titles"), table
        ),
        interval,
    )


def flight_delay(
    spark: SparkSession,
    inbox: str,
    table: str,
    origin: str = Trip.origin,
    dest: str = Trip.dest,
    first_day: date = Period.first_day,
    last_day: date = Period.last_day,
    interval: str = "",
) -> JobResult:
    """Maintain the daily mean connection delay from a Parquet stream of flights."""
    trip = Trip(origin, dest, Period(first_day, last_day))
    return _run(
        flights.daily_delay(
            read_parquet_stream(spark, inbox, SCHEMAS["flights"]), table, trip
        ),
        interval,
    )


def knn(
    spark: SparkSession,
    inbox: str,
    training_path: str,
    table: str,
    k: int = 5,
    interval: str = "",
) -> JobResult:
    """Classify a Parquet stream of query points with k-NN against Parquet training points."""
    index = build_title_index(read_rows(spark, training_path, "train_points"), k)
    queries = read_parquet_stream(spark, inbox, SCHEMAS["query_points"])
    return _run(learning.classify_queries(queries, index, table), interval)


def cluster_totals(
    spark: SparkSession, inbox: str, centroids_path: str, table: str, interval: str = ""
) -> JobResult:
    """Maintain each cluster's size, mean and cost from a stream of raw point files, using fixed centroids."""
    centroids = read_centroids(spark, centroids_path)
    return _run(
        learning.cluster_totals(read_text_stream(spark, inbox), centroids, table),
        interval,
    )


def kmeans(
    spark: SparkSession,
    inbox: str,
    start_path: str,
    table: str,
    decay: float = 1.0,
    interval: str = "",
) -> JobResult:
    """Run streaming k-means, updating the centroids with each micro-batch of raw point files."""
    initial_centroids = read_centroids(spark, start_path)
    return _run(
        learning.online_centroids(
            read_text_stream(spark, inbox), initial_centroids, table, decay
        ),
        interval,
    )


def _run(stream: TableStream, interval: str) -> JobResult:
    n_commits_before = len(stream.table.commit_names())
    stream.start(interval).awaitTermination()
    return JobResult(
        stream.result(),
        {"new_commits": len(stream.table.commit_names()) - n_commits_before},
    )
