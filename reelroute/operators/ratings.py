"""Yearly rating averages, movie and user profiles, and quadrants.

Ratings are pre-aggregated before any join. The shuffle then carries one row per movie and year instead of one per
rating, so popular movies do not cause skew. Sums are integers, so the means do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from reelroute.functions.classes import (
    ACTIVE_USER_RATINGS,
    HIGH_MEAN,
    POPULAR_MOVIE_RATINGS,
    quadrant,
)
from reelroute.operators.joins import join_lookup

RATING_COLUMNS = ("movie_id", "user_id", "rating", "rating_date")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null movie, user and date and a rating of 1 to 5, as the other rating operators require."""
    has_required_fields = (
        col("movie_id").isNotNull()
        & col("user_id").isNotNull()
        & col("rating_date").isNotNull()
    )
    return ratings.filter(has_required_fields & col("rating").between(1, 5))


def rating_year() -> Column:
    return year("rating_date").alias("rating_year")


def mean_rating() -> Column:
    """Compute ``avg_rating`` from the ``stars`` and ``n_ratings`` columns."""
    return (col("stars") / col("n_ratings")).alias("avg_rating")


def count_and_sum_aggs() -> list[Column]:
    """Return the ``n_ratings`` (count) and ``stars`` (sum) aggregates over individual ratings."""
    return [count("*").alias("n_ratings"), F.sum("rating").alias("stars")]


def date_range_aggs() -> list[Column]:
    """Return the ``first_rated`` and ``last_rated`` aggregates over individual ratings."""
    return [
        F.min("rating_date").alias("first_rated"),
        F.max("rating_date").alias("last_rated"),
    ]


def merge_count_and_sum_aggs() -> list[Column]:
    """Return the aggregates that merge partial results from :func:`count_and_sum_aggs`."""
    return [F.sum("n_ratings").alias("n_ratings"), F.sum("stars").alias("stars")]


def merge_date_range_aggs() -> list[Column]:
    """Return the aggregates that merge partial results from :func:`date_range_aggs`."""
    return [
        F.min("first_rated").alias("first_rated"),
        F.max("last_rated").alias("last_rated"),
    ]


def totals(ratings: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``n_ratings``, ``stars`` and ``avg_rating`` per key."""
    return ratings.groupBy(*keys).agg(*count_and_sum_aggs()).select("*", mean_rating())


def yearly_totals(ratings: DataFrame) -> DataFrame:
    """Compute :func:`totals` per movie and calendar year of the rating date."""
    return totals(ratings, "movie_id", rating_year())


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, sum and date range per movie."""
    return ratings.groupBy("movie_id").agg(*count_and_sum_aggs(), *date_range_aggs())


def yearly_average(yearly_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join the output of :func:`yearly_totals` to a catalogue with one row per movie, dropping unmatched movies.

    Spark broadcasts the catalogue if it is small enough at runtime, and shuffles both sides otherwise.
    """
    return yearly_stats.join(catalog, "movie_id").select(
        *catalog.columns, "rating_year", "n_ratings", mean_rating()
    )


def yearly_average_by_title(yearly_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Like :func:`yearly_average`, but aggregate the individual ratings of all movies that share a title."""
    by_title = (
        yearly_stats.join(catalog, "movie_id")
        .groupBy("title", "rating_year")
        .agg(*merge_count_and_sum_aggs())
    )
    return by_title.select("title", "rating_year", "n_ratings", mean_rating())


def movie_profile(movie_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add release year and title to the output of :func:`movie_totals`; movies not in the catalogue get nulls."""
    return movie_stats.join(catalog, "movie_id", "left").select(
        "movie_id",
        "first_rated",
        "last_rated",
        "release_year",
        "n_ratings",
        mean_rating(),
        "title",
    )


def user_profile(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and mean rating per user."""
    return totals(ratings, "user_id").drop("stars")


def with_quadrant(profiles: DataFrame, min_count: float, min_mean: float) -> DataFrame:
    """Add a ``quadrant`` column derived from ``n_ratings`` and ``avg_rating``."""
    return profiles.withColumn(
        "quadrant", quadrant(col("n_ratings"), col("avg_rating"), min_count, min_mean)
    )


def movie_quadrants(
    profiles: DataFrame,
    min_count: float = POPULAR_MOVIE_RATINGS,
    min_mean: float = HIGH_MEAN,
) -> DataFrame:
    """Classify movie profiles into quadrants by popularity and mean rating."""
    classified = with_quadrant(profiles, min_count, min_mean)
    return classified.select("quadrant", "movie_id", "title", "n_ratings", "avg_rating")


def user_quadrants(
    profiles: DataFrame,
    min_count: float = ACTIVE_USER_RATINGS,
    min_mean: float = HIGH_MEAN,
) -> DataFrame:
    """Classify user profiles into quadrants by activity and mean rating."""
    return with_quadrant(profiles, min_count, min_mean).select(
        "quadrant", "user_id", "n_ratings", "avg_rating"
    )


def with_titles(
    ratings: DataFrame, catalog: DataFrame, allow_broadcast: bool = True
) -> DataFrame:
    """Join the catalogue columns to each rating, dropping ratings of unmatched movies.

    A small enough catalogue is broadcast; otherwise the ratings are shuffled and hot movie ids are salted.
    """
    return join_lookup(ratings, catalog, ["movie_id"], allow_broadcast=allow_broadcast)
