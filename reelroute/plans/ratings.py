"""Queries over the typed ratings and the catalog. Invalid ratings are excluded; duplicates are counted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from reelroute.operators import audience, catalog, movie_reports, ratings
from reelroute.sources.tables import read_table
from reelroute.stores.ratings import CurrentRatings, MovieProfiles
from reelroute.workspace import new_work_folder

# Ratings received before this date form the initial load of the current ratings table.
_FIRST_MERGE_DAY = date(2005, 1, 1)


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.valid_ratings(read_table(spark, data_dir, "ratings"))


def read_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.movie_titles(read_table(spark, data_dir, "titles"))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.deduplicate_movies(read_table(spark, data_dir, "titles"))


def yearly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean per rating year for each movie that has a title."""
    yearly_df = ratings.yearly_totals(read_valid_ratings(spark, data_dir))
    return ratings.yearly_average(yearly_df, read_movie_titles(spark, data_dir))


def ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join ratings to the catalog to add each movie's title and release year."""
    ratings_df = read_valid_ratings(spark, data_dir).select(*ratings.RATING_COLUMNS)
    return ratings.with_titles(ratings_df, read_catalog(spark, data_dir))


def ratings_with_titles_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`ratings_with_titles`, but use the skew-aware shuffle join meant for very large catalogs."""
    ratings_df = read_valid_ratings(spark, data_dir).select(*ratings.RATING_COLUMNS)
    return ratings.with_titles(
        ratings_df, read_catalog(spark, data_dir), allow_broadcast=False
    )


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies by rating count for each rating year."""
    return movie_reports.top_movies_per_year(
        read_valid_ratings(spark, data_dir), read_movie_titles(spark, data_dir)
    )


def shared_title_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-movie and pooled yearly averages for movies that share a title."""
    return movie_reports.shared_title_gaps(
        read_valid_ratings(spark, data_dir), read_movie_titles(spark, data_dir)
    )


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's yearly mean rating and class label with its previous rated year."""
    return movie_reports.yearly_trend(read_valid_ratings(spark, data_dir))


def movie_quadrant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's quadrant per rating year, based on its cumulative ratings."""
    return movie_reports.quadrant_history(read_valid_ratings(spark, data_dir))


def movie_quadrants_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign movie quadrants using thresholds derived from the data, to suit a catalog of any size."""
    return movie_reports.relative_quadrants(read_valid_ratings(spark, data_dir))


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by release year and rating year."""
    return movie_reports.by_release_year(
        read_valid_ratings(spark, data_dir), read_catalog(spark, data_dir)
    )


def catalog_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ratings that the title join would drop, unrated titles, and movie IDs with conflicting titles."""
    return catalog.coverage_audit(
        read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "titles")
    )


def user_rating_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full rating history with a sequence number and running mean."""
    return audience.rating_sequence(read_valid_ratings(spark, data_dir))


def user_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile with the full list of movies they rated."""
    return audience.movie_lists(read_valid_ratings(spark, data_dir))


def quadrant_cross_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by user quadrant and movie quadrant."""
    return audience.quadrant_cross_matrix(read_valid_ratings(spark, data_dir))


def profile_rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well movie and user profiles from earlier years predict the latest year's ratings."""
    return audience.forecast_errors(read_valid_ratings(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct user and movie counts per month, per year and overall."""
    return audience.approx_distinct_raters(read_valid_ratings(spark, data_dir))


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of movie and user profiles, for choosing quadrant thresholds."""
    return audience.approx_profile_quantiles(read_valid_ratings(spark, data_dir))


def movie_profile_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build movie profiles incrementally, merging one batch per received year and replaying the last batch."""
    ratings_df = read_valid_ratings(spark, data_dir)
    store = MovieProfiles(spark, new_work_folder(spark, "profiles"))
    year_received = year("received_date")
    if years := store.merge_backlog(ratings_df, year_received):
        store.merge(years[-1], ratings_df.filter(year_received == years[-1]))
    return store.read()


def ratings_merge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie after an initial load and two merges of the same later batch."""
    ratings_df = read_valid_ratings(spark, data_dir)
    store = CurrentRatings(spark, new_work_folder(spark, "current"))
    is_initial = col("received_date") < _FIRST_MERGE_DAY
    store.merge("initial", ratings_df.filter(is_initial))
    for _ in range(2):
        store.merge("later", ratings_df.filter(~is_initial))
    return store.read()
