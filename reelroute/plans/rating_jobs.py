"""The rating report jobs, run on a dataset's archived raw files."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from reelroute.jobs import ratings as jobs
from reelroute.jobs.report_suite import rating_reports
from reelroute.operators import catalog, ratings
from reelroute.plans.archives import (
    export_text_files,
    export_title_files,
    export_tsv_files,
)
from reelroute.plans.ratings import read_valid_ratings
from reelroute.sources import layouts
from reelroute.sources.tables import read_table
from reelroute.workspace import new_work_folder


def yearly_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each titled movie's mean rating per rating year from raw files."""
    titles_path = export_title_files(spark, data_dir)
    ratings_path = export_text_files(spark, data_dir, "rating_lines")
    return jobs.yearly_average(
        spark, titles_path, ratings_path, new_work_folder(spark, "report")
    ).rows


def yearly_average_by_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per title and rating year from raw files, grouping movies that share a title."""
    titles_path = export_title_files(spark, data_dir)
    ratings_path = export_text_files(spark, data_dir, "rating_lines")
    return jobs.yearly_average_by_title(
        spark, titles_path, ratings_path, new_work_folder(spark, "report")
    ).rows


def title_lookup_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw title file into a lookup table, keeping the last line per key, and return the table."""
    return jobs.load_titles(
        spark,
        export_title_files(spark, data_dir, in_order=True),
        new_work_folder(spark, "lookup"),
    ).rows


def yearly_average_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean ratings from raw rating files, with titles from a freshly loaded lookup table."""
    lookup_path = new_work_folder(spark, "lookup")
    ratings_path = export_text_files(spark, data_dir, "rating_lines")
    jobs.load_titles(
        spark, export_title_files(spark, data_dir, in_order=True), lookup_path
    )
    return jobs.yearly_average_from_lookup(
        spark, lookup_path, ratings_path, new_work_folder(spark, "report")
    ).rows


def movie_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each rated movie's profile from raw files: date range, release year, rating count, mean and title."""
    titles_path = export_title_files(spark, data_dir)
    ratings_path = export_text_files(spark, data_dir, "rating_lines")
    return jobs.movie_profile(
        spark, ratings_path, titles_path, new_work_folder(spark, "report")
    ).rows


def user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and mean rating from raw files."""
    return jobs.user_profile(
        spark,
        export_text_files(spark, data_dir, "rating_lines"),
        new_work_folder(spark, "report"),
    ).rows


def movie_quadrants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export movie profiles, then use them to assign movies to quadrants by popularity and mean rating."""
    movies_df = catalog.deduplicate_movies(read_table(spark, data_dir, "titles"))
    profiles_df = ratings.movie_profile(
        ratings.movie_totals(read_valid_ratings(spark, data_dir)), movies_df
    )
    profiles_path = export_tsv_files(profiles_df, layouts.MOVIE_PROFILE)
    return jobs.movie_quadrants(
        spark, profiles_path, new_work_folder(spark, "report")
    ).rows


def user_quadrants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export user profiles, then use them to assign users to quadrants by activity and mean rating."""
    profiles_path = export_tsv_files(
        ratings.user_profile(read_valid_ratings(spark, data_dir)), layouts.USER_PROFILE
    )
    return jobs.user_quadrants(
        spark, profiles_path, new_work_folder(spark, "report")
    ).rows


def rating_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery: interrupt the run after the profiles, restart it and return the sizes of all five reports."""
    paths = (
        export_text_files(spark, data_dir, "rating_lines"),
        export_title_files(spark, data_dir),
        new_work_folder(spark, "reports"),
    )

    def fail_after_profiles(report_name: str) -> None:
        if report_name == "movie_quadrants":
            raise InterruptedError(report_name)

    with suppress(InterruptedError):
        rating_reports(spark, *paths, before_publish=fail_after_profiles)
    return rating_reports(spark, *paths).rows
