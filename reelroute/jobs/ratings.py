"""Jobs that each produce one rating report. Output paths must not already exist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from reelroute.functions.classes import (
    ACTIVE_USER_RATINGS,
    HIGH_MEAN,
    POPULAR_MOVIE_RATINGS,
)
from reelroute.jobs.result import JobResult
from reelroute.operators import catalog, ratings
from reelroute.sources import folders, layouts, raw
from reelroute.sources.delimited import read_tsv, write_tsv
from reelroute.sources.lines import ValidLines, read_lines, read_located_lines
from reelroute.sources.raw import TITLE_ENCODING
from reelroute.stores.titles import KEY_PREFIX, TitleLookup
from reelroute.workspace import checkpoint


def read_rating_files(spark: SparkSession, path: str) -> ValidLines:
    """Parse raw rating files and return the valid lines."""
    return ValidLines(raw.parse_ratings(read_lines(spark, path)), "rating")


def read_title_files(
    spark: SparkSession, path: str, encoding: str, short_titles: bool = False
) -> ValidLines:
    """Parse raw title files and return the valid lines. ``short_titles`` truncates each title at its first comma."""
    parsed = raw.parse_titles(read_located_lines(spark, path), encoding)
    return ValidLines(
        parsed.withColumn("title", col("short_title")) if short_titles else parsed,
        "title",
    )


def yearly_average(
    spark: SparkSession,
    titles_path: str,
    ratings_path: str,
    output: str,
    encoding: str = TITLE_ENCODING,
    short_titles: bool = False,
) -> JobResult:
    """Write each movie's mean rating per rating year, as title, year and mean."""
    titles = read_title_files(spark, titles_path, encoding, short_titles)
    rating_lines = read_rating_files(spark, ratings_path)
    averages = ratings.yearly_average(
        ratings.yearly_totals(rating_lines.rows), catalog.movie_titles(titles.rows)
    )
    return _write_report(
        averages, output, layouts.YEARLY_AVERAGE, [titles, rating_lines]
    )


def yearly_average_by_title(
    spark: SparkSession,
    titles_path: str,
    ratings_path: str,
    output: str,
    encoding: str = TITLE_ENCODING,
    short_titles: bool = False,
) -> JobResult:
    """Write the mean rating per title and rating year to sorted files, combining movies that share a title."""
    titles = read_title_files(spark, titles_path, encoding, short_titles)
    rating_lines = read_rating_files(spark, ratings_path)
    averages = ratings.yearly_average_by_title(
        ratings.yearly_totals(rating_lines.rows), catalog.movie_titles(titles.rows)
    )
    return _write_report(
        averages,
        output,
        layouts.YEARLY_AVERAGE,
        [titles, rating_lines],
        sort_by=["title", "rating_year"],
    )


def load_titles(
    spark: SparkSession,
    titles_path: str,
    table: str,
    encoding: str = TITLE_ENCODING,
    short_titles: bool = False,
) -> JobResult:
    """Upsert raw title files into the lookup table as a new version, keeping the last line for each key."""
    titles = read_title_files(spark, titles_path, encoding, short_titles)
    lookup = TitleLookup(spark, table)
    version = lookup.upsert(
        titles.rows.groupBy("movie_id").agg(max_by("title", "position").alias("title"))
    )
    return JobResult(
        lookup.scan().drop("version"), {**titles.counters(), "version": version}
    )


def yearly_average_from_lookup(
    spark: SparkSession,
    table: str,
    ratings_path: str,
    output: str,
    prefix: str = KEY_PREFIX,
) -> JobResult:
    """Write each movie's mean rating per rating year, using titles from the lookup table."""
    lookup = TitleLookup(spark, table)
    rating_lines = read_rating_files(spark, ratings_path)
    if not lookup.table.commit_names():
        raise FileNotFoundError(f"No titles have been loaded into {table}")
    averages = ratings.yearly_average(
        ratings.yearly_totals(rating_lines.rows), lookup.scan(prefix).drop("version")
    )
    return _write_report(averages, output, layouts.YEARLY_AVERAGE, [rating_lines])


def movie_profile(
    spark: SparkSession,
    ratings_path: str,
    titles_path: str,
    output: str,
    encoding: str = TITLE_ENCODING,
    short_titles: bool = False,
) -> JobResult:
    """Write each rated movie's id, first and last rating date, release year, count, mean and title."""
    titles = read_title_files(spark, titles_path, encoding, short_titles)
    rating_lines = read_rating_files(spark, ratings_path)
    profiles = ratings.movie_profile(
        ratings.movie_totals(rating_lines.rows), catalog.deduplicate_movies(titles.rows)
    )
    return _write_report(
        profiles, output, layouts.MOVIE_PROFILE, [titles, rating_lines]
    )


def user_profile(spark: SparkSession, ratings_path: str, output: str) -> JobResult:
    """Write each user's id, number of ratings and mean rating."""
    rating_lines = read_rating_files(spark, ratings_path)
    return _write_report(
        ratings.user_profile(rating_lines.rows),
        output,
        layouts.USER_PROFILE,
        [rating_lines],
    )


def movie_quadrants(
    spark: SparkSession,
    profiles_path: str,
    output: str,
    min_count: int = POPULAR_MOVIE_RATINGS,
    min_mean: float = HIGH_MEAN,
) -> JobResult:
    """Classify saved movie profiles into quadrants, and write quadrant, id and title."""
    quadrants = ratings.movie_quadrants(
        read_tsv(spark, profiles_path, layouts.MOVIE_PROFILE), min_count, min_mean
    )
    write_tsv(quadrants, output, layouts.MOVIE_QUADRANTS)
    return JobResult(quadrants)


def user_quadrants(
    spark: SparkSession,
    profiles_path: str,
    output: str,
    min_count: int = ACTIVE_USER_RATINGS,
    min_mean: float = HIGH_MEAN,
) -> JobResult:
    """Classify saved user profiles into quadrants, and write quadrant and id."""
    quadrants = ratings.user_quadrants(
        read_tsv(spark, profiles_path, layouts.USER_PROFILE), min_count, min_mean
    )
    write_tsv(quadrants, output, layouts.USER_QUADRANTS)
    return JobResult(quadrants)


def _write_report(
    df: DataFrame,
    output: str,
    schema: str,
    inputs: Sequence[ValidLines],
    sort_by: Sequence[str] = (),
) -> JobResult:
    """Write a report as TSV, checkpointing it so the caller can reuse the rows without reparsing the raw files."""
    folders.require_absent(df.sparkSession, output)
    df = checkpoint(df)
    write_tsv(df, output, schema, sort_by)
    return JobResult(
        df,
        {name: count for lines in inputs for name, count in lines.counters().items()},
    )
