"""Movie catalogue deduplication and coverage checks against the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, when


def deduplicate_movies(titles: DataFrame) -> DataFrame:
    """Keep the row with the maximum title per ``movie_id``, breaking ties by latest release year; nulls rank lowest.

    Duplicate ids must never fan out ratings in a join, and this selection is independent of row order.
    """
    return (
        titles.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.max(struct("title", "release_year")).alias("chosen"))
        .select("movie_id", "chosen.title", "chosen.release_year")
    )


def movie_titles(titles: DataFrame) -> DataFrame:
    """Return the maximum ``title`` per ``movie_id``, excluding movies without a title."""
    return (
        titles.dropna(subset=["movie_id", "title"])
        .groupBy("movie_id")
        .agg(F.max("title").alias("title"))
    )


def coverage_audit(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Return counts and a coverage status for every movie in the ratings or the catalogue.

    The status is the first that applies of missing (not in the catalogue), untitled, conflict (multiple distinct
    titles), unrated and ok.
    """
    rating_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    title_counts = (
        titles.filter(col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_title_rows"), count_distinct("title").alias("n_titles")
        )
    )
    status = (
        when(col("n_title_rows") == 0, "missing")
        .when(col("n_titles") == 0, "untitled")
        .when(col("n_titles") > 1, "conflict")
        .when(col("n_ratings") == 0, "unrated")
        .otherwise("ok")
    )
    counts = rating_counts.join(title_counts, "movie_id", "full").fillna(
        0, ["n_ratings", "n_title_rows", "n_titles"]
    )
    return counts.withColumn("status", status)
