"""Movie reports built from per-movie rating aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lit, try_divide

from reelroute.functions.classes import (
    HIGH_MEAN,
    POPULAR_MOVIE_RATINGS,
    quadrant,
    rating_class,
)
from reelroute.operators.joins import join_lookup
from reelroute.operators.ranking import top_k_per_group
from reelroute.operators.ratings import (
    mean_rating,
    merge_count_and_sum_aggs,
    totals,
    with_quadrant,
    yearly_totals,
)
from reelroute.workspace import checkpoint


def top_movies_per_year(
    ratings: DataFrame, catalog: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most rated movies per rating year, breaking ties by higher mean rating, then lower movie ID."""
    order_by = [desc("n_ratings"), desc("avg_rating"), "movie_id"]
    top_movies = top_k_per_group(
        yearly_totals(ratings), ["rating_year"], order_by, k, "movie_rank"
    )
    return top_movies.join(catalog, "movie_id", "left").select(
        "rating_year", "movie_rank", "movie_id", "title", "n_ratings", "avg_rating"
    )


def shared_title_gaps(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the per-movie and pooled mean ratings for movies that share a title and rating year."""
    totals_with_title = checkpoint(yearly_totals(ratings).join(catalog, "movie_id"))
    duplicate_titles = (
        totals_with_title.groupBy("title", "rating_year")
        .agg(
            count("*").alias("n_movies"),
            (F.sum("stars") / F.sum("n_ratings")).alias("pooled_avg"),
        )
        .filter(col("n_movies") > 1)
    )
    return join_lookup(
        totals_with_title,
        duplicate_titles,
        ["title", "rating_year"],
        fact_count="n_movies",
    ).select(
        "movie_id",
        "rating_year",
        "title",
        "n_movies",
        col("avg_rating").alias("movie_avg"),
        "pooled_avg",
    )


def yearly_trend(ratings: DataFrame) -> DataFrame:
    """Compare each movie's yearly mean rating and rating class with those of its previous rated year."""
    movie_window = Window.partitionBy("movie_id").orderBy("rating_year")
    mean = col("avg_rating")
    previous_mean = lag("avg_rating").over(movie_window)
    return yearly_totals(ratings).select(
        "movie_id",
        "rating_year",
        mean,
        rating_class(mean).alias("label"),
        lag("rating_year").over(movie_window).alias("previous_year"),
        rating_class(previous_mean).alias("previous_label"),
        (mean - previous_mean).alias("avg_change"),
    )


def quadrant_history(
    ratings: DataFrame,
    min_count: int = POPULAR_MOVIE_RATINGS,
    min_mean: float = HIGH_MEAN,
) -> DataFrame:
    """Return each movie's quadrant at the end of every year it was rated, based on its cumulative ratings."""
    movie_window = Window.partitionBy("movie_id").orderBy("rating_year")
    cumulative_count = F.sum("n_ratings").over(movie_window)
    return (
        yearly_totals(ratings)
        .select(
            "movie_id",
            "rating_year",
            cumulative_count.alias("n_to_date"),
            (F.sum("stars").over(movie_window) / cumulative_count).alias("avg_to_date"),
        )
        .withColumn(
            "quadrant",
            quadrant(col("n_to_date"), col("avg_to_date"), min_count, min_mean),
        )
        .withColumn("previous_quadrant", lag("quadrant").over(movie_window))
    )


def relative_quadrants(ratings: DataFrame) -> DataFrame:
    """Assign movie quadrants using the mean rating count per movie and the global mean rating as thresholds."""
    movie_totals = checkpoint(totals(ratings, "movie_id"))
    global_means = movie_totals.agg(
        try_divide(F.sum("n_ratings"), count("*")),
        try_divide(F.sum("stars"), F.sum("n_ratings")),
    )
    count_threshold, avg_threshold = (
        lit(threshold).cast("double") for threshold in global_means.first()
    )
    with_thresholds = movie_totals.drop("stars").withColumns(
        {"count_limit": count_threshold, "avg_limit": avg_threshold}
    )
    return with_quadrant(with_thresholds, count_threshold, avg_threshold)


def by_release_year(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the movie count, rating count and mean rating per release year (null if unknown) and rating year."""
    return (
        yearly_totals(ratings)
        .join(catalog, "movie_id", "left")
        .groupBy("release_year", "rating_year")
        .agg(count("*").alias("n_movies"), *merge_count_and_sum_aggs())
        .select("release_year", "rating_year", "n_movies", "n_ratings", mean_rating())
    )
