"""User-level and combined user and movie reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_format,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    make_date,
    map_from_arrays,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    struct,
    trunc,
    when,
    year,
)

from reelroute.functions.classes import (
    ACTIVE_USER_RATINGS,
    HIGH_MEAN,
    POPULAR_MOVIE_RATINGS,
)
from reelroute.operators.joins import join_lookup
from reelroute.operators.ranking import running_totals
from reelroute.operators.ratings import (
    RATING_COLUMNS,
    count_and_sum_aggs,
    mean_rating,
    merge_count_and_sum_aggs,
    totals,
    with_quadrant,
)
from reelroute.operators.skew import key_hash, find_hot_keys, input_shard
from reelroute.workspace import (
    MeasuredFrame,
    checkpoint,
    measured_checkpoint,
    create_local_frame,
)

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def rating_sequence(ratings: DataFrame) -> DataFrame:
    """Return each user's ratings with a sequence number and running mean, in order of date, movie and rating."""
    order_cols = ["rating_date", "movie_id", "rating"]
    sum_exprs = {"seq_no": lit(1), "stars_so_far": col("rating")}
    sums = running_totals(
        ratings.select(*RATING_COLUMNS), ["user_id"], order_cols, sum_exprs
    )
    return sums.select(
        "user_id",
        "seq_no",
        *order_cols,
        (col("stars_so_far") / col("seq_no")).alias("running_avg"),
    )


def movie_lists(ratings: DataFrame) -> DataFrame:
    """Build user profiles with a sorted list of the distinct movies rated.

    Movies are collected per user map-side, so ratings are shuffled once, as sets. Only hot users are pre-aggregated
    by movie, across all tasks, so the task that builds a hot user's list receives each movie once.
    """
    is_hot = key_hash(["user_id"]).isin(list(find_hot_keys(ratings, ["user_id"])))
    rating_rows = ratings.select(
        "user_id", "movie_id", lit(1).alias("n_ratings"), col("rating").alias("stars")
    )
    hot_user_totals = totals(ratings.filter(is_hot), "user_id", "movie_id").select(
        *rating_rows.columns
    )
    movies = collect_set("movie_id")
    # Null movie ids, if the caller kept any, count as one movie but are omitted from the list.
    n_movies = size(movies) + bool_or(col("movie_id").isNull()).cast("bigint")
    return (
        rating_rows.filter(~is_hot)
        .unionByName(hot_user_totals)
        .groupBy("user_id")
        .agg(
            *merge_count_and_sum_aggs(),
            n_movies.alias("n_movies"),
            sort_array(movies).alias("movie_ids"),
        )
        .select("user_id", "n_ratings", mean_rating(), "n_movies", "movie_ids")
    )


def quadrant_cross_matrix(
    ratings: DataFrame,
    user_min_count: int = ACTIVE_USER_RATINGS,
    movie_min_count: int = POPULAR_MOVIE_RATINGS,
    min_mean: float = HIGH_MEAN,
) -> DataFrame:
    """Compute rating count, distinct users, distinct movies and mean rating per (user quadrant, movie quadrant).

    Avoids distinct counts over raw ratings: each user profile stores a bitmask of the movie quadrants the user rated,
    and ratings are aggregated by movie and user quadrant. Users and movies are counted from those aggregates.
    """
    movies = _quadrant_lookup(
        totals(ratings, "movie_id"), "movie", movie_min_count, min_mean
    )
    joined = join_lookup(
        ratings.select("user_id", "movie_id", "rating"),
        movies,
        ["movie_id"],
        fact_count="n_ratings",
    )
    quadrant_mask = bit_or(expr("shiftleft(1, movie_quadrant)")).alias("rated")
    profiles = (
        joined.groupBy("user_id")
        .agg(*count_and_sum_aggs(), quadrant_mask)
        .select("*", mean_rating())
    )
    users = _quadrant_lookup(profiles, "user", user_min_count, min_mean, "rated")

    quadrant_cols = ["user_quadrant", "movie_quadrant"]
    user_counts = (
        users.frame.withColumn("movie_quadrant", explode(lit([1, 2, 3, 4])))
        .filter(bit_get("rated", "movie_quadrant") == 1)
        .groupBy(*quadrant_cols)
        .agg(count("*").alias("n_users"))
    )
    joined = join_lookup(
        ratings.select("user_id", "movie_id", "rating"),
        users,
        ["user_id"],
        fact_count="n_ratings",
    )
    return (
        totals(joined, "movie_id", "user_quadrant")
        .join(movies.frame.drop("n_ratings").hint("merge"), "movie_id")
        .groupBy(*quadrant_cols)
        .agg(*merge_count_and_sum_aggs(), count("*").alias("n_movies"))
        .join(broadcast(user_counts), quadrant_cols)
        .select(*quadrant_cols, "n_ratings", "n_users", "n_movies", mean_rating())
    )


def forecast_errors(ratings: DataFrame) -> DataFrame:
    """Compute RMSE and MAE on the latest year's ratings for baseline models trained on earlier years.

    The models are the global mean, the movie mean, the user mean, and both biases combined and clipped to the rating
    scale. Unseen movies and users fall back to the global mean. The result is empty if there are no earlier years.
    """
    latest_year = ratings.agg(year(F.max("rating_date"))).first()[0]
    is_test = col("rating_date") >= make_date(lit(latest_year), lit(1), lit(1))
    profiles = checkpoint(_movie_and_user_totals(ratings.filter(~is_test)))
    global_mean = profiles.agg(F.sum("stars") / F.sum("n_ratings")).first()[0]
    if global_mean is None:
        return create_local_frame(
            ratings.sparkSession,
            [],
            "model_name string, n_test bigint, rmse double, mae double",
        )

    test = ratings.filter(is_test).select("user_id", "movie_id", "rating")
    for kind in ("movie", "user"):
        test = _join_profile_column(
            test, profiles.filter(col("kind") == kind), kind, "avg_rating"
        )
    movie_mean, user_mean = (
        coalesce(f"{kind}_avg_rating", lit(global_mean)) for kind in ("movie", "user")
    )
    combined = least(greatest(movie_mean + user_mean - global_mean, lit(1.0)), lit(5.0))
    scores = []
    for name, prediction in {
        "overall": lit(global_mean),
        "movie": movie_mean,
        "user": user_mean,
        "both": combined,
    }.items():
        error = prediction - col("rating")
        scores.append(
            struct(
                lit(name).alias("model_name"),
                count("*").alias("n_test"),
                sqrt(avg(error * error)).alias("rmse"),
                avg(F.abs(error)).alias("mae"),
            )
        )
    return test.agg(array(*scores).alias("scores")).select(inline("scores"))


def approx_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users and movies per month, per year and overall.

    A single scan builds monthly sketches, which are merged for the longer periods.
    """
    sharded = ratings.withColumns(
        {"month": trunc("rating_date", "month"), "shard": input_shard()}
    )
    monthly = sharded.groupBy("month", "shard").agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        hll_sketch_agg("movie_id", _SKETCH_BITS).alias("movies"),
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("users")).alias("n_users"),
            hll_sketch_estimate(hll_union_agg("movies")).alias("n_movies"),
        )
    )


def approx_profile_quantiles(
    ratings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of rating count and mean for movies and for users, with rank error at most 1/accuracy."""
    metrics = ("n_ratings", "avg_rating")
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        percentile_approx(col(name).cast("double"), quantiles, accuracy).alias(name)
        for name in metrics
    )
    return (
        _movie_and_user_totals(ratings)
        .groupBy("kind")
        .agg(count("*").alias("n_profiles"), *estimates)
        .unpivot(["kind", "n_profiles"], list(metrics), "metric", "estimates")
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select("kind", "metric", "pct", "n_profiles", "estimate")
    )


def _movie_and_user_totals(ratings: DataFrame) -> DataFrame:
    """Compute totals per movie and per user in a single scan, keyed by ``kind`` and ``id``."""
    aggregated = ratings.groupingSets(
        [["movie_id"], ["user_id"]], "movie_id", "user_id"
    ).agg(*count_and_sum_aggs())
    return aggregated.select(
        when(col("user_id").isNull(), "movie").otherwise("user").alias("kind"),
        coalesce("movie_id", "user_id").alias("id"),
        "n_ratings",
        "stars",
        mean_rating(),
    )


def _quadrant_lookup(
    profiles: DataFrame, kind: str, min_count: int, min_mean: float, *extra_cols: str
) -> MeasuredFrame:
    """Checkpoint a lookup from ``<kind>_id`` to ``<kind>_quadrant``, with ``n_ratings`` for hot key detection."""
    classified = with_quadrant(profiles, min_count, min_mean).withColumnRenamed(
        "quadrant", f"{kind}_quadrant"
    )
    return measured_checkpoint(
        classified.select(f"{kind}_id", f"{kind}_quadrant", "n_ratings", *extra_cols)
    )


def _join_profile_column(
    ratings: DataFrame, profiles: DataFrame, kind: str, column: str
) -> DataFrame:
    """Add a profile column as ``<kind>_<column>``."""
    lookup = profiles.select(
        col("id").alias(f"{kind}_id"), col(column).alias(f"{kind}_{column}")
    )
    return join_lookup(ratings, lookup, [f"{kind}_id"], "left")
