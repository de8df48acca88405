"""Streaming jobs for ratings and title changes. Invalid ratings are filtered out."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    lit,
    trunc,
    unix_date,
)

from reelroute.functions.classes import ACTIVE_USER_RATINGS, HIGH_MEAN
from reelroute.operators import ratings
from reelroute.session import broadcast_limit, shuffle_partitions
from reelroute.stores.commits import CommitTable
from reelroute.stores.titles import TitleLookup, title_writes
from reelroute.streaming.table_stream import (
    COMPACT_BEYOND,
    TableStream,
    batch_name,
    upsert_stream,
)
from reelroute.workspace import measured_checkpoint, create_local_frame

# Estimated size of a rating in a hash table, and the number of ratings one task can join without spilling.
_HASHED_RATING_BYTES = 128
_RATINGS_PER_TASK = 500_000


def yearly_average(stream: DataFrame, catalog_df: DataFrame, path: str) -> TableStream:
    """Maintain the mean rating per catalog movie and year. Only aggregates changed by a batch are joined to titles."""
    catalog_checkpoint = measured_checkpoint(catalog_df)
    titles_df = (
        broadcast(catalog_checkpoint.frame)
        if catalog_checkpoint.fits_broadcast
        else catalog_checkpoint.frame.hint("merge")
    )
    averages_df = ratings.yearly_average(
        ratings.yearly_totals(ratings.valid_ratings(stream)), titles_df
    )
    keys = ["movie_id", "rating_year"]
    return upsert_stream(
        averages_df.select(*keys, "title", "n_ratings", "avg_rating"), path, keys
    )


def user_quadrants(
    stream: DataFrame,
    path: str,
    min_count: int = ACTIVE_USER_RATINGS,
    min_mean: float = HIGH_MEAN,
) -> TableStream:
    """Maintain each user's profile and quadrant."""
    profiles_df = ratings.user_profile(ratings.valid_ratings(stream))
    return upsert_stream(
        ratings.with_quadrant(profiles_df, min_count, min_mean), path, ["user_id"]
    )


def monthly_volume(
    stream: DataFrame, path: str, late_after_days: int = 1
) -> TableStream:
    """Maintain each month's rating count, mean rating, late-arrival count and maximum arrival lag."""
    lag_days = datediff("received_date", "rating_date")
    monthly_df = (
        ratings.valid_ratings(stream)
        .groupBy(trunc("rating_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("avg_rating"),
            count_if(lag_days > late_after_days).alias("n_late"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )
    return upsert_stream(monthly_df, path, ["month_start"])


def distinct_ratings(stream: DataFrame, path: str) -> TableStream:
    """Append deduplicated ratings, regardless of how often or how late duplicates arrive.

    The query needs no state store: each batch is deduplicated by joining it against the ratings already in the table
    for the same dates.
    """
    valid_df = ratings.valid_ratings(stream).select(*ratings.RATING_COLUMNS)
    table = CommitTable(
        stream.sparkSession, path, valid_df.schema, sort_by=["rating_date"]
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_name(batch_id), _new_ratings(batch_df, table.stored_rows()))
        if batch_id and batch_id % COMPACT_BEYOND == 0:
            # Each batch opens every commit, but compaction is only worth a full rewrite when the commits are small.
            table.compact(
                max(COMPACT_BEYOND, table.stored_rows().count() // _RATINGS_PER_TASK)
            )

    return TableStream(valid_df, table, commit_batch)


def apply_title_changes(
    stream: DataFrame, initial_titles: DataFrame, path: str
) -> TableStream:
    """Upsert ``movie_id``, ``title`` and ``version`` rows into the lookup table, with ``initial_titles`` as version 0.

    Readers resolve each key to its highest version, so a late-arriving older load never overwrites newer data.
    """
    lookup = TitleLookup(stream.sparkSession, path)
    lookup.upsert(initial_titles, version=0)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookup.table.commit(batch_name(batch_id), title_writes(batch_df))
        lookup.table.compact(COMPACT_BEYOND)

    return TableStream(
        stream, lookup.table, commit_batch, keys=["row_key"], order=["version", "title"]
    )


def _new_ratings(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the distinct ratings in ``batch_df`` that are not already in ``stored_df``."""
    spark = batch_df.sparkSession
    join_keys = batch_df.columns
    epoch_day = unix_date("rating_date")
    # Distinct dates are few enough to collect. Filtering on their range lets the scan skip Parquet pages outside it.
    daily_counts = dict(batch_df.groupBy(epoch_day).count().collect())
    if not daily_counts:
        return batch_df
    date_bounds = (
        date_from_unix_date(lit(bound_fn(daily_counts))) for bound_fn in (min, max)
    )
    days_df = broadcast(create_local_frame(spark, zip(daily_counts), "day int"))
    existing_df = stored_df.filter(col("rating_date").between(*date_bounds)).join(
        days_df, epoch_day == col("day"), "left_semi"
    )

    n_rows = sum(daily_counts.values())
    n_cores = spark.sparkContext.defaultParallelism
    # Duplicates share a date, so a hot key can only overload a task if some date exceeds the per-task limit.
    may_be_skewed = max(daily_counts.values()) > _RATINGS_PER_TASK
    incoming_df = _deduplicate_within_blocks(batch_df) if may_be_skewed else batch_df
    if n_rows * _HASHED_RATING_BYTES <= broadcast_limit(spark):
        n_partitions = max(n_cores, math.ceil(n_rows / _RATINGS_PER_TASK))
        duplicates_df = existing_df.join(
            broadcast(batch_df), join_keys, "left_semi"
        ).withColumn("is_new", lit(False))
        combined_df = (
            incoming_df.withColumn("is_new", lit(True))
            .unionByName(duplicates_df)
            .repartition(n_partitions, *join_keys)
        )
        return (
            combined_df.groupBy(*join_keys)
            .agg(bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )

    # Each task hashes its batch partition twice: once to deduplicate and once to join. Stored ratings are the probe
    # side, so they need not be counted first. This requires an outer join, as an anti join can only build on the right.
    n_partitions = max(
        n_cores, shuffle_partitions(spark), math.ceil(2 * n_rows / _RATINGS_PER_TASK)
    )
    flagged_df = existing_df.repartition(n_partitions, *join_keys).withColumn(
        "is_stored", lit(True)
    )
    joined_df = (
        incoming_df.repartition(n_partitions, *join_keys)
        .distinct()
        .hint("shuffle_hash")
        .join(flagged_df, join_keys, "left")
    )
    return joined_df.filter(col("is_stored").isNull()).drop("is_stored")


def _deduplicate_within_blocks(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch to reduce skew, since all duplicates of a rating shuffle to one task."""

    def deduplicate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
