"""Tables updated incrementally from batches of valid ratings. Merges are idempotent by batch ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from reelroute.operators.ratings import (
    count_and_sum_aggs,
    date_range_aggs,
    mean_rating,
    movie_totals,
    merge_count_and_sum_aggs,
    merge_date_range_aggs,
)
from reelroute.stores.commits import CommitTable
from reelroute.workspace import measured_checkpoint

_BATCH_PREFIX = "delivery-"


class MovieProfiles:
    """Per-movie rating aggregates. They are mergeable, so an update reads only the new batch and current profiles."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "movie_id bigint, n_ratings bigint, stars bigint, first_rated date, last_rated date, last_delivery int"
        self.table = CommitTable(spark, path, schema)

    def merged_deliveries(self) -> list[int]:
        return [
            int(name.removeprefix(_BATCH_PREFIX)) for name in self.table.commit_names()
        ]

    def merge(self, batch_id: int, ratings: DataFrame) -> bool:
        """Upsert the profiles of the movies in a batch. Return False if the batch was already merged."""
        return batch_id not in self.merged_deliveries() and self._merge_totals(
            batch_id, movie_totals(ratings)
        )

    def merge_backlog(self, ratings: DataFrame, batch_id_col: Column) -> list[int]:
        """Merge multiple batches sequentially in ascending ID order, scanning ``ratings`` only once.

        ``batch_id_col`` gives each rating's batch ID. Return the IDs of the newly merged batches.
        """
        pending_df = ratings.withColumn("delivery", batch_id_col).filter(
            ~col("delivery").isin(self.merged_deliveries())
        )
        totals_df = pending_df.groupBy("delivery", "movie_id").agg(
            *count_and_sum_aggs(), *date_range_aggs()
        )
        backlog = measured_checkpoint(totals_df, numbers=collect_set("delivery"))
        batch_ids = sorted(backlog.totals["numbers"])
        for batch_id in batch_ids:
            self._merge_totals(
                batch_id,
                backlog.frame.filter(col("delivery") == batch_id).drop("delivery"),
            )
        return batch_ids

    def read(self) -> DataFrame:
        profiles_df = self.table.current_rows()
        return profiles_df.select(
            "movie_id",
            "first_rated",
            "last_rated",
            "n_ratings",
            mean_rating(),
            "last_delivery",
        )

    def _merge_totals(self, batch_id: int, totals_df: DataFrame) -> bool:
        merged_df = (
            self.table.current_rows()
            .unionByName(totals_df.withColumn("last_delivery", lit(batch_id)))
            .groupBy("movie_id")
            .agg(
                *merge_count_and_sum_aggs(),
                *merge_date_range_aggs(),
                F.max("last_delivery").alias("last_delivery"),
            )
        )
        return self.table.commit_snapshot(f"{_BATCH_PREFIX}{batch_id}", merged_df)


class CurrentRatings:
    """The latest rating per user and movie by ``rating_date``. Ties go to the last received, then the highest rating.

    The table is as large as the ratings data, so it is merge-on-read: each merge writes only the deduplicated batch,
    and readers deduplicate across batches. It is compacted once a read spans more than ``compact_beyond`` commits.
    """

    def __init__(self, spark: SparkSession, path: str, compact_beyond: int = 8):
        self._compact_beyond = compact_beyond
        schema = "user_id bigint, movie_id bigint, rating int, rating_date date, received_date date"
        self.table = CommitTable(
            spark, path, schema, resolve=_latest_per_user_and_movie
        )

    def merge(self, batch_id: str, ratings: DataFrame) -> bool:
        """Upsert a batch by user and movie. Return False if the batch was already merged."""
        is_new = self.table.commit(
            f"{_BATCH_PREFIX}{batch_id}", _latest_per_user_and_movie(ratings)
        )
        self.table.compact(self._compact_beyond)
        return is_new

    def read(self) -> DataFrame:
        return self.table.current_rows()


def _latest_per_user_and_movie(ratings: DataFrame) -> DataFrame:
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(F.max(struct("rating_date", "received_date", "rating")).alias("latest"))
        .select(
            "user_id",
            "movie_id",
            "latest.rating",
            "latest.rating_date",
            "latest.received_date",
        )
    )
