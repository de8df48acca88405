"""Hot key detection and salting for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelroute.session import hot_key_rows, shuffle_partitions

# Expected number of sampled rows for a key at the hot key threshold. Sets the sampling fraction for size estimates.
_SAMPLES_PER_HOT_KEY = 2000


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns, including null keys. A collision only causes a non-skewed key to be treated as hot."""
    return xxhash64(lit(0), *keys)


def collect_skewed_keys(key_sizes: DataFrame, size_column: str) -> list[Row]:
    """Collect the rows of ``key_sizes`` (one per key) whose ``size_column``, in rows, exceeds the hot key threshold.

    Collects at most one row per shuffle partition, largest first: any further key is below the average partition size.
    """
    spark = key_sizes.sparkSession
    skewed_keys = key_sizes.filter(col(size_column) > hot_key_rows(spark))
    return (
        skewed_keys.orderBy(desc(size_column))
        .limit(shuffle_partitions(spark))
        .collect()
    )


def salt_bucket_count(spark: SparkSession, n_rows: float) -> int:
    """Return the number of salt buckets for ``n_rows``. Using several per task smooths out uneven hashing."""
    return 4 * min(
        shuffle_partitions(spark), max(1, math.ceil(n_rows / hot_key_rows(spark)))
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], count_column: str | None = None
) -> dict[int, float]:
    """Return a mapping from the hash of each hot key to its approximate row count.

    ``count_column`` holds precomputed row counts. Without it, counts are estimated from a sample to avoid shuffling
    every key. The counts only affect partitioning, so estimation errors do not change results.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_rows(df.sparkSession))
    source, size = (
        (df, F.sum(count_column))
        if count_column
        else (df.select(*keys).sample(fraction, seed=0), count("*") / fraction)
    )
    return dict(
        collect_skewed_keys(source.groupBy(key_hash(keys)).agg(size.alias("n")), "n")
    )


def input_shard(n_shards: int = 256) -> Column:
    """Derive a shard id from the input partition id, so sketches can be merged in two stages instead of in one task."""
    return pmod(spark_partition_id(), lit(n_shards))


def deterministic_salt(df: DataFrame, n_buckets: Column) -> Column:
    """Return a salt from 0 to ``n_buckets - 1`` for each row.

    The hash includes the input partition id so that duplicate rows are distributed too. Unlike a random salt, it does
    not depend on row order, so a retried task assigns every row to the same bucket.
    """
    hashable_columns = [
        name for name, data_type in df.dtypes if "map<" not in data_type
    ]
    salt = pmod(xxhash64(spark_partition_id(), *hashable_columns), n_buckets).cast(
        "int"
    )
    return when(n_buckets > 1, salt).otherwise(0)


def explode_salts(n_buckets: Column) -> Column:
    """Generate one row for each salt that :func:`deterministic_salt` can return."""
    return explode(sequence(lit(0), coalesce(n_buckets, lit(1)) - 1))


def tile(
    left: DataFrame, right: DataFrame, bucket_counts: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt and replicate both sides of a join so that each pair of rows with the same key lands in exactly one tile.

    ``bucket_counts`` holds ``left_ways`` and ``right_ways`` for the keys to salt; it is broadcast, so the caller must
    bound its size. Both sides are returned with the tile coordinates ``_left_part`` and ``_right_part``.
    """

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.join(broadcast(bucket_counts), key, "left")
            .withColumn(f"_{side}_part", deterministic_salt(df, col(f"{side}_ways")))
            .withColumn(f"_{other_side}_part", explode_salts(col(f"{other_side}_ways")))
            .select(*df.columns, "_left_part", "_right_part")
        )

    return salt_and_replicate(left, "left", "right"), salt_and_replicate(
        right, "right", "left"
    )
