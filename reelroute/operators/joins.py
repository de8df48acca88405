"""Skew-aware joins that keep tasks balanced when a join key accounts for a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    floor,
    lit,
    when,
)

from reelroute.operators import skew
from reelroute.session import shuffle_partitions
from reelroute.workspace import MeasuredFrame, measured_checkpoint, create_local_frame

# Approximate number of row comparisons in a join that cost as much as shuffling and sorting one row.
_PAIRS_PER_ROW = 10
# Approximate maximum size of the lookup partition that each task builds a hash table from.
_LOOKUP_BYTES_PER_TASK = 16 * 2**20


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    fact_count: str | None = None,
    allow_broadcast: bool = True,
) -> DataFrame:
    """Join a large ``facts`` table to a ``lookup`` with one or a few rows per key. ``how`` must be inner or left.

    The lookup is measured first and broadcast if small, which avoids shuffling the facts. Otherwise both sides are
    shuffled and hot keys are salted: their fact rows are spread across tasks and their lookup rows are replicated.
    ``fact_count`` names a lookup column with precomputed fact row counts per key, which saves a scan for hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is inner or left, not {how!r}")
    spark, keys = facts.sparkSession, list(keys)
    measured_lookup = (
        lookup if isinstance(lookup, MeasuredFrame) else measured_checkpoint(lookup)
    )
    if allow_broadcast and measured_lookup.fits_broadcast:
        return facts.join(broadcast(measured_lookup.frame), keys, how)

    lookup_df = measured_lookup.frame
    _require_equal_types(facts, lookup_df, keys)
    hot_keys = (
        skew.find_hot_keys(lookup_df, keys, fact_count)
        if fact_count
        else skew.find_hot_keys(facts, keys)
    )
    # A shuffle hash join with size-bounded lookup partitions is much cheaper than sorting the fact table.
    n_partitions = max(
        shuffle_partitions(spark),
        math.ceil(measured_lookup.n_bytes / _LOOKUP_BYTES_PER_TASK),
    )
    if not hot_keys:
        return facts.repartition(n_partitions, *keys).join(
            lookup_df.repartition(n_partitions, *keys).hint("shuffle_hash"), keys, how
        )
    tile_specs = [
        (key_hash, skew.salt_bucket_count(spark, n_rows), 1)
        for key_hash, n_rows in hot_keys.items()
    ]
    return _join_tiles(
        facts, lookup_df, keys, how, tile_specs, "shuffle_hash", n_partitions
    )


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Perform a many-to-many inner join on ``keys`` and filter the result by ``condition``.

    A key's cost is the product of its row counts on both sides, which Spark's built-in skew handling ignores.
    Skewed keys are split into tiles that run as separate tasks. Non-key column names must not overlap.
    """
    spark, keys = left.sparkSession, list(keys)
    skewed_keys = _find_skewed_keys(left, right, keys)
    if not skewed_keys:
        return left.join(right, keys).filter(condition)

    tile_specs = []
    for key_hash, n_left, n_right, cost in skewed_keys:
        n_tiles = skew.salt_bucket_count(spark, cost)
        # Square tiles minimize row replication.
        left_splits = min(
            n_tiles, math.ceil(math.sqrt(n_tiles * (n_left + 1) / (n_right + 1)))
        )
        tile_specs.append((key_hash, left_splits, math.ceil(n_tiles / left_splits)))
    return _join_tiles(left, right, keys, "inner", tile_specs).filter(condition)


def join_ranges(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    bounds: tuple[Column, Column],
    point: Column,
    max_range_length: int,
) -> DataFrame:
    """Range join ``ranges`` to ``points`` on ``keys``, where the integer ``point`` is within the inclusive ``bounds``.

    A range may span at most ``max_range_length`` integers. Non-skewed keys use an equi-join and a filter. For skewed
    keys, each range is decomposed into aligned power-of-two blocks (dyadic intervals), and each point is mapped to
    its enclosing block of every length. Joining on the block then produces only matching pairs. Both inputs are
    scanned several times, so materialize them first.
    """
    spark = ranges.sparkSession

    def join_and_filter(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, list(keys)).filter(point.between(*bounds))

    skewed_hashes = [row[0] for row in _find_skewed_keys(ranges, points, keys)]
    if not skewed_hashes:
        return join_and_filter(ranges, points)
    # A list that reaches the size limit may be truncated, so treat all keys as skewed in that case.
    is_skewed = (
        skew.key_hash(keys).isin(skewed_hashes)
        if len(skewed_hashes) < shuffle_partitions(spark)
        else lit(True)
    )

    def explode_block_lengths(df: DataFrame) -> DataFrame:
        lengths = lit([2**level for level in range(max_range_length.bit_length())])
        return df.filter(is_skewed).withColumn("_length", explode(lengths))

    # Within a range, only an unpaired first or last block is needed; longer blocks cover the rest.
    start_block = ceil(bounds[0] / col("_length"))
    end_block = floor((bounds[1] + 1) / col("_length"))
    boundary_blocks = array(
        when(start_block % 2 != 0, start_block), when(end_block % 2 != 0, end_block - 1)
    )
    range_blocks = (
        explode_block_lengths(ranges)
        .filter(start_block < end_block)
        .withColumn("_block", explode(boundary_blocks))
        .dropna(subset="_block")
    )
    point_blocks = explode_block_lengths(points).withColumn(
        "_block", floor(point / col("_length"))
    )
    skewed_matches = join_groups(
        range_blocks, point_blocks, [*keys, "_length", "_block"], lit(True)
    ).drop("_length", "_block")
    return skewed_matches.unionByName(
        join_and_filter(ranges.filter(~is_skewed), points.filter(~is_skewed))
    )


def split_skewed_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[tuple[DataFrame, DataFrame]]:
    """Split both sides of a join on ``keys`` into (left, right) pairs that can be processed independently.

    The first pair contains the non-skewed keys and is partitioned by key, so per-key operations need no further
    shuffle. Any keys too expensive for one task go in a second pair, which downstream steps must distribute.
    """
    skewed_hashes = [row[0] for row in _find_skewed_keys(left, right, keys)]
    is_skewed = skew.key_hash(keys).isin(skewed_hashes)
    n_partitions = shuffle_partitions(left.sparkSession)
    non_skewed = tuple(
        df.filter(~is_skewed).repartition(n_partitions, *keys) for df in (left, right)
    )
    return (
        [non_skewed, (left.filter(is_skewed), right.filter(is_skewed))]
        if skewed_hashes
        else [non_skewed]
    )


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Row]:
    """Return the hash, left and right row counts, and estimated cost of each key too expensive for one task."""
    _require_equal_types(left, right, keys)
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    key_counts = tagged_keys.groupBy(skew.key_hash(keys)).agg(
        count_if("is_left").alias("n_left"), count_if(~col("is_left")).alias("n_right")
    )
    cost = (
        col("n_left") / _PAIRS_PER_ROW * col("n_right") + col("n_left") + col("n_right")
    )
    return skew.collect_skewed_keys(key_counts.withColumn("work", cost), "work")


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    tile_specs: list[tuple],
    strategy: str = "merge",
    n_partitions: int | None = None,
) -> DataFrame:
    """Join with the keys in ``tile_specs`` split into tiles. Each spec is (key hash, left splits, right splits)."""
    layout_df = create_local_frame(
        left.sparkSession, tile_specs, "_key bigint, left_ways int, right_ways int"
    )
    key_hash = skew.key_hash(keys)
    tile_keys = [*keys, "_left_part", "_right_part"]
    # An explicit partition count prevents AQE from coalescing tiles that are small but expensive.
    left, right = (
        df.drop("_key").repartition(
            n_partitions or shuffle_partitions(df.sparkSession), *tile_keys
        )
        for df in skew.tile(
            left.withColumn("_key", key_hash),
            right.withColumn("_key", key_hash),
            layout_df,
            "_key",
        )
    )
    return left.join(right.hint(strategy), tile_keys, how).drop(
        "_left_part", "_right_part"
    )


def _require_equal_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if the join key types differ, since equal values would then hash to different partitions."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"Join key {key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )
