"""Skew-aware ranking and running totals within groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from reelroute.operators import skew
from reelroute.workspace import checkpoint


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_column``.

    Spark keeps only ``k`` rows per group in each task before the shuffle, so a huge group costs no more than a small
    one. This only applies up to ``windowGroupLimitThreshold``; a larger ``k`` falls back to :func:`number_rows`.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return (
            number_rows(df, keys, order_by, rank_column)
            .filter(col(rank_column) <= k)
            .withColumn(rank_column, col(rank_column).cast("int"))
        )
    return df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(col(rank_column) <= k)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_column: str,
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    return running_totals(df, keys, order_by, {output_column: lit(1)})


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add cumulative sums within each group, up to and including the current row.

    ``values`` maps each output column name to the non-null expression to sum.

    Non-skewed groups use a window function. A hot key would send all its rows to one task, so its group is
    range-partitioned into slices instead; each slice is summed independently and offset by the total of the preceding
    slices. Without ``keys``, all rows form one group, which is always range-partitioned.
    """
    hot_keys = skew.find_hot_keys(df, keys)
    n_slices = skew.salt_bucket_count(df.sparkSession, sum(hot_keys.values()))
    if not keys:
        return _running_totals_by_slice(df, keys, order_by, values, n_slices)
    if not hot_keys:
        return _running_totals_by_window(df, keys, order_by, values)
    is_hot = skew.key_hash(keys).isin(list(hot_keys))
    non_skewed = _running_totals_by_window(df.filter(~is_hot), keys, order_by, values)
    return non_skewed.unionByName(
        _running_totals_by_slice(df.filter(is_hot), keys, order_by, values, n_slices)
    )


def _running_totals_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.sum(value).over(window) for name, value in values.items()}
    )


def _running_totals_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
    n_slices: int,
) -> DataFrame:
    # The input partition id breaks ties, so identical rows can be split too. The checkpoint pins the slice boundaries.
    sliced = checkpoint(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(n_slices, *keys, *order_by, "_source")
        .select(*df.columns, spark_partition_id().alias("_slice"))
    )
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = struct(*keys, "_slice")
    # Safe to broadcast: the row count is at most slices plus hot keys, both bounded by the number of partitions.
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            join_key.alias("_place"),
            *(
                F.sum(name).over(prior_slices).alias(f"_before_{name}")
                for name in values
            ),
        )
    )
    local_totals = _running_totals_by_window(
        sliced, [*keys, "_slice"], order_by, values
    )
    totals = (
        (col(name) + coalesce(f"_before_{name}", lit(0))).alias(name) for name in values
    )
    return local_totals.join(broadcast(offsets), join_key == col("_place")).select(
        *df.columns, *totals
    )
