"""Reproducible synthetic points for clustering runs of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

_ROWS_PER_TASK = 4_000_000
# Number of discrete rating values. Small enough that adding the minimum rating cannot round up to the upper bound.
_RATING_STEPS = 2**48


def synthetic_points(
    spark: SparkSession,
    n_points: int,
    seed: int,
    years: tuple[int, int] = (1996, 2007),
    ratings: tuple[float, float] = (1.0, 5.0),
) -> DataFrame:
    """Generate points titled ``Movie<id>``, uniform over ``years`` (inclusive) and ``ratings`` (upper bound excluded).

    Each value is derived from a hash of the seed and the row id, so the output does not depend on partitioning.
    """
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_points / _ROWS_PER_TASK)
    )

    def random_int(name: str, upper_bound: int):
        return pmod(
            xxhash64(lit(name), lit(seed).cast("bigint"), "id"), lit(upper_bound)
        )

    return spark.range(n_points, numPartitions=n_partitions).select(
        col("id").alias("point_id"),
        concat(lit("Movie"), col("id").cast("string")).alias("title"),
        (years[0] + random_int("year", years[1] - years[0] + 1))
        .cast("int")
        .alias("rating_year"),
        (
            ratings[0]
            + random_int("rating", _RATING_STEPS)
            * ((ratings[1] - ratings[0]) / _RATING_STEPS)
        ).alias("avg_rating"),
    )
