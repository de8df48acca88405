"""The two distributed steps of k-means: assigning points to their nearest centroid and aggregating each cluster.

Centroids are small enough to ship with the tasks, so points are never shuffled and any number of centroid sets
share one scan. Small models are evaluated with JVM codegen and large ones with matrix multiplication.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import ArrayType, StructType

from reelroute.functions.distances import TargetVectors, as_matrix, weighted_sums

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The JVM does not compile very long methods, so cap the coordinates per set and in total for codegen.
_MAX_CODEGEN_PER_SET = 32
_MAX_CODEGEN_TOTAL = 2048

_ASSIGNMENT_SCHEMA = "config_id bigint, cluster_id bigint, squared_distance double"

# Maps (config_id, cluster_id) to (size, cost, *coordinate_sums) for each non-empty cluster.
_ClusterSums = dict[tuple[int, int], Sequence[float]]


@dataclass(frozen=True)
class Points:
    """Rows to cluster. Each feature is a non-null number or a fixed-length array of them.

    ``weight`` optionally names a column holding the number of identical points each row represents.
    """

    frame: DataFrame
    features: Sequence[str]
    weight: str | None = None

    def narrowed(self) -> Points:
        """Return the points with only their feature and weight columns."""
        columns = [*self.features, self.weight] if self.weight else list(self.features)
        return (
            self
            if self.frame.columns == columns
            else replace(self, frame=self.frame.select(*columns))
        )

    @contextmanager
    def cached(self) -> Iterator[Points]:
        """Cache the features on the executors across iterations. Lost partitions are recomputed from lineage."""
        projected = self.narrowed()
        if projected.frame.storageLevel.useMemory:
            yield projected
            return
        projected.frame.persist()
        try:
            yield projected
        finally:
            projected.frame.unpersist()


@dataclass(frozen=True, eq=False)
class Centroids:
    """One set of centroids: ascending cluster ids, and a row of coordinates for each."""

    ids: tuple[int, ...]
    coordinates: np.ndarray

    @classmethod
    def numbered(cls, coordinates: Sequence[Sequence[float]] | np.ndarray) -> Centroids:
        """Create centroids with sequential ids starting at 0, in the given order."""
        return cls(tuple(range(len(coordinates))), np.array(coordinates, dtype=float))

    def rows(self, *extra_columns: np.ndarray) -> list[tuple]:
        """Return one tuple per cluster with its id, its coordinates and its value from each extra column."""
        return list(
            zip(
                self.ids,
                *self.coordinates.T.tolist(),
                *(values.tolist() for values in extra_columns),
            )
        )


@dataclass(frozen=True, eq=False)
class Pass:
    """The result of one k-means iteration for one centroid set.

    ``sizes`` and ``costs`` hold the point count and sum of squared distances for each centroid in ``before``.
    ``after`` holds the cluster means; an empty cluster keeps its previous centroid.
    """

    before: Centroids
    after: Centroids
    sizes: np.ndarray
    costs: np.ndarray

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    @property
    def moved(self) -> np.ndarray:
        """The Euclidean distance each centroid moved."""
        return np.linalg.norm(self.after.coordinates - self.before.coordinates, axis=1)


def assign_clusters(points: Points, sets: Mapping[int, Centroids]) -> DataFrame:
    """Return one row per point and centroid set, adding ``config_id``, ``cluster_id`` and ``squared_distance``.

    Each point is assigned to its nearest centroid, with ties broken by lowest id. Supports streaming input.
    """
    sets = _drop_empty_sets(sets)
    if not sets:
        nulls = {
            field.name: lit(None).cast(field.dataType)
            for field in StructType.fromDDL(_ASSIGNMENT_SCHEMA)
        }
        return points.frame.withColumns(nulls).filter(lit(False))
    return (_assign_in_jvm if _can_use_codegen(points, sets) else _assign_by_matrix)(
        points, sets
    )


def run_pass(points: Points, sets: Mapping[int, Centroids]) -> dict[int, Pass]:
    """Run one k-means iteration for every centroid set, in a single Spark job that returns one row per cluster."""
    cluster_sums: _ClusterSums = {}
    if non_empty := _drop_empty_sets(sets):
        cluster_sums = (
            _sum_in_jvm if _can_use_codegen(points, non_empty) else _sum_by_matrix
        )(points.narrowed(), non_empty)

    def build_result(config_id: int, before: Centroids) -> Pass:
        means = before.coordinates.copy()
        sizes = np.zeros(len(before.ids), np.int64)
        costs = np.zeros(len(before.ids))
        for idx, cluster_id in enumerate(before.ids):
            if (config_id, cluster_id) in cluster_sums:
                sizes[idx], costs[idx], *coordinate_sums = cluster_sums[
                    config_id, cluster_id
                ]
                means[idx] = np.array(coordinate_sums) / sizes[idx]
        return Pass(before, Centroids(before.ids, means), sizes, costs)

    return {
        config_id: build_result(config_id, before) for config_id, before in sets.items()
    }


def _drop_empty_sets(sets: Mapping[int, Centroids]) -> dict[int, Centroids]:
    return {
        config_id: centroids for config_id, centroids in sets.items() if centroids.ids
    }


def _can_use_codegen(points: Points, sets: Mapping[int, Centroids]) -> bool:
    has_arrays = any(
        isinstance(points.frame.schema[name].dataType, ArrayType)
        for name in points.features
    )
    max_set_size = max(centroids.coordinates.size for centroids in sets.values())
    return (
        not has_arrays
        and max_set_size <= _MAX_CODEGEN_PER_SET
        and max_set_size * len(sets) <= _MAX_CODEGEN_TOTAL
    )


def _assign_in_jvm(points: Points, sets: Mapping[int, Centroids]) -> DataFrame:
    """Assign clusters in Spark SQL. Passing centroids as rows, not constants, lets iterations reuse compiled code."""
    indices = range(max(len(centroids.ids) for centroids in sets.values()))

    def build_struct_sql(config_id: int, centroids: Centroids) -> str:
        rows = centroids.rows()
        fields = [f"'config_id', {config_id}L"]
        for idx in indices:
            # Pad smaller sets with their first centroid. Ties always resolve to the original, not the padding.
            cluster_id, *coordinates = rows[idx if idx < len(rows) else 0]
            fields.append(f"'_id{idx}', {cluster_id}L")
            fields += (
                f"'_c{idx}_{axis}', double('{value!r}')"
                for axis, value in enumerate(coordinates)
            )
        return f"named_struct({', '.join(fields)})"

    def build_squared_distance_sql(idx: int) -> str:
        diffs = (
            f"(`{name}` - _c{idx}_{axis})" for axis, name in enumerate(points.features)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    when_clauses = " ".join(f"WHEN _d{idx} THEN _id{idx}" for idx in indices)
    return (
        points.frame.selectExpr(
            "*",
            f"inline(array({', '.join(build_struct_sql(*entry) for entry in sets.items())}))",
        )
        .selectExpr(
            "*", *(f"{build_squared_distance_sql(idx)} AS _d{idx}" for idx in indices)
        )
        .selectExpr(
            "*",
            f"least(_d0, {', '.join(f'_d{idx}' for idx in indices)}) AS squared_distance",
        )
        .selectExpr(
            *(f"`{name}`" for name in points.frame.columns),
            "config_id",
            f"CASE squared_distance {when_clauses} END AS cluster_id",
            "squared_distance",
        )
    )


def _sum_in_jvm(points: Points, sets: Mapping[int, Centroids]) -> _ClusterSums:
    weight = f"`{points.weight}`" if points.weight else "1"
    value_exprs = [
        "1",
        "squared_distance",
        *(f"double(`{name}`)" for name in points.features),
    ]
    sums = (expr(f"sum({value_expr} * {weight})") for value_expr in value_exprs)
    totals = _assign_in_jvm(points, sets).groupBy("config_id", "cluster_id").agg(*sums)
    return {row[:2]: row[2:] for row in totals.collect()}


def _assign_by_matrix(points: Points, sets: Mapping[int, Centroids]) -> DataFrame:
    features = points.features

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch, features)
            for config_id, centroids in sets.items():
                indices, sq_dists = TargetVectors(centroids.coordinates).nearest(
                    vectors
                )
                new_columns = [
                    np.full(len(vectors), config_id),
                    np.array(centroids.ids)[indices[:, 0]],
                    sq_dists[:, 0],
                ]
                names = [
                    *batch.schema.names,
                    "config_id",
                    "cluster_id",
                    "squared_distance",
                ]
                yield pa.record_batch([*batch.columns, *new_columns], names=names)

    return points.frame.mapInArrow(
        assign_partition,
        StructType([*points.frame.schema, *StructType.fromDDL(_ASSIGNMENT_SCHEMA)]),
    )


def _sum_by_matrix(points: Points, sets: Mapping[int, Centroids]) -> _ClusterSums:
    features, weight = points.features, points.weight
    n_sums = 2 + next(iter(sets.values())).coordinates.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {
            config_id: np.zeros((len(centroids.ids), n_sums))
            for config_id, centroids in sets.items()
        }
        for batch in batches:
            vectors = as_matrix(batch, features)
            ones = np.ones(batch.num_rows)
            weights = batch.column(weight).to_numpy() if weight else ones
            for config_id, centroids in sets.items():
                indices, sq_dists = TargetVectors(centroids.coordinates).nearest(
                    vectors
                )
                values = np.column_stack([ones, sq_dists, vectors])
                sums[config_id] += weighted_sums(
                    indices[:, 0], len(centroids.ids), weights, values
                )
        for config_id, centroids in sets.items():
            row_idx, sum_idx = np.nonzero(sums[config_id])
            keys = {
                "config_id": np.full(len(row_idx), config_id),
                "cluster_id": np.array(centroids.ids)[row_idx],
            }
            yield pa.record_batch(
                {**keys, "sum_no": sum_idx, "part": sums[config_id][row_idx, sum_idx]}
            )

    partial_sums = points.frame.mapInArrow(
        sum_partition, "config_id bigint, cluster_id bigint, sum_no bigint, part double"
    )
    totals = partial_sums.groupBy("config_id", "cluster_id", "sum_no").sum("part")
    cluster_sums: _ClusterSums = {}
    for config_id, cluster_id, sum_idx, total in totals.collect():
        cluster_sums.setdefault((config_id, cluster_id), np.zeros(n_sums))[
            sum_idx
        ] = total
    return cluster_sums
