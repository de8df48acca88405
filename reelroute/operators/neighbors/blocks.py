"""Task-level nearest-neighbour search between a block of queries and a block of training rows."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, explode, sort_array
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from reelroute.functions.distances import TargetVectors, as_matrix, chunk_slices
from reelroute.operators import skew
from reelroute.operators.ranking import top_k_per_group
from reelroute.session import shuffle_partitions
from reelroute.workspace import create_local_frame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS_PER_TASK = 20_000_000
# Larger training blocks are searched in slices of this many rows, keeping a running top k.
_SLICE_ROWS = 8192


@dataclass
class SearchMetrics:
    """Cumulative cost of partitioned searches: distances computed and rows shuffled on both sides."""

    n_pairs: int = 0
    n_shuffled: int = 0


def tasks_for_pairs(n_pairs: int) -> int:
    """Return the target number of tasks for ``n_pairs`` distance computations."""
    return math.ceil(n_pairs / _PAIRS_PER_TASK)


class BlockSearch:
    """Finds each query's ``k`` nearest neighbours in one block of training rows.

    The output contains the query ``keys`` and ``neighbors``, a sorted array of structs with ``distance`` and the
    training rows' ``payload`` columns. The first ``n_tie_break`` payload columns break distance ties.
    """

    def __init__(
        self,
        features: Sequence[str],
        keys: Sequence[StructField],
        payload: Sequence[StructField],
        n_tie_break: int,
        k: int,
    ):
        self.features, self.k = list(features), k
        self.keys = [field.name for field in keys]
        self._payload = [field.name for field in payload]
        self._order = [(name, "ascending") for name in self._payload[:n_tie_break]]
        neighbor_type = StructType([StructField("distance", DoubleType()), *payload])
        self.schema = StructType(
            [*keys, StructField("neighbors", ArrayType(neighbor_type))]
        ).toNullable()
        self._arrow_schema = to_arrow_schema(self.schema)

    def compare(self, queries: pa.Table, train: pa.Table) -> pa.Table:
        if not queries.num_rows or not train.num_rows:
            return self._arrow_schema.empty_table()
        train = train.sort_by(self._order, null_placement="at_start")
        indices, sq_dists = self._nearest(queries, train)
        is_valid = indices < train.num_rows
        neighbor_rows = train.select(self._payload).take(indices[is_valid])

        list_type = self._arrow_schema.field("neighbors").type
        payload = [column.combine_chunks() for column in neighbor_rows.columns]
        neighbors = pa.StructArray.from_arrays(
            [np.sqrt(sq_dists[is_valid]), *payload], ["distance", *self._payload]
        )
        neighbor_lists = pa.ListArray.from_arrays(
            list_offsets(is_valid), neighbors.cast(list_type.value_type), type=list_type
        )
        return pa.Table.from_arrays(
            [*queries.select(self.keys).columns, neighbor_lists],
            schema=self._arrow_schema,
        )

    def _nearest(
        self, queries: pa.Table, train: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's neighbour indices and squared distances. An out-of-range index means no neighbour."""
        query_vectors = as_matrix(queries, self.features)
        indices = np.empty((len(query_vectors), 0), np.int64)
        sq_dists = np.empty((len(query_vectors), 0))
        for offset in range(0, train.num_rows, _SLICE_ROWS):
            candidates = TargetVectors(
                as_matrix(train.slice(offset, _SLICE_ROWS), self.features)
            ).nearest(query_vectors, self.k)
            indices, sq_dists = self._first_k(
                [indices, offset + candidates[0]], [sq_dists, candidates[1]]
            )
        return indices, sq_dists

    def _first_k(
        self, indices: Sequence[np.ndarray], sq_dists: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.hstack(indices)
        sq_dists = np.hstack(sq_dists)
        top_k = np.lexsort((indices, np.sqrt(sq_dists)))[:, : self.k]
        return np.take_along_axis(indices, top_k, 1), np.take_along_axis(
            sq_dists, top_k, 1
        )


class BundleSearch(BlockSearch):
    """Searches a block containing several cells, where each query probes only a subset of them.

    A training row's ``_slot`` is its cell index within the block. A query's ``_slots`` is a bitmask of cells to probe.
    """

    def _nearest(
        self, queries: pa.Table, train: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        query_vectors = as_matrix(queries, self.features)
        slots = train.column("_slot").to_numpy()
        bitmasks = np.frombuffer(
            b"".join(queries.column("_slots").to_pylist()), np.uint8
        ).reshape(len(query_vectors), -1)
        indices = np.full((len(query_vectors), self.k), train.num_rows)
        sq_dists = np.full((len(query_vectors), self.k), np.inf)
        for slot in np.unique(slots).tolist():
            query_idx = np.flatnonzero(bitmasks[:, slot // 8] & (128 >> slot % 8))
            cell_row_idx = np.flatnonzero(slots == slot)
            for train_idx in np.array_split(
                cell_row_idx, math.ceil(len(cell_row_idx) / _SLICE_ROWS)
            ):
                targets = TargetVectors(as_matrix(train.take(train_idx), self.features))
                for chunk in chunk_slices(
                    len(query_idx), max(len(train_idx), query_vectors.shape[1])
                ):
                    active_idx = query_idx[chunk]
                    # Once a query has k candidates, most cells cannot improve on them and can be pruned.
                    if np.isfinite(sq_dists[active_idx, -1]).any():
                        active_idx = active_idx[
                            targets.may_reach(
                                query_vectors[active_idx], sq_dists[active_idx, -1]
                            )
                        ]
                    candidates = targets.nearest(query_vectors[active_idx], self.k)
                    merged = self._first_k(
                        [indices[active_idx], train_idx[candidates[0]]],
                        [sq_dists[active_idx], candidates[1]],
                    )
                    indices[active_idx], sq_dists[active_idx] = merged
        return indices, sq_dists


def list_offsets(mask: np.ndarray) -> np.ndarray:
    """Return Arrow list offsets for ``mask``, with one list per row and one element per true entry."""
    return np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)


def search_tiles(
    queries: DataFrame,
    train: DataFrame,
    tile_specs: Mapping[int, tuple],
    n_pairs: int,
    search: BlockSearch,
    metrics: SearchMetrics,
) -> DataFrame:
    """Search each query's ``_bundle``, returning one partial neighbour list per query and training block.

    ``tile_specs`` maps each bundle to (query count, training row count, query splits, training splits).
    ``n_pairs`` is the number of distances the search computes.
    """
    spark = queries.sparkSession
    metrics.n_pairs += n_pairs
    metrics.n_shuffled += sum(
        n_queries * train_splits + n_train * query_splits
        for n_queries, n_train, query_splits, train_splits in tile_specs.values()
    )
    layout_rows, n_tiles = [], 0
    for bundle, (_, _, query_splits, train_splits) in sorted(tile_specs.items()):
        layout_rows.append((bundle, query_splits, train_splits, n_tiles))
        n_tiles += query_splits * train_splits
    layout_df = create_local_frame(
        spark,
        layout_rows,
        "_bundle int, left_ways int, right_ways int, _first_tile int",
    )
    # Re-alias the columns to avoid ambiguous references, since both sides may derive from the same table.
    probed_train = train.toDF(*train.columns).join(
        broadcast(layout_df), "_bundle", "left_semi"
    )
    # Tiles are few and expensive, so assign them round-robin. Hash partitioning would distribute them unevenly.
    n_partitions = max(
        1, min(n_tiles, 1 + tasks_for_pairs(n_pairs), 4 * shuffle_partitions(spark))
    )
    tile_id = (
        col("_first_tile") + col("_left_part") * col("right_ways") + col("_right_part")
    )
    query_tiles, train_tiles = (
        df.join(broadcast(layout_df), "_bundle")
        .withColumn("_tile", tile_id)
        .drop(*layout_df.columns, "_left_part", "_right_part")
        .repartitionById(n_partitions, "_tile")
        .groupBy("_tile")
        for df in skew.tile(queries, probed_train, layout_df, "_bundle")
    )
    return query_tiles.cogroup(train_tiles).applyInArrow(
        lambda q, t: search.compare(q, t), search.schema
    )


def merge_neighbor_lists(
    partial_results: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Merge each query's per-block ``neighbors`` lists into a single list of the ``k`` nearest."""
    candidates = partial_results.select(*keys, explode("neighbors").alias("neighbor"))
    top_k = top_k_per_group(candidates, keys, ["neighbor"], k)
    return top_k.groupBy(*keys).agg(
        sort_array(collect_list("neighbor")).alias("neighbors")
    )
