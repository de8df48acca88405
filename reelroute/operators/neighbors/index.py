"""Euclidean nearest-neighbour search for any number of features and any query or training set size."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, xxhash64
from pyspark.sql.types import ArrayType, LongType, StructField

from reelroute.functions.distances import as_matrix
from reelroute.operators.joins import join_lookup
from reelroute.operators.neighbors import cells
from reelroute.operators.neighbors.blocks import (
    BlockSearch,
    BundleSearch,
    SearchMetrics,
    search_tiles,
    merge_neighbor_lists,
    tasks_for_pairs,
)
from reelroute.operators.ranking import top_k_per_group
from reelroute.session import search_block_rows, shuffle_partitions
from reelroute.workspace import MeasuredFrame, checkpoint, measured_checkpoint

# Spark sorts and compares arrays slowly, so vectors with array features are keyed by a 128-bit digest in these columns.
_DIGEST_COLUMNS = ("_digest_high", "_digest_low")


class NeighborIndex:
    """Index over training rows for k-nearest-neighbour search.

    ``features`` are numeric or fixed-length numeric array columns with no null or infinite values.
    Equidistant rows are ordered by the ``tie_break`` columns, the last of which should be a unique id.

    Two lossless optimizations run before any distances are computed. Training rows with identical features are pruned
    to the first ``k`` in tie-break order, since the rest can never be neighbours. Queries are deduplicated by feature
    vector: results carry the join key columns ``keys``, and :meth:`attach` joins them back to the query rows.
    ``work`` accumulates cost metrics for the partitioned searches.
    """

    def __init__(
        self,
        train: DataFrame,
        features: Sequence[str],
        tie_break: Sequence[str],
        k: int,
        layout: cells.SearchLayout = cells.SearchLayout(),
    ):
        self._layout, self.work = layout, SearchMetrics()
        has_arrays = any(
            isinstance(train.schema[name].dataType, ArrayType) for name in features
        )
        self.features = list(features)
        self.keys = list(_DIGEST_COLUMNS if has_arrays else features)
        self.k = k
        self._spark = train.sparkSession
        self._n_tie_break = len(tie_break)
        other_columns = [
            name for name in train.columns if name not in (*features, *tie_break)
        ]
        self._payload = [train.schema[name] for name in (*tie_break, *other_columns)]
        pruned = top_k_per_group(
            self.with_keys(train), self.keys, tie_break, k, "_place"
        )
        self._train = measured_checkpoint(pruned.select(*train.columns))

    def search(
        self, queries: DataFrame, broadcast: Collection[str] = ("train", "queries")
    ) -> DataFrame:
        """Find the exact nearest neighbours of each distinct, non-null query feature vector.

        The result contains the ``keys`` and ``neighbors``, an ascending array of structs holding ``distance`` and
        the training row's non-feature columns. It is empty if there are no training rows. A side is broadcast if it
        is listed in ``broadcast`` and fits in one block. Otherwise both sides are spatially partitioned, falling back
        to a coarse grid if spatial partitioning prunes too few pairs. All strategies return the same result.
        """
        vectors = self._distinct_vectors(queries)
        if not self._train.n_rows or (
            "train" in broadcast and self._is_one_block(self._train)
        ):
            return self._broadcasting_train(vectors)
        if "queries" in broadcast and self._is_one_block(vectors):
            search = self._block_search(vectors.frame)
            return self._broadcasting_queries(
                vectors.frame.toArrow(), self._train.frame, search
            )
        candidate_fraction = self._share_in_reach(vectors) if vectors.n_rows else 0
        if candidate_fraction > self._layout.most_pair_share:
            return self._in_grid(vectors)
        return self._partitioning_both(vectors, candidate_fraction)

    def search_approximately(
        self,
        queries: DataFrame,
        recall: float = 0.65,
        max_distance_ratio: float = 1.1,
        min_close_fraction: float = 0.99,
        depth: int = 8,
    ) -> DataFrame:
        """Approximate :meth:`search` by probing only each query's nearest cells. Reported distances are still exact.

        With many independent features, no cell can be safely pruned and an exact search scans them all. This method
        trains about as many cells as there are rows per cell, so the fraction of pairs compared falls as data grows.

        The probe count is tuned on the ``depth * k`` true neighbours of ``layout.trial_queries`` sampled queries. It
        is the smallest count that achieves ``recall`` at ``k`` and keeps at least ``min_close_fraction`` of the
        reported neighbours within ``max_distance_ratio`` times the distance of the true neighbour of the same rank.
        """
        vectors = self._distinct_vectors(queries)
        if not (self._train.n_rows and vectors.n_rows):
            return self.search(vectors.frame)
        n_probes = self._tune_cell_count(
            vectors, recall, max_distance_ratio, min_close_fraction, depth
        )
        width = self._fine_cells.bundle_width(vectors.n_rows, n_probes)
        routed = self._fine_cells.route(
            vectors.frame, cells.nearest_cells(n_probes, self.k), width
        )
        return merge_neighbor_lists(
            self._visit(self._fine_cells, routed), self.keys, self.k
        )

    def attach(
        self, queries: DataFrame, results: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join search results, or a derived DataFrame that retains the ``keys``, to the query rows."""
        return join_lookup(self.with_keys(queries), results, self.keys, how).drop(
            *_DIGEST_COLUMNS
        )

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add the ``keys`` columns by hashing the features, unless the features are already the join keys."""
        if self.keys == self.features:
            return df
        return df.withColumns(
            {name: xxhash64(lit(name), *self.features) for name in _DIGEST_COLUMNS}
        )

    @cached_property
    def _cells(self) -> cells.Cells:
        # Routing a query to a cell costs as much as thousands of distance computations, so smaller cells would not
        # help. Nor would more pivots than rows per cell, since every query is compared with every pivot.
        rows_per_cell = max(
            search_block_rows(self._spark) / 4, math.sqrt(self._train.n_rows)
        )
        pivots = cells.sample_pivots(
            self._train, self.features, rows_per_cell, self._layout
        )
        return cells.Cells(self._train, self.features, pivots, self._layout)

    @cached_property
    def _fine_cells(self) -> cells.Cells:
        pivots = cells.train_pivots(self._train, self.features, self._layout)
        return cells.Cells(self._train, self.features, pivots, self._layout)

    @cached_property
    def _shared_train(self) -> Broadcast:
        return self._spark.sparkContext.broadcast(self._train.frame.toArrow())

    def _distinct_vectors(self, queries: DataFrame) -> MeasuredFrame:
        return measured_checkpoint(
            self.with_keys(queries.select(*self.features).dropna().distinct())
        )

    def _is_one_block(self, side: MeasuredFrame) -> bool:
        return side.n_rows <= search_block_rows(self._spark) and side.fits_broadcast

    def _block_search(self, queries: DataFrame) -> BlockSearch:
        keys = [queries.schema[name] for name in self.keys]
        return BlockSearch(
            self.features, keys, self._payload, self._n_tie_break, self.k
        )

    def _visit(
        self,
        cell_index: cells.Cells,
        routed: cells.RoutedQueries,
        *passthrough_columns: str,
    ) -> DataFrame:
        keys = [
            routed.frame.schema[name] for name in (*self.keys, *passthrough_columns)
        ]
        search = BundleSearch(
            self.features, keys, self._payload, self._n_tie_break, self.k
        )
        return cell_index.visit(routed, search, self.work)

    def _spread(self, df: DataFrame, n_pairs: int) -> DataFrame:
        """Repartition ``df`` if it has too few partitions for ``n_pairs`` distance computations."""
        n_tasks = min(shuffle_partitions(self._spark), tasks_for_pairs(n_pairs))
        needs_repartition = n_tasks > 1 and df.rdd.getNumPartitions() < n_tasks
        return df.repartition(n_tasks, *self.features) if needs_repartition else df

    def _broadcasting_train(self, vectors: MeasuredFrame) -> DataFrame:
        train = self._shared_train
        search = self._block_search(vectors.frame)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search.compare(pa.table(batch), train.value).to_batches()

        partitioned = self._spread(vectors.frame, vectors.n_rows * self._train.n_rows)
        return partitioned.mapInArrow(search_batches, search.schema)

    def _broadcasting_queries(
        self, vectors: pa.Table, train: DataFrame, search: BlockSearch
    ) -> DataFrame:
        queries = self._spark.sparkContext.broadcast(vectors)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search.compare(queries.value, pa.table(batch)).to_batches()

        partitioned = self._spread(train, vectors.num_rows * self._train.n_rows)
        return merge_neighbor_lists(
            partitioned.mapInArrow(search_batches, search.schema), search.keys, search.k
        )

    def _partitioning_both(
        self, vectors: MeasuredFrame, candidate_fraction: float
    ) -> DataFrame:
        """Search each query's nearest cell, then any other cell within the radius of the k-th neighbour found there."""
        first_pass = self._cells.route(vectors.frame, cells.nearest_cells(1, self.k))
        local_neighbors = checkpoint(
            merge_neighbor_lists(
                self._visit(self._cells, first_pass), self.keys, self.k
            )
        )

        radii = local_neighbors.select(
            *self.keys, array_max("neighbors.distance").alias("_reach")
        )
        # The first pass uses one cell per bundle, so the bundle ids identify the visited cells.
        bounded = (
            first_pass.frame.withColumn("_visited", col("_visits._bundle"))
            .drop("_visits")
            .join(radii, self.keys)
        )
        width = self._cells.bundle_width(
            vectors.n_rows, candidate_fraction * len(self._cells.pivots.sizes)
        )
        second_pass = self._cells.route(bounded, cells.unvisited_cells_in_reach, width)
        in_radius = F.filter(
            "neighbors", lambda neighbor: neighbor["distance"] <= col("_reach")
        ).alias("neighbors")
        candidates = self._visit(self._cells, second_pass, "_reach").select(
            *self.keys, in_radius
        )
        return merge_neighbor_lists(
            local_neighbors.unionByName(candidates), self.keys, self.k
        )

    def _in_grid(self, vectors: MeasuredFrame) -> DataFrame:
        """Compare every query block with every training block, using the fewest blocks that keep all tasks busy."""
        sides = (vectors, self._train)
        n_pairs = vectors.n_rows * self._train.n_rows
        n_tasks = min(shuffle_partitions(self._spark), tasks_for_pairs(n_pairs))
        # Square tiles minimize row replication.
        block_bytes = min(
            self._layout.grid_block_bytes,
            math.sqrt(vectors.n_bytes * self._train.n_bytes / n_tasks),
        )
        shape = *(side.n_rows for side in sides), *(
            max(1, round(side.n_bytes / block_bytes)) for side in sides
        )
        queries, train = (side.frame.withColumn("_bundle", lit(0)) for side in sides)
        partial_results = search_tiles(
            queries, train, {0: shape}, n_pairs, self._block_search(queries), self.work
        )
        return merge_neighbor_lists(partial_results, self.keys, self.k)

    def _trial(
        self, vectors: MeasuredFrame, cell_index: cells.Cells, n_neighbors: int
    ) -> tuple[np.ndarray, ...]:
        """Return sampled query vectors with the distances and cell ids of their true neighbours."""
        sample = cells.sample_rows(vectors, self._layout.trial_queries)
        numbered = sample.append_column(
            "_number", pa.array(range(sample.num_rows), pa.int64())
        )
        keys = [StructField("_number", LongType())]
        payload = [*self._payload, cell_index.members.schema["_cell"]]
        search = BlockSearch(
            self.features, keys, payload, self._n_tie_break, n_neighbors
        )
        neighbors = self._broadcasting_queries(numbered, cell_index.members, search)
        exact = (
            neighbors.select("_number", "neighbors.distance", "neighbors._cell")
            .toArrow()
            .sort_by("_number")
        )
        return (
            as_matrix(sample, self.features),
            as_matrix(exact, ["distance"]),
            as_matrix(exact, ["_cell"]).astype(int),
        )

    def _share_in_reach(self, vectors: MeasuredFrame) -> float:
        """Estimate the fraction of query-training pairs that remain after cell pruning."""
        points, distances, _ = self._trial(vectors, self._cells, self.k)
        pivots = self._cells.pivots
        return (
            pivots.cells_within(points, distances[:, -1]) @ pivots.sizes
        ).mean() / self._train.n_rows

    def _tune_cell_count(
        self,
        vectors: MeasuredFrame,
        recall: float,
        max_distance_ratio: float,
        min_close_fraction: float,
        depth: int,
    ) -> int:
        points, distances, true_cells = self._trial(
            vectors, self._fine_cells, self.k * depth
        )
        cell_ranks = np.argsort(self._fine_cells.pivots.by_distance(points), axis=1) + 1
        probes_needed = np.take_along_axis(cell_ranks, true_cells, axis=1)
        exact = distances[:, : self.k]
        # Duplicates of a query share its cell and are always found, so counting them would inflate recall.
        mask = exact > 0

        def meets_targets(n_probes: int) -> bool:
            approx = np.sort(
                np.where(probes_needed <= n_probes, distances, np.inf), axis=1
            )[:, : self.k]
            n_true, n_close = (
                (approx <= limit)[mask].sum()
                for limit in (exact[:, -1:], max_distance_ratio * exact)
            )
            return (
                n_true >= recall * mask.sum()
                and n_close >= min_close_fraction * mask.sum()
            )

        return int(
            next(
                n_probes
                for n_probes in np.unique(probes_needed)
                if meets_targets(n_probes)
            )
        )
