"""Nearest-neighbour search between two large datasets, using Voronoi partitioning around sampled pivots.

Each training row is assigned to the cell of its nearest pivot. Cells are pruned with the triangle inequality, so a
query is shuffled only to those that may contain a neighbour (Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest
Neighbor Joins using MapReduce", VLDB 2012). Oversized cells are split into tiles to bound the size of each task.

When queries probe many cells each, consecutive cells are grouped into bundles. A query is then shuffled once per
bundle with a bitmask of the cells to probe, and produces one neighbour list per bundle.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, inline, lit, pmod, xxhash64
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from reelroute.functions.distances import (
    DISTANCE_TOLERANCE,
    TargetVectors,
    as_matrix,
    chunk_slices,
)
from reelroute.operators.clustering.fitting import fit_passes
from reelroute.operators.clustering.passes import Centroids, Points
from reelroute.operators.neighbors.blocks import (
    BundleSearch,
    SearchMetrics,
    search_tiles,
    list_offsets,
)
from reelroute.session import search_block_rows
from reelroute.workspace import MeasuredFrame, checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TILES_PER_CORE = 2


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for a search between two large datasets. They do not affect exact search results.

    The cell count ranges from ``fewest_cells`` to ``most_cells``. Pivots are broadcast and limited to ``pivot_bytes``;
    beyond that, cells grow and are split into more tiles. Approximate search refines the pivots with
    ``training_passes`` k-means iterations. An exact search on ``trial_queries`` queries estimates how effective the
    cells are. If an exact search would compare more than ``most_pair_share`` of all pairs, it falls back to a grid with
    blocks of ``grid_block_bytes``. That size also limits each bundle of cells and the query block compared with it.
    """

    fewest_cells: int = 16
    most_cells: int = 2**15
    pivot_bytes: int = 2**25
    training_passes: int = 3
    trial_queries: int = 256
    most_pair_share: float = 0.3
    grid_block_bytes: int = 2**27


class Pivots:
    """Pivot vectors with each cell's training row count and radius (the distance to its farthest row)."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, radii: np.ndarray):
        self.targets = TargetVectors(vectors)
        self.sizes = sizes
        self.radii = radii

    def by_distance(self, points: np.ndarray, n_cells: int | None = None) -> np.ndarray:
        """Return each point's ``n_cells`` nearest cells (all by default), sorted by ascending pivot distance."""
        estimates = self.targets.estimate(points)[0]
        n_cells = min(n_cells or len(self.sizes), len(self.sizes))
        nearest = np.argpartition(estimates, n_cells - 1, axis=1)[:, :n_cells]
        return np.take_along_axis(
            nearest,
            np.argsort(np.take_along_axis(estimates, nearest, axis=1), axis=1),
            axis=1,
        )

    def nearest_cells(
        self, points: np.ndarray, n_cells: int, min_rows: int
    ) -> np.ndarray:
        """Return a mask of each point's ``n_cells`` nearest cells, extended until they contain ``min_rows`` rows."""
        # Every cell contains at least one row, so min_rows cells always cover min_rows rows.
        sorted_cells = self.by_distance(points, max(n_cells, min_rows))
        preceding_rows = (
            np.cumsum(self.sizes[sorted_cells], axis=1) - self.sizes[sorted_cells]
        )
        mask = np.zeros((len(points), len(self.sizes)), bool)
        np.put_along_axis(
            mask,
            sorted_cells,
            (np.arange(sorted_cells.shape[1]) < n_cells) | (preceding_rows < min_rows),
            axis=1,
        )
        return mask

    def cells_within(self, points: np.ndarray, search_radius: np.ndarray) -> np.ndarray:
        """Return a mask of cells that may have a row within each point's ``search_radius``, keeping borderline ones."""
        nearest_pivot, nearest_sq_dist = self.targets.nearest(points)
        estimates, margin = self.targets.estimate(points)
        sq_dist_lower_bounds = np.maximum(
            estimates * (1 - 2 * DISTANCE_TOLERANCE) - margin, 0
        )
        estimates, margin = self.targets.estimate(
            self.targets.vectors[nearest_pivot[:, 0]]
        )
        inter_pivot_dists = np.sqrt(
            np.maximum(estimates * (1 + 2 * DISTANCE_TOLERANCE) + margin, 0)
        )

        search_radius = search_radius[:, None] * (1 + DISTANCE_TOLERANCE)
        radii = self.radii * (1 + DISTANCE_TOLERANCE)
        outside_ball = np.sqrt(sq_dist_lower_bounds) > search_radius + radii
        # A cell lies entirely beyond the bisecting hyperplane between its pivot and the point's nearest pivot.
        beyond_hyperplane = (
            sq_dist_lower_bounds
            - nearest_sq_dist * (1 + DISTANCE_TOLERANCE)
            - DISTANCE_TOLERANCE * radii**2
            > 2 * inter_pivot_dists * search_radius
        )
        return ~(outside_ball | beyond_hyperplane)


# Maps the pivots, a batch of queries and their vectors to a mask of the cells each query must probe.
Router = Callable[[Pivots, pa.RecordBatch, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class RoutedQueries:
    """Checkpointed queries whose ``_visits`` column lists the bundles of ``width`` consecutive cells to probe.

    Each entry has the ``_bundle`` ID, a ``_slots`` bitmask of selected cells, and their total row count ``_n_rows``.
    """

    frame: DataFrame
    width: int


class Cells:
    """A non-empty training set with a ``_cell`` column giving the index of each row's nearest pivot in ``vectors``."""

    def __init__(
        self,
        train: MeasuredFrame,
        features: Sequence[str],
        vectors: np.ndarray,
        layout: SearchLayout,
    ):
        self._spark = train.frame.sparkSession
        self._features = list(features)
        self._n_tiles = _TILES_PER_CORE * self._spark.sparkContext.defaultParallelism
        self._bundle_rows = max(
            1, layout.grid_block_bytes * train.n_rows // train.n_bytes
        )
        assigned_df = checkpoint(_with_cell(train.frame, self._features, vectors))
        sizes = np.zeros(len(vectors), np.int64)
        radii = np.zeros(len(vectors))
        for cell, size, radius in (
            assigned_df.groupBy("_cell").agg(count("*"), F.max("_radius")).collect()
        ):
            sizes[cell], radii[cell] = size, radius
        self.members = assigned_df.drop("_radius")
        self.pivots = Pivots(vectors, sizes, radii)
        self._shared_pivots = self._spark.sparkContext.broadcast(
            (vectors, sizes, radii)
        )

    def bundle_width(self, n_queries: int, cells_per_query: float) -> int:
        """Return the cells per bundle that minimize shuffled rows while bounding tile size and using every core."""
        n_train = int(self.pivots.sizes.sum())
        # Square tiles minimize row replication.
        n_square_bundles = math.isqrt(self._n_tiles * n_train // max(1, n_queries))
        n_bundles = max(
            math.ceil(n_train / self._bundle_rows), min(self._n_tiles, n_square_bundles)
        )
        n_query_blocks = max(
            math.ceil(n_queries / self._bundle_rows), self._n_tiles / n_bundles
        )
        if (
            n_queries * cells_per_query + n_train
            <= n_queries * n_bundles + n_train * n_query_blocks
        ):
            return 1
        return math.ceil(len(self.pivots.sizes) / n_bundles)

    def route(
        self, queries: DataFrame, router: Router, width: int = 1
    ) -> RoutedQueries:
        """Annotate each query with the non-empty cells that ``router`` selects, in bundles of ``width`` cells."""
        broadcast_pivots = self._shared_pivots
        features = self._features

        def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pivots = Pivots(*broadcast_pivots.value)
            for batch in batches:
                for chunk in chunk_slices(batch.num_rows, len(pivots.sizes)):
                    mask = router(
                        pivots, batch[chunk], as_matrix(batch[chunk], features)
                    ) & (pivots.sizes > 0)
                    yield batch[chunk].append_column(
                        "_visits", _visits(mask, pivots.sizes, width)
                    )

        probe_type = StructType.fromDDL("_bundle int, _slots binary, _n_rows bigint")
        schema = StructType(
            [*queries.schema, StructField("_visits", ArrayType(probe_type))]
        )
        return RoutedQueries(checkpoint(queries.mapInArrow(add_probes, schema)), width)

    def visit(
        self, routed: RoutedQueries, search: BundleSearch, metrics: SearchMetrics
    ) -> DataFrame:
        """Search each routed query's cells, returning one partial neighbour list per query and training block."""
        probes = routed.frame.select(
            *dict.fromkeys(search.keys + search.features), inline("_visits")
        )
        bundle_stats = (
            probes.groupBy("_bundle").agg(count("*"), F.sum("_n_rows")).collect()
        )
        block_rows = search_block_rows(self._spark)
        width = routed.width
        tile_specs = {}
        n_pairs = sum(row[2] for row in bundle_stats)
        max_rows = self._bundle_rows if width > 1 else block_rows
        for bundle, n_queries, bundle_pairs in bundle_stats:
            sizes = self.pivots.sizes[bundle * width : (bundle + 1) * width].tolist()
            train_splits = max(
                math.ceil(max(sizes) / block_rows), round(sum(sizes) / max_rows)
            )
            n_tiles = self._n_tiles * bundle_pairs / n_pairs if width > 1 else 1
            tile_specs[bundle] = (
                n_queries,
                sum(sizes),
                max(math.ceil(n_queries / max_rows), round(n_tiles / train_splits)),
                train_splits,
            )
        bundle_cols = {
            "_bundle": floor(col("_cell") / width).cast("int"),
            "_slot": col("_cell") % width,
        }
        bundled_train = self.members.withColumns(bundle_cols).drop("_cell")
        return search_tiles(
            probes.drop("_n_rows"), bundled_train, tile_specs, n_pairs, search, metrics
        )


def nearest_cells(n_cells: int, min_rows: int) -> Router:
    """Return a router that selects the ``n_cells`` nearest cells, or more if needed to cover ``min_rows`` rows."""
    return lambda pivots, rows, vectors: pivots.nearest_cells(
        vectors, n_cells, min_rows
    )


def unvisited_cells_in_reach(
    pivots: Pivots, rows: pa.RecordBatch, vectors: np.ndarray
) -> np.ndarray:
    """Route each query to cells not in ``_visited`` that may contain a row within its search radius ``_reach``."""
    mask = pivots.cells_within(vectors, rows.column("_reach").to_numpy())
    visited = rows.column("_visited")
    mask[
        np.repeat(np.arange(len(vectors)), visited.value_lengths().to_numpy()),
        visited.flatten().to_numpy(),
    ] = False
    return mask


def sample_pivots(
    train: MeasuredFrame,
    features: list[str],
    rows_per_cell: float,
    layout: SearchLayout,
) -> np.ndarray:
    """Sample training vectors as pivots for cells of about ``rows_per_cell`` rows, within the ``layout`` limits."""
    max_pivots = min(
        layout.most_cells, layout.pivot_bytes * train.n_rows // train.n_bytes
    )
    n_pivots = max(
        layout.fewest_cells, min(max_pivots, math.ceil(train.n_rows / rows_per_cell))
    )
    return np.unique(as_matrix(sample_rows(train, n_pivots), features), axis=0)


def train_pivots(
    train: MeasuredFrame, features: list[str], layout: SearchLayout
) -> np.ndarray:
    """Fit about sqrt(n) pivots with k-means over all n training rows to produce compact, balanced cells."""
    initial_centroids = Centroids.numbered(
        sample_pivots(train, features, math.sqrt(train.n_rows), layout)
    )
    last_pass = fit_passes(
        Points(train.frame, features),
        {0: initial_centroids},
        layout.training_passes + 1,
    )[0][-1]
    return last_pass.before.coordinates[last_pass.sizes > 0]


def sample_rows(rows: MeasuredFrame, n: int) -> pa.Table:
    """Collect the ``n`` rows with the lowest hash buckets. An oversampling pre-filter keeps the sort small."""
    hash_bucket = pmod(xxhash64(*rows.frame.columns), lit(rows.n_rows))
    return (
        rows.frame.filter(hash_bucket < 2 * n + 100)
        .orderBy(hash_bucket, *rows.frame.columns)
        .limit(n)
        .toArrow()
    )


def _visits(mask: np.ndarray, sizes: np.ndarray, width: int) -> pa.ListArray:
    """Encode each row of a cell mask as a list of probes, one per bundle of ``width`` cells with any selected."""
    padding = -len(sizes) % width
    bundled_mask = np.pad(mask, ((0, 0), (0, padding))).reshape(len(mask), -1, width)
    is_probed = bundled_mask.any(axis=2)
    bundle_ids = np.nonzero(is_probed)[1].astype(np.int32)
    slot_masks = bundled_mask[is_probed]
    bitmasks = pa.array(
        [bits.tobytes() for bits in np.packbits(slot_masks, axis=1)], pa.binary()
    )
    n_rows = (
        slot_masks * np.pad(sizes, (0, padding)).reshape(-1, width)[bundle_ids]
    ).sum(axis=1)
    probes = pa.StructArray.from_arrays(
        [bundle_ids, bitmasks, n_rows], ["_bundle", "_slots", "_n_rows"]
    )
    return pa.ListArray.from_arrays(list_offsets(is_probed), probes)


def _with_cell(train: DataFrame, features: list[str], pivots: np.ndarray) -> DataFrame:
    broadcast_pivots = train.sparkSession.sparkContext.broadcast(pivots)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = TargetVectors(broadcast_pivots.value)
        for batch in batches:
            cell_ids, sq_dists = targets.nearest(as_matrix(batch, features))
            assigned_batch = batch.append_column(
                "_cell", pa.array(cell_ids[:, 0], pa.int32())
            )
            yield assigned_batch.append_column(
                "_radius", pa.array(np.sqrt(sq_dists[:, 0]))
            )

    cell_fields = [
        StructField("_cell", IntegerType()),
        StructField("_radius", DoubleType()),
    ]
    return train.mapInArrow(assign_cells, StructType([*train.schema, *cell_fields]))
