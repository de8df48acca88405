"""Euclidean distances between two blocks of vectors, for use inside a task."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks carry these helpers with them, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A generous bound on the relative error of a squared distance that is computed from a matrix product.
DISTANCE_TOLERANCE = 1e-11
_PAIRS_PER_CHUNK = 2**19


def as_matrix(rows: pa.Table | pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    """One row of doubles per input row. A feature is a number or an array of numbers with a fixed length."""
    parts = []
    for name in features:
        column = rows.column(name)
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if isinstance(column, (pa.ListArray, pa.LargeListArray)):
            if len(column.value_lengths().unique()) > 1:
                raise ValueError(f"The arrays in {name} differ in length")
            column = column.flatten()
        parts.append(column.to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1))
    return np.hstack(parts, dtype=np.float64)


def chunk_slices(n_rows: int, n_targets: int) -> Iterator[slice]:
    """Slices of rows whose distances to all targets fit in a few megabytes."""
    step = max(16, _PAIRS_PER_CHUNK // n_targets)
    return (slice(start, start + step) for start in range(0, n_rows, step))


class TargetVectors:
    """A non-empty block of vectors to measure distances to."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._origin = np.median(vectors, axis=0)
        shifted = vectors - self._origin
        self._factors = np.vstack(
            [-2 * shifted.T, (shifted * shifted).sum(axis=1), np.ones(len(vectors))]
        )

    def estimate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All squared distances from one matrix product, and a column of margins.

        Each distance is off by less than its row's margin plus ``SLACK`` times its own size.
        """
        shifted = points - self._origin
        lengths = (shifted * shifted).sum(axis=1, keepdims=True)
        return (
            np.hstack([shifted, np.ones_like(lengths), lengths]) @ self._factors,
            DISTANCE_TOLERANCE * lengths,
        )

    def nearest(self, points: np.ndarray, k: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The positions and squared distances of each point's ``k`` nearest targets, ties going to the earlier one.

        The fast estimate only rules targets out. Those that remain are measured directly, so the answer is exact and
        a pair's distance does not depend on which other vectors share its block.
        """
        k = min(k, len(self.vectors))
        positions = np.empty((len(points), k), np.int64)
        distances = np.empty((len(points), k))
        for chunk in chunk_slices(len(points), len(self.vectors)):
            estimates, margin = self.estimate(points[chunk])
            ruled_out = (
                estimates
                > _kth_smallest_upper_bound(estimates, k) * (1 + 3 * DISTANCE_TOLERANCE)
                + 3 * margin
            )
            point, target = np.divmod(np.flatnonzero(~ruled_out), len(self.vectors))
            squared = np.square(points[chunk][point] - self.vectors[target]).sum(axis=1)
            chosen = np.searchsorted(point, np.arange(len(estimates)))[
                :, None
            ] + np.arange(k)
            if len(point) > len(estimates):
                chosen = np.lexsort((target, np.sqrt(squared), point))[chosen]
            positions[chunk], distances[chunk] = target[chosen], squared[chosen]
        return positions, distances

    def may_reach(self, points: np.ndarray, squared_reach: np.ndarray) -> np.ndarray:
        """A mask of the points that may have a target within their reach. Doubt always keeps a point in."""
        estimates, margin = self.estimate(points)
        return ~(
            estimates.min(axis=1)
            > squared_reach * (1 + 3 * DISTANCE_TOLERANCE) + 3 * margin[:, 0]
        )


def _kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Per row, a value that ``k`` entries do not exceed, and seldom more: the k-th lowest minimum of many groups."""
    n_groups = min(values.shape[1], 32 * k)
    groups = values[:, : values.shape[1] // n_groups * n_groups].reshape(
        len(values), -1, n_groups
    )
    return np.partition(groups.min(axis=1), k - 1, axis=1)[:, k - 1 : k]


def weighted_sums(
    groups: np.ndarray, n_groups: int, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """The weighted sum of each column of ``values`` per group."""
    return np.column_stack(
        [np.bincount(groups, weights * column, n_groups) for column in values.T]
    )
