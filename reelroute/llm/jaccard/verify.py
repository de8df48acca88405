"""Exact Jaccard verification within each candidate group, computed from the texts in tiles of bounded size."""

from __future__ import annotations

from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reelroute.llm import arrays
from reelroute.llm.components import spanning_links
from reelroute.llm.jaccard.segments import SegmentScheme
from reelroute.session import shuffle_partitions
from reelroute.workspace import ScratchSpace

# Each set counts as at least this many shingles, which bounds the number of sets per tile.
_MIN_WEIGHT = 256
_MATRIX_CELLS = 2**21

# Pairs to return: all, those meeting the threshold, or only enough of those to preserve connectivity (null similarity).
KeepMode = Literal["all", "similar", "spanning"]


def compare(
    members: DataFrame,
    sets: DataFrame,
    scheme: SegmentScheme,
    tile_shingles: int,
    scratch: ScratchSpace,
    keep: KeepMode,
) -> DataFrame:
    """Materialize the ``(a, b, similarity)`` pairs selected by ``keep``, for active ``a`` and any ``b`` in its group.

    ``members`` has columns ``(leader, set_id, active)`` and ``sets`` has ``(set_id, n_shingles, text)``. Each tile
    compares a block of active sets with a block of all the group's sets, each of about ``tile_shingles`` shingles.
    """
    weight = greatest("n_shingles", lit(_MIN_WEIGHT))
    grid_sizes = (
        members.join(sets.select("set_id", "n_shingles"), "set_id")
        .groupBy("leader")
        .agg(
            ceil(F.sum(when(col("active"), weight)) / tile_shingles).alias("n_rows"),
            ceil(F.sum(weight) / tile_shingles).alias("n_columns"),
            count("*").alias("n_members"),
        )
        .filter((col("n_rows") > 0) & (col("n_members") > 1))
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    tile = col("tile")
    row, column = (
        pmod(xxhash64("set_id"), n_blocks) for n_blocks in (n_rows, n_columns)
    )
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile_members = (
        members.join(scratch.store(grid_sizes), "leader")
        .join(sets.select("set_id", "text"), "set_id")
        .withColumn(
            "tile",
            explode(
                when(col("active"), array_union(column_tiles, row_tiles)).otherwise(
                    column_tiles
                )
            ),
        )
        .select(
            "leader",
            "tile",
            "set_id",
            "text",
            (col("active") & (floor(tile / n_columns) == row)).alias("is_left"),
            (tile % n_columns == column).alias("is_right"),
        )
    )

    def compare_tile(table: pa.Table) -> pa.Table:
        set_ids = table["set_id"].to_numpy()
        left, right = (
            np.flatnonzero(table[side].to_numpy()) for side in ("is_left", "is_right")
        )
        shingles, offsets = scheme.shingle_ids(table["text"].to_pylist())
        intersection = _intersection_sizes(shingles, offsets, left, right)
        sizes = np.diff(offsets)
        union = sizes[left, None] + sizes[right] - intersection
        pair_mask = left[:, None] != right
        if keep != "all":
            pair_mask &= scheme.denominator * intersection >= scheme.numerator * union
        a, b = (
            set_ids[side[indices]]
            for side, indices in zip((left, right), np.nonzero(pair_mask))
        )
        if keep == "spanning":
            a, b = spanning_links(a, b)
            return pa.table(
                {"a": a, "b": b, "similarity": pa.nulls(len(a), pa.float64())}
            )
        return pa.table(
            {"a": a, "b": b, "similarity": intersection[pair_mask] / union[pair_mask]}
        )

    # An explicit partition count stops AQE from coalescing tiles that are small but expensive to compute.
    tiles = tile_members.repartition(
        shuffle_partitions(members.sparkSession), "leader", "tile"
    ).groupBy("leader", "tile")
    return scratch.store(
        tiles.applyInArrow(compare_tile, "a bigint, b bigint, similarity double")
    )


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the ``left`` and ``right`` sets."""
    n_ids = int(shingles.max(initial=0)) + 1
    sizes = np.diff(offsets)
    shingles_by_side = [
        shingles[arrays.concat_ranges(offsets[side], sizes[side])]
        for side in (left, right)
    ]
    in_left, in_right = (
        np.bincount(side, minlength=n_ids) > 0 for side in shingles_by_side
    )
    is_shared = in_left & in_right & (np.bincount(shingles, minlength=n_ids) > 1)
    shared_idx = np.flatnonzero(is_shared[shingles])
    rows = arrays.offsets_to_group_ids(offsets)[shared_idx]
    columns = (np.cumsum(is_shared) - 1)[shingles[shared_idx]]

    intersection = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_shared.sum())
    chunk_width = max(1, _MATRIX_CELLS // len(sizes))
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(sizes), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection
