"""Tests for nearest-neighbor search against a brute-force baseline, and for majority voting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, size

from reelroute.functions import voting
from reelroute.functions.classes import CLASS_PRIORITY, rating_class
from reelroute.functions.distances import TargetVectors
from reelroute.operators.features import build_title_index, with_title_length
from reelroute.operators.neighbors import blocks, classify
from reelroute.operators.neighbors.cells import Pivots, SearchLayout
from reelroute.operators.neighbors.index import NeighborIndex
from reelroute.session import SEARCH_BLOCK_ROWS, using_settings
from reelroute.workspace import checkpoint
from tests.datasets import INF, NAN
from tests.support import assert_rows, rows_of

# Low cardinality makes ties common, and the wide range of magnitudes causes precision loss in matrix products.
_coordinates = st.sampled_from([0.0, 1.0, 2.0, -3.0, 0.1, 1e-7, 2e9, 2e9 + 1])
_blocks = arrays(
    float,
    st.tuples(st.integers(1, 30), st.just(3)),
    elements=_coordinates,
    fill=st.nothing(),
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def _pairwise_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points[:, None] - targets[None]).sum(axis=2))


def _make_vector_df(frame, matrix: np.ndarray, id_column: str):
    return frame(
        enumerate(matrix.tolist()), f"{id_column} bigint, vector array<double>"
    )


def _make_clustered_points(n: int, n_features: int, seed: int) -> np.ndarray:
    """Generate integer-valued points in clusters of widely varying density, with duplicates and one outlier."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, n_features)) * rng.choice(
        [0.2, 4, 40], (n, 1)
    ) + rng.choice([0, 90], (n, 1))
    return np.vstack([np.rint(points), np.full((1, n_features), 1e6 * seed)])


@deterministic_settings
@given(_blocks, _blocks, st.integers(1, 6))
def test_block_search_matches_brute_force(points, targets, k):
    indices, _ = TargetVectors(targets).nearest(points, k)
    assert np.array_equal(
        indices,
        np.argsort(_pairwise_distances(points, targets), axis=1, kind="stable")[:, :k],
    )


def _build_pivots(train: np.ndarray, max_pivots: int) -> tuple[Pivots, np.ndarray]:
    vectors = np.unique(train[:max_pivots], axis=0)
    cell_ids, squared_distances = (
        values[:, 0] for values in TargetVectors(vectors).nearest(train)
    )
    radii = np.array(
        [
            np.sqrt(squared_distances[cell_ids == cell_id].max())
            for cell_id in range(len(vectors))
        ]
    )
    return Pivots(vectors, np.bincount(cell_ids), radii), cell_ids


@deterministic_settings
@given(_blocks, _blocks)
def test_pruning_retains_cells_with_points_within_search_radius(points, train):
    pivots, cell_ids = _build_pivots(train, 8)
    distances = _pairwise_distances(points, train)
    search_radii = np.sort(distances, axis=1)[:, min(2, len(train) - 1)]
    assert pivots.cells_within(points, search_radii)[:, cell_ids][
        distances <= search_radii[:, None]
    ].all()


def test_pruning_skips_most_cells_in_low_dimensions():
    train, points = np.split(
        np.random.default_rng(1).uniform(size=(10_200, 2)), [10_000]
    )
    search_radii = np.sort(_pairwise_distances(points, train), axis=1)[:, 4]
    assert (
        _build_pivots(train, 100)[0]
        .cells_within(points, search_radii)
        .sum(axis=1)
        .mean()
        < 2
    )


@pytest.mark.parametrize(
    "broadcast, block_rows, n_features, layout",
    [
        (["train"], 1000, 2, SearchLayout()),
        (["queries"], 1000, 2, SearchLayout()),
        ([], 12, 2, SearchLayout(most_pair_share=1)),
        ([], 1000, 9, SearchLayout(most_pair_share=1)),
        ([], 1000, 2, SearchLayout(most_pair_share=0, grid_block_bytes=5000)),
    ],
    ids=[
        "train broadcast",
        "queries broadcast",
        "tiled cells",
        "many features",
        "grid",
    ],
)
def test_knn_join_strategies_match_brute_force(
    spark, frame, broadcast, block_rows, n_features, layout
):
    train = _make_clustered_points(500, n_features, seed=1)
    queries = _make_clustered_points(150, n_features, seed=2)
    distances = _pairwise_distances(queries, train)
    expected = [
        (query, rank + 1, int(point), float(distances[query, point]))
        for query in range(len(queries))
        for rank, point in enumerate(np.argsort(distances[query], kind="stable")[:7])
    ]
    with using_settings(spark, {SEARCH_BLOCK_ROWS: block_rows}):
        index = NeighborIndex(
            _make_vector_df(frame, train, "point"), ["vector"], ["point"], 7, layout
        )
        joined_df = classify.knn_join(
            _make_vector_df(frame, queries, "query"), index, broadcast
        )
        assert_rows(
            joined_df.select(
                "query", "neighbor_rank", "neighbor.point", "neighbor.distance"
            ),
            expected,
        )


@pytest.mark.parametrize("n_train, n_queries", [(0, 2), (2, 0), (2, 1)])
def test_partitioned_search_handles_fewer_rows_than_k(frame, n_train, n_queries):
    index = NeighborIndex(
        _make_vector_df(frame, np.eye(3)[:n_train], "point"), ["vector"], ["point"], 5
    )
    joined_df = classify.knn_join(
        _make_vector_df(frame, np.eye(3)[:n_queries], "query"), index, broadcast=()
    )
    assert joined_df.count() == n_train * n_queries


def test_approximate_search_auto_tunes_for_low_dimensions(frame):
    points = np.random.default_rng(3).normal(size=(900, 3))
    points_df = _make_vector_df(frame, points, "point")
    index = NeighborIndex(points_df, ["vector"], ["point"], 6)
    neighbors_df = classify.with_neighbors_excluding_self(
        points_df, index, index.search_approximately(points_df), "point"
    )
    actual = np.array(
        [
            distances
            for _, distances in rows_of(
                neighbors_df.select("point", "neighbors.distance")
            )
        ]
    )
    assert (
        actual <= 1.1 * np.sort(_pairwise_distances(points, points), axis=1)[:, 1:6]
    ).mean() >= 0.97


def _run_self_knn_search(
    frame, points: np.ndarray, search_fn
) -> tuple[NeighborIndex, np.ndarray, np.ndarray]:
    """Return the index, plus the reported and brute-force 5-NN distances for the first 200 points, excluding self-matches."""
    points_df = checkpoint(_make_vector_df(frame, points, "point"))
    index = NeighborIndex(points_df, ["vector"], ["point"], 6)
    neighbors_df = classify.with_neighbors_excluding_self(
        points_df.filter("point < 200"), index, search_fn(index, points_df), "point"
    )
    actual = np.array(
        [
            distances
            for _, distances in rows_of(
                neighbors_df.select("point", "neighbors.distance")
            )
        ]
    )
    return (
        index,
        actual,
        np.array(
            [
                np.sort(_pairwise_distances(point[None], points))[0, 1:6]
                for point in points[:200]
            ]
        ),
    )


def test_approximate_search_compares_smaller_fraction_of_pairs_as_input_grows(frame):
    pair_fractions = []
    for n in (1000, 16_000):
        points = np.random.default_rng(n).normal(size=(n, 64))
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        index, actual, expected = _run_self_knn_search(
            frame, points, NeighborIndex.search_approximately
        )
        assert (actual <= 1.1 * expected).mean() >= 0.95 and (
            actual <= expected[:, -1:] + 1e-12
        ).mean() >= 0.55
        pair_fractions.append(index.work.n_pairs / n**2)
    assert pair_fractions[1] < 0.75 * pair_fractions[0] and pair_fractions[1] < 0.2


def test_approximate_search_replication_factor_stays_bounded_as_input_grows(frame):
    replication_factors = []
    for n in (1000, 6000):
        points = np.random.default_rng(n).normal(size=(n, 64))
        points_df = checkpoint(
            _make_vector_df(
                frame, points / np.linalg.norm(points, axis=1, keepdims=True), "point"
            )
        )
        index = NeighborIndex(points_df, ["vector"], ["point"], 6)
        assert (
            index.search_approximately(points_df, recall=0.9)
            .filter(size("neighbors") == 6)
            .count()
            == n
        )
        replication_factors.append(index.work.n_shuffled / n)
    assert (
        replication_factors[1] <= 1.1 * replication_factors[0]
        and replication_factors[1] < 10
    )


def test_bundle_search_only_scans_cells_probed_by_each_query(frame, monkeypatch):
    monkeypatch.setattr(blocks, "_SLICE_ROWS", 4)
    points = _make_clustered_points(100, 2, seed=1)
    rng = np.random.default_rng(1)
    slots = rng.integers(20, size=len(points))
    probe_masks = rng.uniform(size=(len(points), 20)) < 0.15
    points_df = _make_vector_df(frame, points, "point")
    queries = points_df.toArrow().append_column(
        "_slots", pa.array(map(bytes, np.packbits(probe_masks, axis=1)))
    )
    search = blocks.BundleSearch(["vector"], [], [points_df.schema["point"]], 1, 7)
    neighbor_lists = search.compare(
        queries, points_df.toArrow().append_column("_slot", pa.array(slots))
    )["neighbors"].to_pylist()
    sorted_indices = np.argsort(
        _pairwise_distances(points, points), axis=1, kind="stable"
    )
    expected = [
        indices[mask[slots[indices]]][:7].tolist()
        for indices, mask in zip(sorted_indices, probe_masks)
    ]
    assert [
        [neighbor["point"] for neighbor in neighbors] for neighbors in neighbor_lists
    ] == expected
    assert {0, 7} < set(map(len, expected))


def test_exact_search_bundles_cells_when_many_are_within_search_radius(spark, frame):
    points = np.random.default_rng(1).normal(size=(600, 32))
    points_df = checkpoint(_make_vector_df(frame, points, "point"))
    index = NeighborIndex(
        points_df,
        ["vector"],
        ["point"],
        6,
        SearchLayout(fewest_cells=50, most_pair_share=1),
    )
    neighbors_df = index.attach(
        points_df, index.search(points_df, broadcast=())
    ).select("point", "neighbors.point")
    assert_rows(
        neighbors_df.toDF("point", "nearest"),
        enumerate(np.argsort(_pairwise_distances(points, points))[:, :6].tolist()),
    )
    assert index.work.n_shuffled < 15 * len(points)


def test_exact_search_limits_replication_when_no_cells_can_be_pruned(frame):
    points = np.random.default_rng(1).normal(size=(9000, 64))
    index, actual, expected = _run_self_knn_search(
        frame, points, lambda index, df: index.search(df, broadcast=())
    )
    assert actual == pytest.approx(
        expected, rel=1e-12
    ) and index.work.n_shuffled <= 4 * len(points)


def test_exact_search_prunes_most_pairs_of_clustered_vectors(spark, frame):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(4000, 64))
        + 10 * rng.normal(size=(10, 64))[rng.integers(10, size=4000)]
    )
    with using_settings(spark, {SEARCH_BLOCK_ROWS: 250}):
        index, actual, expected = _run_self_knn_search(
            frame, points, NeighborIndex.search
        )
    assert (
        actual == pytest.approx(expected, rel=1e-12)
        and index.work.n_pairs < 0.15 * len(points) ** 2
    )


def test_sliced_block_search_preserves_tie_order(frame, monkeypatch):
    monkeypatch.setattr(blocks, "_SLICE_ROWS", 9)
    points = _make_clustered_points(100, 2, seed=1)
    points_df = _make_vector_df(frame, points, "point")
    search = blocks.BlockSearch(["vector"], [], [points_df.schema["point"]], 1, 7)
    neighbor_lists = search.compare(points_df.toArrow(), points_df.toArrow())[
        "neighbors"
    ].to_pylist()
    expected = np.argsort(_pairwise_distances(points, points), axis=1, kind="stable")[
        :, :7
    ]
    assert [
        [neighbor["point"] for neighbor in neighbors] for neighbors in neighbor_lists
    ] == expected.tolist()


@pytest.mark.parametrize(
    "k, label, votes", [(3, "Bad", 2), (5, "Good", 2), (10, "Good", 3)]
)
def test_classify_sorts_distances_numerically_and_breaks_ties_by_class_priority(
    frame, k, label, votes
):
    train = [("BBBB", 2002, 1.0), ("CCCC", 2003, 2.0), ("DDDDDDD", 2004, 2.2)]
    train += [("EEEE", 2010, 3.2), ("FFFF", 2011, 4.5), ("GGGG", 2012, 5.0)]
    schema = "point_id bigint, title string, rating_year int, avg_rating double"
    index = build_title_index(
        frame([(point_id, *row) for point_id, row in enumerate(train)], schema), k
    )
    queries_df = with_title_length(
        frame([("AAAA", 2000), (None, 2000)], "title string, rating_year int")
    )
    classified_df = classify.classify(queries_df, index, CLASS_PRIORITY).select(
        "title", "label", "votes"
    )
    assert_rows(classified_df, [("AAAA", label, votes), (None, None, 0)])


def test_majority_vote_breaks_ties_by_smallest_label_by_default(frame):
    winner = voting.majority_vote(col("labels"))
    labels_df = frame(
        [([7, 3, 7, 3, 1],), ([9, 9, 1],), ([],), (None,)], "labels array<int>"
    )
    assert_rows(
        labels_df.select(winner["label"], winner["votes"]),
        [(3, 2), (9, 2), (None, None), (None, None)],
    )


def test_rating_class_lower_bounds_are_inclusive(frame):
    means = [0.0, 2.1999, 2.2, 3.1999, 3.2, 99.0, NAN, INF, -INF, None]
    classes_df = frame(enumerate(means), "id int, mean double").select(
        "id", rating_class(col("mean"))
    )
    assert_rows(
        classes_df,
        enumerate(
            ["Bad", "Bad", "Average", "Average", "Good", "Good", None, None, None, None]
        ),
    )
