"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark import TaskContext

from reelroute.llm import queries
from reelroute.llm.components import connected_components, spanning_links
from reelroute.llm.jaccard import join, verify
from reelroute.llm.jaccard.segments import SegmentScheme
from reelroute.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from reelroute.workspace import ScratchSpace
from tests.llm.corpus import DOCS_SCHEMA, random_text, run_sql
from tests.support import assert_rows, rows_of


def _near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts of varying lengths with small cumulative edits, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 6, 10, 12, 18, 20, 34, 36, 66, 70, 130, 260):
        variants = [random_text(rng.getrandbits(32), length).split()]
        for _ in range(24):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 60)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 2)] = random_text(
                    rng.getrandbits(32), rng.randint(0, 2)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


def _similar_pairs(
    texts: list[str], width: int, threshold: float
) -> dict[tuple[int, int], float]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingles[a] & shingles[b]
    )
    similarities = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def _component_roots(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = [low if root == high else root for root in roots]
    return roots


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_rows(
        queries.near_duplicate_groups(spark, corpus_dir),
        rows_of(run_sql(NEAR_DUPLICATE_GROUPS, corpus_dir)),
    )


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.4)])
def test_pairs_and_counts_match_brute_force(docs, width, threshold):
    texts = _near_duplicate_texts(width)
    edges = _similar_pairs(texts, width, threshold)
    canonical_ids = [texts.index(text) for text in texts]
    pairs_df, counts_df = join.similar_pairs(
        docs(texts), shingle_words=width, threshold=threshold, tile_shingles=2000
    )
    assert_rows(
        pairs_df,
        [
            (a, b, value)
            for (a, b), value in edges.items()
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )
    assert_rows(
        counts_df,
        [
            (n, canonical_ids[n], sum(n in edge for edge in edges))
            for n in range(len(texts))
        ],
    )


def test_groups_match_brute_force_with_large_scale_settings_and_task_retries(
    docs, as_if_huge
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    texts = _near_duplicate_texts(7)
    groups_df = join.similarity_groups(
        docs(texts).coalesce(2).mapInArrow(fail_on_first_attempt, DOCS_SCHEMA),
        tile_shingles=2000,
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"),
        enumerate(_component_roots(len(texts), _similar_pairs(texts, 5, 0.8))),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.9, 1.0])
def test_similar_sets_share_band_with_points_exceeding_symmetric_difference(threshold):
    scheme = SegmentScheme(3, threshold)
    min_similarity = Fraction(str(threshold))
    for small_size in range(1, 140):
        band, n_segments, small_points = scheme.bands(small_size)[-1]
        for large_size in range(small_size, int(small_size / min_similarity) + 1):
            min_overlap = next(
                n
                for n in range(small_size + 1)
                if n >= min_similarity * (small_size + large_size - n)
            )
            (large_points,) = (
                entry[2] for entry in scheme.bands(large_size) if entry[0] == band
            )
            assert (
                small_size + large_size - 2 * min_overlap
                < min(small_points, large_points)
                <= max(small_points, large_points)
                <= n_segments
            )
            assert len(scheme.bands(large_size)) <= 2


def test_edge_count_is_linear_in_near_duplicate_group_size(docs, monkeypatch):
    words = random_text(1, 300).split()
    original_compare = verify.compare
    edge_counts = []

    def compare_spy(*args):
        edges_df = original_compare(*args)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(verify, "compare", compare_spy)
    texts = [
        " ".join([*words[: n % 300], f"edit{n}", *words[n % 300 + 1 :]])
        for n in range(600)
    ]
    assert_rows(
        join.similarity_groups(docs(texts))
        .select("component_id", "group_size")
        .distinct(),
        [(0, 600)],
    )
    assert sum(edge_counts) < 10 * 600


def test_deduplication_keeps_one_row_per_group_with_all_columns(frame):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    expected = [
        (2, f"{text} end", "a"),
        (None, other_text, "b"),
        (5, random_text(3, 9), "c"),
        (7, None, "d"),
        (7, None, "d"),
    ]
    duplicates = [
        expected[0],
        expected[1],
        (5, text, "e"),
        (None, text, "f"),
        (9, text.upper(), "g"),
    ]
    assert_rows(
        join.drop_near_duplicates(
            frame(expected + duplicates, f"{DOCS_SCHEMA}, digest string")
        ),
        expected,
    )


def test_connected_components_on_path_and_star_graphs(spark, frame):
    nodes = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((max(nodes[70:]), leaf) for leaf in nodes[70:]),
    ]
    expected = [
        (node, root)
        for node, root in enumerate(_component_roots(120, edges))
        if node != root
    ]
    assert list(zip(*spanning_links(*np.array(edges).T))) == expected
    with ScratchSpace(spark) as scratch:
        assert_rows(
            connected_components(frame(edges, "a bigint, b bigint"), scratch), expected
        )
