"""Tests for packing documents into variable-length sequences."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from reelroute.llm import packing, queries
from tests.support import rows_of

_TOKEN_COUNTS_SCHEMA = "doc_id bigint, n_tokens bigint"
# Length 10 has the lowest cost per token.
_COSTS = {4: 6.0, 10: 11.0, 20: 25.0}


def _assert_valid_plan(
    plan: list[tuple], token_counts: list[tuple], allowed_lengths
) -> float:
    """Assert that each token is packed once and each sequence has the shortest length that fits. Return utilization."""
    chunk_counts = Counter()
    sequences = defaultdict(list)
    for doc_id, _, start, n_tokens, sequence_id, offset, length in plan:
        chunk_counts[doc_id, start, n_tokens] += 1
        assert (sequence_id is None) == (n_tokens == 0)
        if n_tokens:
            sequences[sequence_id, length].append((offset, n_tokens))
    max_length = max(allowed_lengths)
    chunk_starts = [
        (doc_id, n or 0, start)
        for doc_id, n in token_counts
        for start in range(0, n or 1, max_length)
    ]
    assert chunk_counts == Counter(
        (doc_id, start, min(max_length, n - start)) for doc_id, n, start in chunk_starts
    )
    assert len({sequence_id for sequence_id, _ in sequences}) == len(sequences)
    for (_, length), chunks in sequences.items():
        used_tokens = 0
        for offset, n_tokens in sorted(chunks):
            assert offset == used_tokens
            used_tokens += n_tokens
        assert length == min(
            candidate for candidate in allowed_lengths if candidate >= used_tokens
        )
    return sum(row[3] for row in plan) / max(1, sum(length for _, length in sequences))


def test_best_fit_picks_tightest_bin_opens_cheapest_length_and_shrinks_sequences():
    sequence_ids, offsets, lengths = packing.pack_best_fit([12, 9, 7, 3, 1, 1], _COSTS)
    assert (sequence_ids, offsets, lengths) == (
        [0, 1, 0, 2, 0, 1],
        [0, 0, 12, 0, 19, 9],
        [20, 10, 4],
    )


def test_packs_edge_case_and_duplicate_rows_regardless_of_partitioning(frame):
    rng = random.Random(1)
    token_counts = (
        [(n, rng.randint(1, 30)) for n in range(300)]
        + [(None, 7)] * 300
        + [(1, None), (2, 0), (3, 20), (4, 4001)]
    )
    plans = [
        rows_of(
            packing.pack_documents(
                frame(token_counts, _TOKEN_COUNTS_SCHEMA).repartition(n),
                _COSTS,
                shard_pieces=200,
            )
        )
        for n in (1, 5)
    ]
    assert (
        plans[0] == plans[1]
        and _assert_valid_plan(plans[0], token_counts, _COSTS) > 0.9
    )
    assert [row[1] for row in plans[0] if row[0] is None] == list(range(300))


def test_requires_at_least_one_sequence_length(frame):
    with pytest.raises(ValueError):
        packing.pack_documents(frame([], _TOKEN_COUNTS_SCHEMA), {})


def test_query_packs_every_token(spark, corpus_dir, sample_dir):
    token_counts = rows_of(
        queries.token_lengths(spark, corpus_dir).select("doc_id", "n_tokens")
    )
    utilization = _assert_valid_plan(
        rows_of(queries.packed_sequences(spark, corpus_dir)),
        token_counts,
        packing.sequence_costs(),
    )
    assert utilization > 0.99 or corpus_dir != sample_dir
