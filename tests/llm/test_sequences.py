"""Round-trip tests for packing tokens into training sequences."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array_size, lit

from reelroute.llm import packing
from reelroute.llm.sequences import fill_sequences
from reelroute.session import using_settings
from tests.llm.corpus import count_packed_chunks
from tests.support import LARGE_SCALE_SETTINGS

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_COSTS = {4: 6.0, 10: 11.0, 20: 25.0}


def _build_packing_plan(encoded_df):
    return packing.pack_documents(
        encoded_df.withColumn("n_tokens", array_size("token_ids")),
        _COSTS,
        shard_pieces=64,
    )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS], ids=["small", "huge"])
def test_round_trip_preserves_tokens_of_edge_case_and_duplicate_rows(
    spark, frame, settings
):
    rng = random.Random(1)
    rows = [(n, rng.choices(range(99), k=rng.randint(1, 45))) for n in range(60)]
    rows += [(None, rng.choices(range(99), k=7)) for _ in range(40)]
    rows += [rows[0], rows[0], (1, [5] * 401), (1, [6] * 20), (2, None), (3, [])]
    conflicting_columns = {
        name: lit(name) for name in ("piece", "piece_no", "ids", "at", "sequence_id")
    }
    encoded_df = frame(rows, _ENCODED_SCHEMA).withColumns(conflicting_columns)
    with using_settings(spark, settings):
        plan_df = _build_packing_plan(encoded_df)
        sequences = fill_sequences(plan_df, encoded_df, pad_id=-1).collect()

    chunks = [
        (doc_id, start, tuple(ids[start : start + 20]))
        for doc_id, ids in rows
        for start in range(0, len(ids or []), 20)
    ]
    assert count_packed_chunks(sequences, pad_id=-1) == Counter(chunks)
    planned_lengths = {
        (row.sequence_id, row.sequence_length)
        for row in plan_df.dropna(subset="sequence_id").collect()
    }
    assert sorted((row.sequence_id, len(row.token_ids)) for row in sequences) == sorted(
        planned_lengths
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (None, [])]])
def test_input_without_tokens_produces_no_sequences(frame, rows):
    encoded_df = frame(rows, _ENCODED_SCHEMA)
    assert (
        fill_sequences(_build_packing_plan(encoded_df), encoded_df)
        .select("sequence_id", "token_ids")
        .collect()
        == []
    )


def test_rejects_mismatched_packing_plan(frame):
    plan_df = _build_packing_plan(frame([(1, [7, 8]), (2, [9])], _ENCODED_SCHEMA))
    with pytest.raises(ValueError, match="2 pieces"):
        fill_sequences(plan_df, frame([(1, [7, 8]), (2, [9, 9])], _ENCODED_SCHEMA))
