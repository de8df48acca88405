"""Tests for detecting and removing benchmark contamination."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from reelroute.llm import decontamination, queries
from reelroute.llm.queries_sql import BENCHMARK_OVERLAP
from reelroute.llm.words import Words
from reelroute.workspace import ScratchSpace
from tests.llm.corpus import random_text, run_sql
from tests.support import assert_rows, get_physical_plan, rows_of

_ITEMS_SCHEMA = "item_id bigint, text string"
_PASSAGE = random_text(1, 13)


def test_query_matches_reference_sql_without_shuffle(spark, corpus_dir):
    result_df = queries.benchmark_overlap(spark, corpus_dir)
    assert_rows(result_df, rows_of(run_sql(BENCHMARK_OVERLAP, corpus_dir)))
    assert "Exchange" not in get_physical_plan(result_df)


def test_drops_documents_with_at_least_five_percent_overlap(docs, frame):
    fragments = _PASSAGE.split(" ", 1)
    expected_texts = [f"{_PASSAGE} {random_text(2, 248)}", *fragments, None, ""]
    texts = [
        *expected_texts,
        f"{_PASSAGE} {random_text(2, 247)}",
        _PASSAGE.upper().replace(" ", "_"),
    ]
    cleaned_df = decontamination.decontaminate(
        docs(texts).coalesce(1), frame([(1, _PASSAGE)], _ITEMS_SCHEMA)
    )
    assert_rows(cleaned_df, enumerate(expected_texts))


def test_removes_spans_with_single_or_chunked_broadcast(docs, frame):
    words = random_text(1, 20).split()
    benchmark_df = frame(
        [(start, " ".join(words[start : start + 14])) for start in (0, 2, 4, 6)],
        _ITEMS_SCHEMA,
    )
    docs_df = docs([f"😀 <{' '.join(words)}> é", None])
    for limit in (10_000, 200):
        cleaned_df = decontamination.decontaminate(
            docs_df, benchmark_df, remove="spans", broadcast_bytes=limit
        )
        assert_rows(cleaned_df, [(0, "😀 <> é"), (1, None)])
    annotated_df = decontamination.with_contamination(
        docs_df, benchmark_df, broadcast_bytes=200
    )
    assert_rows(
        annotated_df.select("n_hit", "item_ids"), [(20, ["0", "2", "4", "6"]), (0, [])]
    )


def test_chunked_broadcast_materializes_matches_without_document_text(
    docs, frame, as_if_huge, monkeypatch
):
    original_store = ScratchSpace.store
    stored_rows = []

    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        stored_rows.extend(stored_df.collect())
        return stored_df

    monkeypatch.setattr(ScratchSpace, "store", store_spy)
    passages = [random_text(seed, 13) for seed in range(6)]
    benchmark_df = frame([*enumerate(passages[:5]), (None, passages[5])], _ITEMS_SCHEMA)
    docs_df = docs([*[" ".join(passages)] * 30, passages[5], random_text(9, 40), None])
    annotated_df = decontamination.with_contamination(
        docs_df, benchmark_df, broadcast_bytes=300
    )
    expected = [*[(78, 78, list("01234"))] * 30, (13, 13, []), (40, 0, []), (0, 0, [])]
    assert_rows(annotated_df.select("n_words", "n_hit", "item_ids"), expected)
    assert 0 < len(stored_rows) <= len(passages) + 1 and not any(
        "text" in row for row in stored_rows
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.ids), np.uint64)
    )
    index = decontamination._build_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 13
    )
    _, spans, _, item_ids = decontamination._scan(
        SimpleNamespace(value=index), pa.array(["b a x c d", "a d"])
    )
    assert (spans, item_ids) == ([[(3, 5)], []], [["2"], []])
