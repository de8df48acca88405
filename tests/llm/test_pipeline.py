"""Tests for the corpus pipeline, from raw documents to packed sequences. The password is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelroute.llm.queries import read_table
from reelroute.llm.token_counts import resolve_model_path
from reelroute.workspace import work_scope
from tests.llm.corpus import (
    edge_case_tables,
    random_text,
    count_packed_chunks,
    write_tables,
)

_CONFLICTING_COLUMNS = "row key values digest stays component_id kept n_words contaminated secrets n_tokens count shard".split()

# IDs of the edge-case rows that each stage drops when run in isolation on the full input.
_DROPPED = {
    "quality_rules": [0, 0, 1, 2, 3, 4, 5, 6, 7, 14, 17, None],
    "ngram_jaccard_join": [4, 8, 9, 10, 11, None],
    "benchmark_decontamination": [3, 4, 12],
    "secret_scan": [],
    "best_fit_packing": [],
}


def _failing_stage(spark, docs, sf_dir):
    raise RuntimeError("stopped by the test")


def test_pipeline_chains_stages_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    passage = random_text(1, 30)
    texts = [
        random_text(2, 200),
        "too short",
        f"{random_text(2, 200)} more",
        f"{passage} {random_text(3, 99)}",
    ]
    texts += [
        f"{random_text(4, 50)} password: made-up-value",
        f"{passage} {random_text(5, 900)}",
    ]
    documents = [(n, text, "xx", "site", len(text)) for n, text in enumerate(texts)]
    data_dir = write_tables(
        tmp_path, {"documents": documents, "benchmark": [(1, passage)]}
    )
    out_dir, (first, second, *remaining) = str(tmp_path / "out"), corpus_pipeline.STAGES

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first, (second[0], _failing_stage), *remaining]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.prepare_corpus(spark, data_dir, out_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first[0], _failing_stage), second, *remaining]
    )
    *stage_dfs, sequences_df = corpus_pipeline.prepare_corpus(
        spark, data_dir, out_dir
    ).values()

    stage_rows = [sorted(df.collect()) for df in stage_dfs]
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes
        for df in stage_dfs[:-1]
    )
    assert [[row.doc_id for row in rows] for rows in stage_rows] == [
        [0, 2, 3, 4, 5],
        [0, 3, 4, 5],
        *[[0, 4, 5]] * 3,
    ]
    redacted = f"{random_text(4, 50)} [ASSIGN]"
    assert stage_rows[3] == [
        documents[0],
        (4, redacted, "xx", "site", len(redacted)),
        documents[5],
    ]
    encode = SentencePieceProcessor(model_file=resolve_model_path()).encode
    assert count_packed_chunks(sequences_df.collect()) == Counter(
        (row.doc_id, 0, tuple(encode(row.text))) for row in stage_rows[3]
    )


def test_resume_rejects_checkpoints_from_different_input(
    spark, tmp_path, monkeypatch, empty_corpus, awkward_corpus
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("copy", lambda spark, docs, sf_dir: docs), ("stop", _failing_stage)],
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.prepare_corpus(spark, empty_corpus, str(tmp_path))
    with pytest.raises(ValueError, match="was not made from"):
        corpus_pipeline.prepare_corpus(spark, awkward_corpus, str(tmp_path))


@pytest.mark.parametrize("name", _DROPPED)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, awkward_corpus, name
):
    docs = read_table(spark, awkward_corpus, "documents").withColumns(
        {column: lit(column) for column in _CONFLICTING_COLUMNS}
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, awkward_corpus)
    if name == corpus_pipeline.STAGES[-1][0]:
        rows = result.filter("token_start = 0").collect()
    else:
        rows = result.collect()
        assert result.dtypes == docs.dtypes
        assert all(
            row[column] == column for row in rows for column in _CONFLICTING_COLUMNS
        )
    input_id_counts = Counter(row[0] for row in edge_case_tables()["documents"])
    assert Counter(row.doc_id for row in rows) == input_id_counts - Counter(
        _DROPPED[name]
    )


def test_pipeline_outputs_retained_edge_case_documents_exactly_once(
    spark, awkward_corpus
):
    with work_scope(spark):
        first_chunks = (
            corpus_pipeline.run(spark, awkward_corpus)
            .filter("token_start = 0")
            .collect()
        )
    ids = [row.doc_id for row in first_chunks]
    assert (
        {13, 15, None} <= set(ids)
        and len(set(ids) & {8, 9, 10, 11}) == 1
        and len(ids) == len(set(ids))
    )
    assert not {0, 1, 2, 12, 14, 17} & set(ids)


def test_empty_corpus_produces_empty_packing_plan(spark, empty_corpus):
    with work_scope(spark):
        assert (
            corpus_pipeline.run(spark, empty_corpus)
            .select("doc_id", "sequence_id")
            .collect()
            == []
        )
