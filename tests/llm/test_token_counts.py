"""Tests for prefix token counts, validated by encoding each prefix with SentencePiece."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from reelroute.llm import queries, token_counts
from tests.llm.corpus import read_texts
from tests.support import assert_rows

_FRAGMENTS = st.sampled_from(
    [
        *"aest  \n\r\t=-.é▁\0\ufffd",
        "ing",
        "tion",
        "the",
        "<s>",
        "<0x0A>",
        "日本",
        "при",
        "    ",
    ]
)
_TEXTS = st.lists(_FRAGMENTS, max_size=25).map("".join) | st.text(max_size=12)


@pytest.fixture(scope="module")
def encode():
    return SentencePieceProcessor(model_file=token_counts.resolve_model_path()).encode


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(token_counts.resolve_model_path())


def _prefix_token_counts(encode, text: str) -> list[int]:
    return [len(encode(text[:length])) for length in range(len(text) + 1)]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_TEXTS, min_size=1, max_size=20))
def test_prefix_counts_match_tokenizer(counter, encode, texts):
    assert [counts.tolist() for counts in counter.prefix_tokens(texts)] == [
        _prefix_token_counts(encode, text) for text in texts
    ]


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_TEXTS, min_size=1, max_size=20))
def test_backtracked_token_ids_match_tokenizer(counter, encode, texts):
    assert counter.token_ids(texts).to_pylist() == [encode(text) for text in texts]


def test_handles_long_runs_of_repeated_characters(counter, encode):
    texts = [char * 150 for char in " a=-.*"] + ["ha" * 80]
    assert [counts.tolist() for counts in counter.prefix_tokens(texts)] == [
        _prefix_token_counts(encode, text) for text in texts
    ]
    assert counter.token_ids(texts).to_pylist() == [encode(text) for text in texts]


def test_with_token_ids_matches_tokenizer(spark, corpus_dir, encode):
    documents_df = queries.read_table(spark, corpus_dir, "documents")
    encoded_df = token_counts.with_token_ids(
        documents_df, token_counts.resolve_model_path()
    ).select("doc_id", "token_ids")
    assert_rows(
        encoded_df, [(doc_id, encode(text)) for doc_id, text in read_texts(corpus_dir)]
    )


def test_query_matches_tokenizer(spark, corpus_dir, encode):
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in read_texts(corpus_dir)
    ]
    result = queries.token_lengths(spark, corpus_dir).drop("chars_within_limit")
    assert_rows(result, [(*row, row[2] > 4096) for row in counts])


def test_token_budget_lookups_use_stored_prefix_counts(docs, encode):
    text = "Internationalization, 😀 unbelievably"
    budgets = [0, 1, 2, 5, 99]
    counts = _prefix_token_counts(encode, text)
    assert counts != sorted(counts)
    max_lengths = [
        max(length for length, n in enumerate(counts) if n <= budget)
        for budget in budgets
    ]
    counts_df = token_counts.with_token_counts(
        docs([text, None]), token_counts.resolve_model_path(), "text", budgets, True
    )
    counts_col = col("prefix_tokens")
    lookups = token_counts.truncate(
        col("text"), counts_col, lit(2)
    ), token_counts.tokens_in_prefix(counts_col, lit(500))
    expected = [(max_lengths, text[: max_lengths[2]], counts[-1]), ([0] * 5, None, 0)]
    assert_rows(counts_df.select("chars_within", *lookups), expected)
