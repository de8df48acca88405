"""Tests that operators preserve unrelated columns regardless of name or type."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit

from reelroute.llm import (
    decontamination,
    language_id,
    packing,
    pii,
    quality,
    secret_scan,
    token_counts,
    toxicity,
)
from reelroute.llm.url_filter import with_url_verdicts
from tests.llm.corpus import random_text

_CONFLICTING_COLUMNS = "row key values host kept score secrets pii n_words N_TOKENS contaminated count shard _key a.b".split()
_EMPTY_MODEL = toxicity.ToxicityModel(
    toxicity.Lexicon(pa.array([], pa.string()), np.zeros(0), 1),
    toxicity.NullDistribution(1, 1, 0.01),
    -1,
    1,
)

# Each entry pairs an operator with the conflicting columns it is expected to overwrite.
_OPERATORS = {
    "pii": (pii.with_pii, {"pii"}),
    "language": (
        lambda df: language_id.with_language(df, language_id.LanguageModels(3, {}, {})),
        {"score"},
    ),
    "urls": (lambda df: with_url_verdicts(df, []), {"host"}),
    "verdicts": (
        lambda df: quality.with_quality_flags(quality.with_quality_metrics(df)),
        {"n_words", "kept"},
    ),
    "quality": (quality.drop_low_quality, set()),
    "benchmark": (
        lambda df: decontamination.decontaminate(
            df, df.selectExpr("1 item_id", "'x' text")
        ),
        set(),
    ),
    "secrets": (secret_scan.redact_secrets, set()),
    "toxicity": (lambda df: toxicity.with_toxicity(df, _EMPTY_MODEL), {"score"}),
    "tokens": (
        lambda df: token_counts.with_token_counts(
            df, token_counts.resolve_model_path()
        ),
        {"N_TOKENS"},
    ),
}


@pytest.fixture
def cluttered(docs):
    extra_columns = {
        name: lit(name) for name in [*_CONFLICTING_COLUMNS, "source", "url", "html"]
    }
    return docs([random_text(1, 20)] * 5).withColumns(
        {**extra_columns, "tags": create_map(lit("a"), lit(1))}
    )


@pytest.mark.parametrize("name", _OPERATORS)
def test_other_columns_pass_through(cluttered, as_if_huge, name):
    operator, overwritten = _OPERATORS[name]
    before, after = (
        df.orderBy("doc_id").collect() for df in (cluttered, operator(cluttered))
    )
    preserved = [column for column in cluttered.columns if column not in overwritten]
    assert [[row[column] for column in preserved] for row in after] == [
        [row[c] for c in preserved] for row in before
    ]
    assert len({column.lower() for column in after[0].asDict()}) == len(after[0])


def test_packing_ignores_other_columns(cluttered):
    assert packing.pack_documents(cluttered.withColumn("n_tokens", lit(3))).count() == 5


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is intentionally malformed.
    malformed_df = spark.range(1).select(lit(b"a \xff b").cast("string").alias("text"))
    assert quality.with_quality_metrics(malformed_df).select(
        "n_words", "word_chars"
    ).first() == (3, 3)


def test_redaction_and_span_removal_do_not_truncate_invalid_utf8(spark):
    # The email and password are fake. The text intentionally starts with a truncated UTF-8 sequence.
    malformed_df = spark.range(1).select(
        lit(b"\xf0 ann@example.org password=made-up-1 end").cast("string").alias("text")
    )
    benchmark_df = spark.range(1).selectExpr("id item_id", "'made up' text")
    assert (
        pii.redact_pii(malformed_df).first().text == "� [EMAIL] password=made-up-1 end"
    )
    assert (
        secret_scan.redact_secrets(malformed_df, identifiers=[]).first().text
        == "� ann@example.org [ASSIGN] end"
    )
    cleaned_df = decontamination.decontaminate(
        malformed_df, benchmark_df, remove="spans"
    )
    assert cleaned_df.first().text == "� ann@example.org password=-1 end"
