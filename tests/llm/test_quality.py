"""Tests for document quality metrics and host-level filtering."""

from __future__ import annotations

import numpy as np
import pytest

from reelroute.llm import quality, queries
from reelroute.llm.queries_sql import QUALITY_METRICS
from tests.llm.corpus import random_text, run_sql
from tests.support import assert_rows, rows_of


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.assess_quality(spark, corpus_dir).toArrow()
    expected = run_sql(QUALITY_METRICS, corpus_dir)
    assert_rows(result.select(expected.column_names), rows_of(expected))
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())


def test_filter_agrees_with_quality_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labeled_df = queries.assess_quality(spark, sample_dir).join(labels_df, "doc_id")
    retention_rates = dict(
        labeled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.97


def test_host_filter_drops_only_large_low_quality_hosts(frame, as_if_huge):
    page_counts = {
        "large": (40, 10),
        "small": (2, 1),
        None: (9, 1),
        **{f"fine{n}": (1, 19) for n in range(8)},
    }
    rows = [
        (host, text)
        for host, (n_bad, n_good) in page_counts.items()
        for text in ["x"] * n_bad + [random_text(1, 20)] * n_good
    ]
    filtered_df = quality.drop_low_quality(frame(rows, "source string, text string"))
    assert_rows(
        filtered_df,
        [(host, text) for host, text in rows if text != "x" and host != "large"],
    )


def test_failure_rate_prior_is_estimated_from_hosts(frame):
    rng = np.random.default_rng(1)
    failed = rng.random((500, 60)) < rng.beta(6, 24, (500, 1))
    rows = [
        (str(host), outcome)
        for host, outcomes in enumerate(failed.tolist())
        for outcome in outcomes
    ]
    rates_df = quality.host_failure_rates(
        frame([*rows, *[("new", True)] * 10], "host string, failed boolean")
    )
    assert rates_df.filter("host = 'new'").first().failure_rate == pytest.approx(
        (6 + 10) / (30 + 10), abs=0.06
    )


def test_repetition_rule_allows_up_to_20_percent_repeated_words(docs):
    texts = [f"a b c d e {random_text(1, n)} a b c d e" for n in (40, 39)]
    flagged_df = quality.with_quality_flags(
        quality.with_quality_metrics(docs(texts)), host="doc_id"
    )
    assert_rows(
        flagged_df.select("doc_id", "n_repeat_words", "failed_rules"),
        [(0, 10, []), (1, 10, ["repetitive"])],
    )
