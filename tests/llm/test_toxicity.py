"""Tests for toxic passage detection. Synthetic words starting with "grr" stand in for toxic terms."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelroute.llm import queries, toxicity
from tests.llm.corpus import random_text, run_sql, read_texts
from tests.support import rows_of


def _maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the maximum-sum segment by brute force (shortest on ties), then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *_maximal_segments(scores, start, a),
        (a, b - 1, total),
        *_maximal_segments(scores, b, end),
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    actual = toxicity.maximal_segments(
        positions, [scores[position] for position in positions], 2
    )
    assert actual == _maximal_segments(scores, 0, len(scores))


def test_detects_all_toxic_passages_and_ignores_training_duplicates(docs, frame):
    rng = random.Random(1)

    def make_toxic_text() -> str:
        return " ".join(
            f"grr{rng.choice('aeiou')}{rng.choice('xyz')} {random_text(rng.getrandbits(32), 3)}"
            for _ in "123"
        )

    clean = [random_text(seed, 100) for seed in range(300)]
    toxic = [
        f"{random_text(seed, 50)} {make_toxic_text()}" for seed in range(300, 340)
    ] + [f"harmless bystander {make_toxic_text()}"] * 200
    labels_df = frame(
        [(n, int(n >= len(clean))) for n in range(len(clean + toxic))],
        "doc_id bigint, toxic int",
    )
    model = toxicity.fit(docs(clean + toxic), labels_df)

    long_text = f"😀 {random_text(500, 3000)} GRRAX ba grrnew {random_text(501, 3000)} grrey, grroz {random_text(502, 3000)}"
    texts = [
        long_text,
        random_text(503, 9000),
        "harmless bystander harmless bystander",
        None,
        "",
    ]
    rows = toxicity.with_toxicity(docs(texts), model).orderBy("doc_id").collect()
    assert [row.score >= 0.5 for row in rows] == [True, False, False, False, False]
    assert [long_text[passage.start : passage.end] for passage in rows[0].passages] == [
        "GRRAX ba grrnew",
        "grrey, grroz",
    ]


def test_held_out_set_has_low_false_positive_rate_and_high_recall(spark, larger_dir):
    labels = dict(rows_of(run_sql("SELECT doc_id, toxic FROM labels", larger_dir)))
    rows = [
        row
        for row in queries.toxicity_scores(spark, larger_dir).collect()
        if row.held_out
    ]
    positive_rates = [
        np.mean([row.predicted for row in rows if labels.get(row.doc_id) == label])
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9


@pytest.mark.parametrize(
    "corpus_dir", ["awkward_corpus", "empty_corpus"], indirect=True
)
def test_scores_every_row(spark, corpus_dir):
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in read_texts(corpus_dir)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
