"""Tests for language identification using synthetic languages and held-out accuracy."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from reelroute.llm import arrays, language_id, queries
from reelroute.session import using_settings
from reelroute.workspace import create_local_frame
from tests.llm.corpus import random_text, run_sql, read_texts
from tests.support import LARGE_SCALE_SETTINGS, rows_of

_SYLLABLES = {"aa": "ba ke di mo lu", "bb": "sch ung ei är tz", "cc": "да ро ми ст ль"}
_TRAINING = [
    (random_text(seed, 5 + seed % 40, syllables), lang)
    for lang, syllables in _SYLLABLES.items()
    for seed in range(200)
]


@pytest.fixture(scope="module")
def models(spark):
    invalid_rows = [(None, "aa"), ("123", "dd"), ("words", None)]
    return language_id.fit(
        create_local_frame(spark, _TRAINING + invalid_rows, "text string, lang string"),
        order=3,
    )


def _probabilities(models, lang: str, ngrams: list[str]) -> np.ndarray:
    return language_id.ngram_probabilities(
        [models.tables[lang]], arrays.code_points("".join(ngrams)).reshape(-1, 3)
    )[:, 0]


def test_probabilities_match_kneser_ney_reference(models):
    padded_words = [
        f"  {word} "
        for text, lang in _TRAINING
        if lang == "bb"
        for word in text.split()
    ]
    counts = {
        3: Counter(
            word[i : i + 3] for word in padded_words for i in range(len(word) - 2)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def reference_probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        n1, n2 = (list(order_counts.values()).count(n) + 1 for n in (1, 2))
        discount = min(0.95, n1 / (n1 + 2 * n2))
        context_counts = [n for g, n in order_counts.items() if g[:-1] == ngram[:-1]]
        backoff_prob = reference_probability(ngram[1:])
        return (
            (
                max(order_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    ngrams = ["sch", "  s", "ng ", "hun", "ssc", "qqe", "scq", "日本語"]
    assert _probabilities(models, "bb", ngrams) == pytest.approx(
        [*map(reference_probability, ngrams)], rel=1e-6
    )


def test_identifies_known_languages_and_rejects_unknown(docs, models):
    known_texts = [
        random_text(999, 30, syllables).upper() for syllables in _SYLLABLES.values()
    ]
    texts = [
        *known_texts,
        random_text(1, 30, "qua wix yph"),
        "日本語",
        None,
        "",
        "12 ?",
        "\u0301",
    ]
    result_df = language_id.with_language(docs(texts), models).select(
        "doc_id", "lang_pred", "rejected", "score"
    )
    rows = [row[1:] for row in rows_of(result_df)]
    assert [row[:2] for row in rows[:3]] == [(lang, False) for lang in _SYLLABLES]
    assert all(lang in _SYLLABLES and rejected for lang, rejected, _ in rows[3:5])
    assert rows[5:] == [("und", True, 0.0)] * 4


def test_pruned_models_are_bounded_normalized_and_break_ties_alphabetically(
    docs, frame
):
    same_text_df = frame(
        [(random_text(1, 500), "zz"), (random_text(1, 500), "yy")],
        "text string, lang string",
    )
    models = language_id.fit(same_text_df, order=3, max_ngrams=100)
    assert 0 < sum(len(table[0]) for table in models.tables.values()) <= 100
    alphabet = sorted(set(random_text(1, 500)))
    *seen_probs, unseen_prob = _probabilities(
        models, "yy", [f"ba{char}" for char in [*alphabet, "?"]]
    )
    assert sum(seen_probs) + unseen_prob * (2**16 - len(alphabet)) == pytest.approx(1)
    assert rows_of(
        language_id.with_language(docs(["bake"]), models).select("lang_pred", "score")
    ) == [("yy", 0.5)]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["small", "as_if_huge"]
)
def test_pruning_keeps_per_order_quota_when_long_ngrams_are_frequent_and_tied(
    spark, frame, settings
):
    text = " ".join(map("".join, product("abcd", repeat=5)))
    with using_settings(spark, settings):
        models = language_id.fit(
            frame([(text, "aa")] * 10, "text string, lang string"), max_ngrams=300
        )
    retained_counts = []
    for order in range(1, 6):
        ngrams = np.array(list(product(map(ord, "abcd "), repeat=order)))
        retained_counts.append(
            np.isin(language_id._hash_rows(ngrams), models.tables["aa"][0]).sum()
        )
    assert retained_counts == [5, 24, 91, 90, 90]
    (unseen_prob,) = language_id.ngram_probabilities(
        [models.tables["aa"]], arrays.code_points("zzzza").reshape(1, 5)
    )
    assert unseen_prob > 0.1


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(rows_of(run_sql("SELECT doc_id, lang FROM documents", sample_dir)))
    held_out = [
        row
        for row in queries.identify_languages(spark, sample_dir).collect()
        if row.held_out
    ]
    assert len(held_out) == pytest.approx(len(labels) / 3, rel=0.1)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in held_out]) < 0.05


@pytest.mark.parametrize(
    "corpus_dir", ["awkward_corpus", "empty_corpus"], indirect=True
)
def test_only_texts_without_letters_are_undetermined(spark, corpus_dir):
    rows = queries.identify_languages(spark, corpus_dir).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text)))
        for doc_id, text in read_texts(corpus_dir)
    )
    assert Counter((row.doc_id, row.lang_pred == "und") for row in rows) == expected
    assert all(0 <= row.score <= 1 for row in rows)
