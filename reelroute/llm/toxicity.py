"""Toxic passage detection using maximal scoring segments of per-word log-odds.

Each word is scored by its log-odds of toxic versus clean text under a Dirichlet prior, if statistically significant;
all other words incur a small gap penalty. A linear scan finds all maximal segments (Ruzzo and Tompa, 1999). Segment
scores in clean text follow an extreme-value distribution (Karlin and Altschul, 1990), which gives each passage a
p-value adjusted for text length. Evidence is summed across passages and calibrated to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from reelroute.llm import arrays
from reelroute.llm.batches import map_text_batches, map_texts
from reelroute.llm.columns import sanitize_text, with_struct_fields
from reelroute.llm.words import Words, lower_letter
from reelroute.workspace import ScratchSpace

# A word also counts towards its prefixes of these lengths, so scores generalise to unseen word forms.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_WORD_END = "$"
_FOLDS = 4
# Four standard deviations in a likelihood-ratio test, to account for multiple testing across the vocabulary.
_MIN_G_STATISTIC = 16.0
# Minimum penalty for an unweighted word, so that passages do not extend indefinitely.
_MIN_GAP_COST = 0.02


@dataclass(frozen=True)
class Lexicon:
    """Positive ``weights`` for whole words and stems, and the gap penalty for all other words."""

    features: pa.Array
    weights: np.ndarray
    gap_cost: float

    def segments(self, words: Words) -> Iterator[list[tuple[int, int, float]]]:
        """Yield each text's maximal segments. A word's score is the maximum weight of the word and its stems."""
        vocabulary = pa.array(words.vocabulary(), pa.string())
        terms = pc.binary_join_element_wise(vocabulary, _WORD_END, "")
        forms = pa.concat_arrays(
            [
                terms,
                *(
                    pc.utf8_slice_codeunits(terms, 0, length)
                    for length in _STEM_LENGTHS
                ),
            ]
        )
        indices = pc.index_in(forms, self.features).fill_null(-1).to_numpy()
        scores = (
            np.append(self.weights, 0.0)[indices]
            .reshape(len(_STEM_LENGTHS) + 1, -1)
            .max(axis=0)[words.ids]
        )
        positions = np.flatnonzero(scores)
        for start, end in pairwise(np.searchsorted(positions, words.bounds).tolist()):
            text_positions = positions[start:end]
            yield maximal_segments(
                text_positions.tolist(), scores[text_positions].tolist(), self.gap_cost
            )


@dataclass(frozen=True)
class NullDistribution:
    """Distribution of segment scores in clean text.

    A clean text of ``n`` words is expected to have ``rate * n * exp(-decay * s)`` segments scoring at least ``s``.
    """

    rate: float
    decay: float
    significance: float

    def surprise(self, score: float, n_words: int) -> float:
        """Return the surprisal (negative log p-value) of a clean text having a segment with at least this score."""
        log_expected = math.log(self.rate * n_words) - self.decay * score
        return (
            -log_expected
            if log_expected < -30
            else -math.log(-math.expm1(-math.exp(log_expected)))
        )

    def is_significant(self, surprisal: float) -> bool:
        return surprisal >= -math.log(self.significance)

    def evidence(self, surprisals: Sequence[float]) -> float:
        """Return ``log1p`` of the sum of significant surprisals, or of the maximum if none is significant."""
        return math.log1p(
            sum(filter(self.is_significant, surprisals)) or max(surprisals, default=0.0)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and the logistic coefficients that map evidence to probability."""

    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float


def maximal_segments(
    positions: list[int], scores: list[float], gap_cost: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of every maximal segment, in linear time.

    ``scores`` are the positive scores at the ascending ``positions``; every position in between scores ``-gap_cost``.
    """
    # Each entry holds the first and last position, the cumulative score before and after the segment, and the index of
    # the nearest earlier segment that starts at a lower cumulative score.
    segments: list[tuple[int, int, float, float, int]] = []
    score_sum = 0.0
    for i, (position, score) in enumerate(zip(positions, scores)):
        first, low = position, score_sum - gap_cost * (position - positions[0] - i)
        high, prev_index = low + score, len(segments) - 1
        score_sum += score
        while True:
            while prev_index >= 0 and segments[prev_index][2] >= low:
                prev_index = segments[prev_index][4]
            if prev_index < 0 or segments[prev_index][3] >= high:
                break
            merge_index = prev_index
            first, _, low, _, prev_index = segments[merge_index]
            del segments[merge_index:]
        segments.append((first, position, low, high, prev_index))
    return [(first, last, high - low) for first, last, low, high, _ in segments]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    max_docs_per_label: int = 20_000,
    max_features: int = 50_000,
    prior_count: float = 1.0,
    min_log_odds: float = 2.0,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit a model to the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1; conflicting labels resolve to 1.

    At most ``max_docs_per_label`` ids per label are sampled by hash, and the top ``max_features`` weights are kept.
    The prior adds ``prior_count`` occurrences of each feature, split in proportion to each label's word count. A
    feature whose log-odds are significant and at least ``min_log_odds`` is weighted by its log-odds minus one standard
    error. Calibration uses cross-validated scores of the same texts.

    If either label has no examples, no word is weighted and all texts get the same score.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    toxic, clean = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs_per_label)
        for label in (True, False)
    )
    examples = docs.select("doc_id", text_col).join(
        broadcast(toxic.union(clean)), "doc_id"
    )
    examples = examples.select("doc_id", "toxic", sanitize_text(text_col).alias("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.store(
            examples.withColumn("fold", pmod(F.hash("text"), lit(_FOLDS)))
        )
        *cv_lexicons, lexicon = _fit_lexicons(
            scratch.store(_word_counts(examples)),
            max_features,
            prior_count,
            min_log_odds,
        )
        schema = "id bigint, toxic boolean, n_words bigint, scores array<double>"
        scored = map_text_batches(
            examples.withColumn("id", xxhash64("doc_id")),
            schema,
            partial(_cross_validate, cv_lexicons),
        )
        # Deduplicate by id so that duplicate ids cannot push the collected rows past the sample limit.
        cv_result = F.max(struct("toxic", "n_words", "scores")).alias("trial")
        cv_rows = sorted(
            scored.groupBy("id").agg(cv_result).select("trial.*").collect()
        )

    clean_scores = [score for row in cv_rows if not row.toxic for score in row.scores]
    n_clean_words = sum(row.n_words for row in cv_rows if not row.toxic)
    # Add one pseudo-segment of score 1 as a prior: in theory, exact log-odds have a decay rate of 1.
    n_segments = len(clean_scores) + 1
    null_dist = NullDistribution(
        n_segments / (n_clean_words + 1),
        n_segments / (sum(clean_scores) + 1),
        significance,
    )
    evidence = [
        null_dist.evidence([null_dist.surprise(score, n) for score in scores])
        for _, n, scores in cv_rows
    ]
    return ToxicityModel(
        lexicon,
        null_dist,
        *_fit_platt_scaling(evidence, [row.toxic for row in cv_rows]),
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and its significant ``passages``.

    A passage is ``(start, end, score, p_value)``. A text with no weighted words, such as a null or empty one, gets the
    lowest score and no passages. A segment is never merged into a longer one with the same score.
    """
    schema = "score double, passages array<struct<start: int, end: int, score: double, p_value: double>>"
    return with_struct_fields(
        docs, map_texts(sanitize_text(text_col), schema, partial(_score_texts, model))
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Return word counts as ``(word, toxic, fold, n)``, with a null fold for contexts found in multiple folds.

    A word counts once per distinct context (previous and next word), so duplicates and boilerplate do not inflate it.
    """

    def extract_occurrences(batch: pa.RecordBatch) -> list:
        words = Words(batch["text"].to_pylist(), lower_letter)
        row_ids = arrays.offsets_to_group_ids(words.bounds)
        padded_hashes = np.insert(words.hashes(), words.bounds, 0)
        contexts = arrays.window_hashes(padded_hashes, 3)[
            np.arange(len(row_ids)) + row_ids
        ]
        tokens = pa.array(words.vocabulary(), pa.string()).take(words.ids)
        return [
            tokens,
            (contexts >> np.uint64(33)).astype(np.int32),
            *batch.select(["toxic", "fold"]).take(row_ids),
        ]

    occurrences = map_text_batches(
        examples,
        "word string, setting int, toxic boolean, fold int",
        extract_occurrences,
    )
    unique_fold = when(F.min("fold") == F.max("fold"), F.min("fold")).alias("fold")
    contexts = occurrences.groupBy("word", "setting", "toxic").agg(unique_fold)
    return contexts.groupBy("word", "toxic", "fold").agg(count("*").alias("n"))


def _fit_lexicons(
    counts: DataFrame, max_features: int, prior_count: float, min_log_odds: float
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all folds."""

    def count_by_fold(label: bool) -> Column:
        masks = (
            (col("toxic") == label) & ~col("fold").eqNullSafe(fold)
            for fold in range(_FOLDS + 1)
        )
        return array(*(coalesce(F.sum(when(mask, col("n"))), lit(0)) for mask in masks))

    totals = list(zip(*counts.agg(count_by_fold(True), count_by_fold(False)).first()))

    def compute_weight(fold: int) -> Column:
        n_toxic, n_clean = totals[fold]
        if not (n_toxic and n_clean):
            return lit(0.0)
        toxic = col("in_toxic")[fold] + prior_count * n_toxic / (n_toxic + n_clean)
        clean = col("in_clean")[fold] + prior_count * n_clean / (n_toxic + n_clean)
        logp_toxic = log(toxic / n_toxic)
        logp_clean = log(clean / n_clean)
        logp_pooled = log((toxic + clean) / (n_toxic + n_clean))
        significant = (
            2
            * (toxic * (logp_toxic - logp_pooled) + clean * (logp_clean - logp_pooled))
            > _MIN_G_STATISTIC
        )
        lower_bound = logp_toxic - logp_clean - sqrt(1 / toxic + 1 / (clean + 1))
        return when(
            significant & (logp_toxic - logp_clean >= min_log_odds), lower_bound
        ).otherwise(0.0)

    term = concat("word", lit(_WORD_END))
    forms = array_distinct(
        array(term, *(substring(term, 1, length) for length in _STEM_LENGTHS))
    )
    top_features = (
        counts.withColumn("feature", explode(forms))
        .groupBy("feature")
        .agg(
            count_by_fold(True).alias("in_toxic"),
            count_by_fold(False).alias("in_clean"),
        )
        .select(
            "feature",
            "in_toxic",
            array(*map(compute_weight, range(_FOLDS + 1))).alias("weights"),
        )
        .filter(array_max("weights") > 0)
        .orderBy(array_max("weights").desc(), "feature")
        .limit(max_features)
        .collect()
    )
    lexicons = []
    for fold, (n_toxic, _) in enumerate(totals):
        rows = [row for row in top_features if row.weights[fold] > 0]
        # Derive the log-odds of unweighted words from the fraction of toxic text covered by weighted words.
        coverage = sum(
            row.in_toxic[fold] for row in rows if row.feature.endswith(_WORD_END)
        ) / (n_toxic + 1)
        features = pa.array([row.feature for row in rows], pa.string())
        weights = [row.weights[fold] for row in rows]
        lexicons.append(
            Lexicon(
                features, np.array(weights), max(_MIN_GAP_COST, -math.log1p(-coverage))
            )
        )
    return lexicons


def _cross_validate(trials: list[Lexicon], batch: pa.RecordBatch) -> list:
    batch = batch.sort_by("fold")
    n_words = []
    scores = []
    for fold, lexicon in enumerate(trials):
        words = Words(
            batch["text"].filter(pc.equal(batch["fold"], fold)).to_pylist(),
            lower_letter,
        )
        n_words += words.counts.tolist()
        scores += (
            [score for _, _, score in segments] for segments in lexicon.segments(words)
        )
    return [batch["id"], batch["toxic"], n_words, scores]


def _fit_platt_scaling(
    evidence: list[float], labels: list[bool]
) -> tuple[float, float]:
    """Fit a logistic regression and return its intercept and slope. Platt's label smoothing keeps them finite."""
    n_toxic = sum(labels)
    n_clean = len(labels) - sum(labels)
    if not any(evidence):
        return math.log((n_toxic + 1) / (n_clean + 2)), 0.0
    inputs = np.column_stack([np.ones(len(labels)), evidence])
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))

    def loss(coefs: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs)).sum()

    coefs, improvement = np.zeros(2), math.inf
    while improvement > 1e-9:
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        new_coefs = min(
            (coefs + step / 2**halvings for halvings in range(12)), key=loss
        )
        coefs, improvement = new_coefs, loss(coefs) - loss(new_coefs)
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _score_texts(model: ToxicityModel, texts: pa.Array) -> list:
    words = Words(texts.to_pylist(), lower_letter)
    null_dist = model.chance
    evidence, passages = [], []
    for text_index, segments in enumerate(model.lexicon.segments(words)):
        surprisals = [
            null_dist.surprise(score, words.counts[text_index])
            for _, _, score in segments
        ]
        evidence.append(null_dist.evidence(surprisals))
        passages.append(
            [
                (*words.span(text_index, first, last), score, math.exp(-surprisal))
                for (first, last, score), surprisal in zip(segments, surprisals)
                if null_dist.is_significant(surprisal)
            ]
        )
    return [_sigmoid(model.intercept + model.slope * np.array(evidence)), passages]
