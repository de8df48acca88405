"""Language identification with one interpolated Kneser-Ney character model per language.

The models predict each letter of a word, and the end of the word, from the preceding letters. Spark counts and smooths
the n-grams of all labelled texts; the pruned models are broadcast as sorted arrays of hashes. Each text is assigned the
language with the lowest cross-entropy (bits per character), and is rejected if that is unusually high for the language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    least,
    left,
    length,
    lit,
    percentile,
    pmod,
    substring,
    when,
    xxhash64,
)

from reelroute.llm import arrays
from reelroute.llm.batches import map_text_batches, map_texts
from reelroute.llm.columns import sanitize_text, with_struct_fields
from reelroute.llm.words import Words, lower_letter
from reelroute.operators.joins import join_lookup
from reelroute.operators.ranking import number_rows
from reelroute.workspace import ScratchSpace, create_local_frame

UNDETERMINED = "und"

# The lowest order backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 2**16
# Up to about this many characters, sampling noise rather than topic dominates a text's deviation from the language mean.
_VARIANCE_FLOOR_CHARS = 500
# Languages with fewer held-out texts than this get no rejection threshold.
_MIN_CALIBRATION_TEXTS = 10


@dataclass(frozen=True)
class LanguageModels:
    """Fitted character n-gram models, keyed by language.

    ``tables`` holds four arrays per language: sorted n-gram hashes, their discounted probabilities, sorted context
    hashes and their backoff weights. ``limits`` holds each language's mean bits per character and its rejection
    threshold: the maximum excess over that mean, normalized by the text's standard error scale.
    """

    order: int
    tables: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    limits: dict[str, tuple[float, float]]


def fit(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    order: int = 5,
    max_ngrams: int = 1_000_000,
    reject_rate: float = 0.01,
    calibration_folds: int = 8,
) -> LanguageModels:
    """Fit models on all rows with a language label and at least one letter. Rows are not deduplicated.

    ``max_ngrams`` caps the n-grams collected and broadcast. This budget is split evenly across languages and then
    across orders, with unused budget carried over to higher orders. Each order keeps its most frequent n-grams; pruned
    probability mass backs off to lower orders. One in ``calibration_folds`` texts is held out, and the rejection
    thresholds are calibrated to reject ``reject_rate`` of them under models fitted on the remaining texts.
    """
    examples = labelled.select(
        sanitize_text(text).alias("text"), col(lang).cast("string").alias("lang")
    ).dropna(subset="lang")
    examples = examples.withColumn(
        "held_back", pmod(xxhash64("text"), lit(calibration_folds)) == 0
    )
    batch_counts = map_text_batches(
        examples,
        "lang string, held_back boolean, gram string, n bigint",
        partial(_count_ngrams, order),
    )
    with ScratchSpace(labelled.sparkSession) as scratch:
        counts = scratch.store(
            batch_counts.groupBy("lang", "gram").agg(
                F.sum("n").alias("n"),
                F.sum(when(~col("held_back"), col("n"))).alias("n_trial"),
            )
        )
        train_counts = counts.select("lang", "gram", col("n_trial").alias("n")).dropna()
        calibration_models = LanguageModels(
            order, _estimate_models(train_counts, order, max_ngrams, scratch), {}
        )
        holdout_scores = with_language(
            examples.filter("held_back"), calibration_models
        ).filter(col("lang_pred") == col("lang"))
        holdout_scores = scratch.store(
            holdout_scores.select("lang", "bits_per_char", "n_scored").dropna()
        )
        thresholds = _rejection_thresholds(holdout_scores, reject_rate)
        return LanguageModels(
            order,
            _estimate_models(counts.drop("n_trial"), order, max_ngrams, scratch),
            thresholds,
        )


def with_language(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, ``bits_per_char`` over ``n_scored`` characters, and ``rejected``.

    Ties are broken by language sort order. Texts that are null or have no letters are rejected as ``und``, with a score
    of 0 and null ``bits_per_char``. The same applies to every text if ``models`` contains no languages.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(
        (models.order, models.tables, models.limits)
    )
    schema = "lang_pred string, score double, bits_per_char double, n_scored bigint, rejected boolean"
    return with_struct_fields(
        docs,
        map_texts(
            sanitize_text(text), schema, partial(_predict_languages, broadcast_models)
        ),
    )


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams, returning ``(lang, gram, n, seen, order)`` where ``seen`` is the raw count.

    ``n`` is the raw count at the highest order and the continuation count (distinct preceding characters) below it.
    """
    suffixes = array(
        *(substring("gram", start, order) for start in range(1, order))
    ).cast("array<string>")
    suffix_counts = (
        counts.withColumn("gram", explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("seen"))
    )
    lower_order_counts = suffix_counts.groupBy("lang", substring("gram", 2, order)).agg(
        count("*"), F.sum("seen")
    )
    ngrams = counts.withColumn("seen", col("n")).union(lower_order_counts)
    return ngrams.withColumn("order", length("gram"))


def _discounted_probabilities(ngrams: DataFrame) -> DataFrame:
    """Replace ``n`` with ``share``, the discounted probability ``(n - discount) / context total``."""
    n_singletons, n_doubletons = (count_if(col("n") == n) + 1 for n in (1, 2))
    discounts = ngrams.groupBy("lang", "order").agg(
        least(n_singletons / (n_singletons + 2 * n_doubletons), lit(0.95)).alias(
            "discount"
        )
    )
    # Window partitions stay small: a context has only one row per distinct next character.
    context_window = Window.partitionBy("lang", left("gram", col("order") - 1))
    probability = (col("n") - col("discount")) / F.sum("n").over(context_window)
    return (
        join_lookup(ngrams, discounts, ["lang", "order"])
        .withColumn("share", probability)
        .drop("n", "discount")
    )


def _estimate_models(
    counts: DataFrame, order: int, max_ngrams: int, scratch: ScratchSpace
) -> dict[str, tuple]:
    probabilities = scratch.store(
        _discounted_probabilities(scratch.store(_with_lower_orders(counts, order)))
    )
    top_ngrams = (
        _prune_ngrams(probabilities, order, max_ngrams)
        .select("lang", "gram", "share")
        .toArrow()
    )
    languages = sorted(pc.unique(top_ngrams["lang"]).to_pylist())
    return {
        lang: _build_hash_table(top_ngrams.filter(pc.field("lang") == lang), order)
        for lang in languages
    }


def _prune_ngrams(ngrams: DataFrame, order: int, max_ngrams: int) -> DataFrame:
    """Keep the most frequent n-grams within the quota for each language and order, breaking ties by n-gram hash.

    Each order has at least as many n-grams as the one below it, so the highest order is pruned first.
    """
    group_cols = ["lang", "order"]
    group_sizes = sorted(ngrams.groupBy(*group_cols).count().collect())
    languages = {lang for lang, _, _ in group_sizes}
    remaining_budget = {lang: max_ngrams // len(languages) for lang in languages}
    quotas = []
    for lang, ngram_order, size in group_sizes:
        quota = min(size, math.ceil(remaining_budget[lang] / (order - ngram_order + 1)))
        remaining_budget[lang] -= quota
        if quota < size:
            quotas.append((lang, ngram_order, quota))
    if not quotas:
        return ngrams
    quotas_df = create_local_frame(
        ngrams.sparkSession, quotas, "lang string, order int, room bigint"
    )
    with_quota = join_lookup(ngrams, quotas_df, group_cols, "left")
    ranked = number_rows(
        with_quota.dropna(subset="room"),
        group_cols,
        [desc("seen"), xxhash64("gram"), "gram"],
        "rank",
    )
    return with_quota.filter(isnull("room")).unionByName(
        ranked.filter(col("rank") <= col("room")).drop("rank")
    )


def _build_hash_table(ngrams: pa.Table, order: int) -> tuple[np.ndarray, ...]:
    chars = arrays.code_points(
        "".join(pc.utf8_lpad(ngrams["gram"], order, "\0").to_pylist())
    ).reshape(-1, order)
    keys = _hash_rows(chars)
    sort_idx = np.argsort(keys)
    probs = ngrams["share"].to_numpy()[sort_idx]
    contexts, context_ids = np.unique(
        _hash_rows(chars[sort_idx, :-1]), return_inverse=True
    )
    return (
        keys[sort_idx],
        probs,
        contexts,
        np.maximum(1 - np.bincount(context_ids, probs), 1e-15),
    )


def _rejection_thresholds(
    holdout_scores: DataFrame, reject_rate: float
) -> dict[str, tuple[float, float]]:
    lang_means = holdout_scores.groupBy("lang").agg(
        F.round(avg("bits_per_char"), 6).alias("usual"), count("*").alias("n")
    )
    # Round so that the exact percentile only has to count a few thousand distinct values.
    deviation = F.round(
        (col("bits_per_char") - col("usual")) / _standard_error_scale(col("n_scored")),
        1,
    )
    lang_means = lang_means.filter(col("n") >= _MIN_CALIBRATION_TEXTS)
    by_lang = join_lookup(holdout_scores, lang_means, ["lang"]).groupBy("lang", "usual")
    return {
        lang: (mean, threshold)
        for lang, mean, threshold in by_lang.agg(
            percentile(deviation, 1 - reject_rate)
        ).collect()
    }


def _standard_error_scale(n_chars: Column | np.ndarray) -> Column | np.ndarray:
    return (1 / n_chars + 1 / _VARIANCE_FLOOR_CHARS) ** 0.5


def _hash_rows(chars: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Left-padding with zeros does not change the hash."""
    return chars.astype(np.uint64) @ arrays.hash64(np.arange(chars.shape[1], 0, -1))


def _extract_ngrams(
    words: Words, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams as code point rows, the n-gram ID at each vocabulary position, and per-word offsets.

    A word has one position per letter and one for its end. Spaces serve as left padding and as the end-of-word marker.
    """
    lengths = np.diff(words.letter_bounds)
    offsets = arrays.lengths_to_offsets(lengths + order)
    padded = np.full(offsets[-1] + order, ord(" "), np.uint32)
    padded[arrays.concat_ranges(offsets[:-1] + order - 1, lengths)] = words.letters
    ngrams = np.lib.stride_tricks.sliding_window_view(padded, order)[
        arrays.concat_ranges(offsets[:-1], lengths + 1)
    ]
    ngram_ids, distinct = _distinct_rows(ngrams)
    return distinct, ngram_ids, arrays.lengths_to_offsets(lengths + 1)


def _distinct_rows(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = chars.shape[1]
    row_ids, distinct, _ = arrays.deduplicate_groups(
        chars.flatten(), np.arange(len(chars) + 1) * width
    )
    return row_ids, distinct.reshape(-1, width)


def _count_ngrams(order: int, batch: pa.RecordBatch) -> list:
    texts_by_group: dict[tuple[str, bool], list[str]] = {}
    for row in batch.to_pylist():
        texts_by_group.setdefault((row["lang"], row["held_back"]), []).append(
            row["text"]
        )
    chunks = []
    for group, texts in texts_by_group.items():
        words = Words(texts, lower_letter)
        ngrams, ngram_ids, offsets = _extract_ngrams(words, order)
        counts = np.bincount(
            ngram_ids, np.repeat(np.bincount(words.ids), np.diff(offsets))
        ).astype(np.int64)
        ngram_strings = pa.array(ngrams.view(f"U{order}").ravel().tolist(), pa.string())
        chunks.append(
            [
                *(pa.repeat(value, len(counts)) for value in group),
                ngram_strings,
                pa.array(counts),
            ]
        )
    return [pa.concat_arrays(column) for column in zip(*chunks)]


def ngram_probabilities(tables: list[tuple], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, with one column per language."""
    if ngrams.shape[1] == 1:
        probs = np.full((len(ngrams), len(tables)), 1 / _ALPHABET_SIZE)
    else:
        suffix_ids, suffixes = _distinct_rows(ngrams[:, 1:])
        probs = ngram_probabilities(tables, suffixes)[suffix_ids]
    (keys, key_ids), (contexts, context_ids) = (
        np.unique(_hash_rows(chars), return_inverse=True)
        for chars in (ngrams, ngrams[:, :-1])
    )
    for lang_idx, (
        model_keys,
        discounted_probs,
        model_contexts,
        backoff_weights,
    ) in enumerate(tables):
        probs[:, lang_idx] *= arrays.lookup_sorted(
            model_contexts, backoff_weights, contexts, 1.0
        )[context_ids]
        probs[:, lang_idx] += arrays.lookup_sorted(
            model_keys, discounted_probs, keys, 0.0
        )[key_ids]
    return probs


def _predict_languages(shared: Broadcast, column: pa.Array) -> list:
    order, tables, thresholds = shared.value
    texts = column.to_pylist()
    if not tables:
        return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, 0, True)]
    words = Words(texts, lower_letter)
    ngrams, ngram_ids, offsets = _extract_ngrams(words, order)
    n_scored = arrays.group_sums(words.lengths + 1, words.bounds)
    n_chars = np.maximum(n_scored, 1)
    ngram_bits = -np.log2(ngram_probabilities([*tables.values()], ngrams).T)
    word_bits = (
        arrays.group_sums(lang_bits[ngram_ids], offsets) for lang_bits in ngram_bits
    )
    bits_per_char = (
        np.array(
            [
                arrays.group_sums(lang_bits[words.ids], words.bounds)
                for lang_bits in word_bits
            ]
        )
        / n_chars
    )

    best_idx = bits_per_char.argmin(axis=0)
    min_bits = bits_per_char.min(axis=0)
    # Characters are not independent, so scale the evidence by the square root of the character count.
    score = 1 / np.exp2((min_bits - bits_per_char) * np.sqrt(n_chars)).sum(axis=0)
    mean_bits, threshold = np.array(
        [thresholds.get(lang, (0.0, np.inf)) for lang in tables]
    )[best_idx].T
    rejected = (
        np.round((min_bits - mean_bits) / _standard_error_scale(n_chars), 1) > threshold
    )
    no_letters = np.array([not any(map(str.isalpha, text)) for text in texts])
    predicted = np.array([*tables, UNDETERMINED], object)[
        np.where(no_letters, -1, best_idx)
    ]
    return [
        predicted,
        np.where(no_letters, 0.0, score),
        pa.array(min_bits, mask=no_letters),
        n_scored,
        rejected | no_letters,
    ]
