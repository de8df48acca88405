"""Rule-based quality filtering for documents and their source hosts.

Each host's failure rate is shrunk towards the mean across hosts using an empirical Bayes beta prior, so a small host
is not rejected for two bad pages, while a large host with thousands of them is.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    var_samp,
    when,
)

from reelroute.llm import arrays
from reelroute.llm.batches import map_texts
from reelroute.llm.columns import (
    stash_row,
    sanitize_text,
    with_struct_fields,
    with_lookup,
)
from reelroute.llm.words import WHITE_SPACE, Words, non_space
from reelroute.workspace import measured_checkpoint

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each rule name to a SQL predicate over the metrics that is true when a document fails the rule.
CORE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
RULES = {
    **CORE_RULES,
    "symbol_heavy": "4 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > n_words",
    "fragmented": "2 * word_chars < 3 * n_words",
}

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5


def with_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the metrics used by the rules. Words are split on ASCII whitespace; null or empty texts get all zeros.

    - ``n_words`` and ``word_chars``: number of words and their total length in code points
    - ``n_symbols``: number of characters from ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by a five-word window that occurs more than once in the text
    """
    return with_struct_fields(
        docs,
        map_texts(
            sanitize_text(text),
            ", ".join(f"{name} bigint" for name in METRICS),
            _compute_metrics,
        ),
    )


def host_failure_rates(
    failures: DataFrame, prior_strength: tuple[float, float] = (10.0, 1000.0)
) -> DataFrame:
    """Aggregate ``(host, failed)`` rows into ``(host, n_docs, n_failed, failure_rate)``, excluding null hosts.

    The rate is the posterior mean under a beta prior fitted by the method of moments: the less host rates vary beyond
    sampling noise, the larger the prior's effective sample size. That size is clamped to the ``prior_strength`` range
    because it cannot be estimated reliably from only a few hosts.
    """
    raw_rate = col("n_failed") / col("n_docs")
    by_host = failures.dropna(subset="host").groupBy("host")
    host_stats = measured_checkpoint(
        by_host.agg(count("*").alias("n_docs"), count_if("failed").alias("n_failed")),
        mean=avg(raw_rate),
        variance=var_samp(raw_rate),
        chance=avg(1 / col("n_docs")),
    )
    mean, variance, mean_inverse_n = (
        host_stats.totals[name] or 0.0 for name in ("mean", "variance", "chance")
    )
    # The variance of a host's rate over n documents is mean * (1 - mean) * (1/n + (1 - 1/n) / (strength + 1)).
    excess_variance = variance - mean * (1 - mean) * mean_inverse_n
    fitted_strength = (
        mean * (1 - mean) * (1 - mean_inverse_n) / excess_variance - 1
        if excess_variance > 0
        else float("inf")
    )
    strength = min(max(fitted_strength, prior_strength[0]), prior_strength[1])
    posterior_mean = (col("n_failed") + mean * strength) / (col("n_docs") + strength)
    return host_stats.frame.withColumn("failure_rate", F.round(posterior_mean, 9))


def with_quality_flags(
    metrics_df: DataFrame,
    host: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Add ``failed_rules``, ``host_failure_rate``, ``host_rejected`` and ``kept`` to rows with quality metrics.

    A host is rejected if its smoothed failure rate is strictly above ``max_failure_rate``. A document is kept if it
    passes every rule and its host is not rejected. Documents with a null host get a null rate, so only the rules apply.
    Rows are not deduplicated. ``metrics_df`` is read twice, so persist it first if that is cheaper than recomputing it.
    """
    failed_rules = array_compact(
        array(*(when(expr(condition), name) for name, condition in rules.items()))
    )
    host_rates = host_failure_rates(
        metrics_df.select(
            col(host).alias("host"), (size(failed_rules) > 0).alias("failed")
        )
    )
    joined = with_lookup(
        metrics_df,
        col(host),
        host_rates.select("host", col("failure_rate").alias("host_failure_rate")),
    )
    host_rejected = coalesce(col("host_failure_rate") > max_failure_rate, lit(False))
    is_kept = (size(failed_rules) == 0) & ~host_rejected
    return joined.withColumns(
        {"failed_rules": failed_rules, "host_rejected": host_rejected, "kept": is_kept}
    )


def drop_low_quality(
    docs: DataFrame, text: str = "text", host: str = "source", **options
) -> DataFrame:
    """Return the documents kept by :func:`with_quality_flags`, unchanged. Texts are scanned twice, not persisted."""
    metrics_df = with_quality_metrics(stash_row(docs, text, host), text)
    return (
        with_quality_flags(metrics_df.drop(text), host, **options)
        .filter("kept")
        .select("row.*")
    )


def _compute_metrics(column: pa.Array) -> list:
    texts = column.to_pylist()
    words = Words(texts, non_space)
    starts, window_offsets = words.window_starts(_WINDOW_WORDS)
    window_ids = arrays.window_ids(
        words.ids,
        starts,
        _WINDOW_WORDS,
        scope=arrays.offsets_to_group_ids(window_offsets),
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        starts[np.bincount(window_ids)[window_ids] > 1, None] + np.arange(_WINDOW_WORDS)
    ] = True

    lines_per_text = (
        [line for line in text.split("\n") if line.strip(WHITE_SPACE)] for text in texts
    )
    return [
        words.counts,
        arrays.group_sums(words.lengths, words.bounds),
        [
            len(encoded) - len(encoded.translate(None, _SYMBOLS))
            for encoded in map(str.encode, texts)
        ],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        arrays.group_sums(is_repeated, words.bounds),
    ]
