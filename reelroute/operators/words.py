"""Word counts. Map-side aggregation means that even a very frequent word shuffles only one row per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
)

from reelroute.functions.words import DEFAULT_INITIALS, initial, words_with_initials
from reelroute.operators.ranking import top_k_per_group
from reelroute.operators.skew import input_shard


def word_occurrences(
    df: DataFrame, text_column: str = "line", initials: str = DEFAULT_INITIALS
) -> DataFrame:
    """Return one ``word`` row per occurrence. Case and punctuation are kept: ``Map``, ``map`` and ``map,`` differ."""
    return df.select(
        explode(words_with_initials(col(text_column), initials)).alias("word")
    )


def word_counts(
    df: DataFrame, text_column: str = "line", initials: str = DEFAULT_INITIALS
) -> DataFrame:
    """Return each distinct ``word`` with its occurrence count ``n``."""
    return (
        word_occurrences(df, text_column, initials)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )


def top_words_per_initial(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent words per initial, with their share of all occurrences for that initial."""
    counts = counts.withColumn("initial", initial(col("word")))
    top_words = top_k_per_group(
        counts, ["initial"], [desc("n"), "word"], k, "word_rank"
    )
    totals_by_initial = counts.groupBy("initial").agg(F.sum("n").alias("n_initial"))
    return top_words.join(totals_by_initial, "initial").select(
        "initial",
        "word_rank",
        "word",
        "n",
        (col("n") / col("n_initial")).alias("share"),
    )


def document_word_counts(
    documents: DataFrame,
    group: str,
    text_column: str = "text",
    initials: str = DEFAULT_INITIALS,
) -> DataFrame:
    """Compute the term frequency ``n`` and document frequency ``n_documents`` per ``group`` and word.

    Each document (one row) emits two arrays: all its words and its distinct words. Counting them separately gives the
    exact document frequency without shuffling a row per document and word.
    """
    return (
        documents.select(
            group, words_with_initials(col(text_column), initials).alias("words")
        )
        .select(
            group,
            posexplode(array("words", array_distinct("words"))).alias(
                "listing", "words"
            ),
        )
        .select(group, "listing", explode("words").alias("word"))
        .groupBy(group, "word")
        .agg(
            count_if(col("listing") == 0).alias("n"),
            count_if(col("listing") == 1).alias("n_documents"),
        )
    )


def approx_frequent_words(
    occurrences: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the words that make up at least ``min_share`` of all occurrences, in one scan with fixed-size sketches.

    The result includes every such word and none below half that share. The error in ``n_estimate`` is less than a
    quarter of ``min_share * n_total``. Memory and shuffle size do not grow with the vocabulary.
    """
    # A frequent-items sketch that tracks m words has a count error of at most 3.5 / m of the total.
    max_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    frequent_words = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        occurrences.withColumn("shard", input_shard())
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
        .groupBy(lit(True))
        .agg(frequent_words.alias("frequent"), F.sum("n").alias("n_total"))
        .select(inline("frequent").alias("word", "n_estimate"), "n_total")
        .filter(col("n_estimate") >= 0.75 * min_share * col("n_total"))
    )
