"""Word count queries over words that start with m to q."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelroute.jobs.words import word_count
from reelroute.operators import words
from reelroute.plans.archives import export_text_files
from reelroute.sources.tables import read_table
from reelroute.workspace import new_work_folder


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on text files and return each word's count and output bucket."""
    return word_count(
        spark,
        export_text_files(spark, data_dir, "corpus_lines"),
        new_work_folder(spark, "counts"),
    ).rows


def top_words_per_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per initial letter, with their share of that letter's total."""
    return words.top_words_per_initial(
        words.word_counts(read_table(spark, data_dir, "corpus_lines"))
    )


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct documents per language and word."""
    return words.document_word_counts(
        read_table(spark, data_dir, "documents"), group="lang"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of all occurrences, with approximate counts."""
    return words.approx_frequent_words(
        words.word_occurrences(read_table(spark, data_dir, "corpus_lines"))
    )
