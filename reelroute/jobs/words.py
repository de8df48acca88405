"""The word count job."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, concat_ws

from reelroute.functions.words import DEFAULT_INITIALS, initial_bucket
from reelroute.jobs.result import JobResult
from reelroute.operators.words import word_counts
from reelroute.sources import folders
from reelroute.sources.lines import read_lines
from reelroute.workspace import checkpoint


def word_count(
    spark: SparkSession, input_path: str, output: str, initials: str = DEFAULT_INITIALS
) -> JobResult:
    """Count the words with the given initials and write the counts as TSV, partitioned by initial.

    Partition directories are named ``bucket=0`` and so on. Multiple tasks write to each, and every file is sorted by
    word. Words never contain tabs or line breaks, so no escaping is needed.
    """
    folders.require_absent(spark, output)
    counts = checkpoint(word_counts(read_lines(spark, input_path), initials=initials))
    counts = counts.select(
        "word", initial_bucket(col("word"), initials).alias("bucket"), "n"
    )
    lines = counts.sortWithinPartitions("bucket", "word").select(
        "bucket", concat_ws("\t", "word", "n")
    )
    lines.write.partitionBy("bucket").text(output)
    return JobResult(counts)
