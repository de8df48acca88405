"""Streaming word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelroute.functions.words import DEFAULT_INITIALS
from reelroute.operators.words import word_counts
from reelroute.streaming.table_stream import TableStream, upsert_stream


def running_word_counts(
    stream: DataFrame, path: str, column: str = "line", initials: str = DEFAULT_INITIALS
) -> TableStream:
    """Upsert running counts of words starting with one of ``initials`` into the table at ``path``."""
    return upsert_stream(word_counts(stream, column, initials), path, ["word"])
