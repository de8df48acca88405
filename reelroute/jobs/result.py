"""The result type returned by jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, including columns omitted from the output files, and its counters."""

    rows: DataFrame
    counters: dict[str, int] = field(default_factory=dict)
