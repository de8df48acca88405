"""Jobs that ingest raw files into a typed Parquet table and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelroute.jobs.result import JobResult
from reelroute.sources.lines import read_located_lines
from reelroute.sources.raw import TITLE_ENCODING
from reelroute.stores import ingested


def ingest_lines(
    lines: DataFrame, line_format: ingested.LineFormat, output: str
) -> JobResult:
    """Ingest a DataFrame of raw lines. The result has one row per line, read back from the output."""
    batch = ingested.IngestedBatch(lines.sparkSession, output, line_format)
    counters = batch.write(lines)
    return JobResult(batch.ledger(), counters)


def ingest_ratings(spark: SparkSession, input_path: str, output: str) -> JobResult:
    """Ingest raw rating files into a typed table and quarantine invalid lines with a rejection reason."""
    return ingest_lines(
        read_located_lines(spark, input_path), ingested.RATING_LINES, output
    )


def ingest_titles(
    spark: SparkSession, input_path: str, output: str, encoding: str = TITLE_ENCODING
) -> JobResult:
    """Ingest raw title files into a typed table and quarantine invalid lines with a rejection reason."""
    return ingest_lines(
        read_located_lines(spark, input_path), ingested.title_lines(encoding), output
    )


def ingest_flights(spark: SparkSession, input_path: str, output: str) -> JobResult:
    """Ingest raw flight files into a typed table and quarantine invalid lines with a rejection reason."""
    return ingest_lines(
        read_located_lines(spark, input_path), ingested.FLIGHT_LINES, output
    )


def ingest_points(spark: SparkSession, input_path: str, output: str) -> JobResult:
    """Ingest raw point files into a typed table and quarantine lines that cannot be parsed."""
    return ingest_lines(
        read_located_lines(spark, input_path), ingested.POINT_LINES, output
    )
