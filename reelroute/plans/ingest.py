"""Ingestion queries for a dataset's archived raw lines. Each returns one row per line, read back from its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelroute.jobs.ingest import ingest_lines
from reelroute.sources.tables import read_table
from reelroute.stores import ingested
from reelroute.workspace import new_work_folder


def ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating lines and return each line's typed values or quarantine reason."""
    return _ingest(spark, data_dir, "rating_lines", ingested.RATING_LINES)


def titles_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest title lines and return each line's decoded values or quarantine reason."""
    return _ingest(spark, data_dir, "title_lines", ingested.title_lines())


def flights_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest flight lines and return each line's ten typed fields or quarantine reason."""
    return _ingest(spark, data_dir, "flight_lines", ingested.FLIGHT_LINES)


def points_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest point lines, parsing each into both its classification and its clustering fields."""
    return _ingest(spark, data_dir, "point_lines", ingested.POINT_LINES).drop("status")


def _ingest(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    line_format: ingested.LineFormat,
) -> DataFrame:
    return ingest_lines(
        read_table(spark, data_dir, table_name),
        line_format,
        new_work_folder(spark, "ingested"),
    ).rows
