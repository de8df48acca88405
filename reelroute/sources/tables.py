"""Schemas and readers for the Parquet tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_ARCHIVED_LINES = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "ratings": "movie_id bigint, user_id bigint, rating int, rating_date date, received_date date",
    "titles": "movie_id bigint, release_year int, title string",
    "title_updates": "movie_id bigint, release_year int, title string, load_no int",
    "flights": (
        "flight_id bigint, flight_year int, flight_month int, flight_date date, origin string, dest string, "
        "dep_time int, arr_time int, arr_delay double, cancelled boolean, diverted boolean"
    ),
    "train_points": "point_id bigint, title string, rating_year int, avg_rating double",
    "query_points": "query_id bigint, title string, rating_year int, avg_rating double",
    "start_centroids": "config_id bigint, cluster_id bigint, x double, y double",
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "rating_lines": _ARCHIVED_LINES,
    "flight_lines": _ARCHIVED_LINES,
    "corpus_lines": _ARCHIVED_LINES,
    "point_lines": _ARCHIVED_LINES,
    "title_lines": "line_id bigint, line_bytes binary",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with its declared schema."""
    return read_rows(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_rows(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files from any path using the schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)
