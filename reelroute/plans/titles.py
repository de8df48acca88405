"""Queries over the title lookup table. The catalog is version 0, and each update is versioned by its ``load_no``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelroute.sources.tables import read_table
from reelroute.stores.titles import TitleLookup
from reelroute.workspace import new_work_folder


def read_title_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_updates").select(
        "movie_id", "title", col("load_no").alias("version")
    )


def title_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the lookup table after upserting all loads."""
    return _build_title_lookup(spark, data_dir).scan()


def title_lookup_prefix_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each row key with the prefix ``movie1``, after all loads."""
    return _build_title_lookup(spark, data_dir).scan(prefix="movie1")


def title_lookup_before_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup table snapshot before the latest load, which is the state a rollback would restore."""
    lookup = _build_title_lookup(spark, data_dir)
    return lookup.scan(as_of=max(lookup.versions(), default=0) - 1)


def title_lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title change history, with the version range in which each title was valid."""
    return _build_title_lookup(spark, data_dir).history()


def _build_title_lookup(spark: SparkSession, data_dir: str) -> TitleLookup:
    initial_df = read_table(spark, data_dir, "titles").select(
        "movie_id", "title", lit(0).alias("version")
    )
    lookup = TitleLookup(spark, new_work_folder(spark, "lookup"))
    lookup.upsert_loads(initial_df.union(read_title_updates(spark, data_dir)))
    return lookup
