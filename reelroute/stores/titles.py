"""A versioned title lookup table that retains the full history of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lag, lead, lit, struct

from reelroute.stores.commits import CommitTable

KEY_PREFIX = "movie"
_LOAD_PREFIX = "load-"


def title_writes(rows: DataFrame) -> DataFrame:
    """Deduplicate by ``movie_id`` and ``version``, keeping the maximum ``title``, and add ``row_key``."""
    return (
        rows.dropna(subset=["movie_id", "title"])
        .groupBy("movie_id", "version")
        .agg(F.max("title").alias("title"))
        .withColumn("row_key", concat(lit(KEY_PREFIX), col("movie_id").cast("string")))
    )


class TitleLookup:
    """Titles keyed by ``movie<id>``. Each key resolves to its highest version, regardless of write order."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "row_key string, movie_id bigint, title string, version bigint"
        self.table = CommitTable(
            spark, path, schema, resolve=title_writes, sort_by=["row_key"]
        )

    def versions(self) -> list[int]:
        """Return the versions of the applied loads in ascending order."""
        return sorted(
            int(name.removeprefix(_LOAD_PREFIX))
            for name in self.table.commit_names()
            if name.startswith(_LOAD_PREFIX)
        )

    def upsert(self, titles_df: DataFrame, version: int | None = None) -> int:
        """Upsert one load of ``movie_id`` and ``title`` rows and return its version, which defaults to the next one.

        Reapplying an existing version is a no-op.
        """
        if version is None:
            max_version = (
                self.table.stored_rows().agg(F.max("version")).first()[0]
                if self.table.commit_names()
                else None
            )
            version = (
                max([-1 if max_version is None else max_version, *self.versions()]) + 1
            )
        self.table.commit(
            f"{_LOAD_PREFIX}{version}",
            title_writes(titles_df.withColumn("version", lit(version))),
        )
        return version

    def upsert_loads(self, loads_df: DataFrame) -> None:
        """Upsert one load per ``version`` in a single scan. Each load is committed atomically, in version order."""
        self.table.commit_each(_LOAD_PREFIX, title_writes(loads_df), col("version"))

    def scan(self, prefix: str = KEY_PREFIX, as_of: int | None = None) -> DataFrame:
        """Return the latest record for each key starting with ``prefix``, optionally as of version ``as_of``."""
        versions_df = self.table.stored_rows().filter(col("row_key").startswith(prefix))
        if as_of is not None:
            versions_df = versions_df.filter(col("version") <= as_of)
        return (
            versions_df.groupBy("movie_id")
            .agg(F.max(struct("version", "title", "row_key")).alias("latest"))
            .select("latest.row_key", "movie_id", "latest.title", "latest.version")
        )

    def history(self) -> DataFrame:
        """Return SCD Type 2 history: one row per title change, valid over ``[from_version, to_version)``."""
        version_window = Window.partitionBy("row_key").orderBy("version")
        return (
            self.table.current_rows()
            .withColumn(
                "is_change", ~col("title").eqNullSafe(lag("title").over(version_window))
            )
            .filter("is_change")
            .select(
                "row_key",
                col("version").alias("from_version"),
                lead("version").over(version_window).alias("to_version"),
                "title",
            )
        )
