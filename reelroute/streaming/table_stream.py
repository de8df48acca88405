"""Exactly-once streaming writes to a table.

Spark replays the last micro-batch after an interruption. Commits are keyed by batch ID, so a replay is detected and
writes nothing. The stream's checkpoint is stored in the table directory so it cannot be paired with the wrong table.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from reelroute.session import is_single_machine, shuffle_partitions, using_settings
from reelroute.sources import folders
from reelroute.stores.commits import CommitTable

# Arbitrarily late rows are accepted, so state is never evicted. RocksDB keeps it on disk instead of on the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on startup, so streams that share a session must start one at a time.
_START_LOCK = threading.Lock()

# Compact an upsert table when readers would have to merge more than this many commits.
COMPACT_BEYOND = 32


def batch_name(batch_id: int) -> str:
    """Return the commit name for a micro-batch."""
    return f"batch-{batch_id}"


class TableStream:
    """A streaming query that passes each new micro-batch and its ID to ``commit_batch``, which commits it to ``table``.

    If ``keys`` are given, the current row for each key is the one that ranks highest on the ``order`` columns.
    """

    def __init__(
        self,
        source: DataFrame,
        table: CommitTable,
        commit_batch: Callable[[DataFrame, int], object],
        keys: Sequence[str] = (),
        order: Sequence[str] = ("batch_id",),
    ):
        self.table = table
        self._source = source
        self._commit_batch = commit_batch
        self._keys, self._order = list(keys), list(order)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Otherwise, it processes all
        available data and terminates.
        """
        spark = self._source.sparkSession
        if folders.read_summary(spark, self.table.path) is None:
            metadata = {
                "schema": self.table.schema.jsonValue(),
                "keys": self._keys,
                "order": self._order,
            }
            folders.write_summary(spark, self.table.path, metadata)
        with _START_LOCK, using_settings(spark, _stream_settings(spark)):
            return (
                self._source.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.table.path}/checkpoint")
                .trigger(
                    **(
                        {"processingTime": interval}
                        if interval
                        else {"availableNow": True}
                    )
                )
                .foreachBatch(self._process)
                .start()
            )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def result(self) -> DataFrame:
        """Return the table's current rows as of the last committed batch."""
        return _latest_per_key(self.table.stored_rows(), self._keys, self._order).drop(
            "batch_id"
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_name(batch_id) in self.table.commit_names():
            # The replayed batch is already committed, but it must still be evaluated to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._commit_batch(batch_df, batch_id)


class UpsertTable(CommitTable):
    """A table with the schema of ``template_df`` plus ``batch_id``, where later batches replace rows by key."""

    def __init__(self, template_df: DataFrame, path: str, keys: Sequence[str]):
        schema = template_df.withColumn("batch_id", lit(0).cast("bigint")).schema
        super().__init__(
            template_df.sparkSession,
            path,
            schema,
            resolve=lambda df: _latest_per_key(df, keys, ["batch_id"]),
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        self.commit(
            batch_name(batch_id), updates_df.withColumn("batch_id", lit(batch_id))
        )
        self.compact(COMPACT_BEYOND)


def upsert_stream(
    aggregated_df: DataFrame, path: str, keys: Sequence[str]
) -> TableStream:
    """Upsert a streaming aggregate into the table at ``path``. Each batch writes only the groups that it changed."""
    table = UpsertTable(aggregated_df, path, keys)
    return TableStream(aggregated_df, table, table.upsert, keys)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a stream's output table. Safe to call from any session, even while the stream runs."""
    metadata = folders.read_summary(spark, path)
    if metadata is None:
        raise FileNotFoundError(f"No stream has written to {path}")
    stored_df = CommitTable(
        spark, path, StructType.fromJson(metadata["schema"])
    ).stored_rows()
    return _latest_per_key(stored_df, metadata["keys"], metadata["order"]).drop(
        "batch_id"
    )


def _latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    if not keys:
        return df
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    latest_aggs = (
        max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_aggs).select(*df.columns)


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming settings to apply on top of the session config."""
    settings = {
        name: value
        for name, value in _STATE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if is_single_machine(spark):
        # Each partition adds state store overhead to every batch, so use at most one per core on a single machine.
        n_cores = spark.sparkContext.defaultParallelism
        settings["spark.sql.shuffle.partitions"] = str(
            min(shuffle_partitions(spark), n_cores)
        )
    return settings
