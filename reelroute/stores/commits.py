"""An append-only Parquet table with named, atomic commits.

Each commit writes its rows to its own directory and then creates an empty marker file. Readers only load commits
that have a marker, so partial writes are never visible, and commits are idempotent by name. Existing files are never
rewritten or deleted. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from reelroute.sources import folders

_CHANGES, _SNAPSHOT = "changes", "snapshot"


class _CommitMarker(NamedTuple):
    """The dot-separated parts of a marker's file name."""

    sequence: str
    kind: str
    name: str
    write_id: str


class CommitTable:
    """A Parquet table at ``path``, created on its first commit.

    ``resolve`` merges the stored rows into the current state on read, for example by keeping the latest row per key.
    This makes a commit an upsert whose cost scales with the number of changed rows rather than the table size.
    Files are sorted by ``sort_by`` so that filters on those columns can skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._resolve, self._sort_by = resolve, sort_by
        self._known: list[_CommitMarker] = []

    def commit_names(self) -> list[str]:
        """Return the names of all commits, oldest first."""
        return [marker.name for marker in self._markers()]

    def commit(self, name: str, df: DataFrame) -> bool:
        """Append ``df`` unless a commit with this name exists. Return whether a commit was written."""
        return self._write(_CHANGES, name, df)

    def commit_snapshot(self, name: str, df: DataFrame) -> bool:
        """Like :meth:`commit`, but ``df`` supersedes all earlier commits."""
        return self._write(_SNAPSHOT, name, df)

    def commit_each(
        self, prefix: str, df: DataFrame, commit_number: Column
    ) -> list[str]:
        """Write one commit ``<prefix><commit_number>`` per distinct integer, in ascending order, using one Spark job.

        Skip numbers that are already committed and return the names of the new commits.
        """
        markers = self._markers()
        write_id = uuid.uuid4().hex
        tagged_df = df.select(
            *self._columns(),
            concat(lit(prefix), commit_number.cast("string")).alias("commit"),
        )
        pending_df = tagged_df.filter(
            ~col("commit").isin([marker.name for marker in markers])
        )
        write_dir = f"{self.path}/data/{write_id}"
        pending_df.sortWithinPartitions("commit", *self._sort_by).write.partitionBy(
            "commit"
        ).parquet(write_dir)

        names = [
            folder.removeprefix("commit=")
            for folder in folders.list_names(self.spark, write_dir, "commit=*")
        ]
        names.sort(key=lambda name: int(name.removeprefix(prefix)))
        for sequence, name in enumerate(names, len(markers)):
            self._mark(_new_marker(sequence, _CHANGES, name, write_id))
        return names

    def rows_of(self, name: str) -> DataFrame:
        """Return the rows of the named commit."""
        return self._read([marker for marker in self._markers() if marker.name == name])

    def stored_rows(self) -> DataFrame:
        """Return the rows of the latest snapshot and all later commits, including superseded rows."""
        return self._read(self._live_markers())

    def current_rows(self) -> DataFrame:
        """Return the current state of the table. Later commits do not affect the returned DataFrame."""
        live_markers = self._live_markers()
        has_changes = any(marker.kind == _CHANGES for marker in live_markers)
        return (
            self._resolve(self._read(live_markers))
            if self._resolve and has_changes
            else self._read(live_markers)
        )

    def compact(self, max_commits: int = 1) -> bool:
        """Write the current rows as a snapshot if readers have to merge more than ``max_commits`` commits."""
        live_markers = self._live_markers()
        if len(live_markers) <= max_commits:
            return False
        return self.commit_snapshot(
            f"compacted-{live_markers[-1].sequence}", self.current_rows()
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by a snapshot. They are safe to delete once earlier readers finish."""
        live_markers = self._live_markers()
        return [
            self._folder(marker)
            for marker in self._known[: len(self._known) - len(live_markers)]
        ]

    def _write(self, kind: str, name: str, df: DataFrame) -> bool:
        markers = self._markers()
        if any(marker.name == name for marker in markers):
            return False
        marker = _new_marker(len(markers), kind, name, uuid.uuid4().hex)
        df = df.select(*self._columns())
        (
            df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
        ).write.parquet(self._folder(marker))
        self._mark(marker)
        return True

    def _read(self, markers: list[_CommitMarker]) -> DataFrame:
        if not markers:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_cols)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, markers))

    def _columns(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.schema]

    def _folder(self, marker: _CommitMarker) -> str:
        return f"{self.path}/data/{marker.write_id}/commit={marker.name}"

    def _mark(self, marker: _CommitMarker) -> None:
        folders.write_text(self.spark, f"{self.path}/commits/{'.'.join(marker)}", "")

    def _markers(self) -> list[_CommitMarker]:
        """Return all markers in order.

        Markers are immutable, so the first full listing is cached and later lookups probe the next sequence number.
        """
        while True:
            pattern = (
                f"{_format_sequence(len(self._known))}.*" if self._known else "[0-9]*"
            )
            file_names = folders.list_names(self.spark, f"{self.path}/commits", pattern)
            if not file_names:
                return list(self._known)
            self._known += (
                _CommitMarker(*file_name.split(".")) for file_name in file_names
            )

    def _live_markers(self) -> list[_CommitMarker]:
        markers = self._markers()
        latest_snapshot_index = max(
            (i for i, marker in enumerate(markers) if marker.kind == _SNAPSHOT),
            default=0,
        )
        return markers[latest_snapshot_index:]


def _new_marker(sequence: int, kind: str, name: str, write_id: str) -> _CommitMarker:
    if not re.fullmatch("[A-Za-z0-9_-]+", name):
        raise ValueError(
            f"A commit name holds only letters, digits, '_' and '-', not {name!r}"
        )
    return _CommitMarker(_format_sequence(sequence), kind, name, write_id)


def _format_sequence(sequence: int) -> str:
    return f"{sequence:010d}"
