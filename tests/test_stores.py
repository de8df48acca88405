"""Check that writes to stored tables are atomic and idempotent."""

from __future__ import annotations

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from reelroute.sources.tables import SCHEMAS
from reelroute.stores.commits import CommitTable
from reelroute.stores.ratings import CurrentRatings, MovieProfiles
from reelroute.stores.titles import TitleLookup
from tests.support import assert_rows, get_physical_plan

_TITLES_SCHEMA = "movie_id bigint, title string"
_JANUARY = date(2005, 1, 1)
_JUNE = date(2005, 6, 1)
_JULY = date(2005, 7, 1)


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), "id bigint")
    table.commit("first", spark.range(2))
    failing_df = spark.range(2, 10).select(
        when(col("id") < 9, col("id")).otherwise(raise_error(lit("stop")))
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.commit("second", failing_df.toDF("id"))
    assert_rows(
        CommitTable(spark, str(tmp_path), "id bigint").current_rows(), [(0,), (1,)]
    )
    assert table.commit("second", spark.range(2, 3)) and not table.commit(
        "second", spark.range(50)
    )
    assert_rows(table.current_rows(), [(0,), (1,), (2,)])


def test_data_without_commit_marker_is_ignored(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "data" / "stopped" / "commit=first"))
    assert CommitTable(spark, str(tmp_path), "id bigint").current_rows().count() == 0


def test_reads_are_snapshot_isolated_and_new_reads_see_later_commits(spark, tmp_path):
    writer, reader = (CommitTable(spark, str(tmp_path), "id bigint") for _ in range(2))
    writer.commit("first", spark.range(1))
    snapshot_df = reader.current_rows()
    writer.commit("second", spark.range(2))
    writer.commit_snapshot("third", spark.range(7, 8))
    assert_rows(snapshot_df, [(0,)])
    assert_rows(reader.current_rows(), [(7,)])
    assert [folder.rpartition("=")[2] for folder in reader.superseded_folders()] == [
        "first",
        "second",
    ]


def test_upsert_keeps_latest_title_and_scan_matches_string_prefix(
    spark, frame, tmp_path
):
    lookup = TitleLookup(spark, str(tmp_path))
    assert lookup.upsert(frame([(1, "Alpha"), (2, "Twin")], _TITLES_SCHEMA)) == 0
    assert (
        lookup.upsert(frame([(1, "Alpha II"), (10, "Ten"), (2, None)], _TITLES_SCHEMA))
        == 1
    )
    assert_rows(
        lookup.scan("movie1"), [("movie1", 1, "Alpha II", 1), ("movie10", 10, "Ten", 1)]
    )
    assert_rows(lookup.scan(as_of=0).select("title"), [("Alpha",), ("Twin",)])
    assert "StringStartsWith(row_key,movie1)" in get_physical_plan(
        lookup.scan("movie1")
    )


def test_loads_commit_once_in_version_order_and_compaction_preserves_history(
    spark, frame, tmp_path
):
    lookup = TitleLookup(spark, str(tmp_path))
    loads = [(1, "A", 10), (1, "B", 9), (1, "A", 2), (1, "A", 3)]
    lookup.upsert_loads(frame(loads[2:], f"{_TITLES_SCHEMA}, version int"))
    lookup.upsert_loads(
        frame([*loads, (1, "Too late", 2)], f"{_TITLES_SCHEMA}, version int")
    )
    assert lookup.table.commit_names() == ["load-2", "load-3", "load-9", "load-10"]
    assert lookup.table.compact() and not lookup.table.compact()
    assert_rows(
        lookup.history(),
        [("movie1", 2, 9, "A"), ("movie1", 9, 10, "B"), ("movie1", 10, None, "A")],
    )
    assert lookup.upsert(frame([], _TITLES_SCHEMA)) == 11


def test_profile_merge_is_idempotent_across_restarts(spark, frame, tmp_path):
    early_df = frame([(1, 7, 5, _JUNE, _JUNE)], SCHEMAS["ratings"])
    late_df = frame(
        [(1, 8, 2, _JANUARY, _JULY), (2, 8, 3, _JULY, _JULY)], SCHEMAS["ratings"]
    )
    batches = [(1, early_df), (2, late_df), (1, early_df), (2, late_df)]
    assert [MovieProfiles(spark, str(tmp_path)).merge(*batch) for batch in batches] == [
        True,
        True,
        False,
        False,
    ]
    expected = [(1, _JANUARY, _JUNE, 2, 3.5, 2), (2, _JULY, _JULY, 1, 3.0, 2)]
    assert_rows(MovieProfiles(spark, str(tmp_path)).read(), expected)


def test_merge_backlog_skips_already_merged_batches(spark, frame, tmp_path):
    backlog_df = frame(
        [(1, 7, stars, _JUNE, _JUNE) for stars in (5, 2, 3)], SCHEMAS["ratings"]
    )
    profiles = MovieProfiles(spark, str(tmp_path))
    profiles.merge(2, backlog_df.filter("rating = 2"))
    assert [profiles.merge_backlog(backlog_df, col("rating")) for _ in range(2)] == [
        [3, 5],
        [],
    ]
    assert_rows(profiles.read(), [(1, _JUNE, _JUNE, 3, 10 / 3, 5)])


def test_late_arriving_older_rating_does_not_overwrite_current_rating(
    spark, frame, tmp_path
):
    store = CurrentRatings(spark, str(tmp_path))
    store.merge(
        "june",
        frame([(1, 7, 4, _JUNE, _JUNE), (2, 7, 4, _JUNE, _JUNE)], SCHEMAS["ratings"]),
    )
    store.merge(
        "july",
        frame(
            [(1, 7, 5, _JANUARY, _JULY), (2, 7, 1, _JUNE, _JULY)], SCHEMAS["ratings"]
        ),
    )
    expected = [(7, 1, 4, _JUNE, _JUNE), (7, 2, 1, _JUNE, _JULY)]
    assert_rows(store.read(), expected)
    store.table.compact()
    assert_rows(store.table.stored_rows(), expected)


def test_merges_are_compacted_into_snapshot_readable_without_shuffle(
    spark, frame, tmp_path
):
    store = CurrentRatings(spark, str(tmp_path), compact_beyond=2)
    for day in (_JUNE, _JULY, _JANUARY):
        store.merge(
            str(day), frame([(1, 7, day.month % 5, day, _JULY)], SCHEMAS["ratings"])
        )
    assert_rows(store.read(), [(7, 1, 2, _JULY, _JULY)])
    assert "Exchange" not in get_physical_plan(store.read())
