"""Check that streaming jobs keep exactly-once semantics across restarts, including mid-batch failures."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from reelroute import cli
from reelroute.operators.clustering.passes import Centroids
from reelroute.session import using_settings
from reelroute.sources.tables import SCHEMAS
from reelroute.stores.commits import CommitTable
from reelroute.streaming import flights, learning, ratings, table_stream, words
from reelroute.streaming.inbox import read_parquet_stream
from tests.support import LARGE_SCALE_SETTINGS, assert_rows, get_physical_plan

_DAY, _LATER = date(2007, 6, 1), date(2009, 1, 1)


@pytest.fixture
def feed(spark, frame, tmp_path, monkeypatch):
    """Provide a runner that restarts a job for each input batch and returns its result table.

    The second batch fails once, so Spark replays it. ``crash`` places the failure "before" or "after" the table commit.
    """

    def inject_write_failure(job_table: CommitTable, crash: str) -> None:
        original_write = job_table._write

        def failing_write(*args):
            if crash == "after":
                original_write(*args)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(job_table, "_write", failing_write)

    def run(job, schema: str, batches: list[list[tuple]], crash: str):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def create_stream():
            return job(
                read_parquet_stream(spark, str(input_dir), schema),
                str(tmp_path / "table"),
            )

        for batch_id, rows in enumerate(batches):
            pq.write_table(
                frame(rows, schema).toArrow(), input_dir / f"{batch_id}.parquet"
            )
            if batch_id == 1:
                failing_stream = create_stream()
                inject_write_failure(failing_stream.table, crash)
                with pytest.raises(Exception, match="stopped by the test"):
                    failing_stream.catch_up()
            create_stream().catch_up()
        return table_stream.read_result(spark, str(tmp_path / "table"))

    return run


parametrize_crash_timing = pytest.mark.parametrize("crash", ["before", "after"])


@parametrize_crash_timing
def test_word_counts_are_exact_across_restarts_and_compaction(feed, monkeypatch, crash):
    monkeypatch.setattr(table_stream, "COMPACT_BEYOND", 1)
    counts_df = feed(
        words.running_word_counts,
        "line string",
        [[("map nap",)], [("map of",)], [("map of",)]],
        crash,
    )
    assert_rows(counts_df, [("map", 3), ("nap", 1), ("of", 2)])


@parametrize_crash_timing
def test_redelivered_ratings_are_deduplicated(feed, crash):
    first, second, third = ((1, 7, stars, _DAY) for stars in (3, 4, 5))
    batches = [[first, first], [first, second], [second, third, first]]
    rows = [[(*rating, _LATER) for rating in batch] for batch in batches]
    assert_rows(
        feed(ratings.distinct_ratings, SCHEMAS["ratings"], rows, crash),
        [first, second, third],
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["small batches", "large batches"]
)
def test_distinct_ratings_deduplicates_without_state_store(
    spark, feed, monkeypatch, tmp_path, settings
):
    monkeypatch.setattr(ratings, "_RATINGS_PER_TASK", 3)
    monkeypatch.setattr(ratings, "COMPACT_BEYOND", 2)
    old, middle, recent = ((1, 7, 3, day) for day in (_DAY, date(2008, 1, 1), _LATER))
    invalid = (1, None, 3, _DAY)
    other = (2, 7, 3, _DAY)
    batches = [
        [old, middle],
        [old] * 5 + [recent] * 2,
        [invalid],
        [middle, other, old, recent],
    ]
    rows = [
        [(*rating, _LATER + timedelta(days=n)) for n, rating in enumerate(batch)]
        for batch in batches
    ]
    with using_settings(spark, settings):
        assert_rows(
            feed(ratings.distinct_ratings, SCHEMAS["ratings"], rows, "after"),
            [old, middle, recent, other],
        )
    assert not (tmp_path / "table" / "checkpoint" / "state").exists()
    assert CommitTable(
        spark, str(tmp_path / "table"), SCHEMAS["ratings"]
    ).superseded_folders()


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["small batch", "large batch"]
)
def test_stored_ratings_are_scanned_once_per_batch(spark, frame, settings):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    schema = "movie_id bigint, user_id bigint, rating int, rating_date date"
    rows = [(movie_id, 7, 3, _DAY) for movie_id in range(12)]
    stored_df = frame(rows[:10], schema).mapInArrow(count_rows, schema)
    with using_settings(spark, settings):
        assert_rows(
            ratings._new_ratings(frame(rows[8:] * 2, schema), stored_df), rows[10:]
        )
    assert rows_read.value == 10


def test_large_batch_is_build_side_of_join_with_stored_ratings(frame, as_if_huge):
    schema = "movie_id bigint, user_id bigint, rating int, rating_date date"
    plan = get_physical_plan(
        ratings._new_ratings(
            frame([(1, 7, 3, _DAY)], schema), frame([(2, 7, 3, _DAY)], schema)
        )
    )
    assert (
        "LeftOuter, BuildLeft" in plan
        and "Sort" not in plan
        and plan.count("Exchange hashpartitioning") == 2
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["small batches", "large batches"]
)
def test_distinct_ratings_keeps_rows_differing_in_one_column_and_drops_invalid_rows(
    spark, feed, settings
):
    base = (1, 7, 3, _DAY)
    variants = [(2, 7, 3, _DAY), (1, 8, 3, _DAY), (1, 7, 4, _DAY), (1, 7, 3, _LATER)]
    invalid = [
        (None, 7, 3, _DAY),
        (1, None, 3, _DAY),
        (1, 7, None, _DAY),
        (1, 7, 6, _DAY),
        (1, 7, 3, None),
    ]
    batches = [
        [base, base, *invalid],
        [base, *variants, *variants, *invalid],
        [],
        variants,
    ]
    rows = [[(*rating, _LATER) for rating in batch] for batch in batches]
    with using_settings(spark, settings):
        assert_rows(
            feed(ratings.distinct_ratings, SCHEMAS["ratings"], rows, "before"),
            [base, *variants],
        )


def test_user_quadrant_change_leaves_no_stale_row(feed):
    batches = [[(1, 7, 5, _DAY, _DAY)], [(2, 7, 1, _DAY, _LATER)]]
    users_df = feed(
        lambda df, path: ratings.user_quadrants(df, path, 2),
        SCHEMAS["ratings"],
        batches,
        "after",
    )
    assert_rows(users_df, [(7, 2, 3.0, 2)])


@parametrize_crash_timing
def test_legs_are_matched_across_batches_in_either_order(feed, crash):
    def leg(origin: str, dest: str, time: int, delay: float | None) -> tuple:
        return 0, 2007, 6, _DAY, origin, dest, time, time, delay, False, False

    batches = [
        [leg("DEN", "JFK", 1000, 20.0)],
        [leg("ORD", "DEN", 900, 10.0)],
        [leg("DEN", "JFK", 1100, None)],
    ]
    assert_rows(
        feed(flights.daily_delay, SCHEMAS["flights"], batches, crash),
        [(_DAY, 2, 1, 30.0)],
    )


def test_late_arriving_leg_recomputes_only_affected_hub_and_day(spark, feed, tmp_path):
    def leg(day: date, origin: str, dest: str, delay: float) -> tuple:
        return 0, day.year, day.month, day, origin, dest, 1000, 900, delay, False, False

    days = [_DAY + timedelta(days=n) for n in range(0, 121, 30)]
    routes = [("ORD", "DEN"), ("DEN", "JFK"), ("ORD", "ATL"), ("ATL", "JFK")]
    initial_batch = [leg(day, *route, 1.0) for day in days for route in routes]
    late_batch = [leg(day, "DEN", "JFK", 4.0) for day in (days[0], days[-1])]
    expected = [
        (day, 3, 3, 3.0) if day in (days[0], days[-1]) else (day, 2, 2, 2.0)
        for day in days
    ]
    assert_rows(
        feed(
            flights.daily_delay,
            SCHEMAS["flights"],
            [initial_batch, late_batch],
            "before",
        ),
        expected,
    )
    for table in ("table", "table/hub-days"):
        rewritten_df = CommitTable(
            spark, str(tmp_path / table), "flight_date date"
        ).rows_of(table_stream.batch_name(1))
        assert_rows(rewritten_df, [(days[0],), (days[-1],)])


def test_rating_deduplication_is_independent_of_processing_time(feed, monkeypatch):
    monkeypatch.setattr(F, "current_timestamp", lambda: timestamp_seconds(lit(0)))
    rating = (1, 7, 3, _DAY)
    assert_rows(
        feed(
            ratings.distinct_ratings,
            SCHEMAS["ratings"],
            [[(*rating, _LATER)]] * 2,
            "after",
        ),
        [rating],
    )


def test_out_of_order_title_update_does_not_overwrite_newer_version(feed, frame):
    titles_df = frame([(1, "Zero"), (2, "Kept")], "movie_id bigint, title string")
    batches = [[(1, "B", 2)], [(1, "Z", 1), (3, "", 1)], [(1, "A", 2)]]
    schema = "movie_id bigint, title string, version int"
    result_df = feed(
        lambda df, path: ratings.apply_title_changes(df, titles_df, path),
        schema,
        batches,
        "after",
    )
    assert_rows(
        result_df,
        [("movie1", 1, "B", 2), ("movie2", 2, "Kept", 0), ("movie3", 3, "", 1)],
    )


@pytest.mark.parametrize("decay, x, weight", [(1.0, 4.0, 3.0), (0.5, 5.0, 2.0)])
def test_online_centroid_is_weighted_mean_of_assigned_points(feed, decay, x, weight):
    initial_centroids = Centroids.numbered([(0, 0), (100, 0)])
    batches = [[("1\t1",), ("3\t1",)], [("8\t1",), ("bad",), ("9" * 400 + "\t1",)]]

    def job(lines_df, path):
        return learning.online_centroids(lines_df, initial_centroids, path, decay)

    result_df = feed(job, "line string", batches, "after")
    assert_rows(result_df, [(0, x, 1.0, 3, weight), (1, 100.0, 0.0, 0, 0.0)])


def test_running_stream_picks_up_new_files(spark, frame, tmp_path):
    (tmp_path / "inbox").mkdir()
    lines_df = read_parquet_stream(spark, str(tmp_path / "inbox"), "line string")
    stream = words.running_word_counts(lines_df, str(tmp_path / "table"))
    query = stream.start("100 milliseconds")
    try:
        for batch_id in range(2):
            pq.write_table(
                frame([("map",)], "line string").toArrow(), tmp_path / "next"
            )
            (tmp_path / "next").rename(tmp_path / "inbox" / f"{batch_id}.parquet")
            while len(stream.table.commit_names()) <= batch_id:
                query.processAllAvailable()
            assert_rows(stream.result(), [("map", batch_id + 1)])
    finally:
        query.stop()


@pytest.mark.parametrize(
    "job, inputs, expected",
    [
        ("stream-word-count", ["text"], [("movie", 1)]),
        ("stream-yearly-average", ["ratings", "titles"], [(1, 2007, "Only", 1, 3.0)]),
        ("stream-user-quadrants", ["ratings"], [(2, 1, 3.0, 4)]),
        ("stream-distinct-ratings", ["ratings"], [(1, 2, 3, date(2007, 7, 1))]),
        ("stream-monthly-ratings", ["ratings"], [(date(2007, 7, 1), 1, 3.0, 0, 0)]),
        (
            "stream-title-changes",
            ["title_updates", "titles"],
            [("movie1", 1, "Still only", 1)],
        ),
        ("stream-flight-delay", ["flights"], []),
        ("stream-knn", ["query_points", "train_points"], [(1, "Average", 1)]),
        ("stream-cluster-totals", ["text", "start"], [(0, 1, 2000.0, 3.0, 2.0)]),
        ("stream-kmeans", ["text", "start"], [(0, 2000.0, 3.0, 1, 1.0)]),
    ],
)
def test_streaming_job_runs_from_cli(
    spark, single_row_dir, tmp_path, job, inputs, expected
):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "file").write_text("movie\t2000\t3\n")
    (tmp_path / "start").write_text("1999,2\n")
    paths = [
        Path(single_row_dir, f"{name}.parquet") if name in SCHEMAS else tmp_path / name
        for name in inputs
    ]
    assert cli.main([job, *map(str, paths), str(tmp_path / "table")], spark) == 0
    assert_rows(table_stream.read_result(spark, str(tmp_path / "table")), expected)
