"""CLI tests for the batch jobs, covering output files, counters, restarts and exit codes.

All raw input files, including their malformed lines, are synthetic.
"""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from reelroute import cli
from reelroute.jobs import kmeans, report_suite
from reelroute.operators.features import build_title_index, with_title_length
from reelroute.operators.neighbors.classify import classify
from reelroute.sources.delimited import read_tsv
from reelroute.sources.tables import SCHEMAS
from reelroute.stores import ingested
from tests.datasets import flight_line
from tests.support import assert_rows, read_output_lines

_FILES = {
    "titles": "id,year,title\n1,2003,Älpha\n2,1996,Twin\n3,2000,Twin\n4,NULL,Red, White\n5,1999,Unrated\n",
    "ratings": (
        "1,10,5,2004-01-05\n1,11,2,2004-12-31\n1,10,4,2005-03-01\n2,10,1,2005-06-01\n2,12,2,2005-06-02\n"
        "3,11,5,2005-07-01\n4,12,3,2003-02-02\n9,12,4,2005-01-01\n\n1,10,6,2005-01-01\n"
    ),
    "text": 'Map map map, nap\nthe Queen\tof "map" open\nmap\n',
    "points": "a\t1996\t1\nbb\t1998\t3\nccc\t2000\t2\ndddd\t2004\t4\neeeee\t2006\t4\ntitle\tyear\trating\n",
    "start": "1996,1\n1998,3\n2050,5\n",
    "starts": "1998,2;2002,2;2050,5\n1996,1;1998,3;2006,4\n",
}
_EXPECTED_YEARLY_AVERAGES = [
    "Red, White\t2003\t3.0",
    "Twin\t2005\t1.5",
    "Twin\t2005\t5.0",
    "Älpha\t2004\t3.5",
    "Älpha\t2005\t4.0",
]


@pytest.fixture
def at(tmp_path):
    """Write the raw input files to a temporary directory and return a function that resolves paths in it."""
    for name, text in _FILES.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    return lambda name: str(tmp_path / name)


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a job, asserts that it succeeds and returns its counters."""

    def run_job(*args: object) -> dict:
        assert cli.main([str(arg) for arg in args], spark) == 0
        return json.loads(capsys.readouterr().out)

    return run_job


def _get_modification_times(*directories: str) -> dict:
    return {
        file: file.stat().st_mtime_ns
        for directory in directories
        for file in Path(directory).iterdir()
    }


def _make_failure_hook(failing_step: object):
    def before_publish(step: object) -> None:
        if step == failing_step:
            raise InterruptedError

    return before_publish


def test_yearly_average(run, at):
    counters = run("yearly-average", at("titles"), at("ratings"), at("out"))
    assert sorted(read_output_lines(at("out"))) == _EXPECTED_YEARLY_AVERAGES
    assert (counters["rating_lines"], counters["rating_lines_skipped"]) == (10, 2)
    assert (counters["title_lines"], counters["title_lines_skipped"]) == (6, 1)


def test_yearly_average_by_title_aggregates_individual_ratings_and_sorts_output(
    run, at
):
    run(
        "yearly-average-by-title",
        at("titles"),
        at("ratings"),
        at("out"),
        "--short-titles",
    )
    assert read_output_lines(at("out")) == [
        "Red\t2003\t3.0",
        f"Twin\t2005\t{8 / 3}",
        *_EXPECTED_YEARLY_AVERAGES[3:],
    ]


def test_load_titles_supports_reloads_and_upserts(run, at):
    Path(at("update")).write_text("4,,Zebra\n004,,Blue\n")
    for version, name in enumerate(["titles", "titles", "update"]):
        assert run("load-titles", at(name), at("table"))["version"] == version
    run("yearly-average-from-lookup", at("table"), at("ratings"), at("out"))
    assert sorted(read_output_lines(at("out"))) == [
        "Blue\t2003\t3.0",
        *_EXPECTED_YEARLY_AVERAGES[1:],
    ]


def test_movie_quadrants_reads_movie_profile_output(run, at):
    run("movie-profile", at("ratings"), at("titles"), at("profiles"))
    run("movie-quadrants", at("profiles"), at("out"), "--min-count", 2)
    profiles = sorted(read_output_lines(at("profiles")))
    assert profiles[0] == f"1\t2004-01-05\t2005-03-01\t2003\t3\t{11 / 3}\tÄlpha"
    assert profiles[-1] == "9\t2005-01-01\t2005-01-01\t\\N\t1\t4.0\t\\N"
    assert sorted(read_output_lines(at("out"))) == [
        "1\t1\tÄlpha",
        "2\t2\tTwin",
        "3\t3\tTwin",
        "3\t9\t\\N",
        "4\t4\tRed, White",
    ]


def test_user_quadrants_reads_user_profile_output(run, at):
    run("user-profile", at("ratings"), at("profiles"))
    run("user-quadrants", at("profiles"), at("out"), "--min-count", 3)
    assert sorted(read_output_lines(at("profiles"))) == [
        f"10\t3\t{10 / 3}",
        "11\t2\t3.5",
        "12\t3\t3.0",
    ]
    assert sorted(read_output_lines(at("out"))) == ["2\t10", "2\t12", "3\t11"]


def test_restart_skips_completed_reports_and_writes_remaining_reports(spark, run, at):
    paths = at("ratings"), at("titles"), at("reports")
    with pytest.raises(InterruptedError):
        report_suite.rating_reports(
            spark, *paths, before_publish=_make_failure_hook("user_profile")
        )
    completed_dirs = at("reports/yearly_average"), at("reports/movie_profile")
    mtimes_before = _get_modification_times(*completed_dirs)
    assert not Path(at("reports/user_profile")).exists()

    counters = run("rating-reports", *paths)
    assert (
        counters["reports_kept"],
        counters["reports_written"],
        counters["rating_lines_skipped"],
    ) == (2, 3, 2)
    assert _get_modification_times(*completed_dirs) == mtimes_before
    assert [
        len(read_output_lines(at(f"reports/{name}"))) for name in report_suite.REPORTS
    ] == [5, 5, 3, 5, 3]
    with pytest.raises(ValueError, match="other inputs"):
        report_suite.rating_reports(spark, at("text"), *paths[1:])


def test_word_count_writes_one_sorted_partition_per_initial(run, at):
    run("word-count", at("text"), at("out"))
    assert {
        partition_dir.name: read_output_lines(partition_dir)
        for partition_dir in Path(at("out")).glob("bucket=*")
    } == {
        "bucket=0": ["Map\t1", "map\t2", "map,\t1"],
        "bucket=1": ["nap\t1"],
        "bucket=2": ["of\t1", "open\t1"],
        "bucket=4": ["Queen\t1"],
    }


def test_flight_delay_filters_by_route_and_period_and_writes_null_if_no_match(run, at):
    legs = [("SEA", "DEN", 700, 900, 10.0), ("DEN", "BOS", 1000, 1200, 2.5)]
    lines = [
        flight_line((0, 2010, 1, date(2010, 1, 5), *leg, False, False)) for leg in legs
    ]
    Path(at("flights")).write_text("\n".join([*lines, lines[0][:50]]))
    route_args = "--origin", "SEA", "--dest", "BOS"
    counters = run(
        "flight-delay",
        at("flights"),
        at("out"),
        *route_args,
        "--last-day",
        "2010-01-05",
    )
    assert counters["candidate_lines_skipped"] == 1
    run("flight-delay", at("flights"), at("none"), *route_args)
    assert (read_output_lines(at("out")), read_output_lines(at("none"))) == (
        ["12.5"],
        ["\\N"],
    )


def test_knn_reads_first_line_of_raw_point_files_as_data(run, at):
    Path(at("queries")).write_text("zzzzz\t2005\nz\t1990\t4.0\nno year\n")
    counters = run("knn", at("points"), at("queries"), at("out"), "--k", 3)
    assert sorted(read_output_lines(at("out"))) == [
        "z : 1990\tBad : 2",
        "zzzzz : 2005\tGood : 2",
    ]
    assert (counters["training_lines_skipped"], counters["query_lines_skipped"]) == (
        1,
        1,
    )


def test_knn_preserves_escaped_titles_from_yearly_report(run, at, frame):
    titles = ["a\\b\\c", "seven77", "t\tab\tb\ted", "twelve121212"]
    rows = [
        (movie_id, title, 2005, rating)
        for movie_id, (title, rating) in enumerate(zip(titles, [5.0, 1.0, 3.0, 1.0]))
    ]
    Path(at("titles")).write_text(
        "".join(f"{movie_id},2000,{title}\n" for movie_id, title, _, _ in rows)
    )
    Path(at("ratings")).write_text(
        "".join(
            f"{movie_id},1,{rating:.0f},2005-01-01\n" for movie_id, _, _, rating in rows
        )
    )
    plain_titles = ["five5", "seven77", "nine99999"]
    Path(at("queries")).write_text(
        "".join(f"{title}\t2005\n" for title in plain_titles)
    )
    run("yearly-average", at("titles"), at("ratings"), at("report"))
    index = build_title_index(frame(rows, SCHEMAS["train_points"]), 1)
    for name, query_titles, flags in [
        ("queries", plain_titles, []),
        ("report", titles, ["--query-report"]),
    ]:
        run(
            "knn",
            at("report"),
            at(name),
            at(f"{name}-out"),
            "--k",
            1,
            "--training-report",
            *flags,
        )
        queries_df = with_title_length(
            frame(
                [(title, 2005) for title in query_titles],
                "title string, rating_year int",
            )
        )
        expected = [
            (f"{row.title} : 2005", f"{row.label} : 1")
            for row in classify(queries_df, index).collect()
        ]
        assert_rows(
            read_tsv(
                queries_df.sparkSession,
                at(f"{name}-out"),
                "query string, answer string",
            ),
            expected,
        )


def test_numbered_knn_writes_one_line_per_query(run, at):
    Path(at("training")).write_text(
        "1\tab\t2000\t1.0\n2\tabcdef\t2000\t4.0\n3\t\\N\t2000\t3.0\n"
    )
    Path(at("queries")).write_text(
        "1\tx\\t\t2001\t\\N\n2\tuvwxyz\t1999\t2.0\n3\t\\N\t2000\t\\N\n"
    )
    run("knn-numbered", at("queries"), at("training"), at("out"), "--k", 1)
    assert sorted(read_output_lines(at("out"))) == [
        "null : 2000\tnull : 0",
        "uvwxyz : 1999\tGood : 1",
        "x\\t : 2001\tBad : 1",
    ]


def test_kmeans_skips_and_counts_lines_with_oversized_numbers(run, at):
    Path(at("points")).write_text(
        f"{_FILES['points']}f\t{'9' * 400}\t3\ng\t2000\t-{'9' * 200}\n"
    )
    assert (
        run("kmeans", at("points"), at("pass"), 2, at("start"))["point_lines_skipped"]
        == 3
    )
    assert read_output_lines(at("pass1")) == ["1996.0,1.0", "2002.0,3.25", "2050.0,5.0"]


def test_kmeans_accepts_saved_iteration_as_initial_centroids(run, at):
    assert (
        run("kmeans", at("points"), at("a"), 2, at("start"))["point_lines_skipped"] == 1
    )
    run("kmeans", at("points"), at("b"), 1, at("a1"))
    assert read_output_lines(at("a1")) == ["1996.0,1.0", "2002.0,3.25", "2050.0,5.0"]
    assert (
        read_output_lines(at("b1"))
        == read_output_lines(at("a2"))
        != read_output_lines(at("a1"))
    )


def test_kmeans_resumes_from_last_completed_iteration_without_initial_centroids(
    spark, run, at
):
    run("kmeans", at("points"), at("straight"), 3, at("start"))
    with pytest.raises(InterruptedError):
        kmeans.cluster(
            spark,
            at("points"),
            at("pass"),
            3,
            at("start"),
            before_publish=_make_failure_hook(2),
        )
    mtimes_before = _get_modification_times(at("pass1"))
    Path(at("start")).write_text("no longer readable")
    counters = run("kmeans", at("points"), at("pass"), 3, at("start"))
    assert (counters["passes_kept"], counters["passes_made"]) == (
        1,
        2,
    ) and _get_modification_times(at("pass1")) == mtimes_before
    assert read_output_lines(at("pass3")) == read_output_lines(at("straight3"))
    assert run("kmeans", at("points"), at("pass"), 3, at("start"))["passes_made"] == 0


def test_multi_start_kmeans_writes_results_in_input_order(run, at):
    assert (
        run("kmeans-many-starts", at("points"), at("out"), at("starts"))[
            "runs_converged"
        ]
        == 2
    )
    assert read_output_lines(at("out")) == [
        "1998.0,2.0;2005.0,4.0;2050.0,5.0",
        "1996.0,1.0;1999.0,2.5;2005.0,4.0",
    ]


def test_generated_points_can_be_clustered(run, at):
    run("generate-points", 500, 42, at("generated"))
    counters = run("kmeans", at("generated"), at("pass"), 1, at("start"))
    assert (counters["point_lines"], counters["point_lines_skipped"]) == (500, 0)


def test_ingest_quarantines_bad_lines_verbatim(spark, run, at):
    counters = run("ingest-ratings", at("ratings"), at("out"))
    batch = ingested.IngestedBatch(spark, at("out"), ingested.RATING_LINES)
    assert (
        counters["accepted"],
        counters["quarantined"],
        batch.accepted().count(),
    ) == (8, 2, 8)
    expected = [
        ("blank", "ratings", ""),
        ("bad_rating", "ratings", "1,10,6,2005-01-01"),
    ]
    assert_rows(batch.quarantined().drop("line_id"), expected)


def test_ingest_preserves_raw_bytes_of_bad_title_lines(spark, run, at):
    run("ingest-titles", at("titles"), at("out"), "--encoding", "UTF-8")
    quarantined_df = ingested.IngestedBatch(
        spark, at("out"), ingested.title_lines()
    ).quarantined()
    assert_rows(
        quarantined_df.drop("line_id"),
        [("bad_id", b"id,year,title"), ("bad_encoding", b"1,2003,\xc4lpha")],
    )


def test_ingest_quarantines_bad_flight_lines(spark, run, at):
    valid_line = flight_line(
        (0, 2010, 1, date(2010, 1, 5), "SEA", "DEN", 700, 900, 10.0, False, False)
    )
    bad_lines = {
        "malformed": valid_line[:50],
        "bad_date": valid_line.replace("2010-01-05", "2010-02-30"),
    }
    Path(at("flights")).write_text("\n".join([valid_line, *bad_lines.values()]))
    assert run("ingest-flights", at("flights"), at("out"))["accepted"] == 1
    quarantined_df = ingested.IngestedBatch(
        spark, at("out"), ingested.FLIGHT_LINES
    ).quarantined()
    assert_rows(
        quarantined_df.drop("line_id"),
        [(reason, "flights", line) for reason, line in bad_lines.items()],
    )


def test_ingest_quarantines_bad_point_lines(spark, run, at):
    assert run("ingest-points", at("points"), at("out"))["accepted"] == 5
    quarantined_df = ingested.IngestedBatch(
        spark, at("out"), ingested.POINT_LINES
    ).quarantined()
    assert_rows(
        quarantined_df.dropna(subset="reason").select("file_name", "line"),
        [("points", "title\tyear\trating")],
    )


def test_job_fails_on_missing_input(spark, at):
    assert cli.main(["user-profile", at("absent"), at("out")], spark) == 1
    assert (
        cli.main(
            ["yearly-average-from-lookup", at("absent"), at("ratings"), at("out")],
            spark,
        )
        == 1
    )


def test_job_does_not_overwrite_existing_output(spark, at):
    assert cli.main(["user-profile", at("ratings"), at("text")], spark) == 1
    assert Path(at("text")).read_text() == _FILES["text"]
