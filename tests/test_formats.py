"""Tests for the text format readers and writers. All malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from reelroute.operators.clustering.passes import Centroids
from reelroute.plans.archives import export_text_files
from reelroute.session import using_settings
from reelroute.sources import centroids, layouts, raw
from reelroute.sources.delimited import read_tsv, write_tsv
from reelroute.sources.lines import ValidLines, read_lines, read_located_lines
from tests.datasets import INF, NAN, EDGE_CASE_TITLES, flight_line, write_dataset
from tests.support import assert_rows, read_output_lines


def _assert_parses(frame, parser, expected: dict, *columns: str) -> None:
    """Check parser output against ``expected``, which maps each input line to its values for ``columns``."""
    parsed_df = parser(frame([(line,) for line in expected], "line string"))
    assert_rows(
        parsed_df.select("line", *columns),
        [(line, *values) for line, values in expected.items()],
    )


def test_parse_ratings_reports_first_validation_error(frame):
    null_fields = (None,) * 4
    expected = {
        "007,8,3,2004-02-29": ("ok", 7, 8, 3, date(2004, 2, 29)),
        "": ("blank", *null_fields),
        "x,y,z": ("field_count", *null_fields),
        "-7,8,9,never": ("bad_id", *null_fields),
        "7,8,3.5,never": ("bad_rating", *null_fields),
        "7,8,3,2005-02-29": ("bad_date", *null_fields),
        "7,8,3,2005-2-3": ("bad_date", *null_fields),
    }
    _assert_parses(
        frame,
        raw.parse_ratings,
        expected,
        "status",
        "movie_id",
        "user_id",
        "rating",
        "rating_date",
    )


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-8"])
def test_parse_titles_preserves_accents_commas_and_quotes(frame, encoding):
    lines_df = frame(
        [('04,NULL, Café, "Noir" '.encode(encoding),)], "line_bytes binary"
    )
    parsed_df = raw.parse_titles(lines_df, encoding).select(
        "movie_id", "release_year", "title", "short_title"
    )
    assert_rows(parsed_df, [(4, None, ' Café, "Noir" ', " Café")])


def test_parse_titles_flags_invalid_encoding_without_raising(frame):
    lines_df = frame([("4,1999,Café".encode("latin-1"),)], "line_bytes binary")
    assert_rows(
        raw.parse_titles(lines_df, "UTF-8").select("status", "title"),
        [("bad_encoding", None)],
    )


def test_parse_flights_handles_quoted_commas(frame):
    flight = (0, 2007, 6, date(2007, 6, 1), "ORD", "DEN", 5, 2400, -1.5, False, True)
    line = flight_line(flight)
    null_fields = (None,) * 10
    expected = {
        line: ("ok", *flight[1:]),
        line.replace("-1.5", "n/a"): ("ok", *flight[1:8], None, False, True),
        line.replace("2007-06-01", "flight_date"): ("bad_date", *null_fields),
        line + '"cut': ("malformed", *null_fields),
        line[:60]: ("malformed", *null_fields),
    }
    columns = "flight_year flight_month flight_date origin dest dep_time arr_time arr_delay cancelled diverted"
    _assert_parses(frame, raw.parse_flights, expected, "status", *columns.split())


def test_parse_points_parses_rating_fields_and_coordinates_independently(frame):
    expected = {
        "A\t2001\t3.5": ("ok", 3, "A", 2001, 3.5, 2001.0, 3.5),
        "A\t7\t1\t2004\t4.5": ("ok", 5, "A", 7, 1.0, 2004.0, 4.5),
        "A\t2001\t3.5\t": ("ok", 4, "A", 2001, 3.5, None, None),
        "2003.0\t-3": ("ok", 2, None, None, None, 2003.0, -3.0),
        "A\t2001\tNaN": ("unreadable", 3, None, None, None, None, None),
    }
    _assert_parses(
        frame,
        raw.parse_points,
        expected,
        "status",
        "n_fields",
        "title",
        "rating_year",
        "avg_rating",
        "x",
        "y",
    )


def test_positions_follow_file_and_line_order_across_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(600)]
    for name, file_lines in (
        ("a", lines[:50]),
        ("b", lines[50:500]),
        ("c", lines[500:]),
    ):
        (tmp_path / name).write_text("\n".join(file_lines))
    with using_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        rows = read_located_lines(spark, str(tmp_path)).collect()
    assert [row.line for row in sorted(rows, key=lambda row: row.position)] == lines


def test_part_files_sort_numerically_beyond_five_digits(spark, tmp_path):
    names = [
        "notes",
        "part-00002-b.txt",
        "part-99999-a.txt",
        "part-100000-a.txt",
        "rest",
    ]
    for name in names:
        (tmp_path / name).write_text(name)
    assert [
        row.line
        for row in read_located_lines(spark, str(tmp_path))
        .orderBy("position")
        .collect()
    ] == names


def test_skipped_lines_are_counted_even_if_no_line_is_valid(spark, tmp_path):
    (tmp_path / "ratings").write_text("header\n\n")
    lines = ValidLines(raw.parse_ratings(read_lines(spark, str(tmp_path))), "rating")
    assert lines.rows.groupBy("movie_id").count().collect() == []
    assert lines.counters() == {"rating_lines": 2, "rating_lines_skipped": 2}


def test_tsv_round_trip_preserves_values(spark, frame, tmp_path):
    schema = "id bigint, day date, mean double, title string"
    rows = [
        (i, date(2004, 2, 29), i / 7, title) for i, title in enumerate(EDGE_CASE_TITLES)
    ]
    rows += [
        (None,) * 4,
        (-1, None, NAN, None),
        (-2, None, -INF, ""),
        (2**63 - 1, None, 1e-300, ""),
    ]
    write_tsv(frame(rows, schema), str(tmp_path / "out"), schema)
    assert len(read_output_lines(tmp_path / "out")) == len(rows)
    assert_rows(read_tsv(spark, str(tmp_path / "out"), schema), rows)


def test_tsv_round_trip_preserves_leading_byte_order_mark(spark, frame, tmp_path):
    rows = [("\ufeffTitle",)] * 9 + [(r"\ufeff",)]
    write_tsv(frame(rows, "title string"), str(tmp_path / "out"), "title string")
    assert_rows(read_tsv(spark, str(tmp_path / "out"), "title string"), rows)


def test_archived_lines_are_exported_unchanged(spark, tmp_path):
    lines = ["\ufeffmap"] * 6 + ["", " padded ", "a\0b"]
    data_dir = write_dataset(
        tmp_path, {"corpus_lines": [(i, "file", line) for i, line in enumerate(lines)]}
    )
    exported_df = read_lines(spark, export_text_files(spark, data_dir, "corpus_lines"))
    assert_rows(exported_df.select("line"), [(line,) for line in lines])


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text('\\\t\n\r"tnrsN é', max_size=8), min_size=40, max_size=60))
def test_tsv_round_trip_preserves_arbitrary_escape_sequences(
    spark, tmp_path_factory, texts
):
    path = str(tmp_path_factory.mktemp("escapes") / "out")
    rows = list(enumerate(texts))
    write_tsv(
        spark.createDataFrame(rows, "id int, text string"), path, "id int, text string"
    )
    assert_rows(read_tsv(spark, path, "id int, text string"), rows)


def test_read_tsv_accepts_null_literal_for_year_in_external_profiles(spark, tmp_path):
    (tmp_path / "part").write_text("4\t2003-02-02\t2003-02-03\tNULL\t1\t3.0\tNULL\n")
    assert_rows(
        read_tsv(spark, str(tmp_path), layouts.MOVIE_PROFILE).select(
            "release_year", "title"
        ),
        [(None, "NULL")],
    )


@pytest.mark.parametrize("line", ["1\t2", "1\tmany\t3.0", "1\t2\t3.0\t4"])
def test_read_tsv_raises_on_malformed_profile_line(spark, tmp_path, line):
    (tmp_path / "part").write_text(line)
    with pytest.raises(PySparkException, match="does not fit"):
        read_tsv(spark, str(tmp_path), layouts.USER_PROFILE).collect()


def test_centroid_round_trip_preserves_order_and_precision(spark, tmp_path):
    expected = [
        Centroids.numbered([[2000 + 1 / 3, 1e-7], [1990.0, -0.1]]),
        Centroids.numbered([[1 / 7, 2 / 7]]),
    ]
    centroids.write_centroids(spark, expected[0], str(tmp_path / "one"))
    centroids.write_centroid_sets(spark, expected, str(tmp_path / "many"))
    assert (
        centroids.read_centroids(spark, str(tmp_path / "one")).rows()
        == expected[0].rows()
    )
    actual = centroids.read_centroid_sets(spark, str(tmp_path / "many"))
    assert {set_id: centroid_set.rows() for set_id, centroid_set in actual.items()} == {
        0: expected[0].rows(),
        1: expected[1].rows(),
    }


def test_read_centroids_handles_multiple_files_and_trailing_tabs(spark, tmp_path):
    for name, text in (
        ("part-1", "3,4\t\n"),
        ("part-0", "1,2\t\n\n"),
        ("_SUCCESS", "ignored"),
    ):
        (tmp_path / name).write_text(text)
    assert np.array_equal(
        centroids.read_centroids(spark, str(tmp_path)).coordinates, [[1, 2], [3, 4]]
    )


@pytest.mark.parametrize("text", ["", "1,2\n3\n", "1,x\n", "1,nan\n"])
def test_read_centroids_rejects_invalid_files(spark, tmp_path, text):
    (tmp_path / "start").write_text(text)
    with pytest.raises(ValueError):
        centroids.read_centroids(spark, str(tmp_path / "start"))
