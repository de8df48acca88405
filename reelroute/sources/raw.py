"""Parsers for the raw line formats.

Each parser takes a DataFrame of lines and adds ``status`` and the typed columns, which are null unless the status is
ok. Invalid lines are never dropped and never raise, so the caller decides whether to skip or quarantine them.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    substring_index,
    try_element_at,
    try_validate_utf8,
    when,
)

from reelroute.functions import fields
from reelroute.sources.lines import OK

TITLE_ENCODING = "ISO-8859-1"

# Fields to extract from a flight line: (zero-based position, column name, parser).
_FLIGHT_FIELD_SPECS = (
    (0, "flight_year", fields.small_number),
    (2, "flight_month", fields.small_number),
    (5, "flight_date", fields.iso_date),
    (11, "origin", fields.non_empty),
    (17, "dest", fields.non_empty),
    (24, "dep_time", fields.small_number),
    (35, "arr_time", fields.small_number),
    (37, "arr_delay", fields.decimal_number),
    (41, "cancelled", fields.flag),
    (43, "diverted", fields.flag),
)

# A CSV field is either fully quoted (inner quotes doubled) or has no quotes. Possessive quantifiers avoid backtracking.
_CSV_FIELD = '"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``movie_id,user_id,rating,yyyy-MM-dd`` lines.

    An invalid line gets the first matching status: blank, field_count, bad_id, bad_rating or bad_date.
    """
    line = col("line")
    ids_pattern = f"{fields.ID_PATTERN},{fields.ID_PATTERN}"

    def substring_from_end(offset: int, length: int) -> Column:
        # A well-formed line ends in fixed-width fields, so slice by byte offset instead of scanning the string.
        return substring(line.cast("binary"), -offset, length).cast("string")

    # Fast path: valid lines need one regex match. Only the rare invalid lines go through the remaining checks.
    is_well_formed = fields.matches(line, f"{ids_pattern},[1-5],{fields.DATE_PATTERN}")
    with_date_df = lines.withColumn(
        "rating_date", when(is_well_formed, substring_from_end(10, 10).try_cast("date"))
    )
    status = (
        when(col("rating_date").isNotNull(), OK)
        .when(line == "", "blank")
        .when(regexp_count(line, lit(",")) != 3, "field_count")
        .when(~line.rlike(rf"\A{ids_pattern},"), "bad_id")
        .when(~line.rlike(rf"\A{ids_pattern},[1-5],"), "bad_rating")
        .otherwise("bad_date")
    )
    value_exprs = {
        "movie_id": substring_index(line, ",", 1).try_cast("bigint"),
        "user_id": substring_index(substring_index(line, ",", 2), ",", -1).try_cast(
            "bigint"
        ),
        "rating": substring_from_end(12, 1).try_cast("int"),
    }
    return _with_values(with_date_df, status, value_exprs)


def parse_titles(lines: DataFrame, encoding: str = TITLE_ENCODING) -> DataFrame:
    """Decode ``line_bytes`` and parse ``movie_id,release_year,title``, where the title is the rest of the line.

    An invalid line's status is bad_encoding, field_count, bad_id or no_title. An unparseable year becomes null without
    invalidating the line. ``short_title`` is the title up to its first comma, to match reports that truncate it there.
    """
    split_df = _with_fields(
        lines, split(_decode_line(col("line_bytes"), encoding), ",", 3)
    )
    status = (
        when(col("_fields").isNull(), "bad_encoding")
        .when(size("_fields") < 3, "field_count")
        .when(fields.parse_id(_field(0)).isNull(), "bad_id")
        .when(_field(2) == "", "no_title")
        .otherwise(OK)
    )
    value_exprs = {
        "movie_id": _field(0).try_cast("bigint"),
        "release_year": fields.parse_year(_field(1)),
        "title": _field(2),
        "short_title": substring_index(_field(2), ",", 1),
    }
    return _with_values(split_df, status, value_exprs)


def parse_flights(lines: DataFrame) -> DataFrame:
    """Parse the ten fields in ``_FLIGHT_FIELD_SPECS`` from wide, quoted CSV lines.

    An invalid line's status is malformed (invalid quoting or fewer than 44 fields) or bad_date (e.g. a header row).
    Any other empty or unparseable field becomes null without invalidating the line.
    """
    split_df = _with_fields(
        lines,
        _extract_csv_fields(
            col("line"), [position for position, _, _ in _FLIGHT_FIELD_SPECS]
        ),
    )
    unquoted_df = split_df.withColumns(
        {
            name: _unquote(_field(i))
            for i, (_, name, _) in enumerate(_FLIGHT_FIELD_SPECS)
        }
    )
    typed_df = unquoted_df.withColumns(
        {name: parser(col(name)) for _, name, parser in _FLIGHT_FIELD_SPECS}
    )
    status = (
        when(size("_fields") != len(_FLIGHT_FIELD_SPECS), "malformed")
        .when(col("flight_date").isNull(), "bad_date")
        .otherwise(OK)
    )
    return _with_values(
        typed_df, status, {name: col(name) for _, name, _ in _FLIGHT_FIELD_SPECS}
    )


def parse_queries(lines: DataFrame) -> DataFrame:
    """Parse ``title`` and ``rating_year`` from the first two tab-separated fields of a point line."""
    split_df = _split_at_tabs(lines).withColumn(
        "rating_year", fields.small_number(_field(1))
    )
    return _with_values(
        split_df, _status_from_nulls("rating_year"), {"title": _field(0)}
    )


def parse_rated_points(lines: DataFrame) -> DataFrame:
    """Parse the classifier inputs ``title``, ``rating_year`` and ``avg_rating`` from the first three fields."""
    value_exprs = {
        "title": _field(0),
        "rating_year": fields.small_number(_field(1)),
        "avg_rating": fields.decimal_number(_field(2)),
    }
    return _with_required_values(_split_at_tabs(lines), value_exprs)


def parse_coordinates(lines: DataFrame) -> DataFrame:
    """Parse the clustering inputs ``x`` and ``y`` from the last two tab-separated fields of a point line."""
    value_exprs = {
        "x": fields.decimal_number(try_element_at("_fields", lit(-2))),
        "y": fields.decimal_number(try_element_at("_fields", lit(-1))),
    }
    return _with_required_values(_split_at_tabs(lines), value_exprs)


def parse_bounded_coordinates(
    lines: DataFrame, max_abs_value: float = 1e100
) -> DataFrame:
    """Like :func:`parse_coordinates`, but flag values as too_large if their sums of squares could overflow."""
    is_too_large = greatest(F.abs("x"), F.abs("y")) > max_abs_value
    return parse_coordinates(lines).withColumn(
        "status", when(is_too_large, "too_large").otherwise(col("status"))
    )


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse each line as a rated point and as coordinates, and count its fields. The status is ok if either parses."""
    parsed_df = parse_coordinates(parse_rated_points(lines))
    status = when(col("title").isNotNull(), OK).otherwise(col("status"))
    return parsed_df.withColumns(
        {"status": status, "n_fields": regexp_count("line", lit("\t")) + 1}
    )


def _decode_line(line_bytes: Column, encoding: str) -> Column:
    """Decode a line, returning null if its bytes are invalid in the given encoding."""
    as_utf8 = try_validate_utf8(line_bytes.cast("string"))
    decode_exprs = {
        "ISO-8859-1": decode(line_bytes, "ISO-8859-1"),
        "UTF-8": as_utf8,
        "US-ASCII": when(F.length(as_utf8) == F.length(line_bytes), as_utf8),
    }
    if encoding.upper() not in decode_exprs:
        raise ValueError(
            f"The encoding must be one of {', '.join(decode_exprs)}, not {encoding}"
        )
    return decode_exprs[encoding.upper()]


def _extract_csv_fields(line: Column, positions: Collection[int]) -> Column:
    """Return the raw fields at ``positions``, or a one-element array if the line is too short or has invalid quoting.

    Spark's CSV reader silently repairs invalid quoting, so a single regex validates the line and captures the fields
    instead. The captured fields are joined and then split on LF, which cannot occur within a line.
    """
    prefix_pattern = ",".join(
        f"({_CSV_FIELD})" if i in positions else f"(?:{_CSV_FIELD})"
        for i in range(max(positions) + 1)
    )
    replacement = "\n".join(f"${group + 1}" for group in range(len(positions)))
    return split(
        regexp_replace(
            line, rf"\A{prefix_pattern}(?:,(?:{_CSV_FIELD}))*+\z", replacement
        ),
        "\n",
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), F.length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _with_fields(lines: DataFrame, fields_expr: Column) -> DataFrame:
    return lines.withColumn("_fields", fields.prevent_inlining(fields_expr))


def _split_at_tabs(lines: DataFrame) -> DataFrame:
    return _with_fields(lines, split("line", "\t"))


def _field(position: int) -> Column:
    return get("_fields", position)


def _status_from_nulls(*required_cols: str) -> Column:
    all_non_null = lit(True)
    for name in required_cols:
        all_non_null &= col(name).isNotNull()
    return when(all_non_null, OK).otherwise("unreadable")


def _with_required_values(
    df: DataFrame, value_exprs: Mapping[str, Column]
) -> DataFrame:
    return _with_values(
        df.withColumns(dict(value_exprs)),
        _status_from_nulls(*value_exprs),
        {name: col(name) for name in value_exprs},
    )


def _with_values(
    df: DataFrame, status: Column, value_exprs: Mapping[str, Column]
) -> DataFrame:
    is_ok = col("status") == OK
    masked_exprs = {name: when(is_ok, expr) for name, expr in value_exprs.items()}
    return df.withColumn("status", status).withColumns(masked_exprs).drop("_fields")
