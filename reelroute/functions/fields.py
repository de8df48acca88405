"""Strict text field parsers. Each returns null, rather than raising, unless the whole field matches its format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, when

ID_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(matches(text, pattern), text.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint."""
    return _cast_if_matches(text, ID_PATTERN, "bigint")


def small_number(text: Column) -> Column:
    """Parse 1 to 4 ASCII digits, such as a month or an HHmm time, as an int."""
    return _cast_if_matches(text, "[0-9]{1,4}", "int")


def parse_year(text: Column) -> Column:
    return _cast_if_matches(text, "[0-9]{4}", "int")


def decimal_number(text: Column) -> Column:
    """Parse a decimal with an optional minus sign and no exponent as a double."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "double")


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def flag(text: Column) -> Column:
    """Parse a decimal as a boolean, treating any nonzero value as true."""
    return decimal_number(text) != 0


def non_empty(text: Column) -> Column:
    return when(text != "", text)


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite. Spark orders NaN above infinity, so a range check works."""
    return (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so Catalyst cannot inline it into filters. The value is unchanged."""
    return explode(array(expr))
