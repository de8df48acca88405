r"""Read and write headerless TSV files whose values round-trip losslessly.

Backslash, tab, LF and CR inside a value are escaped as ``\\``, ``\t``, ``\n`` and ``\r``; null is written as ``\N``.
Unlike CSV quoting, this keeps every row on one line, so files stay splittable, and distinguishes nulls from empty
strings. A byte order mark is escaped as ``\ufeff``, because readers would drop it at the start of a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    raise_error,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from reelroute.functions.fields import prevent_inlining
from reelroute.sources.lines import BYTE_ORDER_MARK, write_lines

_NULL_MARKER = r"\N"
# Null representations that other tools use for numbers and dates.
_NULL_ALIASES = ("", "NULL", "null")
_ESCAPE_CODES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", BYTE_ORDER_MARK: r"\ufeff"}
_ESCAPES = [("\\", r"\\"), *_ESCAPE_CODES.items()]
# Replace an escaped backslash with the placeholder \s first, so it cannot form an escape with the next character.
_UNESCAPES = [
    (r"\\", r"\s"),
    *((escaped, char) for char, escaped in _ESCAPE_CODES.items()),
    (r"\s", "\\"),
]


def write_tsv(
    df: DataFrame, path: str, schema: str, sort_by: Sequence[str] = ()
) -> None:
    """Write the columns in ``schema`` to a new folder. ``sort_by`` sorts within each file, not across files."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    write_lines(
        df, concat_ws("\t", *map(_serialize_column, StructType.fromDDL(schema))), path
    )


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read TSV files with the given schema. A malformed line fails the job instead of producing nulls."""
    columns = StructType.fromDDL(schema)
    lines_df = spark.read.text(path).withColumn(
        "fields", prevent_inlining(split("value", "\t"))
    )
    parse_error = raise_error(
        concat(lit(f"A line in {path} does not fit ({schema}): "), "value")
    )
    field_count_matches = size("fields") == len(columns)

    def parse_field(index: int, column: StructField) -> Column:
        text = get("fields", index)
        is_null = (
            text == _NULL_MARKER
            if isinstance(column.dataType, StringType)
            else text.isin(_NULL_MARKER, *_NULL_ALIASES)
        )
        parsed_value = coalesce(_read(text, column.dataType), parse_error)
        return (
            when(~field_count_matches, parse_error)
            .when(~is_null, parsed_value)
            .alias(column.name)
        )

    return lines_df.select(
        *(parse_field(index, column) for index, column in enumerate(columns))
    )


def _serialize_column(column: StructField) -> Column:
    text = col(column.name).cast("string")
    if isinstance(column.dataType, StringType):
        text = _replace_all(text, _ESCAPES)
    return coalesce(text, lit(_NULL_MARKER))


def _read(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return when(text.contains("\\"), _replace_all(text, _UNESCAPES)).otherwise(text)
    return text.try_cast(data_type)


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
