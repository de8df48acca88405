"""Helpers for adding result columns to a DataFrame of documents while preserving its other columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    sha2,
    transform,
    unhex,
)

from reelroute.operators.joins import join_lookup


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_digest(column: str) -> Column:
    """Return the SHA-224 digest of the sanitized text, for use as a compact, collision-resistant key."""
    return unhex(sha2(sanitize_text(column), 224))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a top-level column.

    Passing the struct through ``explode`` stops Spark from inlining an expensive expression into downstream filters.
    """
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, explode(array(struct)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_lookup(df: DataFrame, join_key: Column, lookup: DataFrame) -> DataFrame:
    """Left join the value columns of ``lookup`` to ``df`` on ``join_key``. Unmatched rows get nulls.

    The lookup's first column is its unique key. The lookup is broadcast if its measured size is small; otherwise hot
    keys are salted.
    """
    lookup_key, *value_cols = lookup.columns
    packed_df = df.select(F.struct("*").alias("row"), join_key.alias("key"))
    packed_lookup = lookup.select(
        col(lookup_key).alias("key"), F.struct(*value_cols).alias("values")
    )
    temp_col = temp_column_name()
    joined = join_lookup(packed_df, packed_lookup, ["key"], "left").select(
        "row.*", col("values").alias(temp_col)
    )
    return joined.withColumns({name: col(temp_col)[name] for name in value_cols}).drop(
        temp_col
    )


def stash_row(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct holding the original row. Restore it with ``select("row.*")``."""
    return df.select(*columns, F.struct("*").alias("row"))
