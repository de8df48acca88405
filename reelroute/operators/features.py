"""Feature preparation for the ML operators, from rated movie-years and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_max, array_min, array_size, col

from reelroute.functions.classes import rating_class
from reelroute.functions.fields import is_finite
from reelroute.operators.neighbors.index import NeighborIndex

TITLE_FEATURES = ("title_length", "rating_year")
XY_FEATURES = ("x", "y")


def with_title_length(points: DataFrame) -> DataFrame:
    """Add ``title_length`` in code points. The classifier uses it and ``rating_year`` as unscaled features."""
    return points.withColumn("title_length", F.length("title"))


def labelled_points(points: DataFrame) -> DataFrame:
    """Add ``title_length``, a ``label`` derived from the mean rating, and a ``usable`` flag for valid training rows."""
    mean = col("avg_rating")
    is_usable = (
        col("title").isNotNull()
        & col("rating_year").isNotNull()
        & mean.isNotNull()
        & is_finite(mean)
    )
    return with_title_length(points).withColumns(
        {"label": rating_class(mean), "usable": is_usable}
    )


def training_rows(points: DataFrame, id_column: str = "point_id") -> DataFrame:
    """Return the valid training rows with their id, features, title, mean rating and label."""
    return (
        labelled_points(points)
        .filter("usable")
        .select(id_column, *TITLE_FEATURES, "title", "avg_rating", "label")
    )


def title_tie_break(id_column: str = "point_id") -> tuple[str, ...]:
    """Return the tie-break columns for equidistant movie-years. With two small integer features, most distances tie."""
    return ("title", "rating_year", id_column)


def build_title_index(
    points: DataFrame, k: int, id_column: str = "point_id"
) -> NeighborIndex:
    """Build a k-NN index of rated movie-years on title length and year."""
    return NeighborIndex(
        training_rows(points, id_column), TITLE_FEATURES, title_tie_break(id_column), k
    )


def to_xy_points(points: DataFrame) -> DataFrame:
    """Keep rows with a non-null year and a finite mean rating, and add these as clustering features ``x`` and ``y``."""
    valid_points = points.filter(
        col("rating_year").isNotNull() & is_finite(col("avg_rating"))
    )
    return valid_points.withColumns(
        {"x": col("rating_year").cast("double"), "y": col("avg_rating")}
    )


def filter_valid_vectors(df: DataFrame, column: str, length: int) -> DataFrame:
    """Keep rows whose array has exactly ``length`` elements, all non-null and finite."""
    # When the value is not found, array_contains returns null instead of false if and only if the array has a null.
    has_no_null = array_contains(column, float("nan")).isNotNull()
    all_finite = is_finite(array_min(column)) & is_finite(array_max(column))
    return df.filter((array_size(column) == length) & has_no_null & all_finite)
