"""Threshold-based classification of ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from reelroute.functions.fields import is_finite

# Rating classes in tie-break order for voting, and the minimum mean ratings for Average and Good.
CLASS_PRIORITY = ("Good", "Average", "Bad")
CLASS_BOUNDS = (2.2, 3.2)

# Quadrant thresholds: minimum rating counts for a popular movie and an active user, and the cutoff for a high mean.
POPULAR_MOVIE_RATINGS = 6000
ACTIVE_USER_RATINGS = 1130
HIGH_MEAN = 3.5


def rating_class(mean: Column, bounds: tuple[float, float] = CLASS_BOUNDS) -> Column:
    """Return Bad below the first bound, Average below the second, otherwise Good; null if the mean is not finite."""
    average_threshold, good_threshold = bounds
    label = (
        when(mean < average_threshold, "Bad")
        .when(mean < good_threshold, "Average")
        .otherwise("Good")
    )
    return when(is_finite(mean), label)


def quadrant(
    count: Column, mean: Column, min_count: float | Column, min_mean: float | Column
) -> Column:
    """Return the count/mean quadrant: 1 for high/high, 2 for high/low, 3 for low/high and 4 for low/low.

    A value equal to its threshold counts as high.
    """
    is_high_count = count >= min_count
    is_high_mean = mean >= min_mean
    return (
        when(is_high_count & is_high_mean, 1)
        .when(is_high_count, 2)
        .when(is_high_mean, 3)
        .otherwise(4)
    )
