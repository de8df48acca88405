"""Voting expressions over a small array of neighbours, each a struct with a ``distance`` and other fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    lit,
    size,
    struct,
    transform,
    when,
)

# Weights within this tolerance of the maximum count as tied, so floating-point summation order cannot decide a vote.
_WEIGHT_TOLERANCE = 1e-9


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def class_votes(neighbors: Column) -> Column:
    """Return one struct of ``label``, ``votes`` and ``distance_sum`` per distinct label among the neighbours."""

    def summarize_label(label: Column) -> Column:
        distances = _distances_with_label(neighbors, label)
        return struct(
            label.alias("label"),
            size(distances).alias("votes"),
            total(distances).alias("distance_sum"),
        )

    return transform(array_distinct(neighbors["label"]), summarize_label)


def majority_vote(labels: Column, priority: Sequence = ()) -> Column:
    """Return the most frequent ``label`` and its ``votes`` as a struct, or null if there are no labels.

    Ties are broken by position in ``priority``, then by the smallest label among those not listed.
    """

    def score_label(label: Column) -> Column:
        votes = size(labels) - size(array_remove(labels, label))
        return struct(
            -votes, _place(label, priority), label.alias("label"), votes.alias("votes")
        )

    return array_min(transform(array_distinct(labels), score_label))


def weighted_majority_vote(neighbors: Column, priority: Sequence = ()) -> Column:
    """Return the ``label`` with the highest sum of 1 / (1 + distance) and its ``weight_share`` as a struct."""

    def sum_weights(distances: Column) -> Column:
        return total(transform(distances, lambda distance: 1 / (1 + distance)))

    def score_label(label: Column) -> Column:
        weight = sum_weights(_distances_with_label(neighbors, label))
        share = weight / sum_weights(neighbors["distance"])
        return struct(
            _place(label, priority),
            label.alias("label"),
            weight.alias("weight"),
            share.alias("weight_share"),
        )

    scores = transform(array_distinct(neighbors["label"]), score_label)
    max_weight = array_max(scores["weight"])
    return array_min(
        F.filter(
            scores, lambda score: score["weight"] >= max_weight - _WEIGHT_TOLERANCE
        )
    )


def _distances_with_label(neighbors: Column, label: Column) -> Column:
    return F.filter(neighbors, lambda neighbor: neighbor["label"] == label)["distance"]


def _place(label: Column, priority: Sequence) -> Column:
    rank = lit(len(priority))
    for position, priority_label in enumerate(priority):
        rank = when(label == priority_label, position).otherwise(rank)
    return rank
