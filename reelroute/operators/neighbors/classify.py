"""K-nearest-neighbour (kNN) joins, classification and regression.

Results are computed once per distinct feature vector and then joined back to the query rows. The classifiers
require a non-null ``label`` on the training rows; ``priority`` lists the labels in tie-break order, highest first.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from reelroute.functions import voting
from reelroute.operators.neighbors.index import NeighborIndex


def knn_join(
    queries: DataFrame,
    index: NeighborIndex,
    broadcast: Collection[str] = ("train", "queries"),
) -> DataFrame:
    """Return one row per query and neighbour, with a 1-based ``neighbor_rank`` and a ``neighbor`` struct."""
    return explode_neighbors(
        index.attach(queries, index.search(queries, broadcast), "inner")
    )


def explode_neighbors(df: DataFrame) -> DataFrame:
    """Explode the ``neighbors`` array into ``neighbor_rank`` and ``neighbor``."""
    exploded = df.select(
        "*", posexplode("neighbors").alias("neighbor_rank", "neighbor")
    ).drop("neighbors")
    return exploded.withColumn("neighbor_rank", col("neighbor_rank") + 1)


def classify(
    queries: DataFrame, index: NeighborIndex, priority: Sequence = ()
) -> DataFrame:
    """Add the majority-vote ``label`` and its ``votes``. Queries without neighbours get null and 0."""
    predictions = _aggregate_neighbors(
        queries,
        index,
        voting.majority_vote(col("neighbors.label"), priority),
        "label",
        "votes",
    )
    return index.attach(queries, predictions).fillna({"votes": 0})


def classify_weighted(
    queries: DataFrame, index: NeighborIndex, priority: Sequence = ()
) -> DataFrame:
    """Add the ``label`` chosen by distance-weighted voting and its ``weight_share``."""
    predictions = _aggregate_neighbors(
        queries,
        index,
        voting.weighted_majority_vote(col("neighbors"), priority),
        "label",
        "weight_share",
    )
    return index.attach(queries, predictions)


def class_votes(
    queries: DataFrame, index: NeighborIndex, priority: Sequence = ()
) -> DataFrame:
    """Return one row per query and neighbour ``label``, with ``votes``, ``distance_sum`` and ``is_winner``."""
    label_votes = (
        index.search(queries)
        .withColumn("winner", voting.majority_vote(col("neighbors.label"), priority))
        .select(*index.keys, "winner", inline(voting.class_votes(col("neighbors"))))
        .withColumn("is_winner", col("label") == col("winner.label"))
        .drop("winner")
    )
    return index.attach(queries, label_votes, "inner")


def predict_mean(
    queries: DataFrame, index: NeighborIndex, target_column: str
) -> DataFrame:
    """Add ``n_neighbors`` and ``prediction``, the mean of ``target_column`` over the neighbours."""
    n_neighbors = size("neighbors")
    mean = voting.total(col("neighbors")[target_column]) / n_neighbors
    agg_expr = struct(n_neighbors.alias("n_neighbors"), mean.alias("prediction"))
    predictions = _aggregate_neighbors(
        queries, index, agg_expr, "n_neighbors", "prediction"
    )
    return index.attach(queries, predictions).fillna({"n_neighbors": 0})


def with_neighbors_excluding_self(
    df: DataFrame, index: NeighborIndex, neighbors: DataFrame, id_column: str
) -> DataFrame:
    """Join each row to its first ``index.k - 1`` ``neighbors``, excluding the row itself."""
    without_self = F.filter(
        "neighbors", lambda neighbor: neighbor[id_column] != col(id_column)
    )
    return index.attach(df, neighbors).withColumn(
        "neighbors", F.slice(without_self, 1, index.k - 1)
    )


def confusion_matrix(
    df: DataFrame, actual_column: str, predicted_column: str, labels: Sequence
) -> DataFrame:
    """Return the count ``n`` for every ``actual_label`` and ``predicted_label`` pair in ``labels``, including zeros."""
    counts = [
        struct(
            lit(actual).alias("actual_label"),
            lit(predicted).alias("predicted_label"),
            count_if(
                (col(actual_column) == actual) & (col(predicted_column) == predicted)
            ).alias("n"),
        )
        for actual in labels
        for predicted in labels
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def leave_one_out_accuracy(
    train: DataFrame,
    features: Sequence[str],
    tie_break: Sequence[str],
    ks: Sequence[int],
    priority: Sequence = (),
) -> DataFrame:
    """Compute the leave-one-out cross-validation accuracy for each ``k`` in ``ks``.

    Rows with identical features share a neighbour list, and only the few that appear in it need to exclude
    themselves. The remaining rows are evaluated once per label and weighted by their row count.
    """
    index = NeighborIndex(train, features, tie_break, max(ks) + 1)
    labels = col("neighbors.label")
    actual = col("label")

    def make_case(neighbor_labels: Column, n_rows: Column) -> Column:
        return struct(
            neighbor_labels.alias("voters"), n_rows.cast("bigint").alias("n_rows")
        )

    def make_holdout_case(neighbor: Column, position: Column) -> Column:
        without_self = F.filter(
            labels, lambda _, other_position: other_position != position
        )
        return when(
            (neighbor["distance"] == 0) & (neighbor["label"] == actual),
            make_case(without_self, lit(1)),
        )

    cases = (
        index.with_keys(train)
        .groupBy(*index.keys, "label")
        .count()
        .join(index.search(train), index.keys)
        .withColumn("listed", array_compact(transform("neighbors", make_holdout_case)))
        .select(
            actual,
            inline(
                array_append("listed", make_case(labels, col("count") - size("listed")))
            ),
        )
    )

    def is_correct(k: Column) -> Column:
        return (
            voting.majority_vote(F.slice("voters", 1, k), priority)["label"] == actual
        )

    def score_k(position: int, k: int) -> Column:
        n_points = coalesce(F.sum("n_rows"), lit(0))
        n_correct = coalesce(
            F.sum(when(get("is_right", position), col("n_rows"))), lit(0)
        )
        return struct(
            lit(k).alias("k"), n_points.alias("n_points"), n_correct.alias("n_correct")
        )

    scores = array(*(score_k(position, k) for position, k in enumerate(ks))).alias(
        "scores"
    )
    per_k = (
        cases.withColumn("is_right", transform(lit(list(ks)), is_correct))
        .agg(scores)
        .select(inline("scores"))
    )
    return per_k.withColumn("accuracy", try_divide("n_correct", "n_points"))


def _aggregate_neighbors(
    queries: DataFrame, index: NeighborIndex, agg_expr: Column, *fields: str
) -> DataFrame:
    aggregated = index.search(queries).withColumn("answer", agg_expr)
    return aggregated.select(*index.keys, *(f"answer.{field}" for field in fields))
