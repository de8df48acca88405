"""Streaming classification and clustering jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from reelroute.functions.classes import CLASS_PRIORITY
from reelroute.operators.clustering.passes import (
    Centroids,
    Points,
    assign_clusters,
    run_pass,
)
from reelroute.operators.features import XY_FEATURES, with_title_length
from reelroute.operators.neighbors.classify import classify
from reelroute.operators.neighbors.index import NeighborIndex
from reelroute.sources.lines import OK
from reelroute.sources.raw import parse_bounded_coordinates
from reelroute.stores.commits import CommitTable
from reelroute.streaming.table_stream import TableStream, batch_name, upsert_stream
from reelroute.workspace import create_local_frame

ONLINE_CENTROIDS_SCHEMA = (
    "cluster_id bigint, x double, y double, n_points bigint, weight double"
)


def classify_queries(stream: DataFrame, index: NeighborIndex, path: str) -> TableStream:
    """Append a predicted label for each incoming query point, reusing the prebuilt training ``index``."""
    table = CommitTable(
        stream.sparkSession, path, "query_id bigint, label string, votes int"
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_name(batch_id), classify(batch_df, index, CLASS_PRIORITY))

    return TableStream(
        with_title_length(stream).select("query_id", *index.features),
        table,
        commit_batch,
    )


def cluster_totals(lines: DataFrame, centroids: Centroids, path: str) -> TableStream:
    """Assign incoming raw points to fixed centroids and maintain each cluster's size, mean and cost."""
    totals_df = (
        assign_clusters(
            Points(_parse_valid_coordinates(lines), XY_FEATURES), {0: centroids}
        )
        .groupBy("cluster_id")
        .agg(
            count("*").alias("n_points"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            F.sum("squared_distance").alias("cost"),
        )
    )
    return upsert_stream(totals_df, path, ["cluster_id"])


def online_centroids(
    lines: DataFrame, initial_centroids: Centroids, path: str, decay: float = 1.0
) -> TableStream:
    """Update centroids from raw points using mini-batch k-means (Sculley, "Web-Scale K-Means Clustering", WWW 2010).

    Each centroid is the weighted mean of its assigned points. Before each batch, the accumulated ``weight`` is
    multiplied by ``decay``: 1 weights all points equally, while lower values let clusters adapt to data drift.
    """
    if not 0 <= decay <= 1:
        raise ValueError(f"decay must be from 0 to 1, not {decay}")
    spark = lines.sparkSession
    table = CommitTable(spark, path, ONLINE_CENTROIDS_SCHEMA)

    def save_centroids(
        name: str, centroids: Centroids, sizes: np.ndarray, weights: np.ndarray
    ) -> None:
        table.commit_snapshot(
            name,
            create_local_frame(
                spark, centroids.rows(sizes, weights), ONLINE_CENTROIDS_SCHEMA
            ).coalesce(1),
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = table.current_rows().toArrow().sort_by("cluster_id")
        ids, xs, ys, sizes, weights = (column.to_numpy() for column in state.columns)
        result = run_pass(
            Points(batch_df, XY_FEATURES),
            {0: Centroids(tuple(ids.tolist()), np.column_stack([xs, ys]))},
        )[0]
        weights = decay * weights + result.sizes
        learning_rates = (result.sizes / np.maximum(weights, 1))[:, None]
        new_coords = result.before.coordinates + learning_rates * (
            result.after.coordinates - result.before.coordinates
        )
        save_centroids(
            batch_name(batch_id),
            Centroids(result.before.ids, new_coords),
            result.sizes + sizes,
            weights,
        )

    save_centroids(
        "start",
        initial_centroids,
        np.zeros(len(initial_centroids.ids), np.int64),
        np.zeros(len(initial_centroids.ids)),
    )
    return TableStream(_parse_valid_coordinates(lines), table, commit_batch)


def _parse_valid_coordinates(lines: DataFrame) -> DataFrame:
    return (
        parse_bounded_coordinates(lines)
        .filter(col("status") == OK)
        .select(*XY_FEATURES)
    )
