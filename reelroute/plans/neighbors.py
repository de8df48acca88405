"""Nearest-neighbour queries: movie-years by title length and year, and embeddings by their 64 features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reelroute.functions.classes import CLASS_PRIORITY
from reelroute.functions.voting import majority_vote
from reelroute.jobs import knn as jobs
from reelroute.operators import features
from reelroute.operators.neighbors import classify
from reelroute.operators.neighbors.index import NeighborIndex
from reelroute.plans.archives import export_text_files, export_tsv_files
from reelroute.plans.ratings import yearly_average
from reelroute.sources import layouts
from reelroute.sources.tables import read_table
from reelroute.workspace import checkpoint, new_work_folder

K = 5
CANDIDATE_KS = (1, 3, 5, 7, 9, 15)
EMBEDDING_LENGTH = 64


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_LENGTH
    )


def point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training point's two features and class label."""
    points_df = features.labelled_points(read_table(spark, data_dir, "train_points"))
    return points_df.select("point_id", *features.TITLE_FEATURES, "label", "usable")


def knn_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every query point, reading the inputs from TSV files."""
    queries_path = export_tsv_files(
        read_table(spark, data_dir, "query_points"), layouts.NUMBERED_QUERY_POINTS
    )
    output_path = new_work_folder(spark, "predictions")
    return jobs.classify_numbered(
        spark, queries_path, _export_training_files(spark, data_dir), output_path, K
    ).rows


def knn_classify_bulk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every parseable line of the raw point files, which are as large as the training set."""
    queries_path = export_text_files(spark, data_dir, "point_lines")
    output_path = new_work_folder(spark, "predictions")
    return jobs.classify_lines(
        spark,
        _export_training_files(spark, data_dir),
        queries_path,
        output_path,
        K,
        numbered_training=True,
    ).rows


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's five exact nearest neighbours in the training set, ranked by distance."""
    joined_df = classify.knn_join(
        _read_queries(spark, data_dir), read_training_index(spark, data_dir)
    )
    return joined_df.select(
        "query_id", "neighbor_rank", "neighbor.point_id", "neighbor.distance"
    )


def knn_neighbors_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`knn_neighbors` with both sides spatially partitioned, as for tables too large to broadcast."""
    joined_df = classify.knn_join(
        _read_queries(spark, data_dir),
        read_training_index(spark, data_dir),
        broadcast=(),
    )
    return joined_df.select(
        "query_id", "neighbor_rank", "neighbor.point_id", "neighbor.distance"
    )


def knn_class_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote count and total neighbour distance per class for each query."""
    votes_df = classify.class_votes(
        _read_queries(spark, data_dir),
        read_training_index(spark, data_dir),
        CLASS_PRIORITY,
    )
    return votes_df.select("query_id", "label", "votes", "distance_sum", "is_winner")


def knn_weighted_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every query by distance-weighted voting."""
    queries_df = _read_queries(spark, data_dir)
    index = read_training_index(spark, data_dir)
    return classify.classify_weighted(queries_df, index, CLASS_PRIORITY).select(
        "query_id", "label", "weight_share"
    )


def knn_predict_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each query's mean rating by averaging those of its neighbours."""
    predictions_df = classify.predict_mean(
        _read_queries(spark, data_dir),
        read_training_index(spark, data_dir),
        "avg_rating",
    )
    return predictions_df.select(
        "query_id", "n_neighbors", col("prediction").alias("predicted_rating")
    )


def knn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for queries with a known rating."""
    labelled_df = features.training_rows(
        read_table(spark, data_dir, "query_points"), "query_id"
    )
    test_df = labelled_df.select(
        *features.TITLE_FEATURES, col("label").alias("observed")
    )
    predictions_df = classify.classify(
        test_df, read_training_index(spark, data_dir), CLASS_PRIORITY
    )
    return classify.confusion_matrix(
        predictions_df, "observed", "label", CLASS_PRIORITY
    )


def knn_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out accuracy on the full training set for each candidate k."""
    train_df = features.training_rows(read_table(spark, data_dir, "train_points")).drop(
        "avg_rating"
    )
    return classify.leave_one_out_accuracy(
        train_df,
        features.TITLE_FEATURES,
        features.title_tie_break(),
        CANDIDATE_KS,
        CLASS_PRIORITY,
    )


def ratings_to_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's actual and predicted class for the latest rating year, training on all earlier years."""
    points_df = checkpoint(yearly_average(spark, data_dir))
    is_latest = col("rating_year") == lit(
        points_df.agg(F.max("rating_year")).first()[0]
    )
    queries_df = features.labelled_points(
        points_df.filter(is_latest)
    ).withColumnRenamed("label", "actual_label")
    index = features.build_title_index(points_df.filter(~is_latest), K, "movie_id")
    predictions_df = classify.classify(
        queries_df, index, CLASS_PRIORITY
    ).withColumnRenamed("label", "predicted_label")
    return predictions_df.select(
        "movie_id", "rating_year", "actual_label", "predicted_label", "votes"
    )


def vector_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each embedding by majority vote of its five exact nearest labelled neighbours, excluding itself."""
    vectors_df = read_embeddings(spark, data_dir)
    index = NeighborIndex(
        vectors_df.filter(col("label").isNotNull()), ["embedding"], ["vec_id"], K + 1
    )
    neighbors_df = classify.with_neighbors_excluding_self(
        vectors_df, index, index.search(vectors_df), "vec_id"
    )
    predictions_df = neighbors_df.withColumn(
        "winner", majority_vote(col("neighbors.label"))
    )
    votes = coalesce("winner.votes", lit(0)).alias("votes")
    return predictions_df.select(
        "vec_id", "label", col("winner.label").alias("predicted_label"), votes
    )


def approx_vector_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per embedding, searching a candidate subset with about 90% recall."""
    vectors_df = read_embeddings(spark, data_dir).drop("label")
    index = NeighborIndex(vectors_df, ["embedding"], ["vec_id"], K + 1)
    neighbors_df = classify.with_neighbors_excluding_self(
        vectors_df, index, index.search_approximately(vectors_df, recall=0.9), "vec_id"
    )
    return classify.explode_neighbors(neighbors_df).select(
        "vec_id",
        "neighbor_rank",
        col("neighbor.vec_id").alias("neighbor_id"),
        "neighbor.distance",
    )


def read_training_index(spark: SparkSession, data_dir: str) -> NeighborIndex:
    return features.build_title_index(read_table(spark, data_dir, "train_points"), K)


def _export_training_files(spark: SparkSession, data_dir: str) -> str:
    return export_tsv_files(
        read_table(spark, data_dir, "train_points"), layouts.NUMBERED_TRAINING_POINTS
    )


def _read_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    queries_df = features.with_title_length(read_table(spark, data_dir, "query_points"))
    return queries_df.select("query_id", *features.TITLE_FEATURES)
