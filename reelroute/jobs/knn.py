"""k-NN jobs that classify movie-years as Bad, Average or Good. Training and query inputs may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from reelroute.functions.classes import CLASS_PRIORITY
from reelroute.jobs.result import JobResult
from reelroute.operators.features import build_title_index, with_title_length
from reelroute.operators.neighbors.classify import classify
from reelroute.operators.neighbors.index import NeighborIndex
from reelroute.sources import folders, layouts, raw
from reelroute.sources.delimited import read_tsv, write_tsv
from reelroute.sources.lines import ValidLines, read_lines, read_located_lines
from reelroute.workspace import checkpoint


def classify_numbered(
    spark: SparkSession, queries_path: str, training_path: str, output: str, k: int = 5
) -> JobResult:
    """Classify numbered query points against numbered training points, keeping queries with missing values."""
    folders.require_absent(spark, output)
    queries = read_tsv(spark, queries_path, layouts.NUMBERED_QUERY_POINTS).drop(
        "avg_rating"
    )
    index = build_title_index(
        read_tsv(spark, training_path, layouts.NUMBERED_TRAINING_POINTS), k
    )
    return JobResult(_write_predictions(queries, index, output))


def classify_lines(
    spark: SparkSession,
    training_path: str,
    queries_path: str,
    output: str,
    k: int = 5,
    numbered_training: bool = False,
    training_report: bool = False,
    query_report: bool = False,
) -> JobResult:
    """Classify every parseable line of raw point files, or every row of a yearly average report.

    Training data defaults to raw point files, where the final tiebreaker is the earlier line. It can also be numbered
    points, or a report, where the final tiebreaker is the lower mean. Report inputs must be flagged as such: they
    escape tabs and backslashes, which would inflate title lengths if they were read as raw lines.
    """
    folders.require_absent(spark, output)
    counters = {}
    if numbered_training:
        index = build_title_index(
            read_tsv(spark, training_path, layouts.NUMBERED_TRAINING_POINTS), k
        )
    elif training_report:
        report = read_tsv(spark, training_path, layouts.POINTS)
        index = build_title_index(
            report.withColumn("mean", col("avg_rating")), k, id_column="mean"
        )
    else:
        training = ValidLines(
            raw.parse_rated_points(read_located_lines(spark, training_path)), "training"
        )
        index = build_title_index(training.rows, k, id_column="position")
        counters = training.counters()
    if query_report:
        queries = read_tsv(spark, queries_path, layouts.POINTS).drop("avg_rating")
        return JobResult(_write_predictions(queries, index, output), counters)
    lines = ValidLines(raw.parse_queries(read_lines(spark, queries_path)), "query")
    predictions = _write_predictions(
        lines.rows.select("title", "rating_year"), index, output
    )
    return JobResult(predictions, {**counters, **lines.counters()})


def _write_predictions(
    queries: DataFrame, index: NeighborIndex, output: str
) -> DataFrame:
    """Write predictions as tab-separated ``title : year`` and ``label : votes``. Query files are parsed only once."""
    parsed = checkpoint(with_title_length(queries))
    predictions = classify(parsed, index, CLASS_PRIORITY).select(
        *queries.columns, "label", "votes"
    )

    def format_pair(*names: str):
        return concat_ws(
            " : ", *(coalesce(col(name).cast("string"), lit("null")) for name in names)
        )

    lines = predictions.select(
        format_pair("title", "rating_year").alias("query"),
        format_pair("label", "votes").alias("answer"),
    )
    write_tsv(lines, output, "query string, answer string")
    return predictions
