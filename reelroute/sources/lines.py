"""Read and write text files with one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from reelroute.workspace import ObservedFrame

OK = "ok"
BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a file or folder as text (``line``) and as raw bytes (``line_bytes``)."""
    line = col("value")
    return spark.read.text(path).select(
        line.alias("line"), line.cast("binary").alias("line_bytes")
    )


def read_located_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, but add source file metadata at the cost of a slower scan.

    ``file_name`` is the source file, and ``line_id`` is unique within this read. ``position`` is a sort key that
    orders by file path and then by line, regardless of input splits. Part files sort numerically, because part
    numbers can exceed their zero-padded width.
    """
    lines_df = read_lines(spark, path)
    metadata = lines_df.metadataColumn("_metadata")
    path = metadata["file_path"]
    file_name = metadata["file_name"]
    part_no = regexp_extract(file_name, "^part-([0-9]+)", 1).try_cast("bigint")
    stem = when(part_no.isNull(), path).otherwise(
        regexp_replace(path, "/part-[^/]*$", "/part-")
    )
    sort_key = struct(
        stem.alias("stem"),
        part_no.alias("part_no"),
        file_name,
        metadata["file_block_start"],
        "line_id",
    )
    return (
        lines_df.withColumn("line_id", monotonically_increasing_id())
        .withColumn("file_name", file_name)
        .withColumn("position", sort_key)
    )


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one line per row to a new folder. A binary column is written byte for byte."""
    df.select(line.cast("string")).write.text(path)


class ValidLines:
    """Filter parsed lines to those whose ``status`` is ok, counting total and skipped lines in the same scan.

    The counts are Spark task metrics, so lines recomputed after executor loss may be counted twice.
    ``rows`` is always exact.
    """

    def __init__(self, parsed_df: DataFrame, kind: str):
        is_valid = col("status") == OK
        metrics = {
            f"{kind}_lines": count("*"),
            f"{kind}_lines_skipped": count(when(~is_valid, 1)),
        }
        self._watched = ObservedFrame(parsed_df, **metrics)
        self.rows = self._watched.frame.filter(is_valid)

    def counters(self) -> dict[str, int]:
        """Return the counts of lines read and skipped. Call this only after an action on ``rows``."""
        return self._watched.totals()
