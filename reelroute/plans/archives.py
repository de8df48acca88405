"""Export a dataset's tables to the input formats that the jobs read: text files and file streams.

Spark tasks write every row unchanged to a new work folder on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from reelroute.session import using_settings
from reelroute.sources import folders
from reelroute.sources.delimited import write_tsv
from reelroute.sources.lines import BYTE_ORDER_MARK, write_lines
from reelroute.sources.tables import read_table
from reelroute.streaming.inbox import read_parquet_stream
from reelroute.streaming.table_stream import TableStream
from reelroute.workspace import new_work_folder

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def export_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a table of archived lines to a folder of text files."""
    return _export_lines(read_table(spark, data_dir, table), "line")


def export_title_files(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> str:
    """Export the archived title lines byte for byte. ``in_order`` preserves line order at the cost of a sort."""
    lines = read_table(spark, data_dir, "title_lines")
    return _export_lines(lines.orderBy("line_id") if in_order else lines, "line_bytes")


def export_tsv_files(df: DataFrame, layout: str) -> str:
    """Export a DataFrame to a folder of tab-separated files."""
    folder = new_work_folder(df.sparkSession, "tsv")
    write_tsv(df, folder, layout)
    return folder


def replay(
    df: DataFrame, job: Callable[[DataFrame, str], TableStream], n_batches: int = 3
) -> DataFrame:
    """Replay ``df`` through a streaming job in batches and return the job's output table.

    ``job`` takes the input stream and the output table path. Rows are assigned to batches by hash, so they arrive out
    of order. The query is stopped after each batch and resumed from its checkpoint for the next.
    """
    spark = df.sparkSession
    root = new_work_folder(spark, "replay")
    batched = df.withColumn("delivery", pmod(xxhash64(*df.columns), lit(n_batches)))
    # With more writers than batches, Spark writes all batches concurrently instead of sorting by the partition column.
    with using_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": n_batches + 1}
    ):
        batched.write.partitionBy("delivery").parquet(f"{root}/waiting")

    folders.make_folder(spark, f"{root}/arrived")
    stream = job(
        read_parquet_stream(spark, f"{root}/arrived", df.schema), f"{root}/table"
    )
    for name in folders.list_names(spark, f"{root}/waiting", "delivery=*"):
        folders.move(
            spark, f"{root}/waiting/{name}", f"{root}/arrived/{name.replace('=', '-')}"
        )
        stream.catch_up()
    return stream.result()


def _export_lines(lines: DataFrame, column: str) -> str:
    """Export lines to text files. Readers strip a file's leading byte order mark, so double it to preserve it."""
    line = col(column).cast("string")
    folder = new_work_folder(lines.sparkSession, "lines")
    is_first = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    escaped = when(
        is_first & line.startswith(BYTE_ORDER_MARK), concat(lit(BYTE_ORDER_MARK), line)
    )
    write_lines(lines, escaped.otherwise(line), folder)
    return folder
