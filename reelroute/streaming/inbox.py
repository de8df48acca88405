"""Streaming file sources that watch a directory recursively. Files must be fully written before they appear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

# Process a backlog in micro-batches of about this many bytes per core to limit reprocessing after a failure.
_BATCH_BYTES_PER_CORE = 512 * 2**20


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str | StructType
) -> DataFrame:
    """Stream rows from Parquet files arriving in ``input_dir``."""
    return _stream_reader(spark).schema(schema).parquet(input_dir)


def read_text_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream text files arriving in ``input_dir``, with one row per ``line``."""
    return _stream_reader(spark).text(input_dir).withColumnRenamed("value", "line")


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
