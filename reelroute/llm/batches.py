"""Apply vectorized functions to a DataFrame's texts in Arrow slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Intermediate arrays use a few dozen times as much memory as the slice of texts they are built from.
_SLICE_BYTES = 2**21

# For eager operations: Spark and the Python worker each buffer whole batches, which by default span many slices.
ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": _SLICE_BYTES * 9 // 10
}


def map_texts(
    text: Column, schema: str, func: Callable[[pa.Array], Sequence]
) -> Column:
    """Map each text to a struct. ``func`` takes a slice of texts and returns one column per field of ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _slice_by_bytes(texts):
                yield _to_record_batch(
                    func(texts[row_slice]), arrow_schema
                ).to_struct_array()

    return arrow_udf(process_batches, spark_schema)(text)


def map_text_batches(
    df: DataFrame, schema: str, func: Callable[[pa.RecordBatch], Sequence]
) -> DataFrame:
    """Map slices of ``df``, which needs a ``text`` column, to a new DataFrame. ``func`` may change the row count."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slice_by_bytes(batch["text"]):
                yield _to_record_batch(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def _slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _SLICE_BYTES
    )
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(offsets) if start < end)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)], schema
    )
