"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reelroute.session import broadcast_limit, is_single_machine, using_settings
from reelroute.sources import folders

_DELIVERY_SECONDS = 30
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ScratchSpace | None] = ContextVar("work scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="reelroute-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class ScratchSpace:
    """Context manager that allocates unique temporary directories under the shared root and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._made:
            file_system, path = folders.resolve_path(self._spark, self._made.pop())
            file_system.delete(path, True)

    def new_folder(self, purpose: str) -> str:
        self._made.append(f"{shared_root(self._spark)}/{purpose}-{uuid.uuid4().hex}")
        return self._made[-1]

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as a Parquet table and clean up its shuffle files.

        Unlike a checkpoint, the table is compressed and supports column pruning.
        """
        path = self.new_folder("table")
        with using_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            frame.write.parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete work directories created inside the block on exit. Consume query results before the block ends."""
    with ScratchSpace(spark) as scratch:
        token = _scope.set(scratch)
        try:
            yield
        finally:
            _scope.reset(token)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root. It is only cleaned up if there is an enclosing :func:`work_scope`."""
    return (_scope.get() or ScratchSpace(spark)).new_folder(purpose)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


class ObservedFrame:
    """Collect aggregate metrics during the first action on ``frame`` to avoid an extra scan."""

    def __init__(self, source: DataFrame, **metrics: Column):
        self._source = source
        self._totals = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()
        self.frame = source.observe(self._observation, *self._totals)

    def totals(self, materialized_df: DataFrame | None = None) -> dict:
        """Return the observed metrics by name. Call this after running an action on ``frame``.

        Spark does not always report them: a busy cluster may drop the listener event, and adaptive query execution
        eliminates empty stages. In that case they are recomputed, from ``materialized_df`` if provided.
        """
        metrics = {}

        def fetch_metrics() -> None:
            with suppress(Py4JError):
                metrics.update(self._observation.get)

        # Observation.get has no timeout, so wait for it in a separate thread.
        fetch_thread = threading.Thread(target=fetch_metrics, daemon=True)
        fetch_thread.start()
        fetch_thread.join(_DELIVERY_SECONDS)
        return (
            metrics
            or (self._source if materialized_df is None else materialized_df)
            .agg(*self._totals)
            .first()
            .asDict()
        )


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with its row count, uncompressed in-memory size and any additional metrics."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= broadcast_limit(self.frame.sparkSession)


def measured_checkpoint(frame: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Checkpoint ``frame``, computing its row count, size and the aggregate ``metrics`` in the same job."""
    row_bytes = sum(
        (_value_bytes(col(field.name), field.dataType) for field in frame.schema),
        lit(16),
    )
    observed = ObservedFrame(
        frame, n_rows=count("*"), n_bytes=coalesce(F.sum(row_bytes), lit(0)), **metrics
    )
    checkpointed_df = checkpoint(observed.frame)
    values = observed.totals(checkpointed_df)
    return MeasuredFrame(
        checkpointed_df, values.pop("n_rows"), values.pop("n_bytes"), values
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on the size of ``value`` within a row, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            lit(0),
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value) * 9 + 8
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value, lit(8), lambda acc, x: acc + _value_bytes(x, data_type.elementType)
        )
    else:
        return lit(8)
    return coalesce(payload_bytes, lit(0)) + 16


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of fitted centroids) that can be read without starting Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)
