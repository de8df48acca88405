"""Storage for ingested batches: a typed table of valid lines and a quarantine that keeps invalid lines verbatim."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from reelroute.sources import raw
from reelroute.sources.lines import OK
from reelroute.workspace import ObservedFrame

_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


@dataclass(frozen=True)
class LineFormat:
    """The parser and output schemas for a line format.

    ``values`` lists the typed columns stored for valid lines, ``evidence`` the raw columns stored for invalid lines,
    and ``always`` the columns stored for both.
    """

    parse: Callable[[DataFrame], DataFrame]
    values: str
    evidence: str = "file_name string, line string"
    always: str = "line_id bigint"


RATING_LINES = LineFormat(
    raw.parse_ratings, "movie_id bigint, user_id bigint, rating int, rating_date date"
)
FLIGHT_LINES = LineFormat(
    raw.parse_flights,
    "flight_year int, flight_month int, flight_date date, origin string, dest string, dep_time int, arr_time int, "
    "arr_delay double, cancelled boolean, diverted boolean",
)
POINT_LINES = LineFormat(
    raw.parse_points,
    "title string, rating_year int, avg_rating double, x double, y double",
    always="line_id bigint, n_fields int",
)


def title_lines(encoding: str = raw.TITLE_ENCODING) -> LineFormat:
    """Return the format for title lines in the given encoding. Invalid lines are stored as raw bytes."""
    value_schema = "movie_id bigint, release_year int, title string, short_title string"
    return LineFormat(
        lambda lines: raw.parse_titles(lines, encoding),
        value_schema,
        evidence="line_bytes binary",
    )


class IngestedBatch:
    """A batch stored under ``path`` in the partitions ``outcome=accepted`` and ``outcome=quarantined``.

    A single scan and write produces both, so each line lands in exactly one partition and both are committed together.
    """

    def __init__(self, spark: SparkSession, path: str, line_format: LineFormat):
        self._spark = spark
        self._path = path
        self._format = line_format

    def write(self, lines: DataFrame) -> dict[str, int]:
        """Validate and write ``lines``, and return the accepted and quarantined row counts."""
        is_ok = col("status") == OK
        common_cols, value_cols, raw_cols = (
            StructType.fromDDL(schema).names
            for schema in (
                self._format.always,
                self._format.values,
                self._format.evidence,
            )
        )
        parsed = ObservedFrame(
            self._format.parse(lines),
            accepted=count_if(is_ok),
            quarantined=count_if(~is_ok),
        )
        parsed.frame.select(
            *common_cols,
            *value_cols,
            *(when(~is_ok, col(name)).alias(name) for name in raw_cols),
            when(~is_ok, col("status")).alias("reason"),
            when(is_ok, _ACCEPTED).otherwise(_QUARANTINED).alias("outcome"),
        ).write.partitionBy("outcome").parquet(self._path)
        return parsed.totals()

    def accepted(self) -> DataFrame:
        """Return the valid lines as typed rows."""
        return self._read(_ACCEPTED, self._format.values)

    def quarantined(self) -> DataFrame:
        """Return the invalid lines, each with its rejection ``reason``."""
        return self._read(_QUARANTINED, f"reason string, {self._format.evidence}")

    def ledger(self) -> DataFrame:
        """Return one row per line with its ``status`` (ok or rejection reason) and typed values (null if invalid)."""
        accepted_df = self.accepted()
        combined_df = accepted_df.withColumn("reason", lit(OK)).unionByName(
            self.quarantined(), allowMissingColumns=True
        )
        return combined_df.select(
            "line_id",
            col("reason").alias("status"),
            *accepted_df.drop("line_id").columns,
        )

    def _read(self, outcome: str, columns_ddl: str) -> DataFrame:
        stored_df = self._spark.read.schema(
            f"{self._format.always}, {columns_ddl}, outcome string"
        ).parquet(self._path)
        return stored_df.filter(col("outcome") == outcome).drop("outcome")
