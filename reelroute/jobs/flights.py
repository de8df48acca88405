"""The flight delay job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from reelroute.jobs.result import JobResult
from reelroute.operators.flight_delays import aggregate_legs_by_time, delay_summary
from reelroute.operators.flight_legs import Period, Trip, trip_legs
from reelroute.sources import folders, raw
from reelroute.sources.delimited import write_tsv
from reelroute.sources.lines import ValidLines, read_lines
from reelroute.workspace import checkpoint


def flight_delay(
    spark: SparkSession,
    input_path: str,
    output: str,
    origin: str = Trip.origin,
    dest: str = Trip.dest,
    first_day: date = Period.first_day,
    last_day: date = Period.last_day,
) -> JobResult:
    """Write the mean total delay of same-day two-leg trips between two airports, from raw flight files.

    Only a line containing one of the airport codes can be a leg. Parsing dominates the cost, so lines are
    prefiltered with a substring match, and the counters cover only these candidate lines.
    """
    folders.require_absent(spark, output)
    has_origin, has_dest = (
        col("line").contains(code.replace('"', '""')) for code in (origin, dest)
    )
    flights = ValidLines(
        raw.parse_flights(read_lines(spark, input_path).filter(has_origin | has_dest)),
        "candidate",
    )
    legs = trip_legs(flights.rows, Trip(origin, dest, Period(first_day, last_day)))
    summary = checkpoint(delay_summary(aggregate_legs_by_time(legs)))
    write_tsv(summary, output, "avg_delay double")
    return JobResult(summary, flights.counters())
