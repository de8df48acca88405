"""Flight queries covering June 2007 to May 2008. Unless noted otherwise, itineraries run from ORD to JFK."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelroute.jobs.flights import flight_delay
from reelroute.operators import flight_delays, itineraries
from reelroute.operators.flight_legs import route_completion, trip_legs
from reelroute.plans.archives import export_text_files
from reelroute.sources.tables import read_table
from reelroute.workspace import new_work_folder


def flight_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total delay of same-day two-leg itineraries from raw files."""
    return flight_delay(
        spark,
        export_text_files(spark, data_dir, "flight_lines"),
        new_work_folder(spark, "delay"),
    ).rows


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed flights that qualify as a first or second leg."""
    return _read_legs(spark, data_dir).select(
        "flight_id", "leg", "hub", "flight_date", "connect_time", "arr_delay"
    )


def flight_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every same-day two-leg itinerary with its total delay."""
    return itineraries.connections(_read_flights(spark, data_dir))


def flight_best_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five itineraries with the lowest total delay for each day."""
    return itineraries.best_connections(_read_flights(spark, data_dir))


def flight_next_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first leg with its earliest connecting flight, if any."""
    return itineraries.next_connections(_read_flights(spark, data_dir))


def flight_layover_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feasible connections: those with a layover between 30 minutes and 12 hours."""
    return itineraries.layover_connections(_read_flights(spark, data_dir))


def flight_earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival per day at each airport reachable from ORD in any number of legs."""
    return itineraries.earliest_arrivals(_read_flights(spark, data_dir))


def flight_delay_by_hub_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up connection delays by hub and month, with hub subtotals and a grand total."""
    return flight_delays.delay_by_hub_and_month(
        flight_delays.aggregate_legs_by_time(_read_legs(spark, data_dir))
    )


def flight_delay_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean two-leg connection delay for every origin-destination pair in the network."""
    return flight_delays.network_delays(_read_flights(spark, data_dir))


def approx_connection_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of connection delay per hub."""
    return flight_delays.delay_quantiles(_read_legs(spark, data_dir))


def route_completion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled, diverted and completed flights per route, with the mean delay of completed flights."""
    return route_completion(_read_flights(spark, data_dir))


def _read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def _read_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_legs(_read_flights(spark, data_dir))
