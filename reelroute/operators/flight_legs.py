"""Filters for selecting the flights that form itinerary legs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from reelroute.functions.fields import finite_or_null

FIRST, SECOND = "first", "second"
HUB_DAY = ("flight_date", "hub")


@dataclass(frozen=True)
class Period:
    """An inclusive range of scheduled flight dates."""

    first_day: date = date(2007, 6, 1)
    last_day: date = date(2008, 5, 31)

    def covers(self, day: Column) -> Column:
        return day.between(self.first_day, self.last_day)


@dataclass(frozen=True)
class Trip:
    """The origin, destination and date range of a one-stop trip."""

    origin: str = "ORD"
    dest: str = "JFK"
    period: Period = Period()


def completed_flights(flights: DataFrame, period: Period = Period()) -> DataFrame:
    """Return flights in the period known to be neither cancelled nor diverted, with non-finite delays set to null."""
    return flights.filter(
        _is_completed() & period.covers(col("flight_date"))
    ).withColumn("arr_delay", finite_or_null(col("arr_delay")))


def trip_legs(flights: DataFrame, trip: Trip = Trip()) -> DataFrame:
    """Select the completed flights that qualify as either leg of the trip, in a single scan.

    Adds ``leg`` (first or second), ``hub`` and ``connect_time``: the hub arrival time for a first leg or departure
    time for a second leg. Direct flights and flights with a null ``connect_time`` are excluded.
    """
    matches_origin = col("origin") == trip.origin
    matches_dest = col("dest") == trip.dest
    is_first = matches_origin & ~matches_dest & col("arr_time").isNotNull()
    is_second = matches_dest & ~matches_origin & col("dep_time").isNotNull()
    return (
        completed_flights(flights, trip.period)
        .filter(is_first | is_second)
        .withColumns(
            {
                "leg": when(matches_origin, FIRST).otherwise(SECOND),
                "hub": when(matches_origin, col("dest")).otherwise(col("origin")),
                "connect_time": when(matches_origin, col("arr_time")).otherwise(
                    col("dep_time")
                ),
            }
        )
    )


def is_first_leg() -> Column:
    return col("leg") == FIRST


def route_completion(flights: DataFrame, period: Period = Period()) -> DataFrame:
    """Count cancelled, diverted, completed and unknown-status flights per route, and average completed-flight delay."""
    is_cancelled = col("cancelled").eqNullSafe(True)
    routes = (
        flights.filter(
            period.covers(col("flight_date"))
            & col("origin").isNotNull()
            & col("dest").isNotNull()
        )
        .groupBy("origin", "dest")
        .agg(
            count("*").alias("n_flights"),
            count_if(is_cancelled).alias("n_cancelled"),
            count_if(col("diverted") & ~is_cancelled).alias("n_diverted"),
            count_if(_is_completed()).alias("n_completed"),
            avg(when(_is_completed(), finite_or_null(col("arr_delay")))).alias(
                "avg_delay"
            ),
        )
    )
    n_unknown = (
        col("n_flights") - col("n_cancelled") - col("n_diverted") - col("n_completed")
    )
    return routes.select(
        *routes.columns[:-1], n_unknown.alias("n_unknown"), "avg_delay"
    )


def _is_completed() -> Column:
    return ~col("cancelled") & ~col("diverted")
