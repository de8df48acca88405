"""Itinerary search: all, top-k, as-of and layover-constrained connections, plus multi-leg reachability."""

from __future__ import annotations

from dataclasses import replace
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from reelroute.operators.flight_legs import (
    HUB_DAY,
    Period,
    Trip,
    completed_flights,
    is_first_leg,
    trip_legs,
)
from reelroute.operators.joins import join_lookup, join_ranges
from reelroute.operators.ranking import top_k_per_group
from reelroute.workspace import checkpoint, measured_checkpoint

_MINUTES_PER_DAY = 24 * 60
# Smallest power of two greater than every valid HHmm time.
_TIME_KEY_SPAN = 4096


def connections(flights: DataFrame, trip: Trip = Trip()) -> DataFrame:
    """Return all pairs of legs with the same date and hub where the first arrives before the second departs.

    Times are compared as HHmm values, so a leg arriving after midnight connects to that morning's departures; see
    :func:`layover_connections` for actual elapsed time. The output size is quadratic in a hub's traffic, so use
    :mod:`reelroute.operators.flight_delays` for statistics instead of aggregating these rows.
    """
    legs = checkpoint(trip_legs(flights, trip))

    def clamp_time(time: Column) -> Column:
        # Clamp out-of-range times for the range join only; the final filter compares the original values.
        return least(greatest(time, lit(0)), lit(_TIME_KEY_SPAN - 1))

    dep_bounds = clamp_time(col("arr_time").cast("bigint") + 1), lit(_TIME_KEY_SPAN - 1)
    pairs = join_ranges(
        _first_legs(legs),
        _second_legs(legs),
        HUB_DAY,
        dep_bounds,
        clamp_time(col("dep_time")),
        _TIME_KEY_SPAN,
    )
    return pairs.filter(_is_valid_connection()).select(
        "first_id", "second_id", *HUB_DAY, "arr_time", "dep_time", _total_delay()
    )


def best_connections(flights: DataFrame, trip: Trip = Trip(), k: int = 5) -> DataFrame:
    """Return the ``k`` connections with the lowest total delay per day, without enumerating all pairs.

    Each second leg is ranked by its connection from the least delayed earlier arrival. Only the day's top ``k``
    second legs can appear in the result, because each has a connection that outranks all those of the remaining legs.
    """
    legs = trip_legs(flights, trip).filter(col("arr_delay").isNotNull())
    legs = legs.select("flight_id", "leg", *HUB_DAY, "connect_time", "arr_delay")
    # Legs with the same connect_time match the same rows, so the top k suffice. This bounds the window size below.
    candidate_legs = checkpoint(
        top_k_per_group(
            legs, [*HUB_DAY, "leg", "connect_time"], ["arr_delay", "flight_id"], k
        )
    )

    earlier_window = (
        Window.partitionBy(*HUB_DAY)
        .orderBy(col("connect_time").cast("bigint"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    best_feeder = F.min(when(is_first_leg(), struct("arr_delay", "flight_id"))).over(
        earlier_window
    )
    with_feeder = candidate_legs.withColumn("feeder", best_feeder).filter(
        ~is_first_leg() & col("feeder").isNotNull()
    )
    second_leg_order = [
        col("feeder.arr_delay") + col("arr_delay"),
        "feeder.flight_id",
        "flight_id",
    ]
    top_second_legs = top_k_per_group(with_feeder, ["flight_date"], second_leg_order, k)

    trips = (
        _first_legs(candidate_legs)
        .join(_second_legs(top_second_legs), list(HUB_DAY))
        .filter(_is_valid_connection())
    )
    trip_order = ["total_delay", "first_id", "second_id"]
    top_trips = top_k_per_group(
        trips.select("*", _total_delay()), ["flight_date"], trip_order, k, "trip_rank"
    )
    return top_trips.select(
        "flight_date", "trip_rank", "first_id", "second_id", "hub", "total_delay"
    )


def next_connections(flights: DataFrame, trip: Trip = Trip()) -> DataFrame:
    """Match each first leg to the earliest second leg departing after it arrives, or to nulls if there is none.

    This is an as-of join. The match is computed once per distinct arrival time, then joined back to the first legs.
    """
    legs = trip_legs(flights, trip).filter(col("hub") != trip.origin)
    second_leg = struct(
        col("connect_time").alias("dep_time"),
        col("flight_id").alias("second_id"),
        col("arr_delay").alias("second_delay"),
    )
    later_window = (
        Window.partitionBy(*HUB_DAY)
        .orderBy(desc("arr_time"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_departures = (
        legs.groupBy(*HUB_DAY, col("connect_time").alias("arr_time"))
        .agg(
            F.min(when(~is_first_leg(), second_leg)).alias("leaving"),
            count_if(is_first_leg()).alias("n_landing"),
        )
        .withColumn("onward", F.min("leaving").over(later_window))
        .filter(col("n_landing") > 0)
        .select(*HUB_DAY, "arr_time", "n_landing", "onward.*")
    )
    matched = join_lookup(
        _first_legs(legs),
        next_departures,
        [*HUB_DAY, "arr_time"],
        "left",
        fact_count="n_landing",
    )
    return matched.select("first_id", *HUB_DAY, "second_id", "dep_time", _total_delay())


def layover_connections(
    flights: DataFrame,
    trip: Trip = Trip(),
    min_minutes: int = 30,
    max_minutes: int = 720,
) -> DataFrame:
    """Return pairs of legs whose elapsed layover is within the limits, including layovers that cross midnight.

    Each leg needs valid HHmm departure and arrival times. This is a band join: time is split into buckets as wide
    as the allowed range, so each arrival is compared with the departures in at most two buckets.
    """
    if min_minutes > max_minutes:
        raise ValueError("The shortest layover must not exceed the longest")
    dep_time = col("dep_time")
    arr_time = col("arr_time")
    legs = checkpoint(
        trip_legs(flights, trip).filter(
            _is_clock_time(dep_time) & _is_clock_time(arr_time)
        )
    )
    day_start = unix_date("flight_date").cast("bigint") * _MINUTES_PER_DAY
    overnight_offset = when(arr_time < dep_time, _MINUTES_PER_DAY).otherwise(0)
    arr_minute = day_start + overnight_offset + _minute_of_day(arr_time)
    dep_minute = day_start + _minute_of_day(dep_time)
    bucket_minutes = max_minutes - min_minutes + 1

    def to_bucket(minute: Column) -> Column:
        return floor(minute / bucket_minutes)

    buckets = explode(
        sequence(
            to_bucket(arr_minute + min_minutes), to_bucket(arr_minute + max_minutes)
        )
    )
    first_legs = _first_legs(
        legs, arr_minute.alias("lands"), buckets.alias("slot")
    ).drop("flight_date")
    second_legs = _second_legs(
        legs, dep_minute.alias("leaves"), to_bucket(dep_minute).alias("slot")
    ).drop("flight_date")
    dep_bounds = col("lands") + min_minutes, col("lands") + max_minutes
    pairs = join_ranges(
        first_legs,
        second_legs,
        ["hub", "slot"],
        dep_bounds,
        col("leaves"),
        bucket_minutes,
    )
    layover = (col("leaves") - col("lands")).cast("int").alias("layover_minutes")
    return pairs.select("first_id", "second_id", "hub", layover, _total_delay())


def earliest_arrivals(
    flights: DataFrame, origin: str = Trip.origin, period: Period = Period()
) -> DataFrame:
    """Return, for each day, every airport reachable from ``origin`` by a sequence of same-day flights.

    ``earliest_arrival`` is the minimum arrival time over all paths and ``min_legs`` is the shortest path length.
    A breadth-first search covers all days at once, adding one leg per iteration and expanding only the airports whose
    arrival time just improved. Arrival times only decrease, so the search converges without a limit on legs.
    """
    airport_keys = ["flight_date", "airport"]
    edges = checkpoint(
        completed_flights(flights, period)
        .filter(
            (col("dep_time") < col("arr_time"))
            & (col("dest") != origin)
            & (col("origin") != col("dest"))
        )
        .groupBy("flight_date", col("origin").alias("airport"), "dest", "dep_time")
        .agg(F.min("arr_time").alias("arr_time"))
    )

    reached = None
    active_edges = edges.filter(col("airport") == origin)
    for n_legs in count(1):
        arrivals = active_edges.select(
            "flight_date",
            col("dest").alias("airport"),
            "arr_time",
            lit(n_legs).alias("min_legs"),
        ).withColumn("earliest_arrival", lit(None).cast("int"))
        earliest_arrival = least(F.min("earliest_arrival"), F.min("arr_time"))
        state = measured_checkpoint(
            (
                arrivals
                if reached is None
                else arrivals.unionByName(reached, allowMissingColumns=True)
            )
            .groupBy(*airport_keys)
            .agg(
                earliest_arrival.alias("earliest_arrival"),
                F.min("min_legs").alias("min_legs"),
                (~earliest_arrival.eqNullSafe(F.min("earliest_arrival"))).alias(
                    "improved"
                ),
            ),
            n_improved=count_if("improved"),
        )
        reached = state.frame.drop("improved")
        if not state.totals["n_improved"]:
            break
        # Reuse the measured size of all reached airports as an upper bound on the frontier size.
        frontier = replace(state, frame=state.frame.filter("improved"))
        active_edges = join_lookup(edges, frontier, airport_keys).filter(
            col("dep_time") > col("earliest_arrival")
        )
    return reached


def _first_legs(legs: DataFrame, *extra_cols: Column) -> DataFrame:
    return legs.filter(is_first_leg()).select(
        *HUB_DAY,
        col("flight_id").alias("first_id"),
        col("connect_time").alias("arr_time"),
        col("arr_delay").alias("first_delay"),
        *extra_cols,
    )


def _second_legs(legs: DataFrame, *extra_cols: Column) -> DataFrame:
    return legs.filter(~is_first_leg()).select(
        *HUB_DAY,
        col("flight_id").alias("second_id"),
        col("connect_time").alias("dep_time"),
        col("arr_delay").alias("second_delay"),
        *extra_cols,
    )


def _is_valid_connection() -> Column:
    return col("arr_time") < col("dep_time")


def _total_delay() -> Column:
    return (col("first_delay") + col("second_delay")).alias("total_delay")


def _is_clock_time(time: Column) -> Column:
    return time.between(0, 2400) & (time % 100 < 60)


def _minute_of_day(time: Column) -> Column:
    return floor(time / 100) * 60 + time % 100
