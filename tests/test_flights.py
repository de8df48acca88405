"""Tests for itinerary and flight delay operators on synthetic flight data."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from reelroute.operators import flight_delays, itineraries
from reelroute.operators.flight_legs import Period, Trip, trip_legs
from reelroute.session import HOT_KEY_ROWS, using_settings
from tests.support import LARGE_SCALE_SETTINGS, assert_rows

_SCHEMA = (
    "flight_id bigint, flight_date date, origin string, dest string, dep_time int, arr_time int, arr_delay double, "
    "cancelled boolean, diverted boolean"
)
_FIRST_DAY = date(2007, 6, 1)
_LAST_DAY = date(2008, 5, 31)
_DAY_AFTER = date(2008, 6, 1)


@pytest.fixture
def flights(frame):
    return frame(
        [
            (1, _FIRST_DAY, "ORD", "ATL", 700, 900, 10.0, False, False),
            (2, _FIRST_DAY, "ATL", "JFK", 1000, 1200, 20.0, False, False),
            (3, _FIRST_DAY, "ATL", "JFK", 900, 1100, 5.0, False, False),
            (4, _FIRST_DAY, "ATL", "JFK", 1300, 1500, None, False, False),
            (5, _FIRST_DAY, "ORD", "JFK", 1600, 1800, 99.0, False, False),
            (6, _FIRST_DAY, "ATL", "JFK", 1400, 1600, 50.0, True, False),
            (7, _LAST_DAY, "ORD", "DEN", 2300, 30, 0.0, False, False),
            (8, _LAST_DAY, "DEN", "JFK", 600, 1100, 40.0, False, False),
            (9, _LAST_DAY, "DEN", "JFK", 700, 1200, 60.0, False, True),
            (10, _DAY_AFTER, "ORD", "DEN", 700, 931, 7.0, False, False),
            (11, _DAY_AFTER, "DEN", "JFK", 1000, 1500, 7.0, False, False),
        ],
        _SCHEMA,
    )


def test_connections_use_clock_time_and_exclude_equal_times(flights):
    connections_df = itineraries.connections(flights).select(
        "first_id", "second_id", "total_delay"
    )
    assert_rows(connections_df, [(1, 2, 30.0), (1, 4, None), (7, 8, 40.0)])


def test_mean_delay_excludes_null_delays(flights):
    assert_rows(
        flight_delays.delay_summary(
            flight_delays.aggregate_legs_by_time(trip_legs(flights))
        ),
        [(3, 2, 35.0)],
    )


def test_trip_without_connections_returns_one_row_with_null_mean(flights):
    legs_df = trip_legs(flights, Trip(origin="JFK", dest="ORD"))
    assert_rows(
        flight_delays.delay_summary(flight_delays.aggregate_legs_by_time(legs_df)),
        [(0, 0, None)],
    )


def test_layovers_use_elapsed_time_across_midnight(flights):
    connections_df = itineraries.layover_connections(
        flights, Trip(period=Period(_FIRST_DAY, _DAY_AFTER))
    )
    assert_rows(
        connections_df.select("first_id", "second_id", "layover_minutes"),
        [(1, 2, 60), (1, 4, 240), (7, 11, 570)],
    )


def test_earliest_arrival_can_differ_from_shortest_itinerary(flights):
    assert_rows(
        itineraries.earliest_arrivals(flights),
        [(_FIRST_DAY, "ATL", 900, 1), (_FIRST_DAY, "JFK", 1200, 1)],
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {HOT_KEY_ROWS: 200}, LARGE_SCALE_SETTINGS],
    ids=["quiet", "one busy hub", "all busy"],
)
def test_network_delays_match_brute_force_with_duplicates_and_nulls(
    spark, frame, settings
):
    rng = random.Random(1)
    days = [_FIRST_DAY] * 6 + [_LAST_DAY, _DAY_AFTER, None]
    airports = ["ORD"] * 5 + ["JFK", "DEN", "ord", "", None]
    times = [None, -5, 0, 900, 901, 1200, 1830, 2400, 2515]
    delays = [None, np.nan, np.inf, -7.0, 0.0, 12.5, 90.0]
    rows = [
        tuple(map(rng.choice, (days, airports, airports, times, times, delays)))
        for _ in range(400)
    ]
    rows += rows[:100]

    delays_by_route = defaultdict(list)
    for (day, origin, hub, _, arr_time, first_delay), (
        *join_key,
        dest,
        dep_time,
        _,
        second_delay,
    ) in product(rows, repeat=2):
        is_match = (
            join_key == [day, hub]
            and day in (_FIRST_DAY, _LAST_DAY)
            and len({origin, hub, dest} - {None}) == 3
        )
        if is_match and None not in (arr_time, dep_time) and arr_time < dep_time:
            delays_by_route[origin, dest].append(
                np.nan
                if None in (first_delay, second_delay)
                else first_delay + second_delay
            )
    expected = []
    for route, totals in delays_by_route.items():
        finite = [total for total in totals if np.isfinite(total)]
        expected.append(
            (
                *route,
                len(totals),
                len(finite),
                sum(finite) / len(finite) if finite else None,
            )
        )

    flights_df = frame(
        [(flight_id, *row, False, False) for flight_id, row in enumerate(rows)], _SCHEMA
    )
    with using_settings(spark, settings):
        assert_rows(flight_delays.network_delays(flights_df), expected)


def _make_busy_hub_flights(spark, n: int, time: Column) -> DataFrame:
    """Build ``n`` inbound and ``n`` outbound legs for a single hub and date."""
    is_first_leg = col("id") < n
    return spark.range(2 * n).select(
        col("id").alias("flight_id"),
        lit(_FIRST_DAY).alias("flight_date"),
        when(is_first_leg, "ORD").otherwise("DEN").alias("origin"),
        when(is_first_leg, "DEN").otherwise("JFK").alias("dest"),
        time.alias("dep_time"),
        time.alias("arr_time"),
        when(is_first_leg, 1.0).otherwise(2.0).alias("arr_delay"),
        lit(False).alias("cancelled"),
        lit(False).alias("diverted"),
    )


def test_connection_joins_prune_non_connecting_legs(spark):
    # A cross join of the legs would require ten billion comparisons.
    time = when(col("id") == 0, 100).when(col("id") < 100_000, 901).otherwise(900)
    skewed_df = _make_busy_hub_flights(spark, 100_000, time)
    assert (
        itineraries.connections(skewed_df).count()
        == itineraries.layover_connections(skewed_df).count()
        == 100_000
    )


def test_skewed_hub_is_aggregated_without_materializing_all_itineraries(spark):
    skewed_df = _make_busy_hub_flights(
        spark, 100_000, pmod("id", lit(1000)).cast("int")
    )
    n = 100 * 100 * sum(range(1000))
    assert_rows(
        flight_delays.delay_summary(
            flight_delays.aggregate_legs_by_time(trip_legs(skewed_df))
        ),
        [(n, n, 3.0)],
    )
    assert_rows(flight_delays.network_delays(skewed_df), [("ORD", "JFK", n, n, 3.0)])
    assert_rows(
        flight_delays.delay_quantiles(trip_legs(skewed_df), [50]), [("DEN", 50, n, 3.0)]
    )
    top_k_df = itineraries.best_connections(skewed_df, k=2).select(
        "first_id", "second_id"
    )
    assert_rows(top_k_df, [(0, 100_001), (0, 100_002)])
    assert (
        itineraries.next_connections(skewed_df)
        .filter("second_id = first_id % 1000 + 100001")
        .count()
        == 99_900
    )


def test_high_cardinality_delay_quantiles_have_bounded_rank_error_and_sample_size(
    spark,
):
    # Delays increase with departure time, so an itinerary's two delays are correlated.
    delay = col("dep_time") + xxhash64("flight_id") / 2.0**60
    skewed_df = _make_busy_hub_flights(
        spark, 50_000, pmod("id", lit(20)).cast("int")
    ).withColumn("arr_delay", delay)
    legs_df = trip_legs(skewed_df)
    table = skewed_df.select(
        "dep_time", "arr_delay", (col("origin") == "ORD").alias("is_first")
    ).toArrow()
    times, delays, is_first_leg = (column.to_numpy() for column in table.columns)
    assert len(set(delays)) == 100_000

    def count_itineraries(max_delay: float) -> int:
        leg_delays = (
            (
                np.sort(delays[is_first_leg & (times < t)]),
                delays[~is_first_leg & (times == t)],
            )
            for t in range(20)
        )
        return sum(
            np.searchsorted(first, max_delay - second, "right").sum()
            for first, second in leg_delays
        )

    quantiles = flight_delays.delay_quantiles(legs_df).collect()
    assert [row.n_with_delay for row in quantiles] == [count_itineraries(np.inf)] * 3
    for _, pct, n, estimate in quantiles:
        assert count_itineraries(estimate) / n == pytest.approx(pct / 100, abs=0.005)
    for input_df in (legs_df, legs_df.filter("flight_id % 40 < 20")):
        assert flight_delays.sample_delays(input_df, 20_000).count() == pytest.approx(
            20_000, rel=0.05
        )
