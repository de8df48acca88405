"""Delay statistics over two-leg itineraries, computed without materialising the itineraries.

Two legs connect if they share a date and a hub and the first arrives before the second departs, by clock time. The
number of such pairs grows quadratically with traffic, so legs are pre-aggregated by clock time and each departure
is combined with the running totals of earlier arrivals. A window therefore holds one row per clock time,
regardless of hub traffic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    grouping,
    lead,
    least,
    lit,
    pmod,
    sequence,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from reelroute.operators.flight_legs import (
    HUB_DAY,
    Period,
    completed_flights,
    is_first_leg,
)
from reelroute.operators.joins import join_groups, join_lookup, split_skewed_groups
from reelroute.operators.ranking import running_totals
from reelroute.session import using_settings
from reelroute.workspace import checkpoint, measured_checkpoint

# Aggregate columns for arrivals and departures: leg count, non-null delay count and delay sum.
_ARRIVAL_COLUMNS = ("in_legs", "in_known", "in_delay")
_DEPARTURE_COLUMNS = ("out_legs", "out_known", "out_delay")

_CLOCK_END = 2400

_PRESERVE_PARTITIONING_CONF = {
    # Checkpointing an adaptive (AQE) plan loses its output partitioning.
    "spark.sql.adaptive.enabled": "false",
    # Avoid a shuffle when joining on hub, day and slot if rows are already partitioned by hub and day.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Sort-based aggregation needs no hash table on sorted input and preserves the ordering.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}


def aggregate_legs_by_time(legs: DataFrame) -> DataFrame:
    """Aggregate first-leg arrivals and second-leg departures by date, hub and clock time."""
    aggregates = _leg_aggregates(_ARRIVAL_COLUMNS, is_first_leg()) + _leg_aggregates(
        _DEPARTURE_COLUMNS, ~is_first_leg()
    )
    return legs.groupBy(*HUB_DAY, "connect_time").agg(*aggregates)


def merge_clock_tallies(tallies: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_legs_by_time` results computed from separate batches of legs."""
    return tallies.groupBy(*HUB_DAY, "connect_time").agg(
        *(F.sum(name).alias(name) for name in _ARRIVAL_COLUMNS + _DEPARTURE_COLUMNS)
    )


def delay_summary(tallies: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_itineraries``, ``n_with_delay`` and ``avg_delay`` by ``flight_date`` or ``hub``, or overall."""
    return (
        _departures_with_earlier_arrivals(tallies)
        .groupBy(*keys)
        .agg(*_itinerary_summary())
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Combine rows of :func:`delay_summary` that have the same ``keys``."""
    n_with_delay = F.sum("n_with_delay")
    return summaries.groupBy(*keys).agg(
        F.sum("n_itineraries").alias("n_itineraries"),
        n_with_delay.alias("n_with_delay"),
        try_divide(F.sum(col("avg_delay") * col("n_with_delay")), n_with_delay).alias(
            "avg_delay"
        ),
    )


def delay_by_hub_and_month(tallies: DataFrame) -> DataFrame:
    """Roll up the delay summary by hub and month, by hub (null month) and overall (both null)."""
    matched = _departures_with_earlier_arrivals(tallies).withColumn(
        "month_start", trunc("flight_date", "month")
    )
    # A rollup of empty input has no grand total row, so add a placeholder row that does not affect the aggregates.
    placeholder = tallies.sparkSession.range(1, numPartitions=1).select()
    return (
        matched.unionByName(placeholder, allowMissingColumns=True)
        .rollup("hub", "month_start")
        .agg(*_itinerary_summary(), grouping("hub").alias("is_overall"))
        .filter(col("hub").isNotNull() | (col("is_overall") == 1))
        .drop("is_overall")
    )


def network_delays(flights: DataFrame, period: Period = Period()) -> DataFrame:
    """Compute the delay summary for every origin-destination pair, over all hubs other than those two airports.

    Legs are shuffled once by hub and day, then aggregated and joined within those partitions. Only skewed hub-days
    too large for one task are reshuffled at each step. The result is computed eagerly and checkpointed.
    """
    completed = completed_flights(flights, period).filter(col("origin") != col("dest"))

    def select_hub_legs(hub_col: str, time_col: str, endpoint_col: str) -> DataFrame:
        return completed.filter(col(time_col).isNotNull()).select(
            "flight_date",
            col(hub_col).alias("hub"),
            col(time_col).alias("connect_time"),
            endpoint_col,
            "arr_delay",
        )

    def summarise_routes(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
        matched = _match_by_class(inbound, "origin", outbound, "dest").filter(
            col("origin") != col("dest")
        )
        return matched.groupBy("origin", "dest").agg(
            *_itinerary_summary(), _delay_sum().alias("delay_sum")
        )

    arrivals = select_hub_legs("dest", "arr_time", "origin")
    departures = select_hub_legs("origin", "dep_time", "dest")
    splits = split_skewed_groups(arrivals, departures, HUB_DAY)
    with using_settings(flights.sparkSession, _PRESERVE_PARTITIONING_CONF):
        summaries = reduce(
            DataFrame.unionByName, (summarise_routes(*split) for split in splits)
        )
        return checkpoint(
            summaries.sortWithinPartitions("origin", "dest")
            .groupBy("origin", "dest")
            .agg(
                F.sum("n_itineraries").alias("n_itineraries"),
                F.sum("n_with_delay").alias("n_with_delay"),
                try_divide(F.sum("delay_sum"), F.sum("n_with_delay")).alias(
                    "avg_delay"
                ),
            )
        )


def sample_delays(legs: DataFrame, n_draws: int) -> DataFrame:
    """Return ``(hub, total_delay, n_with_delay)`` for a uniform sample of each hub's itineraries with a known delay.

    Hubs with fewer than ``2 * n_draws`` such itineraries return all of them; others return between ``n_draws`` and
    ``2 * n_draws``. ``n_with_delay`` is the count before sampling. Only sampled itineraries are materialised:
    arrivals are indexed by time within each day, a departure connects to all indices below its running arrival
    count, and one index is selected by hash from each block of ``stride`` indices.
    """
    legs_with_delay = legs.filter(col("arr_delay").isNotNull()).withColumn(
        "arrives", is_first_leg()
    )
    order_by = ["connect_time", "arrives", "arr_delay"]
    n_arrived = col("n_arrived")
    stride = col("stride")
    increments = {"n_arrived": col("arrives").cast("int"), "leg_no": lit(1)}
    numbered = checkpoint(
        running_totals(
            legs_with_delay.select(*HUB_DAY, *order_by), HUB_DAY, order_by, increments
        )
    )
    arrivals = numbered.filter("arrives").select(
        *HUB_DAY,
        (n_arrived - 1).alias("arrival_no"),
        col("arr_delay").alias("first_delay"),
    )
    departures = numbered.filter(~col("arrives") & (n_arrived > 0))
    hub_counts = departures.groupBy("hub").agg(
        F.sum(n_arrived).alias("n_with_delay"), count("*").alias("n_legs")
    )
    return (
        join_lookup(departures, hub_counts, ["hub"], fact_count="n_legs")
        .withColumn("stride", greatest(floor(col("n_with_delay") / n_draws), lit(1)))
        .withColumn("run", explode(sequence(lit(0), n_arrived - 1, stride)))
        .withColumn(
            "arrival_no", col("run") + pmod(xxhash64(*HUB_DAY, "leg_no", "run"), stride)
        )
        .filter(col("arrival_no") < n_arrived)
        .join(arrivals, [*HUB_DAY, "arrival_no"])
        .select(
            "hub",
            (col("first_delay") + col("arr_delay")).alias("total_delay"),
            "n_with_delay",
        )
    )


def delay_quantiles(
    legs: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.005,
    failure_prob: float = 1e-7,
) -> DataFrame:
    """Estimate percentiles of total itinerary delay for each hub. Every estimate is an observed value.

    By the Dvoretzky-Kiefer-Wolfowitz inequality, the rank error exceeds ``rank_error`` with probability at most
    ``failure_prob``. With the defaults, results are exact for hubs with up to 670,000 itineraries. Runtime is linear
    in the number of legs.
    """
    sample = sample_delays(
        legs, n_draws=math.ceil(math.log(2 / failure_prob) / (2 * rank_error**2))
    )
    hub_window = Window.partitionBy("hub")
    return (
        sample.groupBy("hub", "n_with_delay", "total_delay")
        .count()
        .withColumns(
            {
                "n_within": F.sum("count").over(hub_window.orderBy("total_delay")),
                "n_drawn": F.sum("count").over(hub_window),
            }
        )
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter(col("n_within") * 100 >= col("n_drawn") * col("pct"))
        .groupBy("hub", "pct", "n_with_delay")
        .agg(F.min("total_delay").alias("estimate"))
    )


def _leg_aggregates(names: Sequence[str], condition: Column) -> list[Column]:
    delay = when(condition, col("arr_delay"))
    aggregates = (count_if(condition), count(delay), coalesce(F.sum(delay), lit(0.0)))
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, names)]


def _sort_and_aggregate_legs(
    legs: DataFrame, names: Sequence[str], *keys: str
) -> DataFrame:
    """Aggregate legs by ``keys``. The next window or join reuses the sort if there is no shuffle in between."""
    return (
        legs.sortWithinPartitions(*keys)
        .groupBy(*keys)
        .agg(*_leg_aggregates(names, lit(True)))
    )


def _itinerary_summary() -> list[Column]:
    """Build the summary aggregates, assuming every arrival counted in a row connects to every departure in it."""
    in_legs, in_known, _ = map(col, _ARRIVAL_COLUMNS)
    out_legs, out_known, _ = map(col, _DEPARTURE_COLUMNS)
    n_with_delay = F.sum(in_known * out_known)
    return [
        coalesce(F.sum(in_legs * out_legs), lit(0)).alias("n_itineraries"),
        coalesce(n_with_delay, lit(0)).alias("n_with_delay"),
        try_divide(_delay_sum(), n_with_delay).alias("avg_delay"),
    ]


def _delay_sum() -> Column:
    """Sum the known itinerary delays over the same rows as :func:`_itinerary_summary`."""
    return F.sum(
        col("in_delay") * col("out_known") + col("in_known") * col("out_delay")
    )


def _departures_with_earlier_arrivals(tallies: DataFrame) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*HUB_DAY)
        .orderBy("connect_time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = tallies.withColumns(
        {name: F.sum(name).over(preceding_window) for name in _ARRIVAL_COLUMNS}
    )
    return cumulative.filter((col("in_legs") > 0) & (col("out_legs") > 0))


def _match_by_class(
    arrivals: DataFrame, arrival_key: str, departures: DataFrame, departure_key: str
) -> DataFrame:
    """Range-join each departure aggregate to the running arrival totals for each ``arrival_key``, such as origin.

    A running total is valid for the interval between consecutive arrival times. To find the interval containing a
    departure, each hub-day is binned into about as many time slots as there are intervals per key, and the slot is
    added to the join key. Each departure is then compared with about two intervals per key instead of every arrival.
    """
    arrival_window = Window.partitionBy(*HUB_DAY, arrival_key).orderBy("connect_time")
    intervals = checkpoint(
        _sort_and_aggregate_legs(
            arrivals, _ARRIVAL_COLUMNS, *HUB_DAY, arrival_key, "connect_time"
        ).select(
            *HUB_DAY,
            arrival_key,
            col("connect_time").alias("holds_after"),
            lead("connect_time").over(arrival_window).alias("holds_until"),
            *(
                F.sum(name).over(arrival_window).alias(name)
                for name in _ARRIVAL_COLUMNS
            ),
        )
    )
    is_last_interval = col("holds_until").isNull()
    dense_hub_days = measured_checkpoint(
        intervals.groupBy(*HUB_DAY)
        .agg(floor(count("*") / count_if(is_last_interval)).alias("n_slots"))
        .filter(col("n_slots") > 1)
    )
    n_slots = coalesce("n_slots", lit(1))

    def to_slot(time: Column) -> Column:
        return floor(
            greatest(least(time, lit(_CLOCK_END - 1)), lit(0)) * n_slots / _CLOCK_END
        )

    def assign_slots(df: DataFrame, slot_expr: Column) -> DataFrame:
        return (
            join_lookup(df, dense_hub_days, HUB_DAY, "left")
            .withColumn("slot", slot_expr)
            .drop("n_slots")
        )

    time = col("connect_time")
    start = col("holds_after")
    end = col("holds_until")
    binned_departures = assign_slots(departures, to_slot(time))
    return join_groups(
        checkpoint(
            _sort_and_aggregate_legs(
                binned_departures,
                _DEPARTURE_COLUMNS,
                *HUB_DAY,
                "slot",
                departure_key,
                "connect_time",
            )
        ),
        assign_slots(
            intervals,
            explode(sequence(to_slot(start), to_slot(coalesce(end, lit(_CLOCK_END))))),
        ),
        [*HUB_DAY, "slot"],
        (start < time) & (is_last_interval | (time <= end)),
    )
