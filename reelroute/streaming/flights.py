"""Streaming jobs for flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from reelroute.operators.flight_delays import (
    aggregate_legs_by_time,
    delay_summary,
    merge_clock_tallies,
    merge_summaries,
)
from reelroute.operators.flight_legs import HUB_DAY, Trip, trip_legs
from reelroute.stores.commits import CommitTable
from reelroute.streaming.table_stream import (
    COMPACT_BEYOND,
    TableStream,
    UpsertTable,
    batch_name,
)


def daily_delay(stream: DataFrame, path: str, trip: Trip = Trip()) -> TableStream:
    """Maintain daily itinerary counts and mean delays, allowing legs to arrive out of order or arbitrarily late.

    A stream-stream join would keep every leg in state indefinitely and emit every pair. Instead, one intermediate
    table holds leg aggregates by time of day and another holds a summary per hub and day. Each batch recomputes only
    the affected hub-day summaries, followed by the totals for those days.
    """
    legs_df = trip_legs(stream, trip)
    leg_aggs_table = CommitTable(
        stream.sparkSession,
        f"{path}/tallies",
        aggregate_legs_by_time(legs_df).schema,
        merge_clock_tallies,
        sort_by=["flight_date"],
    )
    hub_day_table = UpsertTable(
        delay_summary(aggregate_legs_by_time(legs_df), *HUB_DAY),
        f"{path}/hub-days",
        HUB_DAY,
    )
    daily_table = UpsertTable(
        delay_summary(aggregate_legs_by_time(legs_df), "flight_date"),
        path,
        ["flight_date"],
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        leg_aggs_table.commit(batch_name(batch_id), aggregate_legs_by_time(batch_df))
        changed_keys_df = leg_aggs_table.rows_of(batch_name(batch_id)).select(*HUB_DAY)
        # The trip's date range bounds the collected set. Filtering on it lets scans skip Parquet pages for other dates.
        date_filter = col("flight_date").isin(
            changed_keys_df.agg(collect_set("flight_date")).first()[0]
        )
        affected_df = (
            leg_aggs_table.stored_rows()
            .filter(date_filter)
            .join(changed_keys_df, list(HUB_DAY), "left_semi")
        )
        hub_day_table.upsert(
            delay_summary(merge_clock_tallies(affected_df), *HUB_DAY), batch_id
        )
        daily_table.upsert(
            merge_summaries(
                hub_day_table.current_rows().filter(date_filter), "flight_date"
            ),
            batch_id,
        )
        leg_aggs_table.compact(COMPACT_BEYOND)

    return TableStream(legs_df, daily_table, commit_batch, keys=["flight_date"])
