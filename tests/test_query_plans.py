"""Check physical plans for the optimizations that queries need at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from reelroute.operators import flight_delays
from reelroute.operators.joins import join_lookup
from reelroute.plans import clustering, flights, neighbors, ratings, words
from reelroute.session import using_settings
from reelroute.sources import raw
from reelroute.sources.tables import read_table
from reelroute.workspace import checkpoint
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with using_settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 5000,
            "spark.sql.debug.maxToStringFields": 500,
        },
    ):
        yield


def test_ratings_are_filtered_pruned_and_aggregated_before_join(spark, sample_dir):
    plan = get_physical_plan(ratings.yearly_average(spark, sample_dir))
    assert "GreaterThanOrEqual(rating,1)" in plan and "received_date" not in plan
    assert plan.index("Join") < plan.index("partial_sum(rating")


def test_quadrant_matrix_avoids_expand_and_count_distinct(spark, sample_dir):
    assert not re.search(
        r"Expand|count\(distinct",
        get_physical_plan(ratings.quadrant_cross_matrix(spark, sample_dir)),
    )


def test_movie_lists_shuffle_ratings_once(spark, sample_dir):
    plan = get_physical_plan(ratings.user_movie_lists(spark, sample_dir))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_collect_set"
    )


@pytest.mark.parametrize("n_keys", [1, 20], ids=["hot key", "even keys"])
def test_large_lookup_join_avoids_sort(spark, as_if_huge, n_keys):
    facts_df = spark.range(20).select((col("id") % n_keys).alias("key"))
    joined_df = join_lookup(
        facts_df, spark.range(20).select(col("id").alias("key"), "id"), ["key"]
    )
    assert (
        "Sort" not in get_physical_plan(joined_df)
        and joined_df.filter("key = id").count() == 20
    )


def test_delay_summary_uses_single_scan_and_no_join(spark, sample_dir):
    plan = get_physical_plan(flights.flight_delay_by_hub_month(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert (
        "GreaterThanOrEqual(flight_date,2007-06-01)" in plan
        and "EqualTo(origin,ORD)" in plan
    )


def test_network_delays_shuffle_arrivals_departures_and_totals_once_each(
    spark, sample_dir, monkeypatch
):
    plans = []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(flight_delays, "checkpoint", checkpoint_spy)
    original_settings = spark.conf.getAll
    plans.append(get_physical_plan(flights.flight_delay_all_pairs(spark, sample_dir)))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        re.sub(r"#\d+L?", "", "".join(plans)),
    )
    assert shuffle_keys == ["flight_date, hub", "flight_date, hub", "origin, dest"]
    assert spark.conf.getAll == original_settings


@pytest.mark.parametrize(
    "query", [ratings.top_movies_per_year, words.top_words_per_initial]
)
def test_top_k_applies_group_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial", get_physical_plan(query(spark, sample_dir))
    )


def test_top_words_and_their_totals_share_one_scan(spark, sample_dir):
    result_df = words.top_words_per_initial(spark, sample_dir)
    result_df.collect()
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        clustering.kmeans_assign,
        neighbors.point_features,
        flights.flight_legs,
        ratings.ratings_with_titles,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Exchange hashpartitioning|Python|Arrow",
        get_physical_plan(query(spark, sample_dir)),
    )


def test_flight_parsing_regex_is_not_duplicated_by_downstream_filters(
    spark, sample_dir
):
    parsed_df = raw.parse_flights(read_table(spark, sample_dir, "flight_lines"))
    assert (
        get_physical_plan(parsed_df.filter("origin = 'ORD' AND NOT cancelled")).count(
            "regexp_replace"
        )
        == 1
    )
