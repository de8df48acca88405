"""Check that joins and rankings produce correct results and balanced partitions under key skew."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from reelroute.operators.audience import movie_lists
from reelroute.operators.joins import (
    join_groups,
    join_lookup,
    join_ranges,
    split_skewed_groups,
)
from reelroute.operators.ranking import number_rows, running_totals, top_k_per_group
from reelroute.operators.ratings import valid_ratings
from reelroute.session import BROADCAST_BYTES, HOT_KEY_ROWS, using_settings
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def many_tasks(spark, as_if_huge):
    settings = {
        "spark.sql.shuffle.partitions": 12,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield


def _max_task_row_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_preserves_duplicates_with_hot_and_null_keys(
    frame, as_if_huge, how
):
    facts = (
        [(1, "copy")] * 50
        + [(None, "no key")] * 30
        + [(9, "unlisted")] * 20
        + [(2, "rare")]
    )
    lookup = [(1, "one"), (1, "uno"), (2, "two"), (3, "unused"), (None, "never")]
    expected = [
        (*fact, name)
        for fact in facts
        for key, name in lookup
        if key is not None and key == fact[0]
    ]
    if how == "left":
        expected += [(*fact, None) for fact in facts if fact[0] not in (1, 2)]
    joined_df = join_lookup(
        frame(facts, "key int, fact string"),
        frame(lookup, "key int, name string"),
        ["key"],
        how,
    )
    assert_rows(joined_df, expected)


def test_lookup_join_distributes_identical_rows_across_partitions(
    spark, frame, many_tasks
):
    skewed_df = spark.range(4800, numPartitions=48).select(lit(1).alias("key"))
    assert (
        _max_task_row_fraction(
            join_lookup(skewed_df, frame([(1, "one")], "key int, name string"), ["key"])
        )
        < 0.3
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, frame):
    facts_df = spark.range(10)
    lookup_df = frame([(1, "x" * 5000)], "id bigint, name string")
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(facts_df, lookup_df, ["id"])
    )
    with using_settings(spark, {BROADCAST_BYTES: 5000}):
        assert "Broadcast" not in get_physical_plan(
            join_lookup(facts_df, lookup_df, ["id"])
        )


def test_lookup_join_rejects_mismatched_key_types(spark, frame, as_if_huge):
    with pytest.raises(TypeError):
        join_lookup(spark.range(10), frame([(1, "x")], "id int, name string"), ["id"])


def test_group_join_emits_each_pair_once_and_distributes_hot_key(spark, many_tasks):
    def make_input(col_name: str, n_rows: int):
        return spark.range(n_rows).select(
            (col("id") < 3).alias("key"), col("id").alias(col_name)
        )

    pairs_df = join_groups(
        make_input("a", 150), make_input("b", 60), ["key"], col("a") < col("b")
    )
    assert_rows(
        pairs_df,
        [
            (a < 3, a, b)
            for a in range(150)
            for b in range(60)
            if a < b and (a < 3) == (b < 3)
        ],
    )
    assert _max_task_row_fraction(pairs_df) < 0.3


def test_group_join_handles_unmatched_hot_keys(frame, as_if_huge):
    left = frame([(1, 1)] * 40 + [(2, 1)], "key int, a int")
    right = frame([(3, 2)] * 40 + [(2, 2)], "key int, b int")
    assert_rows(join_groups(left, right, ["key"], col("a") < col("b")), [(2, 1, 2)])


def test_only_non_skewed_groups_are_partitioned_by_key(spark, many_tasks):
    key = when(col("id") >= 10, -1).when(col("id") > 0, col("id"))
    df = spark.range(240, numPartitions=12).select(key.alias("key"))
    non_skewed_dfs, skewed_dfs = split_skewed_groups(df, df, ["key"])
    for non_skewed_df, skewed_df in zip(non_skewed_dfs, skewed_dfs):
        assert_rows(non_skewed_df, [(key,) for key in (None, *range(1, 10))])
        assert_rows(skewed_df, [(-1,)] * 230)
        assert (
            "hashpartitioning(key" in get_physical_plan(non_skewed_df)
            and _max_task_row_fraction(skewed_df) < 0.3
        )


@pytest.mark.parametrize("longest", [1, 11, 16])
def test_binned_range_join_emits_each_match_once(frame, as_if_huge, longest):
    ranges = [
        (0, low, low + length - 1)
        for low in range(-17, 18)
        for length in range(longest + 1)
    ]
    points = [(0, point) for point in range(-20, 36)]
    input_dfs = frame(ranges, "key int, low int, high int"), frame(
        points, "key int, at int"
    )
    pairs_df = join_ranges(
        *input_dfs, ["key"], (col("low"), col("high")), col("at"), longest
    )
    assert_rows(
        pairs_df,
        [
            (key, low, high, point)
            for key, low, high in ranges
            for point in range(low, high + 1)
        ],
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_continue_across_partitions(frame, as_if_huge, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]), rng.randrange(9))
        for _ in range(300)
    ]
    expected = []
    for group in {row[: len(keys)] for row in rows}:
        values = sorted(
            (row[1] for row in rows if row[: len(keys)] == group), reverse=True
        )
        expected += [
            (*group, n + 1, total) for n, total in enumerate(accumulate(values))
        ]
    sum_exprs = {"n": lit(1), "total": col("value")}
    totals_df = running_totals(
        frame(rows, "key string, value int"), keys, [desc("value")], sum_exprs
    )
    assert_rows(totals_df.select(*keys, "n", "total"), expected)


def test_row_numbering_distributes_identical_rows_across_partitions(spark, many_tasks):
    skewed_df = spark.range(2400, numPartitions=24).select(
        lit("hot").alias("key"), lit(5).alias("value")
    )
    numbered_df = number_rows(skewed_df, ["key"], ["value"], "number")
    assert_rows(numbered_df.select("number"), [(i + 1,) for i in range(2400)])
    assert _max_task_row_fraction(numbered_df) < 0.3


@pytest.mark.parametrize(
    "hot_rows, n_shuffles", [(100, 1), (10, 2)], ids=["no hot user", "one hot user"]
)
def test_movie_lists_count_all_ratings_and_deduplicate_movies(
    spark, frame, hot_rows, n_shuffles
):
    day = date(2005, 1, 1)
    heavy_user = [
        (movie_id, 1, stars, day) for movie_id in (10, 9, -1) for stars in (1, 2, 4, 5)
    ] * 2
    light_user = [(2**40, 2, 5, day), (3, 2, 2, day), (3, 2, 2, day)]
    invalid = [
        (None, 2, 1, day),
        (4, None, 1, day),
        (4, 2, None, day),
        (4, 3, 6, day),
        (4, 1, 1, None),
    ]
    df = frame(
        heavy_user + light_user + invalid,
        "movie_id bigint, user_id bigint, rating int, rating_date date",
    )
    with using_settings(spark, {HOT_KEY_ROWS: hot_rows}):
        result_df = movie_lists(valid_ratings(df))
    assert get_physical_plan(result_df).count("Exchange") == n_shuffles
    assert_rows(result_df, [(1, 24, 3.0, 3, [-1, 9, 10]), (2, 3, 3.0, 2, [3, 2**40])])


@pytest.mark.parametrize("hot_rows", [100, 1], ids=["no hot user", "hot users"])
def test_movie_lists_of_unfiltered_ratings_keep_null_users_and_movies(
    spark, frame, hot_rows
):
    rows = [
        (None, 1, 3),
        (None, 1, 3),
        (2, 1, None),
        (2, None, 5),
        (2, None, 4),
        (None, 3, 1),
    ]
    with using_settings(spark, {HOT_KEY_ROWS: hot_rows}):
        result_df = movie_lists(
            frame(rows, "movie_id bigint, user_id bigint, rating int")
        )
    assert_rows(
        result_df, [(1, 3, 2.0, 2, [2]), (None, 2, 4.5, 1, [2]), (3, 1, 1.0, 1, [])]
    )


@pytest.mark.parametrize("group_limit_threshold", [1000, 1])
def test_top_k_keeps_all_rows_of_groups_smaller_than_k(
    spark, frame, group_limit_threshold
):
    df = frame(
        [("a", 1), ("a", 10), ("a", 2), ("b", 7), (None, 3)], "key string, value int"
    )
    with using_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit_threshold}
    ):
        top_k_df = top_k_per_group(df, ["key"], [desc("value")], 2)
        assert_rows(top_k_df, [("a", 10, 1), ("a", 2, 2), ("b", 7, 1), (None, 3, 1)])
