"""Compare each deterministic query with its reference SQL run in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from reelroute.session import using_settings
from tests.support import LARGE_SCALE_SETTINGS, assert_matches_sql

MODULES = [
    "rating_jobs",
    "ingest",
    "titles",
    "ratings",
    "words",
    "flights",
    "neighbors",
    "clustering",
    "streams",
]

# Queries that switch strategy when a join side is too large to broadcast or a key is skewed.
SIZE_DEPENDENT = [
    "yearly_average_job",
    "ratings_with_titles",
    "shared_title_gaps",
    "user_rating_sequence",
    "user_movie_lists",
    "quadrant_cross_matrix",
    "profile_rating_forecast",
    "flight_connections",
    "flight_next_connection",
    "flight_layover_connections",
    "flight_earliest_arrival",
    "flight_delay_all_pairs",
    "knn_classify_job",
    "knn_choose_k",
    "vector_knn_classify",
    "stream_yearly_average",
]

# Queries that need multiple rows to form a neighbor list, a cluster or a pair.
MULTI_ROW_QUERIES = [
    "profile_rating_forecast",
    "flight_delay_job",
    "flight_next_connection",
    "flight_delay_by_hub_month",
    "knn_neighbors",
    "knn_choose_k",
    "ratings_to_knn",
    "vector_knn_classify",
    "kmeans_silhouette",
    "vector_kmeans",
]


def _collect_queries_with_sql() -> dict[str, tuple]:
    """Map query names to (query, SQL), matching each query to the uppercase constant in its ``_sql`` module."""
    cases = {}
    for name in MODULES:
        query_module = import_module(f"reelroute.plans.{name}")
        sql_module = import_module(f"reelroute.plans.{name}_sql")
        for constant, sql in vars(sql_module).items():
            query = getattr(query_module, constant.lower(), None)
            if (
                constant[0].isupper()
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                cases[constant.lower()] = query, sql
    return cases


CASES = _collect_queries_with_sql()

# Each check is (query name, dataset, whether to force the large-scale code paths).
CHECKS = [
    *(
        (name, dataset, False)
        for dataset in ("sample", "awkward", "empty")
        for name in CASES
    ),
    *((name, "awkward", True) for name in SIZE_DEPENDENT),
    *((name, "single_row", False) for name in MULTI_ROW_QUERIES),
    *(
        (name, "no_centroids", False)
        for name, (_, sql) in CASES.items()
        if "start_centroids" in sql
    ),
]


def _compare(spark, name: str, data_dir: str, as_if_huge: bool) -> None:
    (query, sql), session = CASES[name], spark.newSession()
    with using_settings(session, LARGE_SCALE_SETTINGS if as_if_huge else {}):
        assert_matches_sql(query(session, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures keyed by selected check. Checks run concurrently because they mostly wait on small Spark jobs."""
    selected = [
        item.callspec.params["check"]
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir") for _, dataset, _ in selected
    }
    pool = ThreadPoolExecutor(4)
    yield {
        check: pool.submit(_compare, spark, check[0], data_dirs[check[1]], check[2])
        for check in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "check", CHECKS, ids=lambda check: "-".join(check[:2]) + "-as_if_huge" * check[2]
)
def test_result_matches_sql(outcomes, check):
    outcomes[check].result()
