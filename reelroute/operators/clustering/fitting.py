"""Lloyd's algorithm from given initial centroids, with three stopping criteria.

Each pass builds a new plan from the cached points and the latest centroids, so plans and lineage do not grow.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from reelroute.functions.distances import as_matrix
from reelroute.operators.clustering.passes import (
    Centroids,
    Pass,
    Points,
    assign_clusters,
    run_pass,
)

_log = logging.getLogger(__name__)

MAX_CENTROIDS = 100_000


@dataclass(frozen=True)
class Run:
    """The result for one initial centroid set: its last pass, the number of passes, and whether it converged."""

    last_pass: Pass
    n_passes: int
    converged: bool


def collect_centroid_sets(
    df: DataFrame, features: Sequence[str]
) -> dict[int, Centroids]:
    """Collect rows of ``config_id``, ``cluster_id`` and coordinates into centroid sets, in ascending order of id."""
    rows = (
        df.select("config_id", "cluster_id", *features)
        .limit(MAX_CENTROIDS + 1)
        .collect()
    )
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(
            f"Every task holds all centroids, so there may be at most {MAX_CENTROIDS}"
        )
    centroid_sets = {}
    for config_id, config_rows in groupby(sorted(rows), key=lambda row: row.config_id):
        coordinates = {row.cluster_id: row[2:] for row in config_rows}
        centroid_sets[config_id] = Centroids(
            tuple(coordinates), np.array(list(coordinates.values()), dtype=float)
        )
    return centroid_sets


def fit_passes(
    points: Points, starts: Mapping[int, Centroids], n_passes: int
) -> dict[int, list[Pass]]:
    """Run exactly ``n_passes`` passes from each initial centroid set and return the full history."""
    history: dict[int, list[Pass]] = {config_id: [] for config_id in starts}
    centroid_sets = dict(starts)
    with points.cached() as cached:
        for _ in range(n_passes):
            for config_id, result in run_pass(cached, centroid_sets).items():
                history[config_id].append(result)
                centroid_sets[config_id] = result.after
    return history


def fit_until_converged(
    points: Points,
    starts: Mapping[int, Centroids],
    min_passes: int = 5,
    max_passes: int = 100,
    decimals: int = 2,
) -> dict[int, Run]:
    """Fit each initial centroid set until convergence, running at least ``min_passes`` and at most ``max_passes``.

    A run is permanently marked converged once a pass changes no coordinate rounded to ``decimals`` places. All active
    runs share each scan of the points.
    """
    runs: dict[int, Run] = {}
    active, converged = dict(starts), set()
    with points.cached() as cached:
        for n_passes in range(1, max_passes + 1):
            for config_id, result in run_pass(cached, active).items():
                if _round_coordinates(result.before, decimals) == _round_coordinates(
                    result.after, decimals
                ):
                    converged.add(config_id)
                runs[config_id] = Run(result, n_passes, config_id in converged)
            finished = converged if n_passes >= min_passes else ()
            active = {
                config_id: runs[config_id].last_pass.after
                for config_id in active
                if config_id not in finished
            }
            _log.info(
                "After pass %d, %d of %d runs go on", n_passes, len(active), len(starts)
            )
            if not active:
                break
    return runs


def fit_without_empty_clusters(
    points: Points, starts: Mapping[int, Centroids], tolerance: float
) -> dict[int, Pass]:
    """Fit each initial centroid set until the relative cost reduction from an update would be at most ``tolerance``.

    An empty cluster is relocated to the point farthest from its assigned centroid, so a set must not have more
    centroids than there are distinct points. Clusters are numbered by ascending coordinates. The fitted centroids are
    each returned pass's ``before``, for which its sizes and costs are exact; the final cost never exceeds the initial
    cost. There is no pass limit: each pass lowers the cost, and a run also stops when rounding error prevents this.
    """
    fits: dict[int, Pass] = {}
    active = {
        config_id: _sorted_centroids(initial.coordinates)
        for config_id, initial in starts.items()
    }
    costs = dict.fromkeys(starts, np.inf)
    with points.cached() as cached:
        while active:
            for config_id, result in run_pass(cached, active).items():
                if not result.sizes.all():
                    active[config_id] = _relocate_empty_cluster(cached, result)
                elif (
                    result.cost < costs[config_id]
                    and result.sizes @ result.moved**2 > tolerance * result.cost
                ):
                    active[config_id], costs[config_id] = (
                        _sorted_centroids(result.after.coordinates),
                        result.cost,
                    )
                else:
                    fits[config_id] = result
                    del active[config_id]
    return fits


def _round_coordinates(centroids: Centroids, decimals: int) -> list[float]:
    # Python's round() uses the double's exact value; NumPy scales it and Spark converts it to a string first.
    return [round(value, decimals) for value in centroids.coordinates.ravel().tolist()]


def _sorted_centroids(coordinates: np.ndarray) -> Centroids:
    return Centroids.numbered(sorted(coordinates.tolist()))


def _relocate_empty_cluster(points: Points, last_pass: Pass) -> Centroids:
    assigned = assign_clusters(points, {0: last_pass.before}).filter(
        col("squared_distance") > 0
    )
    farthest = (
        assigned.orderBy(desc("squared_distance"), *points.features).limit(1).toArrow()
    )
    if not farthest.num_rows:
        raise ValueError("There are more centroids than distinct points")
    coordinates = last_pass.before.coordinates.copy()
    coordinates[np.argmin(last_pass.sizes)] = as_matrix(farthest, points.features)[0]
    return _sorted_centroids(coordinates)
