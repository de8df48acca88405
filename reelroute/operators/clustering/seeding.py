"""Centroid initialisation for k-means."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice, pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    xxhash64,
)

from reelroute.functions.distances import TargetVectors, as_matrix, weighted_sums
from reelroute.operators.clustering.passes import (
    Centroids,
    Pass,
    Points,
    assign_clusters,
    run_pass,
)
from reelroute.operators.ranking import running_totals


def first_points(points: Points, order_by: str, k: int) -> Centroids | None:
    """Return up to the first ``k`` points by ``order_by`` as centroids, or None if there are no points."""
    first_rows = points.frame.orderBy(order_by).limit(k).toArrow()
    return (
        Centroids.numbered(as_matrix(first_rows, points.features))
        if first_rows.num_rows
        else None
    )


def quantile_bin_means(
    points: Points, n_points: int, k_values: Sequence[int]
) -> dict[int, Centroids]:
    """For each ``k``, return the means of ``k`` equal-weight bins of the points sorted by their features.

    ``n_points`` is the total weight, and no ``k`` may exceed it. A row that spans a boundary is split between bins.
    """
    bins = []
    for k in k_values:
        bin_size, remainder = divmod(n_points, k)
        edges = [idx * bin_size + min(idx, remainder) for idx in range(k + 1)]
        bins += (
            f"struct({k} AS _k, {start}L AS _start, {end}L AS _end)"
            for start, end in zip(edges, edges[1:])
        )

    weight = col(points.weight)
    cumulative_weight = col("_last")
    overlap = least(cumulative_weight, "_end") - greatest(
        cumulative_weight - weight, "_start"
    )
    means = (
        running_totals(points.frame, [], points.features, {"_last": weight})
        .selectExpr("*", f"inline(array({', '.join(bins)}))")
        .filter(overlap > 0)
        .groupBy("_k", "_start")
        .agg(*(F.sum(col(name) * overlap) / F.sum(overlap) for name in points.features))
        .collect()
    )
    return {
        k: Centroids.numbered([row[2:] for row in sorted(means) if row["_k"] == k])
        for k in k_values
    }


@dataclass(frozen=True)
class Coreset:
    """A small weighted point set that approximates the full dataset's k-means cost for any centroids.

    Trial fits on it need no Spark job, so only the last few iterations run on the full dataset. Sampling is based on
    row hashes, so it is independent of row order and partitioning.
    """

    vectors: np.ndarray
    weights: np.ndarray

    @classmethod
    def summarising(cls, points: Points, n_rounds: int, per_round: int) -> Coreset:
        """Aggregate the distinct, weighted ``points`` into the means of at most ``n_rounds * per_round`` clusters.

        Centroids are chosen by k-means|| (Bahmani et al., VLDB 2012): each round scans all points and favours those
        with the highest cost under the current centroids, so even small isolated groups get their own centroid.
        """
        centroids = None
        assigned = points.frame.withColumn("squared_distance", lit(1.0))
        for round_no in range(n_rounds):
            priority = (
                col(points.weight)
                * col("squared_distance")
                / -log(_uniform_hash(points.features, round_no))
            )
            sample = (
                assigned.filter(priority > 0)
                .orderBy(priority.desc())
                .limit(per_round)
                .toArrow()
            )
            if sample.num_rows:
                vectors = as_matrix(sample, points.features)
                centroids = Centroids.numbered(
                    np.vstack([centroids.coordinates, vectors])
                    if centroids
                    else vectors
                )
            if sample.num_rows < per_round:
                break
            assigned = assign_clusters(points, {0: centroids})
        result = run_pass(points, {0: centroids})[0]
        return cls(result.after.coordinates, result.sizes)

    @classmethod
    def sampling(
        cls, points: Points, pass_result: Pass, size: int, seed: int = 0
    ) -> Coreset:
        """Importance-sample about ``size`` points in one scan, using the cluster statistics in ``pass_result``.

        Every cluster gets the same sample budget: half uniform, half proportional to each point's share of the
        cluster cost (Bachem, Lucic and Krause, "Practical Coreset Constructions for Machine Learning", 2017).
        """

        def lookup_reciprocal(totals: np.ndarray) -> Column:
            reciprocals = np.divide(
                1.0, totals, out=np.zeros(len(totals)), where=totals > 0
            )
            ids = lit(list(pass_result.before.ids)).cast("array<bigint>")
            return map_from_arrays(ids, lit(reciprocals.tolist()))[col("cluster_id")]

        weight = col(points.weight) if points.weight else lit(1)
        importance = col("squared_distance") * lookup_reciprocal(
            pass_result.costs
        ) + lookup_reciprocal(pass_result.sizes)
        probability = least(
            lit(1.0),
            weight * importance * (size / 2 / np.count_nonzero(pass_result.sizes)),
        )
        sample = (
            assign_clusters(points, {0: pass_result.before})
            .filter(_uniform_hash(points.frame.columns, seed) < probability)
            .groupBy(*points.features)
            .agg(F.sum(weight / probability).alias("_stands_for"))
            .toArrow()
        )
        if not sample.num_rows:
            return cls(pass_result.after.coordinates, pass_result.sizes)
        vectors = as_matrix(sample, points.features)
        order = np.lexsort(vectors.T)
        return cls(vectors[order], sample.column("_stands_for").to_numpy()[order])

    def passes(self, initial_centroids: Centroids) -> Iterator[tuple[Centroids, float]]:
        """Yield ``(centroids, estimated_cost)`` for the initial centroids, then after each iteration, indefinitely."""
        coordinates = initial_centroids.coordinates
        while True:
            indices, sq_dists = (
                values[:, 0]
                for values in TargetVectors(coordinates).nearest(self.vectors)
            )
            yield Centroids(initial_centroids.ids, coordinates), float(
                self.weights @ sq_dists
            )
            sizes = np.bincount(indices, self.weights, len(coordinates))[:, None]
            sums = weighted_sums(indices, len(coordinates), self.weights, self.vectors)
            coordinates = np.divide(
                sums, sizes, out=coordinates.copy(), where=sizes > 0
            )

    def improve(self, initial_centroids: Centroids) -> tuple[Centroids, float]:
        """Run k-means on the coreset until convergence and return the centroids and their estimated cost."""
        steps = pairwise(self.passes(initial_centroids))
        return next(
            current
            for (_, previous_cost), current in steps
            if not current[1] < previous_cost * (1 - 1e-6)
        )

    def best_start(
        self, k: int, attempts: int, extending: Centroids | None = None, seed: int = 42
    ) -> Centroids:
        """Return the lowest-cost fit over several k-means++ initialisations (Arthur and Vassilvitskii, SODA 2007).

        If ``extending`` provides a good fit with fewer centroids, every second attempt warm-starts from it.
        """
        rng = np.random.default_rng(seed)
        bases = [[], list(extending.coordinates)] if extending else [[]]
        fits = (
            self.improve(self._spread_out(base, k, rng))
            for base in islice(cycle(bases), attempts)
        )
        return min(fits, key=lambda fit: fit[1])[0]

    def _spread_out(
        self, base_centroids: list[np.ndarray], k: int, rng: np.random.Generator
    ) -> Centroids:
        centroids = list(base_centroids)
        while len(centroids) < k:
            sq_dists = (
                TargetVectors(np.array(centroids)).nearest(self.vectors)[1][:, 0]
                if centroids
                else np.zeros(1)
            )
            sampling_weights = (
                self.weights * sq_dists if sq_dists.any() else self.weights
            )
            centroids.append(
                rng.choice(self.vectors, p=sampling_weights / sampling_weights.sum())
            )
        return Centroids.numbered(centroids)


def _uniform_hash(columns: Sequence[str], seed: int) -> Column:
    """Hash each row to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (pmod(xxhash64(lit(seed), *columns), lit(2**50)) + 0.5) / 2**50
