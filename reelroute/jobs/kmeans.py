"""K-means jobs that cluster raw point files by their last two fields, and a job that generates such files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from reelroute.jobs.result import JobResult
from reelroute.operators.clustering.fitting import fit_until_converged
from reelroute.operators.clustering.passes import Centroids, Points, run_pass
from reelroute.operators.features import XY_FEATURES
from reelroute.operators.synthetic import synthetic_points
from reelroute.sources import centroids as centroid_files
from reelroute.sources import folders, layouts, raw
from reelroute.sources.delimited import write_tsv
from reelroute.sources.lines import ValidLines, read_lines
from reelroute.workspace import create_local_frame

_log = logging.getLogger(__name__)

PASS_SCHEMA = (
    "iteration int, cluster_id bigint, x double, y double, n_points bigint, run_no int"
)
RUN_SCHEMA = "config_id bigint, cluster_id bigint, x double, y double, n_points bigint, iterations int, converged boolean"


@dataclass(frozen=True)
class _SavedPass:
    iteration: int
    centroids: Centroids
    sizes: np.ndarray
    run_no: int


def cluster(
    spark: SparkSession,
    input_path: str,
    output_prefix: str,
    n_passes: int,
    start_path: str,
    *,
    before_publish: Callable[[int], None] | None = None,
) -> JobResult:
    """Run or resume a fixed number of k-means passes, saving pass i to the directory <output_prefix>i.

    Each pass is written to a staging directory and renamed when complete, so a restart resumes from the last
    completed pass without modifying it. Any saved pass can also be the ``start_path`` of another run.
    ``before_publish`` is called with the pass number while its output is still staged, and may raise to abort the run.
    """
    inputs = {"points": input_path, "start": start_path}
    saved_passes = list(_load_saved_passes(spark, output_prefix, n_passes, inputs))
    counters = {
        "passes_kept": len(saved_passes),
        "passes_made": n_passes - len(saved_passes),
    }
    if len(saved_passes) < n_passes:
        centroids = (
            saved_passes[-1].centroids
            if saved_passes
            else centroid_files.read_centroids(spark, start_path)
        )
        run_no = saved_passes[-1].run_no + 1 if saved_passes else 1
        lines = _read_point_files(spark, input_path)
        with Points(lines.rows, XY_FEATURES).cached() as points:
            for iteration in range(len(saved_passes) + 1, n_passes + 1):
                with folders.publishing(
                    spark, f"{output_prefix}{iteration}"
                ) as staging_dir:
                    pass_result = run_pass(points, {0: centroids})[0]
                    centroid_files.write_centroids(
                        spark, pass_result.after, staging_dir
                    )
                    if before_publish:
                        before_publish(iteration)
                    summary = {
                        "inputs": inputs,
                        "run_no": run_no,
                        "n_points": pass_result.sizes.tolist(),
                    }
                    folders.write_summary(spark, staging_dir, summary)
                _log.info(
                    "Saved pass %d of %d, which began at cost %g",
                    iteration,
                    n_passes,
                    pass_result.cost,
                )
                centroids = pass_result.after
        counters.update(lines.counters())
    rows = [
        (saved_pass.iteration, *centroid, saved_pass.run_no)
        for saved_pass in _load_saved_passes(spark, output_prefix, n_passes, inputs)
        for centroid in saved_pass.centroids.rows(saved_pass.sizes)
    ]
    return JobResult(create_local_frame(spark, rows, PASS_SCHEMA), counters)


def cluster_from_many_starts(
    spark: SparkSession,
    input_path: str,
    output: str,
    start_path: str,
    min_passes: int = 5,
    max_passes: int = 100,
) -> JobResult:
    """Run k-means to convergence from each initial centroid set (one per line) and write the final sets in order."""
    initial_sets = centroid_files.read_centroid_sets(spark, start_path)
    if not initial_sets or max_passes < 1:
        raise ValueError("There must be at least one start set and one pass")
    lines = _read_point_files(spark, input_path)
    with folders.publishing(spark, output) as staging_dir:
        runs = fit_until_converged(
            Points(lines.rows, XY_FEATURES), initial_sets, min_passes, max_passes
        )
        centroid_files.write_centroid_sets(
            spark,
            (runs[config_id].last_pass.after for config_id in initial_sets),
            staging_dir,
        )
    rows = [
        (config_id, *centroid, run.n_passes, run.converged)
        for config_id, run in runs.items()
        for centroid in run.last_pass.after.rows(run.last_pass.sizes)
    ]
    counters = {
        **lines.counters(),
        "runs": len(runs),
        "runs_converged": sum(run.converged for run in runs.values()),
    }
    return JobResult(create_local_frame(spark, rows, RUN_SCHEMA), counters)


def generate_points(
    spark: SparkSession, n_points: int, seed: int, output: str
) -> JobResult:
    """Write a reproducible point file of uniformly distributed random years and ratings."""
    points = synthetic_points(spark, n_points, seed)
    write_tsv(points, output, layouts.POINTS)
    return JobResult(points)


def _read_point_files(spark: SparkSession, path: str) -> ValidLines:
    return ValidLines(raw.parse_bounded_coordinates(read_lines(spark, path)), "point")


def _load_saved_passes(
    spark: SparkSession, output_prefix: str, n_passes: int, inputs: dict
) -> Iterator[_SavedPass]:
    """Yield completed passes in order, stopping at the first missing one."""
    for iteration in range(1, n_passes + 1):
        folder = f"{output_prefix}{iteration}"
        summary = folders.read_summary(spark, folder)
        if summary is None:
            return
        if summary["inputs"] != inputs:
            raise ValueError(
                f"{folder} was made from other inputs: {summary['inputs']}"
            )
        saved_centroids = centroid_files.read_centroids(spark, folder)
        yield _SavedPass(
            iteration, saved_centroids, np.array(summary["n_points"]), summary["run_no"]
        )
