"""Command-line interface: ``python -m reelroute <job> <paths> [options]``.

A job prints its counters as one line of JSON and exits with 0, or logs the error and exits with 1.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from reelroute.jobs import (
    flights,
    ingest,
    kmeans,
    knn,
    ratings,
    report_suite,
    streams,
    words,
)
from reelroute.jobs.result import JobResult
from reelroute.session import build_session

JOBS: dict[str, Callable[..., JobResult]] = {
    "yearly-average": ratings.yearly_average,
    "yearly-average-by-title": ratings.yearly_average_by_title,
    "load-titles": ratings.load_titles,
    "yearly-average-from-lookup": ratings.yearly_average_from_lookup,
    "movie-profile": ratings.movie_profile,
    "user-profile": ratings.user_profile,
    "movie-quadrants": ratings.movie_quadrants,
    "user-quadrants": ratings.user_quadrants,
    "rating-reports": report_suite.rating_reports,
    "word-count": words.word_count,
    "flight-delay": flights.flight_delay,
    "knn": knn.classify_lines,
    "knn-numbered": knn.classify_numbered,
    "kmeans": kmeans.cluster,
    "kmeans-many-starts": kmeans.cluster_from_many_starts,
    "generate-points": kmeans.generate_points,
    "ingest-ratings": ingest.ingest_ratings,
    "ingest-titles": ingest.ingest_titles,
    "ingest-flights": ingest.ingest_flights,
    "ingest-points": ingest.ingest_points,
    "stream-word-count": streams.word_count,
    "stream-yearly-average": streams.yearly_average,
    "stream-user-quadrants": streams.user_quadrants,
    "stream-distinct-ratings": streams.distinct_ratings,
    "stream-monthly-ratings": streams.monthly_ratings,
    "stream-title-changes": streams.title_changes,
    "stream-flight-delay": streams.flight_delay,
    "stream-knn": streams.knn,
    "stream-cluster-totals": streams.cluster_totals,
    "stream-kmeans": streams.kmeans,
}

_log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="reelroute", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job selected by the arguments and return the exit status."""
    args = vars(build_parser().parse_args(argv))
    name = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelroute").setLevel(logging.INFO)
    session = spark or build_session(f"reelroute {name}")
    try:
        print(json.dumps({"job": name, **JOBS[name](session, **args).counters}))
    except Exception:
        _log.exception("%s failed", name)
        return 1
    finally:
        if spark is None:
            session.stop()
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (
        date.fromisoformat if parameter.annotation is date else parameter.annotation
    )
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )
