"""A resumable job that generates all five rating reports."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from reelroute.jobs.ratings import read_rating_files, read_title_files
from reelroute.jobs.result import JobResult
from reelroute.operators import catalog, ratings
from reelroute.sources import folders, layouts
from reelroute.sources.delimited import read_tsv, write_tsv
from reelroute.sources.lines import read_lines
from reelroute.sources.raw import TITLE_ENCODING
from reelroute.workspace import ObservedFrame, checkpoint

_log = logging.getLogger(__name__)

# Report names and their output schemas, in execution order.
REPORTS = {
    "yearly_average": layouts.YEARLY_AVERAGE,
    "movie_profile": layouts.MOVIE_PROFILE,
    "user_profile": layouts.USER_PROFILE,
    "movie_quadrants": layouts.MOVIE_QUADRANTS,
    "user_quadrants": layouts.USER_QUADRANTS,
}


def rating_reports(
    spark: SparkSession,
    ratings_path: str,
    titles_path: str,
    output_root: str,
    encoding: str = TITLE_ENCODING,
    *,
    before_publish: Callable[[str], None] | None = None,
) -> JobResult:
    """Write all five rating reports, each to its own directory; a restart skips completed reports.

    Each report is written to a staging directory and renamed when complete. ``before_publish`` is called with the
    report name just before the rename, and may raise to abort the run. The result contains each report's ``n_rows``
    and ``n_ratings``, the number of ratings aggregated into those rows.
    """
    suite = _ReportSuite(spark, ratings_path, titles_path, output_root, encoding)
    inputs = {"ratings": ratings_path, "titles": titles_path, "encoding": encoding}
    count_dfs, n_reused = [], 0
    for name, schema in REPORTS.items():
        folder = f"{output_root}/{name}"
        summary = folders.read_summary(spark, folder)
        if summary is None:
            with folders.publishing(spark, folder) as staging_dir:
                report = ObservedFrame(
                    getattr(suite, name)(),
                    n_ratings=coalesce(F.sum("n_ratings"), lit(0)),
                )
                write_tsv(report.frame, staging_dir, schema)
                summary = {"inputs": inputs, **report.totals()}
                folders.write_summary(spark, staging_dir, summary)
                if before_publish:
                    before_publish(name)
            _log.info("Published %s", folder)
        elif summary["inputs"] == inputs:
            n_reused += 1
        else:
            raise ValueError(
                f"{folder} was made from other inputs: {summary['inputs']}"
            )
        n_ratings = lit(summary["n_ratings"]).cast("bigint")
        count_dfs.append(
            read_lines(spark, folder).agg(lit(name), count("*"), n_ratings)
        )
    counters = {
        **suite.counters,
        "reports_kept": n_reused,
        "reports_written": len(REPORTS) - n_reused,
    }
    return JobResult(
        reduce(DataFrame.union, count_dfs).toDF("report", "n_rows", "n_ratings"),
        counters,
    )


class _ReportSuite:
    """Report builder with one method per report. The raw files are scanned lazily and at most once."""

    def __init__(
        self,
        spark: SparkSession,
        ratings_path: str,
        titles_path: str,
        output_root: str,
        encoding: str,
    ):
        self._spark = spark
        self._output_root = output_root
        self._encoding = encoding
        self._ratings_path = ratings_path
        self._titles_path = titles_path
        self.counters: dict[str, int] = {}

    def yearly_average(self) -> DataFrame:
        return ratings.yearly_average(self._totals_per("movie_id"), self._catalog)

    def movie_profile(self) -> DataFrame:
        yearly = self._totals_per("movie_id")
        per_movie = yearly.groupBy("movie_id").agg(
            *ratings.merge_count_and_sum_aggs(), *ratings.merge_date_range_aggs()
        )
        return ratings.movie_profile(per_movie, self._catalog)

    def user_profile(self) -> DataFrame:
        return self._totals_per("user_id").select(
            "user_id", "n_ratings", ratings.mean_rating()
        )

    def movie_quadrants(self) -> DataFrame:
        return ratings.movie_quadrants(self._saved("movie_profile"))

    def user_quadrants(self) -> DataFrame:
        return ratings.user_quadrants(self._saved("user_profile"))

    def _saved(self, name: str) -> DataFrame:
        return read_tsv(self._spark, f"{self._output_root}/{name}", REPORTS[name])

    def _totals_per(self, key: str) -> DataFrame:
        return self._totals.filter(col(key).isNotNull())

    @cached_property
    def _totals(self) -> DataFrame:
        """Rating aggregates per movie and year, and per user. Keys outside a row's grouping set are null."""
        rating_lines = read_rating_files(self._spark, self._ratings_path)
        totals = checkpoint(
            rating_lines.rows.select(*ratings.RATING_COLUMNS, ratings.rating_year())
            .groupingSets(
                [["movie_id", "rating_year"], ["user_id"]],
                "movie_id",
                "rating_year",
                "user_id",
            )
            .agg(*ratings.count_and_sum_aggs(), *ratings.date_range_aggs())
        )
        self.counters.update(rating_lines.counters())
        return totals

    @cached_property
    def _catalog(self) -> DataFrame:
        titles = read_title_files(self._spark, self._titles_path, self._encoding)
        movies = checkpoint(catalog.deduplicate_movies(titles.rows))
        self.counters.update(titles.counters())
        return movies
