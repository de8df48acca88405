"""Fixtures for the shared Spark session and the dataset directories."""

from __future__ import annotations

import os

import pytest

from reelroute.session import build_session, using_settings
from reelroute.workspace import create_local_frame
from tests import datasets
from tests.support import LARGE_SCALE_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs gain nothing from the JVM's optimizing compiler or from verbose query plans.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    # Use eight threads and retry failed tasks once.
    session = build_session("reelroute tests", "local[8,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def frame(spark):
    """Build a DataFrame from rows and a schema."""
    return lambda rows, schema: create_local_frame(spark, rows, schema)


@pytest.fixture
def as_if_huge(spark):
    with using_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_dataset(
        tmp_path_factory.mktemp("awkward"), datasets.edge_case_tables()
    )


@pytest.fixture(scope="session")
def single_row_dir(tmp_path_factory):
    return datasets.write_dataset(
        tmp_path_factory.mktemp("single"), datasets.single_row_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def no_centroids_dir(tmp_path_factory):
    tables = {**datasets.single_row_tables(), "start_centroids": []}
    return datasets.write_dataset(tmp_path_factory.mktemp("no_centroids"), tables)


@pytest.fixture
def data_dir(request):
    """Return the dataset directory selected by indirect parametrization: sample, awkward, single_row or empty."""
    return request.getfixturevalue(f"{request.param}_dir")
