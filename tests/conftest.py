"""Shared fixtures: a local SparkSession, test data directories, and config that exercises skew handling on small inputs."""

import os

import pytest

from swipewatch.session import build_session
from swipewatch.settings import SLICE_ROWS_CONF
from swipewatch.sources.folders import Folder
from tests.support import setting


@pytest.fixture(scope="session")
def spark():
    # The suite runs thousands of tiny Spark jobs, so preallocate the heap and disable the JVM's optimizing compiler.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS",
        "-Xms1g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    )
    session = build_session(
        "swipewatch-tests",
        local_cores=4,
        options={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def short_slices(spark):
    """Lower the slice size so that any key with more than a few dozen rows is treated as a hot key."""
    with setting(spark, SLICE_ROWS_CONF, 40):
        yield
