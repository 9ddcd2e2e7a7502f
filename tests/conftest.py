"""Shared pytest fixtures for Spark sessions and test data folders."""

import os

import pytest

from drainsift.session import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING, start_session
from tests import telemetry


@pytest.fixture(scope="session")
def spark():
    """Provide a local Spark session tuned for many short jobs."""
    session = start_session(
        "drainsift tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Provide a session with very low size thresholds, so that small inputs exercise the large-data code paths.

    It uses a time zone with daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, 25)
    session.conf.set(BROADCAST_BYTES_SETTING, 600)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return telemetry.write_tables(
        tmp_path_factory.mktemp("awkward"), telemetry.make_edge_case_tables()
    )
