"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os

import pytest

from playtally.session import get_session
from tests.datasets import LEAP_DAY_LOGS, generate_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # DST skips an hour here on 2024-03-10, exposing any arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            # On tiny inputs, the optimising JIT compiler and checksum files dominate the run time.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_tables(data_dir) -> str:
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def leap_day_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("leap-day"), LEAP_DAY_LOGS)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(request) -> str:
    """Resolve the table fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)
