"""Shared fixtures for the Spark session and the source data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fallow.session import build_session
from tests.awkward import generate_adversarial_tables
from tests.edge_cases import build_edge_case_tables
from tests.helpers import write_tables

# The tests run thousands of tiny stages, for which the JVM's optimising compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session. Its time zone observes daylight saving time, which must not affect any result."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "fallow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample folders sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The sample tables, with about a thousand entities."""
    return str(_get_test_data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """The sample tables, with about ten thousand entities."""
    return str(_get_test_data_dir() / "sf0.1")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A registry with one entity for each edge case of the rules."""
    return write_tables(tmp_path_factory.mktemp("edge"), build_edge_case_tables())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Random adversarial tables with many nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, adversarial and empty datasets."""
    return request.getfixturevalue(request.param)
