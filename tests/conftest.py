"""Shared fixtures for the Spark session, data directories and stores."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loopwise.session import build_session, using_settings
from loopwise.sources.store import Store
from tests import awkward
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use an unusual UTC offset to expose code that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        # Tests run many short plans once each, so JIT compilation time matters more than peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory containing the smallest set of input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Directory of input tables with enough rows to measure estimation and model error."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small synthetic input tables covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force small tables onto the large-data code paths: narrow slices, salted joins and no broadcasts."""
    with using_settings(spark, awkward.LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))
