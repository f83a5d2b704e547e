"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from boursework.session import build_session
from boursework.sources.store import Store
from tests.awkward_tables import EdgeCaseTableGenerator

TEST_DATA = Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone other than UTC or the exchange's, to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    EdgeCaseTableGenerator(1).write(folder)
    return str(folder)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(TEST_DATA / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(TEST_DATA / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(TEST_DATA / "sf0.1")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
