"""Shared fixtures for the Spark session and test data directories."""

import os
import time
from pathlib import Path

import pytest

from fleetmeter.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    # collect() converts timestamps to the time zone of the Python process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "3g",
        # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def data(tmp_path) -> Path:
    """Return a fresh data directory path for the test's input files."""
    return tmp_path / "data"


@pytest.fixture
def work(tmp_path) -> Path:
    """Return a fresh work directory path."""
    return tmp_path / "work"
