"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from quotemill.session import build_session, temporary_settings

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving time to expose unintended conversions of TIMESTAMP_NTZ values.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Return a directory with all tables: standard data, or data with many nulls, duplicates and shuffled rows."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip("TEST_DATA_DIR has no folder of odd rows")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
