"""Shared Spark session and dataset fixtures."""

import os

import pytest
from hypothesis import HealthCheck, settings

from feedpulse.session import build_session
from tests import datasets

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=10,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The suite runs thousands of tiny jobs, where checksum files and explain output dominate runtime.
SMALL_DATA_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.shuffle.checksum.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with one task retry and a half-hour-offset zone to expose UTC assumptions."""
    session = build_session(
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            **SMALL_DATA_SETTINGS,
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def week() -> str:
    """Path to a dataset with one week of feed data."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small edge-case dataset with nulls, ties, duplicates and malformed messages."""
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset where only the word lookup tables and models are populated."""
    return datasets.write(
        tmp_path_factory.mktemp("empty"), datasets.make_static_tables()
    )


@pytest.fixture(params=["week", "awkward"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)
