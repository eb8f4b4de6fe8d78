"""Shared fixtures: a local Spark session and the sample data directories."""

import os
from pathlib import Path

import pytest

from patronlens.operators.joins import BROADCAST_BYTES_CONF_KEY
from patronlens.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Disable the slow C2 JIT compiler, which does not pay off for thousands of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a time zone with DST transitions, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample folders sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small synthetic tables with nulls, duplicates, ties and edge-case strings."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to exercise the code path used for large data."""
    with session_settings(
        spark,
        {BROADCAST_BYTES_CONF_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
