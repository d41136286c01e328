"""Shared fixtures: one local Spark session and the folders of stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from probewatch.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", app_name="probewatch-tests", shuffle_partitions=4,
                          conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="probewatch-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
