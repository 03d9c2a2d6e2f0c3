"""Shared fixtures: one local session, the test-data folder, a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopstream.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shopstream-tests-")
    session = build_session(
        "local[4]", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch,
               "spark.sql.autoBroadcastJoinThreshold": "-1"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
