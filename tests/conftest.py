"""Shared fixtures: one local Spark session and the folder of table sizes from TEST_DATA_DIR."""

from __future__ import annotations

import os

import pytest

from gridcast.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the small odd-rows copy, `odd`)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
