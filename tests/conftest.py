"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1; it has no
default so a run never silently uses another data set.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """Small tables with nulls, repeated rows and repeated keys, beside the sf folders."""
    return os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(
        f"{data_dir}/odd") else f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark():
    from wattleaf.session import build_session
    session = build_session("local[4]", "wattleaf-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="wattleaf-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="wattleaf-case-")
