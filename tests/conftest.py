"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from loadlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "loadlens-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loadlens-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = data_root()
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder next to the test data")
    return odd
