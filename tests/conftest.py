"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds sf0.001, sf0.01 and sf0.1 (and the ``odd`` copy with
NULLs, repeated rows and repeated keys) comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from claimwise.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    session = build_session("local[8]", app_name="claimwise-tests", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimwise-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(params=["odd", "sf0.001"])
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="claimwise-test-")
