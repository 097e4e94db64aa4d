"""Shared fixtures: one local session, and the folder of test tables from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

from graphbridge.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    probe = build_session("local[8]", **conf)
    if not probe.conf.get("spark.checkpoint.dir", None):
        probe.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="graphbridge-test-"))
    probe.sparkContext.setLogLevel("ERROR")
    yield probe


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
