"""Shared fixtures: one local Spark session and the data folders from TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from citelake.session import build_session

    ckpt = tempfile.mkdtemp(prefix="citelake-test-")
    session = build_session(
        "local[4]",
        "citelake-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
