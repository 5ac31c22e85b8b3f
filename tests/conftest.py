"""Shared fixtures: one local Spark session, the test-data folders, a fresh scratch folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pumpwatch.session import build_session

    scratch = tempfile.mkdtemp(prefix="pumpwatch-tests-")
    session = build_session(
        "local[*]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": scratch,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
