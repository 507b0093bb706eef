"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest

from promiselens.config import PromiseConfig

AS_OF = dt.datetime(2026, 7, 15, 12, 0, 0)
WINDOW_MONTHS = 24


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="promiselens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("promiselens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cfg() -> PromiseConfig:
    return PromiseConfig(as_of=AS_OF, window_months=WINDOW_MONTHS)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd data set beside the scale folders")
    return str(path)


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="promiselens-case-")
