"""Shared Spark session and data folders for the tests.

The session deliberately runs in a time zone other than UTC, so every test
also checks that calendar fields and cutoffs are read in UTC.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stationcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return str(Path(data_root()).parent / "odd") if not (Path(data_root()) / "odd").exists() else f"{data_root()}/odd"
