"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .appName("stockroom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")
