"""Shared fixtures: one local Spark session per test run, scratch folders, and the test-data folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders (and the small "odd" folder with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch: str) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("parcelhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path
