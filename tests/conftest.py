"""Shared fixtures: one local session for the whole test run, and the folder
holding the sf0.001, sf0.01 and sf0.1 input tables (from TEST_DATA_DIR)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from dealerlake.session import RECOMMENDED_CONF, shared_folder


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not shared_folder(session, required=False):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dealerlake-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")
