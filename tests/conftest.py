"""Shared fixtures: one local session per test run and the folders of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR, which must
be set."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from remitlake.session import DEFAULT_CONF


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="remitlake-tests-")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    builder = (SparkSession.builder.master("local[8]").appName("remitlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")
