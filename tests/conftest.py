"""Shared fixtures: one local Spark session and the folder of delivered test tables.

The tables live under the folder named by the environment variable TEST_DATA_DIR, which holds sf0.001,
sf0.01, sf0.1 and odd (a small copy with NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("arthrolink-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Stage tables go under spark.checkpoint.dir; a test session names a private one when none is set.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arthrolink-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return DATA_ROOT


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)
