from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="telemetra-tests-")
    session = (
        SparkSession.builder.master("local[2]")
        .appName("telemetra-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="telemetra-run-")


def rows(frame, order=None):
    """Collect as sorted tuples for order-insensitive comparison."""
    collected = [tuple(r) for r in frame.collect()]
    return sorted(collected, key=lambda t: tuple((v is None, str(v)) for v in t)) if order is None else collected
