"""Shared fixtures: one local Spark session with a private warehouse and
checkpoint folder, and the folder holding the sf0.001, sf0.01 and sf0.1 tables."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def source_for(data_dir: str, scale: str) -> str:
    """Folder of one scale; the copy with nulls and repeated keys ("odd") is
    optional and its cases are skipped where it is absent."""
    path = f"{data_dir}/{scale}"
    if scale == "odd" and not os.path.isdir(path):
        pytest.skip("no odd tables beside the scales")
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from kerbside.session import SESSION_DEFAULTS

    scratch = tempfile.mkdtemp(prefix="kerbside-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("kerbside-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Use the checkpoint folder the environment names; only set one where none is set.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()
