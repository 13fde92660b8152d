"""Shared fixtures: one local Spark session with its own checkpoint folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """Folder of landed tables at a scale (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pesoflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("pesoflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.pesoflow.workspace", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="pesoflow-case-")
