"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder's path that the driver and all executors reach.

    It lies in the folder that ``spark.checkpoint.dir`` names. Without that setting only
    a local session has one, in its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    This cuts the lineage: a lost executor doesn't repeat the work before it, and
    readers find the same rows each time.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path on it; a path without a scheme is a local one."""
    return fs.FileSystem.from_uri(path if ":" in path.partition("/")[0] else f"file://{path}")
