"""Reading and writing tables.

A table is a folder of immutable parts and a manifest:

    <table>/part=<id>/...            files of one write, in partition folders if wanted
    <table>/_manifests/<number>.json the folders that make up the table

Every write adds a part and then a manifest. Readers take the newest manifest, so they see
a write as a whole or not at all, a job may replace a table that it reads, and files that a
lost run left behind are never read. A replace lists new folders alone; single partitions
are replaced by listing all folders but theirs. A write with a key, such as a batch id, is
done once. However many writes a table has seen, it is one scan.

One writer at a time is assumed. A plain Parquet file or folder without a manifest (such as
a landed snapshot folder) is read as it is.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pesoflow import schemas

_PART, _MANIFESTS = "part", "_manifests"
#: Small parts, as streams write them, are merged once there are so many.
MERGED_AT = 64


def _jpath(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path without wildcards is an existing folder."""
    if any(c in path for c in "*?[{"):
        return False
    p, fs = _jpath(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jpath(spark, path)
    return bool(fs.exists(p))


@dataclass(frozen=True)
class Manifest:
    """The folders of a table, relative to it, and the keys of its writes."""

    number: int = 0
    folders: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()


def manifest(spark: SparkSession, path: str) -> Manifest | None:
    """The newest manifest of a table; None if the path holds no such table."""
    p, fs = _jpath(spark, f"{path}/{_MANIFESTS}")
    if not fs.exists(p):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    newest = max((n for n in names if n.endswith(".json") and n[0] not in "_."), default=None)
    if newest is None:
        return None
    text = spark._jvm.org.apache.commons.io.IOUtils
    stream = fs.open(_jpath(spark, f"{path}/{_MANIFESTS}/{newest}")[0])
    try:
        found = json.loads(text.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Manifest(int(newest.partition(".")[0]), tuple(found["folders"]), tuple(found["keys"]))


def _publish(spark: SparkSession, path: str, new: Manifest) -> None:
    """Write a manifest beside its place and move it there, so that readers find it whole."""
    target, fs = _jpath(spark, f"{path}/{_MANIFESTS}/{new.number:012d}.json")
    draft, _ = _jpath(spark, f"{path}/{_MANIFESTS}/_{uuid.uuid4().hex}")
    stream = fs.create(draft)
    try:
        stream.write(bytearray(json.dumps({"folders": new.folders, "keys": new.keys}).encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{path} was changed by another writer")


def table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table, or a plain Parquet path, with a declared schema."""
    now = manifest(spark, path)
    if now is not None:
        return read_parts(spark, path, now.folders, schema)
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)


def read_parts(spark: SparkSession, path: str, folders: Iterable[str], schema: T.StructType | None) -> DataFrame:
    """One scan over some folders of a table."""
    paths = [f"{path}/{f}" for f in folders]
    if not paths:
        return spark.createDataFrame([], schema if schema is not None else T.StructType())
    reader = spark.read.option("basePath", path)
    if schema is None:
        return reader.parquet(*paths).drop(_PART)
    return reader.schema(T.StructType([*schema.fields, T.StructField(_PART, T.StringType())])).parquet(*paths).select(*schema.fieldNames())


def _writer(df: DataFrame, partition_by: list[str] | None):
    """A writer that, for partitioned tables, first rebalances rows on the partition
    columns: adaptive execution then cuts the data into advisory-size tasks, splitting
    a hot partition value over several files and merging small ones, so a partitioned
    write neither explodes into tasks x values tiny files nor sends one day to one task."""
    if partition_by:
        return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    return df.write


def _write_part(df: DataFrame, path: str, partition_by: list[str] | None, small: bool = False) -> tuple[str, ...]:
    """Write a part and return its folders: those of its partitions, or itself."""
    spark = df.sparkSession
    part = f"{_PART}={'s' if small else 'p'}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    _writer(df, partition_by).mode("errorifexists").parquet(f"{path}/{part}")
    if not partition_by:
        return (part,)
    p, fs = _jpath(spark, f"{path}/{part}")
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    return tuple(f"{part}/{n}" for n in names if n[0] not in "_.")


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table's content."""
    spark = df.sparkSession
    folders = _write_part(df, path, partition_by)
    _publish(spark, path, Manifest((manifest(spark, path) or Manifest()).number + 1, folders))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None, key: str | None = None) -> DataFrame:
    """Append rows to a table (creating it when missing) and return them as stored.

    With a key that an earlier append had, nothing is written and nothing returned.
    """
    folders = add_part(df, path, partition_by, key)
    return df.limit(0) if folders is None else read_parts(df.sparkSession, path, folders, df.schema)


def add_part(df: DataFrame, path: str, partition_by: list[str] | None = None, key: str | None = None) -> tuple[str, ...] | None:
    """Append rows like `append_table`, without listing their files again.

    Returns the new folders, or None where the key was there before."""
    spark = df.sparkSession
    old = manifest(spark, path) or Manifest()
    if key is not None and key in old.keys:
        return None
    folders = _write_part(df, path, partition_by, small=key is not None)
    new = Manifest(old.number + 1, old.folders + folders, old.keys if key is None else (*old.keys, key))
    _publish(spark, path, new)
    _merge_small_parts(spark, path, new, df.schema, partition_by)
    return folders


def _merge_small_parts(spark: SparkSession, path: str, now: Manifest, schema: T.StructType, partition_by: list[str] | None) -> None:
    """Rewrite small parts as one once there are many; each row is rewritten only once."""
    small = [f for f in now.folders if f.startswith(f"{_PART}=s")]
    if len({f.partition("/")[0] for f in small}) >= MERGED_AT:
        merged = _write_part(read_parts(spark, path, small, schema), path, partition_by)
        kept = tuple(f for f in now.folders if f not in set(small))
        _publish(spark, path, Manifest(now.number + 1, kept + merged, now.keys))


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable[object]) -> None:
    """Replace the rows of some partitions by those of `df`; other partitions aren't rewritten.

    The table is partitioned by `column` alone, and `df` holds rows of these values only.
    """
    spark = df.sparkSession
    gone = {f"{column}={v}" for v in values}
    folders = _write_part(df, path, [column])
    old = manifest(spark, path)
    kept = tuple(f for f in old.folders if f.rpartition("/")[2] not in gone)
    _publish(spark, path, Manifest(old.number + 1, kept + folders, old.keys))


@dataclass(frozen=True)
class SnapshotFolder:
    """A folder of landed tables stored as ``<name>.parquet``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.path(name), schemas.TABLE_SCHEMAS.get(name))


def shared_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the configured workspace, else the checkpoint
    folder named by the cluster. Without either only a local session has one, its SQL
    warehouse folder."""
    for key in ("spark.pesoflow.workspace", "spark.checkpoint.dir"):
        v = spark.conf.get(key, None)
        if v:
            return v.rstrip("/")
    ck = spark.sparkContext.getCheckpointDir()
    if ck:
        return ck.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


@dataclass(frozen=True)
class Warehouse:
    """Where a job publishes its tables: one folder per table under `root`."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.path(name), schemas.TABLE_SCHEMAS.get(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        return table_exists(spark, self.path(name))

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Warehouse":
        """A new, empty warehouse under the shared root, for one run of a job."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return cls(f"{shared_root(spark)}/pesoflow/{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def write_batch_once(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Store one micro-batch's rows under its batch id, once.

    A replayed batch (after a restart) finds its id in the manifest and writes nothing,
    which makes a ``foreachBatch`` sink exactly-once.
    """
    append_table(df, path, partition_by, key=str(batch_id))


def batch_written(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether a batch-keyed table already holds a batch."""
    return str(batch_id) in (manifest(spark, path) or Manifest()).keys


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored batches of a batch-keyed table (empty with `schema` when none)."""
    return read_parts(spark, path, (manifest(spark, path) or Manifest()).folders, schema)
