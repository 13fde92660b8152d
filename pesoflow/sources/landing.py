"""Landed inputs other than Parquet tables: snapshot archives, bare payload files, seeds;
and the remaining sinks (views, JDBC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow import config as C
from pesoflow import schemas
from pesoflow.functions.expressions import from_epoch
from pesoflow.sources.tables import Warehouse, path_exists, publish_table, read_table

#: Names of files that are stored compressed.
PACKED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def read_snapshot_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed snapshot envelopes (snapshot_id, api_name, payload, extracted_at, landed_at),
    stored as Parquet or as JSON lines, read with the declared envelope schema."""
    reader = spark.read.schema(schemas.SNAPSHOTS)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.parquet(path)


def read_bare_payloads(spark: SparkSession, path: str, api_name: str) -> DataFrame:
    """One snapshot per bare payload file of one API: the whole file is the payload,
    its modification time is the extraction time, and the file name gives the id."""
    if api_name not in C.KNOWN_APIS:
        raise ValueError(f"unknown api name {api_name!r}; expected one of {C.KNOWN_APIS}")
    name = F.col("_metadata.file_name")
    columns = [F.col("_metadata").alias("meta")]
    # The text reader unpacks compressed files, but takes several times as long to open a file.
    plain = spark.read.format("binaryFile").load(path).where(~name.rlike(PACKED))
    packed = spark.read.text(path, wholetext=True).where(name.rlike(PACKED))
    files = plain.select(F.col("content").cast("string").alias("value"), *columns).unionByName(packed.select("value", *columns))
    meta = F.col("meta")
    # The file system's time as naive UTC, whatever the session's zone is.
    modified = from_epoch(F.unix_micros(meta["file_modification_time"]) / 1_000_000)
    return files.select(
        F.xxhash64(meta["file_path"]).alias("snapshot_id"),
        F.lit(api_name).alias("api_name"),
        F.col("value").alias("payload"),
        modified.alias("extracted_at"),
        modified.alias("landed_at"),
    )


def read_payload_archive(spark: SparkSession, root: str) -> DataFrame:
    """The bare payload files of all APIs, which lie in a folder named after each."""
    out = spark.createDataFrame([], schemas.SNAPSHOTS).select("snapshot_id", "api_name", "payload", "extracted_at", "landed_at")
    for api in C.KNOWN_APIS:
        if path_exists(spark, f"{root}/{api}"):
            out = out.unionByName(read_bare_payloads(spark, f"{root}/{api}", api))
    return out


def read_seed(spark: SparkSession, path: str) -> DataFrame:
    """The venue lookup from a CSV file with a header row.

    Texts may be quoted, with quotes inside them doubled, and come back as they were written,
    with their spaces, line breaks and backslashes. Nothing between two commas is a missing
    value; two quotes are an empty text.
    """
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "\0", "emptyValue": "", "mode": "FAILFAST"}
    # Told that lines end with a line feed, the reader leaves line breaks inside quotes alone.
    # In files whose lines end with a carriage return too, it then stays on unquoted texts.
    rows = spark.read.schema(schemas.VENUE_ALIASES).options(**options, lineSep="\n").csv(path)
    header = spark.read.option("lineSep", "\n").text(path).first()
    if header is None or not header[0].endswith("\r"):
        return rows
    last = F.col(rows.columns[-1])
    text = F.regexp_replace(last, r"\r\z", "")
    return rows.withColumn(rows.columns[-1], F.when(last != "\r", text))


def materialize(df: DataFrame, name: str, kind: str = "view", warehouse: Warehouse | None = None) -> DataFrame:
    """Publish a result as a temporary view or as a fully replaced table."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if warehouse is None:
            raise ValueError("a table needs a warehouse")
        publish_table(df, warehouse.path(name))
        return read_table(df.sparkSession, warehouse.path(name))
    raise ValueError(f"unknown kind {kind!r}; expected 'view' or 'table'")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a warehouse table over JDBC, with no index column and no de-duplication."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def store_failures_by_rule(failures: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Save the failing rows of all rules, each rule's in a folder of its own, replacing earlier ones."""
    path = warehouse.path("rule_failures")
    publish_table(failures, path, ["rule"])
    return read_table(failures.sparkSession, path, failures.schema)


def store_failures(violations: DataFrame, rule: str, warehouse: Warehouse) -> DataFrame:
    """Save a rule's failing rows, replacing earlier ones."""
    path = warehouse.path(f"failures/{rule}")
    publish_table(violations, path)
    return read_table(violations.sparkSession, path)
