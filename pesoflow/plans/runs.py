"""Composite runs: ingestion, the daily incremental run, full refresh and end-to-end.

A run is a short sequence of Spark jobs: each publishes a table into a warehouse,
and the next reads it back, so lineage is cut at every stored table and a lost
executor only recomputes the stage it was running.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow import config as C
from pesoflow import schemas
from pesoflow.config import MetricsConfig
from pesoflow.functions.expressions import local_date, to_local_time, utc_date
from pesoflow.operators import history as H
from pesoflow.operators import payloads as P
from pesoflow.operators import quality as Q
from pesoflow.operators import staging
from pesoflow.operators.metrics import rate_metrics
from pesoflow.sources.landing import read_payload_archive, read_seed
from pesoflow.sources.tables import (
    SnapshotFolder,
    Warehouse,
    add_part,
    append_table,
    manifest,
    publish_table,
    read_batches,
    read_parts,
    read_table,
    replace_partitions,
)

log = logging.getLogger(__name__)

RAW_TABLES = {
    "crypto": "crypto_quotes_raw",
    "mep": "mep_quotes_raw",
    "other": "other_quotes_raw",
    "official": "indicators_raw",
}
RAW_SCHEMAS = {
    "crypto": schemas.CRYPTO_RAW,
    "mep": schemas.MEP_RAW,
    "other": schemas.OTHER_RAW,
    "official": schemas.INDICATORS_RAW,
}


def read_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four raw tables of a landed folder, keyed crypto, mep, other, official."""
    f = SnapshotFolder(folder)
    return {k: f.read(spark, name) for k, name in RAW_TABLES.items()}


class LookupRejected(ValueError):
    """The venue lookup has NULLs or repeated values."""


def validate_lookup(lookup: DataFrame) -> None:
    """Fail when either lookup column is NULL anywhere or holds a value twice."""
    problems = []
    counts = lookup.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in lookup.columns]
    ).first()
    for c in lookup.columns:
        if counts[c]:
            problems.append(f"{c} has {counts[c]} NULL values")
        rep = Q.repeated_values(lookup, c, "__n").count()
        if rep:
            problems.append(f"{c} has {rep} repeated values")
    if problems:
        raise LookupRejected("venue lookup rejected: " + "; ".join(problems))


def load_lookup(lookup: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Validate the venue lookup and publish it as a small table for later joins."""
    validate_lookup(lookup)
    if warehouse is None:
        return lookup
    publish_table(lookup.coalesce(1), warehouse.path("venue_aliases"))
    return warehouse.read(lookup.sparkSession, "venue_aliases")


def load_lookup_csv(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Load the venue lookup from its CSV file; the published one stays if a check fails."""
    return load_lookup(read_seed(spark, path), warehouse)


def raw_table_schema(source: str, with_snapshot: bool = True):
    base = RAW_SCHEMAS[source]
    fields = list(base.fields)
    if with_snapshot:
        fields = [schemas.T.StructField("snapshot_id", schemas.L, True)] + fields
        if source == "official":
            fields.insert(1, schemas.T.StructField("element_index", schemas.T.IntegerType(), True))
    fields.append(schemas.T.StructField("extracted_date", schemas.DT, True))
    return schemas.T.StructType(fields)


def read_ingested(spark: SparkSession, warehouse: Warehouse, source: str) -> DataFrame:
    """An ingested raw table (snapshot ids and the extracted_date partition included)."""
    return read_table(spark, warehouse.path(RAW_TABLES[source]), raw_table_schema(source))


#: Indexes of snapshot ids are partitioned by a hash of the id, into so many buckets.
ID_BUCKETS = 16
ID_BUCKET = "id_bucket"


def id_bucket() -> F.Column:
    return F.pmod(F.xxhash64("snapshot_id"), F.lit(ID_BUCKETS)).cast("int").alias(ID_BUCKET)


def in_buckets_of(ids: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The part of an id index that can hold ids of some snapshots; other buckets aren't read."""
    buckets = [r[0] for r in snapshots.select(id_bucket()).distinct().collect()]
    return ids.where(F.col(ID_BUCKET).isin(*buckets)) if buckets else ids.limit(0)


def stored_ids(snapshots: DataFrame, source: str, warehouse: Warehouse) -> DataFrame:
    """Ids that a raw table holds, whatever their date, as far as they can occur in `snapshots`.

    The index beside the table first takes in the table's parts that it lacks, so a run
    that was lost between two writes leaves no gap.
    """
    spark = snapshots.sparkSession
    table, index = warehouse.path(RAW_TABLES[source]), warehouse.path(f"{RAW_TABLES[source]}_ids")
    indexed = getattr(manifest(spark, index), "keys", ())
    folders: dict[str, list[str]] = {}
    for folder in manifest(spark, table).folders:
        folders.setdefault(folder.partition("/")[0], []).append(folder)
    for part in sorted(folders.keys() - set(indexed)):
        ids = read_parts(spark, table, folders[part], raw_table_schema(source)).select("snapshot_id").distinct()
        append_table(ids.select("snapshot_id", id_bucket()), index, [ID_BUCKET], key=part)
    ids = read_batches(spark, index, schemas.struct(("snapshot_id", schemas.L), (ID_BUCKET, schemas.T.IntegerType())))
    return in_buckets_of(ids, snapshots).select("snapshot_id")


def ingest_source(snapshots: DataFrame, source: str, warehouse: Warehouse, payloads: DataFrame | None = None) -> None:
    """Flatten one source's accepted snapshots and append them, partitioned by UTC
    extraction date. Snapshot ids already in the table are skipped, so a rerun or a
    redelivery appends nothing twice, also under another date. `payloads` may pass the
    API's distinct snapshots when they are already computed."""
    spark = snapshots.sparkSession
    api, flatten = P.FLATTENERS[source]
    if payloads is None:
        payloads = P.read_payloads(snapshots, api, (source,))
    rows = flatten(payloads)
    target = warehouse.path(RAW_TABLES[source])
    if warehouse.exists(spark, RAW_TABLES[source]):
        mine = snapshots.where(F.col("api_name") == api)
        rows = rows.join(stored_ids(mine, source, warehouse), "snapshot_id", "left_anti")
    add_part(rows.withColumn("extracted_date", utc_date("extracted_at")), target, ["extracted_date"])


QUARANTINE_SCHEMA = schemas.struct(
    ("snapshot_id", schemas.L),
    ("api_name", schemas.S),
    ("extracted_at", schemas.TS),
    ("first_landed_at", schemas.TS),
    ("payload", schemas.S),
    ("reason", schemas.S),
)


def quarantine(snapshots: DataFrame, warehouse: Warehouse, sources=tuple(RAW_TABLES)) -> None:
    """Append the snapshots that the rules of `sources` reject, each API name and id once.

    Snapshots of an unknown API belong to no source, so every run quarantines them.
    """
    spark = snapshots.sparkSession
    others = [api for api in C.KNOWN_APIS if api not in {P.FLATTENERS[s][0] for s in sources}]
    mine = snapshots.where(~F.coalesce(F.col("api_name").isin(*others), F.lit(False))) if others else snapshots
    rejected = P.rejected_snapshots(mine, sources)
    target = warehouse.path("quarantine")
    if warehouse.exists(spark, "quarantine"):
        done = read_table(spark, target, QUARANTINE_SCHEMA).select("api_name", "snapshot_id")
        same = rejected["api_name"].eqNullSafe(done["api_name"]) & (rejected["snapshot_id"] == done["snapshot_id"])
        rejected = rejected.join(done, same, "left_anti")
    add_part(rejected, target)


def ingest(snapshots: DataFrame, warehouse: Warehouse, sources=tuple(RAW_TABLES)) -> None:
    """Quarantine rejects, then append each source's flattened rows.

    The distinct snapshots of an API are computed once; when two sources flatten the
    same API (bond-implied and other rates both come from 'usd'), they are kept in
    executor storage between the two writes (recomputed from lineage if lost).
    """
    apis = tuple(sorted({P.FLATTENERS[s][0] for s in sources}))
    quarantine(snapshots, warehouse, sources)
    for api in apis:
        mine = [s for s in sources if P.FLATTENERS[s][0] == api]
        payloads = P.read_payloads(snapshots, api, sources)
        if len(mine) > 1:
            payloads = payloads.persist()
        try:
            for s in mine:
                ingest_source(snapshots, s, warehouse, payloads)
        finally:
            if len(mine) > 1:
                payloads.unpersist()


def ingest_archive(spark: SparkSession, root: str, warehouse: Warehouse) -> None:
    """Ingest an archive of bare payload files, one folder per API, into the raw tables.

    Every file counts, also with a content that occurred before; a rerun adds nothing.
    Opening many small files takes longest, so each is read once, into a table that all
    steps share.
    """
    landed = warehouse.path("landed_payloads")
    publish_table(read_payload_archive(spark, root).hint("rebalance"), landed)
    files = read_table(spark, landed, schemas.SNAPSHOTS)
    quarantine(files, warehouse)
    for source, (api, _) in P.FLATTENERS.items():
        ingest_source(files, source, warehouse, files.where(F.col("api_name") == api))


def ingested_quotes(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The rows of all ingested raw tables in one shape."""
    out = None
    for source, table in RAW_TABLES.items():
        instrument = next(c for c in ("exchange_name", "mep_name", "indicator_id") if c in RAW_SCHEMAS[source].fieldNames())
        ask = F.col("total_ask_price") if source in ("crypto", "other") else F.lit(None).cast("double")
        one = read_ingested(spark, warehouse, source).select(
            F.lit(table).alias("target_table"),
            F.col(instrument).cast("string").alias("instrument"),
            "total_bid_price",
            ask.alias("total_ask_price"),
            "updated_at",
            "extracted_at",
        )
        out = one if out is None else out.unionByName(one)
    return out


def default_processed_at(raw: dict[str, DataFrame], zone: str = C.LOCAL_ZONE) -> dt.datetime:
    """Local midnight after the newest extraction of the given tables; the current local
    time if they are empty.

    One aggregate over the extraction column of each raw table (a pruned column scan).
    """
    maxima = None
    for df in raw.values():
        one = df.agg(F.max("extracted_at").alias("m"))
        maxima = one if maxima is None else maxima.unionByName(one)
    newest = maxima.agg(F.max(to_local_time("m", zone)).alias("m")).first()["m"]
    spark = next(iter(raw.values())).sparkSession
    if newest is None:
        return Q.local_now(spark, zone).replace(microsecond=0)
    return dt.datetime(newest.year, newest.month, newest.day) + dt.timedelta(days=1)


def publish_mart(history: DataFrame, warehouse: Warehouse, cfg: MetricsConfig = MetricsConfig()) -> DataFrame:
    """Replace the mart with the metrics of `history` and return it as stored."""
    spark = history.sparkSession
    publish_table(rate_metrics(history, cfg), warehouse.path("metrics"))
    return read_table(spark, warehouse.path("metrics"))


def post_build_checks(history: DataFrame, mart: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Not-null and token-uniqueness checks after a build; stored, logged, never fatal."""
    rules = [
        *Q.not_null_rules("quote_history", ["exchange_rate_token", "source_reference", "extracted_ars_at", "processed_ars_at"]),
        Q.unique_rule("quote_history", "exchange_rate_token"),
        *Q.not_null_rules("metrics", ["exchange_rate_token", "source_reference", "extracted_ars_at", "processed_ars_at"]),
        Q.unique_rule("metrics", "exchange_rate_token"),
    ]
    report = Q.evaluate_rules({"quote_history": history, "metrics": mart}, rules)
    publish_table(report.coalesce(1), warehouse.path("build_checks"))
    stored = read_table(history.sparkSession, warehouse.path("build_checks"))
    for r in stored.where(F.col("status") != "pass").collect():
        log.warning("check %s failed on %s rows", r["rule_name"], r["failures"])
    return stored


def recency_warnings(raw: dict[str, DataFrame], now: dt.datetime, zone: str = C.LOCAL_ZONE) -> DataFrame:
    """Freshness of each staged source; stale sources are logged as warnings only."""
    rec = Q.recency(Q.newest_raw_extraction(raw, zone), now)
    for r in rec.where("stale").collect():
        log.warning("source %s is stale (newest %s)", r["model"], r["newest_extracted_ars_at"])
    return rec


def staged_models(raw: dict[str, DataFrame], lookup: DataFrame, zone: str = C.LOCAL_ZONE) -> dict[str, DataFrame]:
    return {
        "stage_crypto": staging.stage_crypto(raw["crypto"], lookup, zone),
        "stage_mep": staging.stage_mep(raw["mep"], zone),
        "stage_official": staging.stage_official(raw["official"], zone),
        "stage_other": staging.stage_other(raw["other"], zone),
    }


def stored_history(spark: SparkSession, warehouse: Warehouse, before: DataFrame | None = None) -> DataFrame | None:
    """The warehouse's history, behind rows `before` it that lie elsewhere; None without either."""
    if not warehouse.exists(spark, "quote_history"):
        return before
    own = warehouse.read(spark, "quote_history")
    return own if before is None else before.unionByName(own)


def extend(
    raw: dict[str, DataFrame],
    lookup: DataFrame,
    warehouse: Warehouse,
    processed_at: dt.datetime | None = None,
    zone: str = C.LOCAL_ZONE,
    before: DataFrame | None = None,
    key: str | None = None,
) -> DataFrame:
    """Incremental run: append rows newer than the stored mark; returns the appended rows.

    The mark is read once. An empty or missing history is a first run. `before` holds
    history rows that stay where they are; a run with a `key` appends only once.
    """
    spark = lookup.sparkSession
    existing = stored_history(spark, warehouse, before)
    mark = H.high_water_mark(existing, zone)
    if processed_at is None:
        processed_at = default_processed_at(raw, zone)
    new = H.extend_history(raw, lookup, existing, processed_at, zone, mark)
    return append_table(new, warehouse.path("quote_history"), key=key)


HISTORY_DAY = "extracted_ars_date"


def by_day(history: DataFrame) -> DataFrame:
    """History rows with the local extraction date that a table of them is partitioned by."""
    return history.withColumn(HISTORY_DAY, local_date("extracted_ars_at"))


def repair_history(
    raw: dict[str, DataFrame],
    lookup: DataFrame,
    warehouse: Warehouse,
    processed_at: dt.datetime | None = None,
    zone: str = C.LOCAL_ZONE,
) -> None:
    """Add the late quotes that incremental runs skipped and restate the benchmarks of their days.

    The history is a table partitioned by day (see `by_day`). Only days with a skipped
    quote are read in full and written again; a second repair finds none.
    """
    spark = lookup.sparkSession
    path = warehouse.path("quote_history")
    history = read_table(spark, path, DAILY_HISTORY)
    mark, _ = H.high_water_mark(history, zone)
    if mark is None:
        return
    staged = staging.stage_all(raw, lookup, zone)
    missed = H.missed_rows(staged, history, mark)
    publish_table(by_day(missed), warehouse.path("missed_quotes"))
    missed = read_table(spark, warehouse.path("missed_quotes"))
    days = [r[0] for r in missed.select(HISTORY_DAY).distinct().collect()]
    if days:
        concerned = history.where(F.col(HISTORY_DAY).isin(*days)).drop(HISTORY_DAY)
        restated = H.restated_days(concerned, missed.drop(HISTORY_DAY), processed_at or default_processed_at(raw, zone))
        replace_partitions(by_day(restated), path, HISTORY_DAY, days)


DAILY_HISTORY = schemas.T.StructType([*schemas.HISTORY.fields, schemas.T.StructField(HISTORY_DAY, schemas.DT)])


def daily_elt_run(
    raw: dict[str, DataFrame],
    lookup: DataFrame,
    warehouse: Warehouse,
    processed_at: dt.datetime | None = None,
    cfg: MetricsConfig = MetricsConfig(),
    zone: str = C.LOCAL_ZONE,
    now: dt.datetime | None = None,
    before: DataFrame | None = None,
) -> DataFrame:
    """Stage, extend the history incrementally, rebuild the mart, then check and warn.

    `before` holds history rows that stay where they are."""
    spark = lookup.sparkSession
    recency_warnings(raw, now or Q.local_now(spark, zone), zone)
    extend(raw, lookup, warehouse, processed_at, zone, before)
    history = stored_history(spark, warehouse, before)
    mart = publish_mart(history, warehouse, cfg)
    post_build_checks(history, mart, warehouse)
    return mart


def full_refresh(
    raw: dict[str, DataFrame],
    lookup: DataFrame,
    warehouse: Warehouse,
    processed_at: dt.datetime | None = None,
    cfg: MetricsConfig = MetricsConfig(),
    zone: str = C.LOCAL_ZONE,
) -> DataFrame:
    """Replace the history with one run over all raw rows, then replace the mart."""
    spark = lookup.sparkSession
    staged = staging.stage_all(raw, lookup, zone)
    if processed_at is None:
        processed_at = default_processed_at(raw, zone)
    publish_table(H.build_history(staged, processed_at), warehouse.path("quote_history"))
    history = warehouse.read(spark, "quote_history")
    return publish_mart(history, warehouse, cfg)


def payloads_to_metrics(
    snapshots: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    processed_at: dt.datetime | None = None,
    cfg: MetricsConfig = MetricsConfig(),
    zone: str = C.LOCAL_ZONE,
) -> DataFrame:
    """Landed snapshots to the mart: quarantine rejects, flatten into the raw tables,
    rebuild the history from them, then the mart."""
    spark = snapshots.sparkSession
    if processed_at is None:
        processed_at = default_processed_at({"snapshots": snapshots}, zone)
    ingest(snapshots, warehouse)
    raw = {
        s: read_ingested(spark, warehouse, s).select(*RAW_SCHEMAS[s].fieldNames(), "extracted_date")
        for s in RAW_TABLES
    }
    return full_refresh(raw, lookup, warehouse, processed_at, cfg, zone)
