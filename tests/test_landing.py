"""Lookup files, payload archives and repeated snapshots (contents made up for the tests)."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import json
import os

import pytest

from pesoflow import schemas
from pesoflow.plans import jobs, runs
from pesoflow.sources.tables import Warehouse
from tests.cases import T
from tests.conftest import data_dir
from tests.test_payloads import BCRA, USD, USDT

ODD = [(" Two  words ", 'say "hi", now'), ("a\\b\\", "line\nbreak\r\nand more"), ("Ñandú,", "none"), ("null", ""), ("x", "'"), ('"', "\\\"")]


def _write(path, rows, quoting):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, quoting=quoting).writerows([("exchange_name_original", "exchange_name_new"), *rows])


def test_lookup_file_comes_back_as_written(spark, scratch_dir):
    wh, path = Warehouse.fresh(spark, "case-csv"), os.path.join(scratch_dir, "aliases.csv")
    _write(path, ODD, csv.QUOTE_ALL)
    assert {tuple(r) for r in runs.load_lookup_csv(spark, path, wh).collect()} == set(ODD)
    for bad in ([("a", "b"), ("a", "c")], [("a", None)]):  # a repeated and a missing value
        worse = os.path.join(scratch_dir, f"bad-{len(bad)}.csv")
        _write(worse, bad, csv.QUOTE_MINIMAL)
        with pytest.raises(runs.LookupRejected):
            runs.load_lookup_csv(spark, worse, wh)
    assert wh.read(spark, "venue_aliases").count() == len(ODD)


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_payload_files_are_dated_in_utc(spark, scratch_dir, zone):
    polled = dt.datetime(2024, 3, 10, 7, 30, tzinfo=dt.UTC)
    files = [("usdt", USDT), ("usdt", USDT), ("usd", USD), ("bcra", BCRA), ("bcra", {"results": []})]
    for k, (api, payload) in enumerate(files):
        os.makedirs(os.path.join(scratch_dir, api), exist_ok=True)
        path = os.path.join(scratch_dir, api, f"{k}.json")
        with open(path, "w", encoding="utf-8") as file:
            json.dump(payload, file, indent=1)
        os.utime(path, (polled.timestamp(), polled.timestamp()))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        wh = Warehouse.fresh(spark, "case-archive")
        for _ in range(2):  # a rerun adds nothing
            runs.ingest_archive(spark, scratch_dir, wh)
        rows = runs.ingested_quotes(spark, wh).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    counts = {t: sum(r.target_table == t for r in rows) for t in runs.RAW_TABLES.values()}
    assert counts == {"crypto_quotes_raw": 2 * len(USDT), "mep_quotes_raw": 4, "other_quotes_raw": 3, "indicators_raw": len(BCRA["results"])}
    assert {r.extracted_at for r in rows} == {T(2024, 3, 10, 7, 30)}
    assert wh.read(spark, "quarantine").count() == 1


def test_payload_files_are_opened_once(spark, scratch_dir):
    """The files are emptied after the first step, yet all tables get their rows; one is compressed."""
    os.makedirs(os.path.join(scratch_dir, "usd"))
    with open(os.path.join(scratch_dir, "usd", "1.json"), "w", encoding="utf-8") as file:
        json.dump(USD, file)
    with gzip.open(os.path.join(scratch_dir, "usd", "2.json.gz"), "wt", encoding="utf-8") as file:
        json.dump(USD, file)
    wh, judge = Warehouse.fresh(spark, "case-once"), runs.quarantine

    def emptied(files, warehouse):
        for name in os.listdir(os.path.join(scratch_dir, "usd")):
            open(os.path.join(scratch_dir, "usd", name), "wb").close()
        judge(files, warehouse)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runs, "quarantine", emptied)
        runs.ingest_archive(spark, scratch_dir, wh)
    assert runs.ingested_quotes(spark, wh).count() == 2 * (4 + 3)


def _snapshots(spark, rows):
    return spark.createDataFrame([(i, api, p if isinstance(p, str) else json.dumps(p), e, l) for i, api, p, e, l in rows], schemas.SNAPSHOTS)


def test_an_id_that_returns_with_another_date_is_stored_once(spark):
    wh, day = Warehouse.fresh(spark, "case-ids"), T(2024, 9, 1, 12)
    later = day + dt.timedelta(days=3)
    for rows in ([(1, "usdt", USDT, day, day)], [(1, "usdt", USDT, later, later), (2, "usdt", USDT, later, later)], [(1, "usdt", USDT, day, later)]):
        runs.ingest(_snapshots(spark, rows), wh, ("crypto",))
    stored = runs.read_ingested(spark, wh, "crypto").collect()
    assert sorted((r.snapshot_id, r.extracted_at) for r in stored) == sorted([(1, day)] * len(USDT) + [(2, later)] * len(USDT))


def test_stored_failures_match_the_report(spark):
    folder, now = data_dir("odd"), T(2025, 1, 1)
    stored = jobs.store_rule_failures(spark, folder, now)
    counts = {r.rule: r["count"] for r in stored.groupBy("rule").count().collect()}
    report = {r.rule_name: r.failures for r in jobs.quality_report(spark, folder, now).where("failures > 0").collect()}
    assert counts == report and len(report) > 3
    assert all(json.loads(r.failing_row) for r in stored.limit(50).collect())
