"""Tables of immutable parts: appends, replaced partitions, keys, and one scan however many writes."""

from __future__ import annotations

from pesoflow import schemas
from pesoflow.sources import tables
from pesoflow.sources.tables import Warehouse, append_table, manifest, publish_table, read_batches, read_table, replace_partitions, write_batch_once

SCHEMA = schemas.struct(("n", schemas.L), ("day", schemas.DT))


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "n long, day string").selectExpr("n", "date(day) as day")


def test_appends_and_replaced_days(spark):
    path = Warehouse.fresh(spark, "case-tables").path("days")
    one, two, three = "2024-01-01", "2024-01-02", "2024-01-03"
    publish_table(_rows(spark, (1, one), (2, two), (3, None)), path, ["day"])
    append_table(_rows(spark, (4, two), (5, three)), path, ["day"])
    before = set(manifest(spark, path).folders)
    earlier = read_table(spark, path, SCHEMA)
    replace_partitions(_rows(spark, (6, two)), path, "day", [two])
    after = set(manifest(spark, path).folders)
    assert sorted(r.n for r in read_table(spark, path, SCHEMA).collect()) == [1, 3, 5, 6]
    assert len(after & before) == 3 and len(after - before) == 1  # untouched days keep their files
    assert earlier.count() == 5  # a reader from before sees what it saw
    publish_table(read_table(spark, path, SCHEMA).where("n > 3"), path)
    assert read_table(spark, path, SCHEMA).count() == 2


def test_batches_are_stored_once_and_read_in_one_scan(spark, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_AT", 5)
    path = Warehouse.fresh(spark, "case-tables").path("batches")
    assert read_batches(spark, path, SCHEMA).count() == 0
    scans = []
    for batch in range(12):
        for _ in range(2):  # the second is a replay
            write_batch_once(_rows(spark, (batch, "2024-01-01")), path, batch)
        scans.append(read_batches(spark, path, SCHEMA)._jdf.queryExecution().executedPlan().toString().count("FileScan"))
    assert sorted(r.n for r in read_batches(spark, path, SCHEMA).collect()) == list(range(12))
    assert set(scans) == {1} and len(manifest(spark, path).folders) < 8
