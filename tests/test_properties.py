"""Properties of the jobs and their plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pesoflow.operators import history as H
from pesoflow.operators import relational as Rel
from pesoflow.operators import staging as S
from pesoflow.plans import jobs, runs
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_zone_or_partitioning(spark):
    folder = data_dir("sf0.001")
    base = rows_of_spark(jobs.build_quote_history(spark, folder))
    conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "16384",
        "spark.sql.adaptive.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        other = rows_of_spark(jobs.build_quote_history(spark, folder))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert_same_rows(other, base, "history under another zone and partitioning")


def test_staging_and_lookup_keep_row_counts(spark):
    folder = data_dir("odd")
    raw = runs.read_raw(spark, folder)
    lookup = jobs._lookup(spark, folder)
    assert S.stage_crypto(raw["crypto"], lookup).count() == raw["crypto"].count()
    assert S.stage_mep(raw["mep"]).count() == raw["mep"].count()
    assert S.stage_other(raw["other"]).count() == raw["other"].count()
    assert Rel.map_values(raw["crypto"], "exchange_name", lookup).count() == raw["crypto"].count()


@pytest.mark.parametrize(
    "name",
    ["union_staged_quotes", "refresh_rate_metrics", "lagged_quote_changes", "venue_daily_bid_range", "ingest_status_report"],
)
def test_plans_have_no_python_and_no_single_partition(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "SinglePartition"):
        assert bad not in plan, (name, bad)


def test_lookup_is_broadcast(spark):
    plan = _plan(jobs.stage_crypto(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_incremental_read_pushes_the_day_filter_to_the_scan(spark):
    folder = data_dir("sf0.001")
    raw = runs.read_raw(spark, folder)
    pruned = H.prune_raw_from(raw, dt.datetime(2024, 6, 30))
    plan = pruned["crypto"]._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(extracted_at), GreaterThanOrEqual(extracted_at" in plan


def test_partitioned_reads_prune_days(spark):
    out = jobs.partition_raw_tables(spark, data_dir("sf0.001"))
    d = dt.date(2024, 6, 1)
    recent = out.where(F.col("extracted_date") >= F.lit(d))
    plan = _plan(recent)
    assert "PartitionFilters: [isnotnull(extracted_date" in plan
    raw = jobs._read(spark, data_dir("sf0.001"), "crypto_quotes_raw")
    assert recent.count() == raw.where(F.to_date("extracted_at") >= F.lit(d)).count()


def test_recency_from_raw_equals_recency_from_staged(spark):
    from pesoflow.operators import quality as Q

    folder = data_dir("odd")
    raw = runs.read_raw(spark, folder)
    staged = runs.staged_models(raw, jobs._lookup(spark, folder))
    a = rows_of_spark(Q.newest_raw_extraction(raw))
    b = rows_of_spark(Q.newest_extraction(staged))
    assert_same_rows(a, b, "newest extraction")
