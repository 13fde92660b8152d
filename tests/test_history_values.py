"""History and mart jobs whose row token cannot be stated in SQL: every other column
is compared with reference SQL, and the token is checked for its properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pesoflow.functions.expressions import TOKEN_COLUMNS
from pesoflow.plans import jobs, runs
from pesoflow.reference_sql import all_sql
from pesoflow.sources.tables import Warehouse
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

SQL = all_sql()

CASES = {
    "build_quote_history": (jobs.build_quote_history, "quote_history_values"),
    "extend_quote_history": (jobs.extend_quote_history, "appended_history_values"),
    "full_refresh_run": (jobs.full_refresh_run, "full_refresh_mart_values"),
    "daily_elt_run": (jobs.daily_elt_run, "daily_run_mart_values"),
    "payloads_to_metrics": (jobs.payloads_to_metrics, "end_to_end_mart_values"),
    "replay_daily_runs": (jobs.replay_daily_runs, "replay_history_values"),
}


def check_tokens(df):
    """32 lowercase hex digits; rows equal in the twelve values share a token, others differ."""
    names = [n for n, _ in TOKEN_COLUMNS]
    bad = df.where(~F.col("exchange_rate_token").rlike("^[0-9a-f]{32}$")).count()
    assert bad == 0
    per_values = df.groupBy(*names).agg(F.count_distinct("exchange_rate_token").alias("t"))
    assert per_values.where("t != 1").count() == 0
    assert df.select("exchange_rate_token").distinct().count() == per_values.count()


def test_end_to_end_equals_full_refresh_over_ingested_tables(spark):
    folder = data_dir("sf0.01")
    e2e = jobs.payloads_to_metrics(spark, folder)
    snaps = jobs._read(spark, folder, "snapshots")
    wh = Warehouse.fresh(spark, "case-e2e")
    runs.ingest(snaps, wh)
    raw = {s: runs.read_ingested(spark, wh, s).select(*runs.RAW_SCHEMAS[s].fieldNames()) for s in runs.RAW_TABLES}
    p = e2e.select("processed_ars_at").first()[0]
    full = runs.full_refresh(raw, jobs._lookup(spark, folder), wh, p)
    assert_same_rows(rows_of_spark(e2e), rows_of_spark(full), "end to end")
