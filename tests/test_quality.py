"""Quality checks on small inputs with NULLs, NaN and repeated rows."""

from __future__ import annotations

import datetime as dt

from pesoflow import schemas
from pesoflow.operators import quality as Q
from pesoflow.plans import jobs
from tests import cases


def test_null_counts_do_not_count_nan(spark):
    df = spark.createDataFrame(
        [(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string"
    )
    got = {r["column_name"]: (r["null_rows"], r["total_rows"], r["passed"]) for r in Q.null_counts(df, "t").collect()}
    assert got == {"x": (1, 3, False), "s": (1, 3, False)}


def test_repeated_rows_treat_null_as_equal(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("A", None), ("a", 1.0), ("a", 1.0), ("a", 1.0)], "s string, x double"
    )
    r = Q.duplicate_stats(df, "t").first()
    assert (r["total_rows"], r["distinct_rows"], r["repeated_groups"], r["surplus_rows"]) == (6, 3, 2, 3)


def test_empty_table_counts(spark):
    df = spark.createDataFrame([], "s string")
    r = Q.duplicate_stats(df, "t").first()
    assert (r["total_rows"], r["distinct_rows"], r["repeated_groups"], r["surplus_rows"]) == (0, 0, 0, 0)


def test_recency_flags_stale_and_missing(spark):
    now = dt.datetime(2024, 9, 12, 12, 0, 0)
    newest = spark.createDataFrame(
        [("fresh", dt.datetime(2024, 9, 12, 11, 45)), ("old", dt.datetime(2024, 9, 12, 11, 29)), ("empty", None)],
        "model string, newest_extracted_ars_at timestamp_ntz",
    )
    got = {r["model"]: (r["stale"], r["severity"]) for r in Q.recency(newest, now).collect()}
    assert got == {"fresh": (False, "warn"), "old": (True, "warn"), "empty": (True, "warn")}


def test_report_covers_raw_tables_staged_models_and_mart(spark, scratch_dir):
    at = cases.G1_AT
    history = [("t1", "Ripio", None, "Criptoya - Cripto", *[1.0] * 9, None, at, at)]
    history += [("t2", "Official Retailer Dollar", None, "BCRA", *[1.0] * 9, at, at, at)]
    tables = {
        "crypto_quotes_raw": cases.crypto(spark, [("ripio", None, 1180.0, at, None), (None, 1270.0, 1250.0, at)]),
        "mep_quotes_raw": cases.mep(spark, [("mep al30 ci", None, at)]),
        "other_quotes_raw": cases.other(spark, [("blue", 1122.0, None, at)]),
        "indicators_raw": spark.createDataFrame([(4, None, None, None, at, at), (1, "S", None, 1.0, None, at)], schemas.INDICATORS_RAW),
        "quote_history": spark.createDataFrame(history, schemas.HISTORY),
        "venue_aliases": cases.seed_lookup(spark),
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
    report = jobs.quality_report(spark, scratch_dir, now=at).where("kind != 'recency'").collect()
    assert len({r["rule_name"] for r in report}) == len(report)
    failed = {(r["table_name"], r["column_name"]): (r["failures"], r["status"]) for r in report if r["failures"]}
    one, two = (1, "error"), (2, "error")
    assert failed == {
        ("crypto_quotes_raw", "exchange_name"): one,
        ("crypto_quotes_raw", "ask_price"): one,
        ("crypto_quotes_raw", "total_ask_price"): one,
        ("crypto_quotes_raw", "updated_at"): one,
        ("other_quotes_raw", "total_bid_price"): one,
        ("indicators_raw", "cd_serie"): one,
        ("indicators_raw", "indicator_description"): two,
        ("indicators_raw", "total_bid_price"): one,
        ("indicators_raw", "updated_at"): one,
        ("stage_crypto", "exchange_name"): one,
        ("stage_crypto", "updated_ars_at"): one,
        ("stage_official", "indicator_description"): one,
        ("quote_history", "indicator_description"): two,
        ("quote_history", "updated_ars_at"): one,
        ("metrics", "indicator_description"): one,
        ("metrics", "updated_ars_at"): one,
    }
    warned = {(r["table_name"], r["column_name"]) for r in report if r["severity"] == "warn"}
    assert warned == {(f"stage_{s}", "source_reference") for s in ("crypto", "mep", "official", "other")} | {
        (f"stage_{s}", "indicator_description") for s in ("crypto", "mep")
    }
