"""Approximate jobs stay within their stated error against exact computations."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pesoflow.operators import staging as S
from pesoflow.plans import jobs
from tests.conftest import data_dir


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_daily_bid_quantiles(spark):
    folder = data_dir("sf0.01")
    got = {r["extracted_date"]: r for r in jobs.approx_daily_bid_quantiles(spark, folder).collect()}
    raw = jobs._read(spark, folder, "crypto_quotes_raw")
    staged = S.stage_crypto(raw, jobs._lookup(spark, folder)).withColumn(
        "d", F.to_date(F.convert_timezone(F.lit("America/Argentina/Buenos_Aires"), F.lit("UTC"), "extracted_ars_at"))
    )
    per_day = {
        r["d"]: r["v"] for r in staged.groupBy("d").agg(F.collect_list("total_bid_price").alias("v")).collect()
    }
    assert set(got) == set(per_day)
    for d, values in per_day.items():
        r = got[d]
        assert r["rows"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p90"], 0.9), d


def test_gap_quantiles(spark):
    folder = data_dir("sf0.01")
    got = {(r["source_reference"], r["exchange_name"]): r for r in jobs.approx_gap_quantiles_by_instrument(spark, folder).collect()}
    h = jobs._history(spark, folder)
    kept = h.where((F.col("source_reference") != "BCRA") & (F.col("official_wholesale_dollar") != 0))
    g = kept.select("source_reference", "exchange_name", (F.col("total_bid_price") / F.col("official_wholesale_dollar") - 1).alias("g"))
    groups = {(r[0], r[1]): r[2] for r in g.groupBy("source_reference", "exchange_name").agg(F.collect_list("g")).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        r = got[k]
        assert r["n"] == len(values)
        for q, c in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(values, r[c], q), (k, c)


def test_venue_quote_age_by_day(spark):
    folder = data_dir("odd")
    got = {(r["local_date"], r["exchange_name"]): r for r in jobs.venue_quote_age_by_day(spark, folder).collect()}
    from pesoflow.operators import reports as R

    m = R.mapped_quotes(jobs._read(spark, folder, "crypto_quotes_raw"), jobs._lookup(spark, folder)).where(
        F.col("mapped_name").isNotNull()
    )
    local = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit("America/Argentina/Buenos_Aires"), "extracted_at"))
    age = F.unix_timestamp("extracted_at") - F.unix_timestamp("updated_at")
    groups = m.groupBy(local.alias("d"), "mapped_name").agg(
        F.count("*").alias("rows"), F.collect_list(age).alias("ages"), F.count_if(F.col("updated_at").isNull()).alias("u")
    ).collect()
    assert len(got) == len(groups)
    for g in groups:
        r = got[(g["d"], g["mapped_name"])]
        ages = [float(a) for a in g["ages"]]
        assert (r["rows"], r["undated_rows"]) == (g["rows"], g["u"])
        assert r["stale_rows"] == g["u"] + sum(1 for a in ages if a > 1800)
        if ages:
            assert r["max_age_seconds"] == max(ages)
            assert _rank_ok(ages, float(r["median_age_seconds"]), 0.5)
        else:
            assert r["median_age_seconds"] is None
