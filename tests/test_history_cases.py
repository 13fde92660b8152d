"""Hand-derived cases for the history and the mart: one full run, incremental against
full refresh, the UTC and local day boundary, and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pesoflow.operators import history as H
from pesoflow.operators import metrics as M
from pesoflow.operators import quality as Q
from pesoflow.operators import staging as S
from pesoflow.plans import runs
from pesoflow.sources.tables import Warehouse
from tests import cases
from tests.brute_force import replay_daily_runs_in_order
from tests.cases import T

P1 = T(2024, 9, 12, 0, 0, 0)
P2 = T(2024, 9, 13, 0, 0, 0)


def _by_name(df):
    return {r["exchange_name"]: r for r in df.collect()}


def test_one_full_run(spark):
    raw = cases.g1_raw(spark)
    hist = H.build_history(S.stage_all(raw, cases.seed_lookup(spark)), P1)
    assert hist.count() == 9
    official = hist.where(F.col("source_reference") == "BCRA").collect()
    assert {r["avg_total_bid_price"] for r in official} == {900.0}
    assert {r["updated_ars_at"] for r in official} == {T(2024, 9, 10, 21, 0, 0)}
    crypto = hist.where(F.col("source_reference") == "Criptoya - Cripto").collect()
    assert {r["avg_total_bid_price"] for r in crypto} == {932.5}
    assert {r["avg_total_ask_price"] for r in crypto} == {1250.0}

    mart = _by_name(M.rate_metrics(hist))
    assert len(mart) == 7
    expected = {
        # name: (spread, retail gap, wholesale gap, mep gap, high official, high mep, top, p2p)
        "Buenbit": (0.016, 0.25, 0.5625, 0.041667, True, True, True, False),
        "Ripio": (0.016949, 0.18, 0.475, -0.016667, True, False, True, False),
        "Binance P2P": (0.007692, 0.3, 0.625, 0.083333, True, True, False, True),
        "NewVenue": (None, -1.0, -1.0, -1.0, False, False, False, False),
        "mep al30 ci": (-1.0, 0.19, 0.4875, -0.008333, True, False, False, False),
        "mep gd30 ci": (-1.0, 0.21, 0.5125, 0.008333, True, False, False, False),
        "Black": (0.02, 0.1, 0.375, -0.083333, False, False, False, False),
    }
    for name, (spread, gr, gw, gm, hi_off, hi_mep, top, p2p) in expected.items():
        r = mart[name]
        got = (
            r["spread"],
            r["gap_over_official_retailer_exchange_rate"],
            r["gap_over_official_wholesale_exchange_rate"],
            r["gap_over_mep_exchange_rate"],
        )
        for g, w in zip(got, (spread, gr, gw, gm)):
            assert (g is None and w is None) or round(g, 6) == pytest.approx(w), (name, got)
        assert (r["is_high_official_gap"], r["is_high_mep_gap"]) == (hi_off, hi_mep), name
        assert (r["is_top_cripto_exchanges"], r["is_p2p_exchange"]) == (top, p2p), name
        assert (r["official_retailer_dollar"], r["official_wholesale_dollar"], r["avg_mep_dollar"]) == (
            1000.0,
            800.0,
            1200.0,
        )
        assert (r["max_total_bid_price"], r["min_total_ask_price"]) == (1250.0, 1200.0)
        assert round(r["arbitrage_ratio"], 6) == pytest.approx(0.041667)
        assert r["is_arbitrage_opportunity"] is True


def test_incremental_against_full_refresh(spark):
    lookup = cases.seed_lookup(spark)
    raw1 = cases.g1_raw(spark)
    wh = Warehouse.fresh(spark, "case-g2")
    runs.extend(raw1, lookup, wh, P1)
    late = cases.mep(spark, [("mep al30 ci", 1260.0, T(2024, 9, 12, 2, 0, 0))])
    raw2 = dict(raw1, mep=raw1["mep"].unionByName(late))
    appended = runs.extend(raw2, lookup, wh, P2).collect()
    assert len(appended) == 1
    a = appended[0]
    assert (a["avg_total_bid_price"], a["avg_mep_dollar"]) == (1220.0, 1220.0)
    assert (a["official_retailer_dollar"], a["official_wholesale_dollar"]) == (0.0, 0.0)
    history = wh.read(spark, "quote_history")
    assert history.count() == 10
    old = history.where(F.col("processed_ars_at") == P1).collect()
    assert {r["avg_mep_dollar"] for r in old} == {1200.0}
    new_mart = M.rate_metrics(history).where(F.col("processed_ars_at") == P2).first()
    assert new_mart["gap_over_official_wholesale_exchange_rate"] is None
    assert new_mart["arbitrage_ratio"] is None

    full = H.build_history(S.stage_all(raw2, lookup), P2).collect()
    assert len(full) == 10
    assert {(r["official_retailer_dollar"], r["official_wholesale_dollar"], r["avg_mep_dollar"]) for r in full} == {
        (1000.0, 800.0, 1220.0)
    }

    # A row extracted at or before the mark is never appended by a later run.
    too_late = cases.mep(spark, [("mep gd30 ci", 1300.0, T(2024, 9, 12, 2, 0, 0))])
    raw3 = dict(raw2, mep=raw2["mep"].unionByName(too_late))
    assert runs.extend(raw3, lookup, wh, T(2024, 9, 14)).count() == 0
    # Law: a second run with a later time and no new rows appends nothing.
    assert runs.extend(raw2, lookup, wh, T(2024, 9, 15)).count() == 0


def test_day_boundary(spark):
    rows = [
        ("mep al30 ci", 1200.0, T(2024, 9, 11, 23, 0, 0)),
        ("mep al30 ci", 1230.0, T(2024, 9, 12, 1, 0, 0)),
        ("mep al30 ci", 1270.0, T(2024, 9, 12, 4, 0, 0)),
    ]
    raw = dict(cases.empty_raw(spark), mep=cases.mep(spark, rows))
    hist = H.build_history(S.stage_all(raw, cases.seed_lookup(spark)), P2)
    got = sorted(
        (r["extracted_ars_at"], r["avg_total_bid_price"], r["avg_mep_dollar"]) for r in hist.collect()
    )
    assert [(g[1], g[2]) for g in got] == [(1200.0, 1225.0), (1250.0, 1225.0), (1250.0, 1250.0)]


def test_zero_ask_voids_arbitrage(spark):
    raw = cases.g1_raw(spark, ripio_ask=None)
    mart = M.rate_metrics(H.build_history(S.stage_all(raw, cases.seed_lookup(spark)), P1)).collect()
    assert {r["min_total_ask_price"] for r in mart} == {0.0}
    assert {r["arbitrage_ratio"] for r in mart} == {None}
    assert {r["is_arbitrage_opportunity"] for r in mart} == {None}


def test_repeated_row_shares_token(spark):
    raw = cases.g1_raw(spark, buenbit_twice=True)
    hist = H.build_history(S.stage_all(raw, cases.seed_lookup(spark)), P1)
    assert hist.count() == 10
    assert Q.repeated_values(hist, "exchange_rate_token").count() == 1


def test_tokens_are_md5_and_distinguish_rows(spark):
    raw = cases.g1_raw(spark)
    hist = H.build_history(S.stage_all(raw, cases.seed_lookup(spark)), P1)
    tokens = [r["exchange_rate_token"] for r in hist.collect()]
    assert all(len(t) == 32 and all(ch in "0123456789abcdef" for ch in t) for t in tokens)
    assert len(set(tokens)) == len(tokens)


def test_token_separator_is_unambiguous(spark):
    from pesoflow.functions.expressions import surrogate_key

    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), (None, "x"), ("\\N", "x")], "p string, q string")
    toks = [r[0] for r in df.select(surrogate_key([("p", "string"), ("q", "string")])).collect()]
    assert len(set(toks)) == 4


def test_empty_history_is_first_run(spark):
    lookup = cases.seed_lookup(spark)
    wh = Warehouse.fresh(spark, "case-empty")
    from pesoflow import schemas
    from pesoflow.sources.tables import publish_table

    publish_table(spark.createDataFrame([], schemas.HISTORY), wh.path("quote_history"))
    assert runs.extend(cases.g1_raw(spark), lookup, wh, P1).count() == 9


def test_replay_single_pass_equals_runs_in_order(spark):
    """The one-pass backfill gives exactly the rows of running the days in order."""
    lookup = cases.seed_lookup(spark)
    ext = [
        T(2024, 9, 10, 12, 0, 0),
        T(2024, 9, 11, 1, 30, 0),  # local 2024-09-10
        T(2024, 9, 11, 15, 0, 0),
        T(2024, 9, 12, 2, 59, 59),  # local 2024-09-11
        T(2024, 9, 12, 3, 0, 0),
        T(2024, 9, 13, 0, 10, 0),
    ]
    raw = {
        "crypto": cases.crypto(
            spark,
            [("buenbit", 100.0 + i, 90.0 + i, e) for i, e in enumerate(ext)]
            + [("ripio", None, 80.0 + i, e) for i, e in enumerate(ext[::2])],
        ),
        "mep": cases.mep(spark, [("mep al30 ci", 70.0 + 2 * i, e) for i, e in enumerate(ext)]),
        "other": cases.other(spark, [("blue", 60.0 + i, 50.0 + i, e) for i, e in enumerate(ext[1:])]),
        "official": cases.indicators(
            spark,
            [(4, 40.0 + i, T(2024, 9, 10), e) for i, e in enumerate(ext)]
            + [(5, 30.0 + i, T(2024, 9, 10), e) for i, e in enumerate(ext[:3])],
        ),
    }
    fast = H.replay_daily_runs(raw, lookup)
    slow = replay_daily_runs_in_order(raw, lookup)
    cols = fast.columns
    def key(r):
        return tuple(str(r[c]) for c in cols)

    f = sorted(fast.collect(), key=key)
    s = sorted(slow.select(*cols).collect(), key=key)
    assert len(f) == len(s) == raw["crypto"].count() + 6 + 5 + 9
    for a, b in zip(f, s):
        for c in cols:
            if isinstance(a[c], float):
                assert a[c] == pytest.approx(b[c]), c
            else:
                assert a[c] == b[c], c
