"""Rates last known and alert episodes, worked out by hand (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pesoflow import schemas
from pesoflow.operators.alerts import gap_alert_episodes
from pesoflow.operators.as_of import premium_over_last_known_rates
from tests import cases
from tests.cases import T


def test_rates_hold_until_the_next_one(spark):
    at = lambda hour, minute=0, day=1: T(2024, 5, day, hour, minute)
    quotes = [at(1), at(3), at(3, 30), at(5, 59), at(9, day=20)]
    raw = {
        "crypto": cases.crypto(spark, [("ripio", None, 200.0, t) for t in quotes] + [("ripio", None, None, at(4))]),
        "official": cases.indicators(spark, [(5, 100.0, at(0), at(3)), (5, 300.0, at(0), at(3)), (5, 0.0, at(0), at(4)), (4, 9.0, at(0), at(4)), (5, 50.0, at(0), at(6))]),
        "mep": cases.mep(spark, [("mep al30 ci", 160.0, at(2)), ("mep gd30 ci", None, at(3, 10)), ("mep gd30 ci", 80.0, at(3, 20))]),
        "other": cases.other(spark, [("Blue", 1.0, 1.0, at(1)), ("blue", 0.0, 250.0, at(23, day=2))]),
    }
    columns = ("official_wholesale", "mep_dollar", "black_dollar", "gap_over_wholesale")
    found = lambda raw: {r.extracted_at: tuple(r[c] for c in columns) for r in premium_over_last_known_rates(raw).collect()}
    expected = {
        at(1): (None, None, None, None),
        at(3): (200.0, 160.0, None, 0.0),
        at(3, 30): (200.0, 80.0, None, 0.0),
        at(4): (200.0, 80.0, None, None),
        at(5, 59): (200.0, 80.0, None, 0.0),
        at(9, day=20): (50.0, 80.0, 250.0, 3.0),
    }
    assert found(raw) == expected
    later = cases.indicators(spark, [(5, 7.0, at(0), at(9, 1, day=20))])
    assert found(raw | {"official": raw["official"].unionByName(later)}) == expected


def _history(spark, rows):
    """rows: (source, name, time, bid); both benchmarks are 100."""
    names = schemas.HISTORY.fieldNames()
    full = [dict.fromkeys(names, None) | {"source_reference": s, "exchange_name": n, "extracted_ars_at": t, "total_bid_price": b, "official_wholesale_dollar": 100.0, "avg_mep_dollar": 0.0} for s, n, t, b in rows]
    return spark.createDataFrame([tuple(r[c] for c in names) for r in full], schemas.HISTORY)


def test_a_spell_over_several_days_is_one_alert(spark):
    start = T(2024, 5, 1, 20)
    at = lambda k: start + dt.timedelta(hours=6 * k)
    high, low = 150.0, 140.0
    prices = [high, high, high, high, high, high, high, low, high, low, low, high, high]
    rows = [("S", None, at(k), p) for k, p in enumerate(prices)] + [("S", None, at(1), low), ("S", "x", at(2), low), ("BCRA", "y", at(2), high), (None, "z", at(2), high)]
    rows += [("S", "gaps", at(k), high) for k in (0, 9, 40)]  # whole days without a poll between
    got = {(r.exchange_name, r.started_ars_at, r.last_ars_at, r.ended_ars_at, r.polls) for r in gap_alert_episodes(_history(spark, rows)).collect()}
    assert got == {
        (None, at(0), at(6), at(7), 7),
        (None, at(8), at(8), at(9), 1),
        (None, at(11), at(12), None, 2),
        ("gaps", at(0), at(40), None, 3),
    }
