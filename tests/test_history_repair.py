"""Repair of a stored history, worked out by hand (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pesoflow.plans import runs
from pesoflow.sources.tables import Warehouse, manifest, publish_table
from tests import cases
from tests.cases import T

P1, REPAIR = T(2024, 9, 12), T(2024, 9, 20)
DAY1, DAY2 = T(2024, 9, 10, 15), T(2024, 9, 11, 15)


def _raw(spark, late=False):
    crypto = [("ripio", 110.0, 100.0, DAY1), ("ripio", 130.0, 120.0, DAY2)]
    mep = [("mep al30 ci", 90.0, DAY2)]
    official = [(5, 50.0, DAY1, DAY1), (5, 60.0, DAY2, DAY2)]
    if late:  # two quotes of the first day that arrive after the second day's run
        crypto.append(("buenbit", 115.0, None, DAY1 + dt.timedelta(hours=1)))
        official.append((5, 70.0, DAY1, DAY1 + dt.timedelta(hours=1)))
        crypto.append(("ripio", 1.0, 1.0, DAY2 + dt.timedelta(days=1)))  # newer than the history
    return {
        "crypto": cases.crypto(spark, crypto),
        "mep": cases.mep(spark, mep),
        "other": cases.empty_raw(spark)["other"],
        "official": cases.indicators(spark, official),
    }


def test_late_quotes_are_added_and_their_day_restated(spark):
    lookup, wh = cases.seed_lookup(spark), Warehouse.fresh(spark, "case-repair")
    first = runs.extend(_raw(spark), lookup, Warehouse.fresh(spark, "case-repair"), P1)
    publish_table(runs.by_day(first), wh.path("quote_history"), [runs.HISTORY_DAY])
    stored = {r.exchange_rate_token for r in first.collect()}
    folders = set(manifest(spark, wh.path("quote_history")).folders)

    runs.repair_history(_raw(spark, late=True), lookup, wh, REPAIR)
    rows = wh.read(spark, "quote_history").collect()
    key = lambda r: (r.extracted_ars_at.day, r.exchange_name, r.processed_ars_at, r.total_bid_price, r.official_wholesale_dollar, r.avg_mep_dollar)
    assert sorted(map(key, rows)) == [
        (10, "Buenbit", REPAIR, 0.0, 60.0, 0.0),
        (10, "Official Wholesale Dollar", P1, 50.0, 60.0, 0.0),
        (10, "Official Wholesale Dollar", REPAIR, 70.0, 60.0, 0.0),
        (10, "Ripio", P1, 100.0, 60.0, 0.0),
        (11, "Official Wholesale Dollar", P1, 60.0, 60.0, 90.0),
        (11, "Ripio", P1, 120.0, 60.0, 90.0),
        (11, "mep al30 ci", P1, 90.0, 60.0, 90.0),
    ]
    assert stored <= {r.exchange_rate_token for r in rows}
    repaired = set(manifest(spark, wh.path("quote_history")).folders)
    assert len(repaired & folders) == 1  # the second day's files stayed

    runs.repair_history(_raw(spark, late=True), lookup, wh, REPAIR)
    assert set(manifest(spark, wh.path("quote_history")).folders) == repaired


def test_empty_history_stays_empty(spark):
    wh = Warehouse.fresh(spark, "case-repair")
    none = spark.createDataFrame([], runs.schemas.HISTORY)
    publish_table(runs.by_day(none), wh.path("quote_history"), [runs.HISTORY_DAY])
    runs.repair_history(_raw(spark), cases.seed_lookup(spark), wh, REPAIR)
    assert wh.read(spark, "quote_history").count() == 0
