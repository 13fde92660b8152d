"""Payload flattening, acceptance rules, the status report and frame decoding.

The payloads below are made up for the tests, modelled on the API responses.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pesoflow import schemas
from pesoflow.plans import runs
from pesoflow.sources.tables import Warehouse, read_table

T = dt.datetime
EXT = T(2024, 9, 14, 19, 0, 0)

USDT = {"fiwind": {"ask": 871.25, "totalAsk": 884.5, "bid": 866.75, "totalBid": 853.5, "time": 1711978205}}

USD = {
    "mayorista": {"price": 858.0, "timestamp": 1711990600, "variation": 0.1},
    "oficial": {"price": 878.5, "timestamp": 1711990600, "variation": 0.2},
    "ahorro": {"ask": 1401.6, "bid": 838.25, "timestamp": 1711990921, "variation": 0.3},
    "tarjeta": {"price": 1401.6, "timestamp": 1711990921, "variation": 0.1},
    "blue": {"ask": 1015, "bid": 985, "timestamp": 1711990688},
    "cripto": {"usdt": {"ask": 1300.0, "bid": 1290.0, "timestamp": 1711990600}},
    "ccl": {"al30": {"ci": {"price": 1250.0, "timestamp": 1711912347, "variation": 0.5}}},
    "mep": {
        "al30": {
            "ci": {"price": 1003.42, "timestamp": 1711912347, "variation": 0.1},
            "24hs": {"price": 1006.9, "timestamp": 1711915871, "variation": 0.1},
        },
        "gd30": {
            "ci": {"price": 1001.08, "timestamp": 1711912399, "variation": 0.2},
            "24hs": {"price": 1004.63, "timestamp": 1711915871, "variation": 0.2},
        },
        "bpo27": {"ci": {"price": 1300.0, "timestamp": 1711912347}},
        "letras": {"name": "S31O4", "ci": {"price": 1210.0, "timestamp": 1711912347}},
    },
}

BCRA = {"status": 200, "results": [{"idVariable": 5, "cdSerie": "7.2.1", "descripcion": "Wholesale rate", "fecha": "2024-03-27", "valor": 858.25}]}


def snaps(spark, rows):
    """rows: (snapshot_id, api_name, payload text[, landed_at])."""
    out = []
    for r in rows:
        sid, api, payload = r[:3]
        landed = r[3] if len(r) > 3 else EXT + dt.timedelta(minutes=sid)
        out.append((sid, api, payload, EXT, landed))
    return spark.createDataFrame(out, schemas.SNAPSHOTS)


def test_ingest_is_idempotent(spark):
    s = snaps(spark, [(1, "usdt", json.dumps(USDT)), (2, "usdt", "{oops"), (1, "usdt", json.dumps(USDT))])
    wh = Warehouse.fresh(spark, "case-ingest")
    runs.ingest(s, wh, ("crypto",))
    runs.ingest(s, wh, ("crypto",))
    assert runs.read_ingested(spark, wh, "crypto").count() == 1
    q = read_table(spark, wh.path("quarantine")).collect()
    assert [(r["snapshot_id"], r["reason"]) for r in q] == [(2, "malformed")]
