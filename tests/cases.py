"""Small hand-built inputs for the case tests (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pesoflow import schemas

T = dt.datetime

def seed_lookup(spark):
    """The venues that the cases quote."""
    rows = [("buenbit", "Buenbit"), ("ripio", "Ripio"), ("binancep2p", "Binance P2P")]
    return spark.createDataFrame(rows, schemas.VENUE_ALIASES)


def crypto(spark, rows):
    """rows: (name, total_ask, total_bid, extracted_at[, updated_at])."""
    out = []
    for r in rows:
        name, ask, bid, ext = r[:4]
        upd = r[4] if len(r) > 4 else ext
        out.append((name, ask, ask, bid, bid, upd, ext))
    return spark.createDataFrame(out, schemas.CRYPTO_RAW)


def mep(spark, rows):
    """rows: (name, price, extracted_at)."""
    return spark.createDataFrame([(n, p, e, e) for n, p, e in rows], schemas.MEP_RAW)


def other(spark, rows):
    """rows: (name, total_ask, total_bid, extracted_at)."""
    return spark.createDataFrame([(n, a, b, e, e) for n, a, b, e in rows], schemas.OTHER_RAW)


def indicators(spark, rows):
    """rows: (id, value, value_date, extracted_at)."""
    return spark.createDataFrame(
        [(i, f"S-{i}", f"indicator {i}", v, d, e) for i, v, d, e in rows], schemas.INDICATORS_RAW
    )


G1_AT = T(2024, 9, 12, 1, 0, 0)


def g1_raw(spark, ripio_ask=1200.0, buenbit_twice=False):
    c = [
        ("buenbit", 1270.0, 1250.0, G1_AT),
        ("ripio", ripio_ask, 1180.0, G1_AT),
        ("binancep2p", 1310.0, 1300.0, G1_AT),
        ("NewVenue", 1220.0, None, G1_AT),
    ]
    if buenbit_twice:
        c.append(("buenbit", 1270.0, 1250.0, G1_AT))
    return {
        "crypto": crypto(spark, c),
        "mep": mep(spark, [("mep al30 ci", 1190.0, G1_AT), ("mep gd30 ci", 1210.0, G1_AT)]),
        "other": other(spark, [("blue", 1122.0, 1100.0, G1_AT)]),
        "official": indicators(
            spark,
            [
                (1, 27000.0, T(2024, 9, 11), G1_AT),
                (4, 1000.0, T(2024, 9, 11), G1_AT),
                (5, 800.0, T(2024, 9, 11), G1_AT),
            ],
        ),
    }


def empty_raw(spark):
    return {
        "crypto": spark.createDataFrame([], schemas.CRYPTO_RAW),
        "mep": spark.createDataFrame([], schemas.MEP_RAW),
        "other": spark.createDataFrame([], schemas.OTHER_RAW),
        "official": spark.createDataFrame([], schemas.INDICATORS_RAW),
    }
