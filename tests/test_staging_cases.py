"""Staging cases: names, UTC-day averages and local times on small hand-built rows,
and the lookup's matching rules."""

from __future__ import annotations

import pytest

from pesoflow import schemas
from pesoflow.operators import relational as Rel
from pesoflow.operators import staging as S
from tests import cases
from tests.cases import T

# Two polls of one UTC day, the second after local midnight, and one poll of the next.
NOON, NIGHT, NEXT = T(2023, 5, 3, 12, 0), T(2023, 5, 3, 2, 30), T(2023, 5, 4, 12, 0)


def test_crypto_staging(spark):
    lookup = spark.createDataFrame([("lemon", "Lemon"), ("saldo", "Saldo")], schemas.VENUE_ALIASES)
    raw = cases.crypto(spark, [("lemon", 470.0, 460.0, NOON), ("saldo", 490.0, None, NIGHT), ("lemon", 481.5, 475.5, NEXT)])
    rows = {(r["exchange_name"], r["extracted_ars_at"]): r for r in S.stage_crypto(raw, lookup).collect()}
    assert set(rows) == {("Lemon", T(2023, 5, 3, 9, 0)), ("Saldo", T(2023, 5, 2, 23, 30)), ("Lemon", T(2023, 5, 4, 9, 0))}
    # The missing bid counts as 0 in the mean of the UTC day.
    means = [(r["avg_total_ask_price"], r["avg_total_bid_price"]) for r in rows.values() if r["extracted_ars_at"] < T(2023, 5, 4)]
    assert means == [(480.0, 230.0)] * 2
    assert {r["source_reference"] for r in rows.values()} == {"Criptoya - Cripto"}


def test_means_with_values_beyond_decimals(spark):
    nan = float("nan")
    raw = cases.crypto(spark, [("a", nan, 1e27, NOON), ("b", 1.0, 1.0, NOON), ("c", 3.0, 1.0, NOON), ("a", 1.0, 1.0, NEXT)])
    rows = S.stage_crypto(raw, spark.createDataFrame([], schemas.VENUE_ALIASES)).collect()
    means = {r["extracted_ars_at"].day: (r["avg_total_ask_price"], r["avg_total_bid_price"]) for r in rows}
    assert means[3] == (pytest.approx(nan, nan_ok=True), pytest.approx(1e27 / 3)) and means[4] == (1.0, 1.0)


def test_mep_staging(spark):
    raw = cases.mep(spark, [("mep gd30 ci", 431.0, NOON), ("mep al30 ci", 425.5, NIGHT), ("mep al30 24 hs", 440.25, NEXT)])
    rows = S.stage_mep(raw).collect()
    assert {(r["exchange_name"], r["avg_total_bid_price"]) for r in rows} == {
        ("mep gd30 ci", 428.25), ("mep al30 ci", 428.25), ("mep al30 24 hs", 440.25)
    }
    assert "  " not in rows[0]["indicator_description"] and "\t" not in rows[0]["indicator_description"]


def test_official_staging(spark):
    raw = cases.indicators(spark, [(4, 233.5, T(2023, 5, 2), NOON), (5, 223.1, T(2023, 5, 3), NOON), (27, 7.8, T(2023, 5, 3), NOON)])
    rows = {r["exchange_name"]: r["updated_ars_at"] for r in S.stage_official(raw).collect()}
    assert rows == {"Official Retailer Dollar": T(2023, 5, 1, 21, 0), "Official Wholesale Dollar": T(2023, 5, 2, 21, 0)}


def test_other_staging_and_unknown_names(spark):
    raw = cases.other(spark, [("ahorro", 385.5, 221.0, NOON), ("blue", 471.0, 467.0, NIGHT), ("soja", None, None, NEXT), ("Blue", 2.0, 1.0, NEXT)])
    rows = {r["exchange_name"]: r for r in S.stage_other(raw).collect()}
    assert set(rows) == {"Saving", "Black", "soja", "Blue"}
    assert [rows[n]["indicator_description"] for n in ("soja", "Blue")] == ["soja", "Blue"]
    assert (rows["Saving"]["avg_total_ask_price"], rows["Black"]["avg_total_bid_price"]) == (428.25, 344.0)
    assert (rows["soja"]["total_ask_price"], rows["soja"]["total_bid_price"]) == (0.0, 0.0)


@pytest.mark.parametrize("strict,expected", [(False, ["Alpha", None, "C", "Zed", None]), (True, ["Alpha", None, None, None, None])])
def test_lookup_rules(spark, strict, expected):
    lookup = spark.createDataFrame([("a", "Alpha"), ("b", "none"), ("C", "Gamma")], schemas.VENUE_ALIASES)
    df = spark.createDataFrame([(0, "A"), (1, "b"), (2, "C"), (3, "Zed"), (4, None)], "i int, name string")
    out = Rel.map_values(df, "name", lookup, unmatched_to_null=strict)
    assert [r["name"] for r in out.orderBy("i").collect()] == expected
