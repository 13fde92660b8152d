"""Brute-force versions of jobs, for comparison in tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from pesoflow import config as C
from pesoflow.functions.expressions import local_date, to_local_time
from pesoflow.operators import staging
from pesoflow.operators.history import extend_history, timestamp_literal


def replay_daily_runs_in_order(
    raw: dict[str, DataFrame], lookup: DataFrame, zone: str = C.LOCAL_ZONE
) -> DataFrame:
    """Literal backfill: one incremental run per local day, in date order.

    Each run sees raw rows extracted (local time) before its processed time, and its
    mark comes from the rows appended by earlier runs (accumulated in a union, which
    suits the small inputs of the tests).
    """
    staged = staging.stage_all(raw, lookup, zone)
    days = [
        r[0]
        for r in staged.select(local_date("extracted_ars_at").alias("d"))
        .distinct()
        .orderBy("d")
        .collect()
    ]
    stored: DataFrame | None = None
    for d in days:
        p = dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1)
        visible = {
            k: v.where(to_local_time("extracted_at", zone) < timestamp_literal(p))
            for k, v in raw.items()
        }
        new = extend_history(visible, lookup, stored, p, zone)
        stored = new if stored is None else stored.unionByName(new)
    return stored
