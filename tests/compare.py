"""Result comparison for tests: multisets of rows, doubles within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-7, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, (bool,)) or isinstance(b, (bool,)):
        return bool(a) == bool(b)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duckdb(sql: str, folder: str, names: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for n in names:
        con.execute(f"create view {n} as select * from read_parquet('{folder}/{n}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same_rows(got: tuple, want: tuple, label: str = "") -> None:
    gcols, grows = got
    wcols, wrows = want
    assert list(gcols) == list(wcols), f"{label}: columns {gcols} != {wcols}"
    assert len(grows) == len(wrows), f"{label}: {len(grows)} rows, expected {len(wrows)}"
    gs, ws = sorted(grows, key=_key), sorted(wrows, key=_key)
    bad = [(g, w) for g, w in zip(gs, ws) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[0]}"
