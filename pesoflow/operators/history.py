"""The unified quote history: union of staged sources, benchmarks per local day, row token.

Incremental runs append only rows newer than the stored high-water mark and compute
benchmarks over the appended rows alone, so stored rows are never restated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pesoflow import config as C
from pesoflow.functions.expressions import (
    TOKEN_COLUMNS,
    local_date,
    surrogate_key,
    to_local_time,
    utc_date,
    zero_fill,
)
from pesoflow.operators import staging
from pesoflow.operators.relational import join_per_key
from pesoflow.schemas import HISTORY_COLUMNS

_LD = "__local_day"

PRICE_COLUMNS = (
    "bid_price",
    "total_bid_price",
    "ask_price",
    "total_ask_price",
    "avg_total_bid_price",
    "avg_total_ask_price",
)


def timestamp_literal(value: dt.datetime | str | Column) -> Column:
    """A naive timestamp value as an NTZ column (never shifted by the session zone)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def benchmark_aggregates(bid: str = "total_bid_price", avg_bid: str = "avg_total_bid_price"):
    """Per-group official retail, official wholesale and MEP benchmarks (NULL when absent)."""
    name = F.col("exchange_name")
    return [
        F.avg(F.when(name == C.OFFICIAL_RETAILER, F.col(bid))).alias("official_retailer_dollar"),
        F.avg(F.when(name == C.OFFICIAL_WHOLESALE, F.col(bid))).alias("official_wholesale_dollar"),
        F.avg(F.when(name.startswith("mep"), F.col(avg_bid))).alias("avg_mep_dollar"),
    ]


def feeds_benchmark() -> Column:
    """Rows that enter a benchmark: the two official rates and names starting with 'mep'."""
    name = F.col("exchange_name")
    return name.isin(C.OFFICIAL_RETAILER, C.OFFICIAL_WHOLESALE) | name.startswith("mep")


def with_benchmarks(df: DataFrame) -> DataFrame:
    """Put each local date's benchmarks on every row of that date; 0 where there is none."""
    keyed = df.withColumn(_LD, local_date("extracted_ars_at"))
    # Only rows that feed a benchmark enter the aggregate; the filter is pushed into
    # each source's scan, so most crypto rows are dropped before any join.
    stats = keyed.where(feeds_benchmark()).groupBy(_LD).agg(*benchmark_aggregates())
    joined = join_per_key(keyed, stats, [_LD]).drop(_LD)
    return joined.withColumns(
        {
            c: F.coalesce(F.col(c), F.lit(0.0))
            for c in ("official_retailer_dollar", "official_wholesale_dollar", "avg_mep_dollar")
        }
    )


def _filled(staged: DataFrame, processed_at: dt.datetime | str | Column) -> DataFrame:
    """Staged rows with zero-filled prices and the run's time."""
    return staged.select(
        "exchange_name",
        "indicator_description",
        "source_reference",
        *[zero_fill(c).alias(c) for c in PRICE_COLUMNS],
        "updated_ars_at",
        "extracted_ars_at",
        timestamp_literal(processed_at).alias("processed_ars_at"),
    )


def build_history(staged: DataFrame, processed_at: dt.datetime | str | Column) -> DataFrame:
    """History rows from staged rows: zero-filled prices, run time, benchmarks and token."""
    benched = with_benchmarks(_filled(staged, processed_at))
    return benched.withColumn("exchange_rate_token", surrogate_key(TOKEN_COLUMNS)).select(
        *HISTORY_COLUMNS
    )


def missed_rows(staged: DataFrame, history: DataFrame, mark: dt.datetime) -> DataFrame:
    """Staged rows up to the mark that the history lacks: their source, name and time don't occur in it."""
    keys = ("source_reference", "exchange_name", "extracted_ars_at")
    stored = history.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = [staged[k].eqNullSafe(stored[f"__{k}"]) for k in keys]
    return staged.where(F.col("extracted_ars_at") <= timestamp_literal(mark)).join(stored, same, "left_anti")


def restated_days(history: DataFrame, missed: DataFrame, processed_at: dt.datetime | str | Column) -> DataFrame:
    """Whole days of the history with their missed rows and the benchmarks of both together.

    Stored rows keep all other values, their token and run time included.
    """
    added = _filled(missed, processed_at).withColumn("exchange_rate_token", surrogate_key(TOKEN_COLUMNS))
    benchmarks = ("official_retailer_dollar", "official_wholesale_dollar", "avg_mep_dollar")
    return with_benchmarks(history.drop(*benchmarks).unionByName(added)).select(*HISTORY_COLUMNS)


def high_water_mark(existing: DataFrame | None, zone: str = C.LOCAL_ZONE):
    """(M, M as UTC) where M is the greatest stored extracted_ars_at; (None, None) when empty."""
    if existing is None:
        return None, None
    m = F.max("extracted_ars_at")
    row = existing.agg(m.alias("m"), F.convert_timezone(F.lit(zone), F.lit("UTC"), m).alias("u")).first()
    return row["m"], row["u"]


def prune_raw_from(raw: dict[str, DataFrame], utc_day_start: dt.datetime) -> dict[str, DataFrame]:
    """Keep whole UTC days from `utc_day_start` on; the filter reaches the Parquet scan,
    and the partition filter prunes folders of tables partitioned by extracted_date or
    extracted_month."""
    start = timestamp_literal(utc_day_start)
    out = {}
    for k, df in raw.items():
        cond = F.col("extracted_at") >= start
        if "extracted_date" in df.columns:
            cond = cond & (F.col("extracted_date") >= F.lit(utc_day_start.date()))
        if "extracted_month" in df.columns:
            cond = cond & (F.col("extracted_month") >= F.lit(utc_day_start.date().replace(day=1)))
        out[k] = df.where(cond)
    return out


def after_high_water_mark(df: DataFrame, mark, column: str = "extracted_ars_at") -> DataFrame:
    """Rows strictly newer than the mark; every row when there is no mark (first run)."""
    if mark is None:
        return df
    return df.where(F.col(column) > timestamp_literal(mark))


def extend_history(
    raw: dict[str, DataFrame],
    lookup: DataFrame,
    existing: DataFrame | None,
    processed_at: dt.datetime | str | Column,
    zone: str = C.LOCAL_ZONE,
    mark=None,
) -> DataFrame:
    """Rows an incremental run appends: staged rows strictly newer than the stored mark.

    Raw tables are read from the UTC day of the mark on, whole days only, so the
    UTC-day means still see every raw row of their day. Benchmarks are computed over
    the appended rows only. An empty or missing history is a first run.
    """
    m, m_utc = mark if mark is not None else high_water_mark(existing, zone)
    if m is not None:
        day = dt.datetime(m_utc.year, m_utc.month, m_utc.day)
        raw = prune_raw_from(raw, day)
    staged = after_high_water_mark(staging.stage_all(raw, lookup, zone), m)
    return build_history(staged, processed_at)


def next_local_midnight(ts_local: str | Column) -> Column:
    """Local midnight that starts the day after a local timestamp."""
    return F.date_add(local_date(ts_local), 1).cast("timestamp_ntz")


def run_visible_average(zone: str):
    """Mean per UTC date over the rows a daily run for the row's local day could see:
    rows of the same UTC date whose local date is not later than the row's."""

    def averager(df: DataFrame, columns: dict[str, str], ts: str = "extracted_at") -> DataFrame:
        u, ld = "__utc_day", "__run_day"
        keyed = df.withColumn(u, utc_date(ts)).withColumn(ld, local_date(to_local_time(ts, zone)))
        parts = keyed.groupBy(u, ld).agg(
            F.count(F.lit(1)).alias("__n"),
            *[F.sum(zero_fill(src)).alias(f"__s_{name}") for name, src in columns.items()],
        )
        w = Window.partitionBy(u).orderBy(ld).rowsBetween(Window.unboundedPreceding, 0)
        means = [(F.sum(f"__s_{name}").over(w) / F.sum("__n").over(w)).alias(name) for name in columns]
        visible = parts.select(u, ld, *means)
        return join_per_key(keyed, visible, [u, ld]).drop(u, ld)

    return averager


def replay_daily_runs(
    raw: dict[str, DataFrame], lookup: DataFrame, zone: str = C.LOCAL_ZONE
) -> DataFrame:
    """Backfill as one daily incremental run per local day, computed in a single pass.

    The run for local day D has processed time = midnight starting D+1 and sees raw
    rows extracted before it; against the rows of earlier runs its mark is the end of
    D-1, so it appends exactly the staged rows of day D. Their UTC-day means cover
    only the rows of their UTC date visible at that time, and their benchmarks cover
    day D, which is the whole run. This gives the same rows as running the days in
    order without one job per day.
    """
    staged = staging.stage_all(raw, lookup, zone, averager=run_visible_average(zone))
    return build_history(staged, next_local_midnight("extracted_ars_at"))
