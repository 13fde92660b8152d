"""Alerts from premiums: unbroken spells above a threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pesoflow.config import MetricsConfig
from pesoflow.functions.expressions import local_date, safe_ratio
from pesoflow.operators.metrics import exclude_official
from pesoflow.operators.relational import join_per_key


def unbroken_runs(polls: DataFrame, keys: Sequence[str], time: str, value: str, over: Column) -> DataFrame:
    """Longest runs of successive rows of one key for which `over` holds.

    `polls` has one row per key and time. Returns the keys, started, last (times of the
    first and last row), ended (time of the key's next row, NULL without one), polls
    (their number) and top (the greatest value).

    Runs are found day by day, so a key with many rows is many tasks. Those that touch
    the start or end of a day, two per key and day at most, are then chained.
    """
    day = "__day"
    dated = polls.select(*keys, F.col(time).alias("__t"), F.col(value).alias("__v"), over.alias("__over")).withColumn(day, local_date("__t"))
    in_day = Window.partitionBy(*keys, day).orderBy("__t")
    marked = dated.select(
        "*",
        F.count_if(~F.col("__over")).over(in_day).alias("__breaks"),
        F.lag("__t").over(in_day).isNull().alias("__first"),
        F.lead("__t").over(in_day).alias("__next"),
    )
    runs = marked.where("__over").groupBy(*keys, day, "__breaks").agg(
        F.min("__t").alias("started"),
        F.max("__t").alias("last"),
        F.max_by("__next", "__t").alias("ended"),
        F.count("*").alias("polls"),
        F.max("__v").alias("top"),
        F.max("__first").alias("__first"),
    )
    # What the key's next day with rows begins with.
    days = dated.groupBy(*keys, day).agg(F.min("__t").alias("__from"), F.min_by("__over", "__t").alias("__starts_over"))
    by_day = Window.partitionBy(*keys).orderBy(day)
    following = days.select(*keys, day, *[F.lead(c).over(by_day).alias(c) for c in ("__from", "__starts_over")])

    inner = runs.where(~F.col("__first") & F.col("ended").isNotNull())
    edges = join_per_key(runs.where(F.col("__first") | F.col("ended").isNull()), following, [*keys, day], calendar_keys=False)
    goes_on = F.col("ended").isNull() & F.coalesce("__starts_over", F.lit(False))
    in_order = Window.partitionBy(*keys).orderBy("started")
    # A run continues the one before it if that one reached the end of its day and the next day starts above.
    chained = edges.withColumn("__new", ~(F.col("__first") & F.coalesce(F.lag(goes_on).over(in_order), F.lit(False))))
    chained = chained.withColumn("__chain", F.count_if("__new").over(in_order))
    merged = chained.groupBy(*keys, "__chain").agg(
        F.min("started").alias("started"),
        F.max("last").alias("last"),
        F.max_by(F.coalesce("ended", "__from"), "started").alias("ended"),
        F.sum("polls").alias("polls"),
        F.max("top").alias("top"),
    )
    columns = [*keys, "started", "last", "ended", "polls", "top"]
    return inner.select(*columns).unionByName(merged.select(*columns))


def gap_alert_episodes(history: DataFrame, cfg: MetricsConfig = MetricsConfig()) -> DataFrame:
    """One row per spell in which an instrument's premium stays above its alert threshold.

    An instrument is a source and a name, which may be NULL. Its rows of one extraction
    time are one poll with their greatest premium; rows without a benchmark are passed over.
    """
    alerts = [
        ("is_high_official_gap", "official_wholesale_dollar", cfg.official_gap_threshold),
        ("is_high_mep_gap", "avg_mep_dollar", cfg.mep_gap_threshold),
    ]
    gaps = F.array(*[
        F.struct(F.lit(alert).alias("alert"), safe_ratio("total_bid_price", benchmark).alias("gap"), F.lit(limit).alias("threshold"))
        for alert, benchmark, limit in alerts
    ])
    keys = ["alert", "source_reference", "exchange_name"]
    rows = exclude_official(history).select("source_reference", "exchange_name", "extracted_ars_at", F.inline(gaps))
    polls = rows.where("gap is not null").groupBy(*keys, "threshold", "extracted_ars_at").agg(F.max("gap").alias("gap"))
    runs = unbroken_runs(polls, keys, "extracted_ars_at", "gap", F.col("gap") > F.col("threshold"))
    return runs.select(
        *keys,
        F.col("started").alias("started_ars_at"),
        F.col("last").alias("last_ars_at"),
        F.col("ended").alias("ended_ars_at"),
        "polls",
        F.col("top").alias("max_gap"),
    )
