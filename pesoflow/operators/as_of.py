"""Values last known at a time: an as-of join of many rows with sparse, dated values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pesoflow import config as C
from pesoflow.functions.expressions import safe_ratio


def hour_number(ts: str) -> Column:
    """Whole hours since 1970 of a naive timestamp."""
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def with_last_known(rows: DataFrame, known: DataFrame, columns: Sequence[str], time: str = "extracted_at") -> DataFrame:
    """Add to each row the newest values that are not later than its time, however old.

    `known` has one row per time, with NULL in a column that got no value then; each of
    `columns` is carried on by itself. Rows without a time or an earlier value get NULL.

    Time is cut into hours. Only one value per column and hour is carried from hour to
    hour, on a table with a row per hour. Each hour's values then hold from one time to
    the next, and rows meet them through a join on the hour, so no task gets a whole
    source and Spark can split an hour that holds many rows.
    """
    hour, since, until = "__hour", "__since", "__until"
    dated = known.where(F.col(time).isNotNull()).select(hour_number(time).alias(hour), F.col(time).alias(since), *columns)
    newest = dated.groupBy(hour).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(since))).alias(c) for c in columns])
    hours = rows.select(hour_number(time).alias(hour)).where(F.col(hour).isNotNull()).distinct()
    earlier = Window.orderBy(hour).rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.join(newest, hour, "full").select(
        hour, F.lit(None).cast("timestamp_ntz").alias(since), *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in columns]
    )
    in_hour = Window.partitionBy(hour).orderBy(F.asc_nulls_first(since))
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    spans = carried.unionByName(dated).select(
        hour, since, F.lead(since).over(in_hour).alias(until), *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns]
    )
    left = rows.drop(*columns).withColumn(hour, hour_number(time))
    at = left[time]
    holds = (spans[since].isNull() | (at >= spans[since])) & (spans[until].isNull() | (at < spans[until]))
    joined = left.join(spans, (left[hour] == spans[hour]) & holds, "left")
    return joined.select(*[left[f"`{c}`"] for c in left.columns if c != hour], *[spans[c] for c in columns])


def published_rates(raw: dict[str, DataFrame]) -> DataFrame:
    """Mean official wholesale, bond-implied and informal bid of each poll time.

    A NULL or zero price was not published.
    """
    wholesale = next(i for i, name in C.OFFICIAL_INDICATORS.items() if name == C.OFFICIAL_WHOLESALE)
    sources = {
        "official_wholesale": raw["official"].where(F.col("indicator_id") == wholesale),
        "mep_dollar": raw["mep"],
        "black_dollar": raw["other"].where(F.col("exchange_name") == "blue"),
    }
    prices = None
    for name, df in sources.items():
        one = df.where("total_bid_price <> 0").select("extracted_at", F.lit(name).alias("rate"), "total_bid_price")
        prices = one if prices is None else prices.unionByName(one)
    mean = lambda name: F.avg(F.when(F.col("rate") == name, F.col("total_bid_price"))).alias(name)
    return prices.groupBy("extracted_at").agg(*map(mean, sources))


def premium_over_last_known_rates(raw: dict[str, DataFrame]) -> DataFrame:
    """Every crypto quote with its premium over the three dollars last known when it was polled.

    Unlike the benchmarks of a day, these rates never change when later polls arrive.
    """
    rates = {"wholesale": "official_wholesale", "mep": "mep_dollar", "black": "black_dollar"}
    quotes = raw["crypto"].select("exchange_name", "total_bid_price", "extracted_at")
    priced = with_last_known(quotes, published_rates(raw), list(rates.values()))
    return priced.select(
        "exchange_name",
        "extracted_at",
        "total_bid_price",
        *rates.values(),
        *[safe_ratio("total_bid_price", rate).alias(f"gap_over_{name}") for name, rate in rates.items()],
    )
