"""Staging: clean each raw source into the common quote shape.

Each staged row carries the mean of its source's zero-filled prices over its UTC
extraction date. The mean is computed as a grouped aggregate and joined back, so a
large day never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow import config as C
from pesoflow.functions.expressions import to_local_time, utc_date, zero_fill
from pesoflow.operators.relational import join_per_key, map_values, union_sources

STAGED_COLUMNS = [
    "exchange_name",
    "indicator_description",
    "source_reference",
    "ask_price",
    "total_ask_price",
    "bid_price",
    "total_bid_price",
    "avg_total_bid_price",
    "avg_total_ask_price",
    "updated_ars_at",
    "extracted_ars_at",
]

_DAY = "__utc_day"


def daily_average(df: DataFrame, columns: dict[str, str], ts: str = "extracted_at") -> DataFrame:
    """Add, per row, the mean of each zero-filled column over the row's UTC date of `ts`.

    `columns` maps an output name to the input column averaged.
    """
    keyed = df.withColumn(_DAY, utc_date(ts))
    stats = keyed.groupBy(_DAY).agg(
        *[F.avg(zero_fill(src)).alias(name) for name, src in columns.items()]
    )
    return join_per_key(keyed, stats, [_DAY]).drop(_DAY)


def tag_source(df: DataFrame, source: str, description: str | None = None) -> DataFrame:
    """Add the constant source label and, when given, the constant description."""
    cols = {"source_reference": F.lit(source)}
    if description is not None:
        cols["indicator_description"] = F.lit(description)
    return df.withColumns(cols)


def _local_times(zone: str):
    return [
        to_local_time("updated_at", zone).alias("updated_ars_at"),
        to_local_time("extracted_at", zone).alias("extracted_ars_at"),
    ]


def stage_crypto(
    raw: DataFrame, lookup: DataFrame, zone: str = C.LOCAL_ZONE, averager=None
) -> DataFrame:
    """Crypto venues: mapped names, zero-filled prices, UTC-day means, local times."""
    mapped = map_values(raw, "exchange_name", lookup)
    avgs = (averager or daily_average)(
        mapped, {"avg_total_bid_price": "total_bid_price", "avg_total_ask_price": "total_ask_price"}
    )
    return avgs.select(
        F.col("exchange_name"),
        F.lit(C.CRYPTO_DESCRIPTION).alias("indicator_description"),
        F.lit(C.SOURCE_CRYPTO).alias("source_reference"),
        zero_fill("ask_price").alias("ask_price"),
        zero_fill("total_ask_price").alias("total_ask_price"),
        zero_fill("bid_price").alias("bid_price"),
        zero_fill("total_bid_price").alias("total_bid_price"),
        "avg_total_bid_price",
        "avg_total_ask_price",
        *_local_times(zone),
    )


def stage_mep(raw: DataFrame, zone: str = C.LOCAL_ZONE, averager=None) -> DataFrame:
    """Bond-implied quotes: bid side only, UTC-day mean, fixed description."""
    avgs = (averager or daily_average)(raw, {"avg_total_bid_price": "total_bid_price"})
    return avgs.select(
        F.col("mep_name").alias("exchange_name"),
        F.lit(C.MEP_DESCRIPTION).alias("indicator_description"),
        F.lit(C.SOURCE_MEP).alias("source_reference"),
        zero_fill("total_bid_price").alias("total_bid_price"),
        "avg_total_bid_price",
        *_local_times(zone),
    )


def select_official(raw: DataFrame) -> DataFrame:
    """Keep the official retail (4) and wholesale (5) dollar indicators, named."""
    ids = list(C.OFFICIAL_INDICATORS)
    name = F.when(F.col("indicator_id") == ids[0], C.OFFICIAL_INDICATORS[ids[0]]).when(
        F.col("indicator_id") == ids[1], C.OFFICIAL_INDICATORS[ids[1]]
    )
    return raw.where(F.col("indicator_id").isin(*ids)).withColumn("__official_name", name)


def stage_official(raw: DataFrame, zone: str = C.LOCAL_ZONE, averager=None) -> DataFrame:
    """Official rates: other indicators dropped before averaging; the API's description kept."""
    kept = select_official(raw)
    avgs = (averager or daily_average)(kept, {"avg_total_bid_price": "total_bid_price"})
    return avgs.select(
        F.col("__official_name").alias("exchange_name"),
        F.col("indicator_description"),
        F.lit(C.SOURCE_OFFICIAL).alias("source_reference"),
        zero_fill("total_bid_price").alias("total_bid_price"),
        "avg_total_bid_price",
        *_local_times(zone),
    )


def label_other(name_col: str = "exchange_name", labels=C.OTHER_LABELS):
    """Case-sensitive recode of the raw name and its description, both read from the raw name."""
    raw = F.col(name_col)
    name = None
    desc = None
    for key, (display, text) in labels.items():
        name = (F.when(raw == key, display) if name is None else name.when(raw == key, display))
        desc = (F.when(raw == key, text) if desc is None else desc.when(raw == key, text))
    return name.otherwise(raw), desc.otherwise(raw)


def stage_other(raw: DataFrame, zone: str = C.LOCAL_ZONE, averager=None) -> DataFrame:
    """Savings, tourist and informal rates: labelled, zero-filled, UTC-day means."""
    avgs = (averager or daily_average)(
        raw, {"avg_total_bid_price": "total_bid_price", "avg_total_ask_price": "total_ask_price"}
    )
    name, desc = label_other()
    # One select: the description must read the raw name, not the recoded one.
    return avgs.select(
        name.alias("exchange_name"),
        desc.alias("indicator_description"),
        F.lit(C.SOURCE_OTHER).alias("source_reference"),
        zero_fill("total_bid_price").alias("total_bid_price"),
        zero_fill("total_ask_price").alias("total_ask_price"),
        "avg_total_bid_price",
        "avg_total_ask_price",
        *_local_times(zone),
    )


def union_staged(
    crypto: DataFrame, mep: DataFrame, official: DataFrame, other: DataFrame
) -> DataFrame:
    """The four staged sources stacked by column name, missing columns NULL."""
    return union_sources(crypto, mep, official, other, columns=STAGED_COLUMNS)


def stage_all(
    raw: dict[str, DataFrame], lookup: DataFrame, zone: str = C.LOCAL_ZONE, averager=None
) -> DataFrame:
    """Stage and stack all four raw tables (keys: crypto, mep, official, other)."""
    return union_staged(
        stage_crypto(raw["crypto"], lookup, zone, averager),
        stage_mep(raw["mep"], zone, averager),
        stage_official(raw["official"], zone, averager),
        stage_other(raw["other"], zone, averager),
    )


def daily_source_averages(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows and mean zero-filled bid and ask per source and UTC extraction date."""

    def agg(df: DataFrame, source: str, ask: bool) -> DataFrame:
        return df.groupBy(utc_date("extracted_at").alias("extracted_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(zero_fill("total_bid_price")).alias("avg_total_bid_price"),
            (F.avg(zero_fill("total_ask_price")) if ask else F.lit(None).cast("double")).alias(
                "avg_total_ask_price"
            ),
        ).select(F.lit(source).alias("source_reference"), "*")

    return union_sources(
        agg(raw["crypto"], C.SOURCE_CRYPTO, True),
        agg(raw["mep"], C.SOURCE_MEP, False),
        agg(select_official(raw["official"]), C.SOURCE_OFFICIAL, False),
        agg(raw["other"], C.SOURCE_OTHER, True),
    )
