"""The metrics mart: spreads, premiums over official and MEP dollars, best quotes and flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pesoflow import config as C
from pesoflow.config import MetricsConfig
from pesoflow.functions.expressions import local_date, safe_ratio
from pesoflow.operators.relational import join_per_key
from pesoflow.schemas import MART_COLUMNS


def exclude_official(df: DataFrame) -> DataFrame:
    """Drop official-rate rows; a NULL source is dropped too."""
    src = F.col("source_reference")
    return df.where(src.isNotNull() & (src != C.SOURCE_OFFICIAL))


def is_top_exchange(names: Sequence[str] = C.TOP_EXCHANGES) -> Column:
    return F.col("exchange_name").isin(*names)


def qualifies_for_best(names: Sequence[str] = C.TOP_EXCHANGES) -> Column:
    """Crypto rows of a top venue set the best bid and ask."""
    return (F.col("source_reference") == C.SOURCE_CRYPTO) & is_top_exchange(names)


def best_quote_aggregates(names: Sequence[str] = C.TOP_EXCHANGES) -> list[Column]:
    q = qualifies_for_best(names)
    return [
        F.max(F.when(q, F.col("total_bid_price"))).alias("max_total_bid_price"),
        F.min(F.when(q, F.col("total_ask_price"))).alias("min_total_ask_price"),
    ]


def arbitrage_columns(threshold: float) -> dict[str, Column]:
    ratio = safe_ratio("max_total_bid_price", "min_total_ask_price")
    return {"arbitrage_ratio": ratio, "is_arbitrage_opportunity": ratio > F.lit(threshold)}


def is_p2p(name: str = "exchange_name") -> Column:
    """Case-sensitive test for 'P2P' in the mapped venue name."""
    return F.col(name).contains("P2P")


def spread(df: DataFrame) -> DataFrame:
    """Fee-inclusive spread: total ask over total bid, minus 1."""
    return df.withColumn("spread", safe_ratio("total_ask_price", "total_bid_price"))


def benchmark_gaps(df: DataFrame) -> DataFrame:
    """Premium of the total bid over the official retail, official wholesale and MEP dollars."""
    return df.withColumns(
        {
            "gap_over_official_retailer_exchange_rate": safe_ratio("total_bid_price", "official_retailer_dollar"),
            "gap_over_official_wholesale_exchange_rate": safe_ratio("total_bid_price", "official_wholesale_dollar"),
            "gap_over_mep_exchange_rate": safe_ratio("total_bid_price", "avg_mep_dollar"),
        }
    )


def arbitrage(df: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Arbitrage ratio of the best bid over the best ask, and its strict flag."""
    return df.withColumns(arbitrage_columns(threshold))


def gap_flags(df: DataFrame, official: float = 0.45, mep: float = 0.03) -> DataFrame:
    """Strict flags on the wholesale and MEP gaps; NULL on a NULL gap."""
    return df.withColumns(
        {
            "is_high_official_gap": F.col("gap_over_official_wholesale_exchange_rate") > F.lit(official),
            "is_high_mep_gap": F.col("gap_over_mep_exchange_rate") > F.lit(mep),
        }
    )


def rate_metrics(history: DataFrame, cfg: MetricsConfig = MetricsConfig()) -> DataFrame:
    """Mart rows: one per non-official history row, with 28 columns.

    Best quotes are a grouped aggregate per `cfg.best_quote_key` joined back, not a
    whole-partition window, so one large run does not end up in one task.
    """
    kept = exclude_official(history)
    key = cfg.best_quote_key
    group_key = "__best_key"
    keyed = kept.withColumn(
        group_key, local_date(key) if key == "extracted_ars_at" else F.col(key)
    )
    best = keyed.groupBy(group_key).agg(*best_quote_aggregates(cfg.top_exchanges))
    joined = join_per_key(keyed, best, [group_key]).drop(group_key)
    out = (
        joined.transform(benchmark_gaps)
        .transform(spread)
        .withColumns(
            {"is_p2p_exchange": is_p2p(), "is_top_cripto_exchanges": is_top_exchange(cfg.top_exchanges)}
        )
        .transform(lambda d: arbitrage(d, cfg.arbitrage_threshold))
        .transform(lambda d: gap_flags(d, cfg.official_gap_threshold, cfg.mep_gap_threshold))
    )
    return out.select(*MART_COLUMNS)


def best_quotes(history: DataFrame, by: str = "processed_ars_at", cfg: MetricsConfig = MetricsConfig()):
    """Best top-venue bid and ask per group of non-official rows, with arbitrage.

    `by` is 'processed_ars_at' (per run) or 'local_date' (per local extraction date).
    """
    kept = exclude_official(history)
    key = local_date("extracted_ars_at").alias("local_date") if by == "local_date" else F.col(by)
    agg = kept.groupBy(key).agg(
        *best_quote_aggregates(cfg.top_exchanges),
        F.count_if(qualifies_for_best(cfg.top_exchanges)).alias("qualifying_rows"),
    )
    return agg.withColumns(arbitrage_columns(cfg.arbitrage_threshold)).select(
        by,
        "max_total_bid_price",
        "min_total_ask_price",
        "arbitrage_ratio",
        "is_arbitrage_opportunity",
        "qualifying_rows",
    )


def lag_in_order(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    suffix: str = "_lagged",
) -> DataFrame:
    """Previous row's values within each partition, in ascending order (NULLs first).

    Rows are windowed per (partition, bucket), where `bucket` is a coarse function of
    the first ordering column, so a hot partition (one venue holding a large share of
    rows) is spread over many tasks. The first row of a bucket takes the last row of
    the previous non-empty bucket, found on a small per-bucket table.
    """
    b = "__bucket"
    keyed = df.withColumn(b, bucket)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    w = Window.partitionBy(*partition_cols, b).orderBy(*order)
    inner = keyed.withColumns(
        {"__rn": F.row_number().over(w), **{f"__lag_{v}": F.lag(v).over(w) for v in values}}
    )
    last = keyed.groupBy(*partition_cols, b).agg(
        F.max_by(F.struct(*values), F.struct(*order_cols)).alias("__last")
    )
    wb = Window.partitionBy(*partition_cols).orderBy(b)
    prev = last.select(*partition_cols, b, F.lag("__last").over(wb).alias("__prev"))
    joined = join_per_key(inner, prev, [*partition_cols, b], calendar_keys=False)
    first = F.col("__rn") == 1
    return joined.withColumns(
        {
            f"{v}{suffix}": F.when(first, F.col("__prev")[v]).otherwise(F.col(f"__lag_{v}"))
            for v in values
        }
    ).drop(b, "__rn", "__prev", *[f"__lag_{v}" for v in values])


def lagged_values(
    df: DataFrame,
    values: Sequence[str],
    key: Sequence[str] = ("source_reference", "exchange_name"),
    order: Sequence[str] = ("extracted_ars_at", "updated_ars_at", "exchange_rate_token"),
) -> DataFrame:
    """`<value>_lagged`: the previous row's value per instrument, ordered NULLs first."""
    return lag_in_order(df, list(key), list(order), list(values), F.date_trunc("HOUR", F.col(order[0])))


def change_flags(df: DataFrame, values: Sequence[str], thresholds: Sequence[float]) -> DataFrame:
    """`change_<value>` relative to its lagged value, and `is_high_change_<value>` above a threshold."""
    out = df.withColumns({f"change_{v}": safe_ratio(v, f"{v}_lagged") for v in values})
    return out.withColumns(
        {f"is_high_change_{v}": F.col(f"change_{v}") > F.lit(t) for v, t in zip(values, thresholds)}
    )


LAGGED_VALUES = (
    "total_bid_price",
    "gap_over_official_wholesale_exchange_rate",
    "gap_over_mep_exchange_rate",
)


def lagged_quote_changes(
    history: DataFrame, thresholds: tuple[float, float, float] = (0.05, 0.05, 0.05)
) -> DataFrame:
    """Previous value and relative change of each instrument's bid and gaps, with alerts."""
    kept = exclude_official(history).withColumns(
        {
            "gap_over_official_wholesale_exchange_rate": safe_ratio(
                "total_bid_price", "official_wholesale_dollar"
            ),
            "gap_over_mep_exchange_rate": safe_ratio("total_bid_price", "avg_mep_dollar"),
        }
    )
    lagged = lagged_values(kept, LAGGED_VALUES)
    changes = [f"change_{v}" for v in LAGGED_VALUES]
    flags = [f"is_high_change_{v}" for v in LAGGED_VALUES]
    return change_flags(lagged, LAGGED_VALUES, thresholds).select(
        "exchange_rate_token",
        "source_reference",
        "exchange_name",
        "extracted_ars_at",
        *[f"{v}_lagged" for v in LAGGED_VALUES],
        *changes,
        *flags,
    )
