"""Analytic reports over the raw tables, the quote history and the mart.

All are grouped aggregates (partial aggregation before the shuffle). Where a report
needs a per-group value on each row, the small aggregate is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pesoflow import config as C
from pesoflow import schemas
from pesoflow.functions.expressions import local_date, safe_ratio, to_local_time, utc_date, zero_fill
from pesoflow.operators.history import benchmark_aggregates
from pesoflow.operators.metrics import exclude_official
from pesoflow.operators.payloads import is_object
from pesoflow.operators.relational import (
    join_per_key,
    lookup_match,
    map_values,
)
from pesoflow.operators.staging import select_official



def _local_day():
    return local_date("extracted_ars_at").alias("local_date")


def map_venue_names(raw: DataFrame, lookup: DataFrame, strict: bool = False) -> DataFrame:
    """Distinct raw venue names with their rows and mapped display name."""
    names = raw.groupBy(F.col("exchange_name").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows"))
    mapped = map_values(
        names.withColumn("mapped_name", F.col("raw_name")), "mapped_name", lookup, unmatched_to_null=strict
    )
    return mapped.select("raw_name", "mapped_name", "rows")


def unmapped_venue_names(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw names whose lowercase matches no lookup key, with rows and first/last extraction."""
    names = raw.groupBy("exchange_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )
    keys = lookup.select(F.col("exchange_name_original").alias("__k"))
    return names.join(keys, lookup_match(names["exchange_name"], keys["__k"]), "left_anti")


def unused_venue_aliases(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lookup rows whose key equals the lowercase of no raw venue name."""
    lowered = raw.select(F.lower("exchange_name").alias("__lowered")).distinct()
    return lookup.join(lowered, lookup["exchange_name_original"] == lowered["__lowered"], "left_anti")


def mapped_quotes(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw crypto rows with mapped_name as a new column."""
    return map_values(raw.withColumn("mapped_name", F.col("exchange_name")), "mapped_name", lookup)


def latest_quote_per_venue(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Most recent raw quote of each mapped venue (greatest extraction, update, bid, ask)."""
    m = mapped_quotes(raw, lookup).where(F.col("mapped_name").isNotNull())
    order = F.struct("extracted_at", "updated_at", "total_bid_price", "total_ask_price")
    values = F.struct("ask_price", "total_ask_price", "bid_price", "total_bid_price", "updated_at", "extracted_at")
    return (
        m.groupBy(F.col("mapped_name").alias("exchange_name"))
        .agg(F.max_by(values, order).alias("q"))
        .select("exchange_name", "q.*")
    )


def venue_spread_stats(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per mapped venue: rows, quoted, missing, crossed quotes and mean fee-inclusive spread."""
    m = mapped_quotes(raw, lookup)
    ask, bid = F.col("total_ask_price"), F.col("total_bid_price")
    quoted = ask.isNotNull() & bid.isNotNull() & (bid > 0)
    return m.groupBy("mapped_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(quoted).alias("quoted"),
        F.count_if(ask.isNull() | bid.isNull()).alias("missing"),
        F.count_if(quoted & (ask < bid)).alias("crossed"),
        F.avg(F.when(quoted, ask / bid - 1)).alias("avg_spread"),
    )


def venue_daily_bid_range(raw: DataFrame, lookup: DataFrame, zone: str = C.LOCAL_ZONE) -> DataFrame:
    """Per local date and venue: rows, opening, closing, lowest and highest total bid."""
    m = mapped_quotes(raw, lookup).where(
        F.col("mapped_name").isNotNull() & F.col("total_bid_price").isNotNull()
    )
    bid = F.col("total_bid_price")
    return m.groupBy(
        local_date(to_local_time("extracted_at", zone)).alias("local_date"),
        F.col("mapped_name").alias("exchange_name"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by(bid, F.struct(F.col("extracted_at"), -bid)).alias("open_bid"),
        F.max_by(bid, F.struct(F.col("extracted_at"), bid)).alias("close_bid"),
        F.min(bid).alias("low_bid"),
        F.max(bid).alias("high_bid"),
    )


def venue_poll_coverage(raw: DataFrame) -> DataFrame:
    """Monthly share of polls (distinct extraction times) in which each raw name answered."""
    month = F.trunc(F.col("extracted_at").cast("date"), "month").alias("month")
    polls = raw.select(month, "exchange_name", "extracted_at").distinct()
    answered = polls.groupBy("month", "exchange_name").agg(F.count(F.lit(1)).alias("polls_answered"))
    totals = polls.select("month", "extracted_at").distinct().groupBy("month").agg(
        F.count(F.lit(1)).alias("polls_total")
    )
    out = join_per_key(answered, totals, ["month"])
    return out.withColumn("coverage", F.col("polls_answered") / F.col("polls_total"))


def stale_quotes(raw: DataFrame, max_age_seconds: int = 1800) -> DataFrame:
    """Quotes already older than `max_age_seconds` when polled, or without update time."""
    age = F.unix_timestamp("extracted_at") - F.unix_timestamp("updated_at")
    cutoff = F.timestamp_add("SECOND", F.lit(-max_age_seconds), F.col("extracted_at"))
    return raw.where(F.col("updated_at").isNull() | (F.col("updated_at") < cutoff)).select(
        "exchange_name", "updated_at", "extracted_at", age.cast("long").alias("age_seconds")
    )


def indicator_daily_series(raw: DataFrame) -> DataFrame:
    """Last polled value of each indicator per UTC value date, with the day's poll count."""
    order = F.struct("extracted_at", "total_bid_price", "indicator_description", "cd_serie")
    values = F.struct("cd_serie", "indicator_description", "total_bid_price", "extracted_at")
    return (
        raw.where(F.col("updated_at").isNotNull())
        .groupBy("indicator_id", utc_date("updated_at").alias("value_date"))
        .agg(F.max_by(values, order).alias("v"), F.count(F.lit(1)).alias("polls"))
        .select("indicator_id", "value_date", "v.*", "polls")
    )


def indicator_daily_changes(series: DataFrame) -> DataFrame:
    """Day-over-day change on the clean daily series (one row per indicator and date).

    The series holds one row per indicator and value date, so its size is bounded by
    indicators x days whatever the poll volume; a window per indicator is cheap here.
    """
    w = Window.partitionBy("indicator_id").orderBy("value_date")
    prev_v = F.lag("total_bid_price").over(w)
    prev_d = F.lag("value_date").over(w)
    return (
        series.select("indicator_id", "value_date", "total_bid_price", prev_v.alias("previous_value"), prev_d.alias("__pd"))
        .withColumns(
            {
                "change": F.col("total_bid_price") - F.col("previous_value"),
                "rel_change": safe_ratio("total_bid_price", "previous_value"),
                "gap_days": F.datediff("value_date", "__pd").cast("int"),
            }
        )
        .drop("__pd")
    )


def official_benchmarks_by_day(raw: DataFrame, zone: str = C.LOCAL_ZONE) -> DataFrame:
    """Official retail and wholesale benchmarks per local extraction date."""
    kept = select_official(raw)
    return kept.groupBy(local_date(to_local_time("extracted_at", zone)).alias("local_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.avg(F.when(F.col("indicator_id") == 4, zero_fill("total_bid_price"))), F.lit(0.0)).alias(
            "official_retailer_dollar"
        ),
        F.coalesce(F.avg(F.when(F.col("indicator_id") == 5, zero_fill("total_bid_price"))), F.lit(0.0)).alias(
            "official_wholesale_dollar"
        ),
    )


def mep_benchmark_by_day(staged_mep: DataFrame) -> DataFrame:
    """MEP benchmark per local date: the row-weighted mean of the UTC-day means."""
    return staged_mep.groupBy(_local_day()).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("avg_total_bid_price").alias("avg_mep_dollar")
    )


def distinct_official_names(raw: DataFrame) -> DataFrame:
    """Official-rate names present in the data, their rows, and the benchmark column they feed."""
    kept = select_official(raw)
    return kept.groupBy(F.col("__official_name").alias("exchange_name")).agg(
        F.count(F.lit(1)).alias("rows")
    ).withColumn("slug", F.regexp_replace(F.lower("exchange_name"), " ", "_"))


def benchmark_restatement_check(history: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Stored rows whose benchmarks differ from a rebuild over all stored rows of their local date."""
    keyed = history.withColumn("local_date", local_date("extracted_ars_at"))
    stats = keyed.groupBy("local_date").agg(
        *[
            a.alias(n)
            for a, n in zip(
                benchmark_aggregates(), ("restated_retailer", "restated_wholesale", "restated_mep")
            )
        ]
    )
    joined = join_per_key(keyed, stats, ["local_date"]).withColumns(
        {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("restated_retailer", "restated_wholesale", "restated_mep")}
    )

    def differs(stored: str, restated: str):
        a, b = F.col(stored), F.col(restated)
        return F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))

    bad = (
        differs("official_retailer_dollar", "restated_retailer")
        | differs("official_wholesale_dollar", "restated_wholesale")
        | differs("avg_mep_dollar", "restated_mep")
    )
    return joined.where(bad).select(
        "exchange_rate_token",
        "local_date",
        "official_retailer_dollar",
        "official_wholesale_dollar",
        "avg_mep_dollar",
        "restated_retailer",
        "restated_wholesale",
        "restated_mep",
    )


def days_missing_benchmarks(history: DataFrame) -> DataFrame:
    """Local dates with rows lacking an official or MEP benchmark (0 or NULL)."""

    def missing(c: str):
        return F.col(c).isNull() | (F.col(c) == 0)

    return (
        history.groupBy(_local_day())
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(missing("official_retailer_dollar")).alias("no_retailer"),
            F.count_if(missing("official_wholesale_dollar")).alias("no_wholesale"),
            F.count_if(missing("avg_mep_dollar")).alias("no_mep"),
        )
        .where((F.col("no_retailer") > 0) | (F.col("no_wholesale") > 0) | (F.col("no_mep") > 0))
    )


def history_run_summary(history: DataFrame) -> DataFrame:
    """Per run and source: rows, extraction window, zero bids and rows with a repeated token."""
    per_token = history.groupBy("processed_ars_at", "source_reference", "exchange_rate_token").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("extracted_ars_at").alias("__first"),
        F.max("extracted_ars_at").alias("__last"),
        F.count_if(F.col("total_bid_price") == 0).alias("__zero"),
    )
    n = F.col("__n")
    # A NULL token groups with other NULL tokens; those rows are repeats of one another too.
    return per_token.groupBy("processed_ars_at", "source_reference").agg(
        F.sum(n).cast("long").alias("rows"),
        F.min("__first").alias("first_extracted_ars_at"),
        F.max("__last").alias("last_extracted_ars_at"),
        F.sum("__zero").cast("long").alias("zero_bid_rows"),
        F.sum(F.when(n > 1, n).otherwise(0)).cast("long").alias("repeated_token_rows"),
    )


def incremental_dropped_rows(staged: DataFrame, mark) -> DataFrame:
    """Per source: staged rows, rows at or before the mark (skipped), rows equal to it."""
    e = F.col("extracted_ars_at")
    if mark is None:
        skipped = F.lit(False)
        equal = F.lit(False)
    else:
        m = F.lit(mark.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        skipped = e <= m
        equal = e == m
    return staged.groupBy("source_reference").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(skipped).alias("skipped_rows"),
        F.count_if(equal).alias("equal_to_mark"),
        F.max(F.when(skipped, e)).alias("newest_skipped"),
    )


def premium_daily_summary(history: DataFrame) -> DataFrame:
    """Daily premium of each free-market instrument over the wholesale and MEP dollars."""
    kept = exclude_official(history)
    g_w = safe_ratio("total_bid_price", "official_wholesale_dollar")
    g_m = safe_ratio("total_bid_price", "avg_mep_dollar")
    return kept.groupBy(_local_day(), "source_reference", "exchange_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("total_bid_price").alias("avg_total_bid_price"),
        F.avg(g_w).alias("avg_gap_over_wholesale"),
        F.max(g_w).alias("max_gap_over_wholesale"),
        F.avg(g_m).alias("avg_gap_over_mep"),
    )


def daily_dollar_board(history: DataFrame) -> DataFrame:
    """Daily informal, bond-implied and crypto bids against the official wholesale rate."""
    src, name, bid = F.col("source_reference"), F.col("exchange_name"), F.col("total_bid_price")
    agg = history.groupBy(_local_day()).agg(
        F.avg(F.when((name == "Black") & (src == C.SOURCE_OTHER), bid)).alias("black_bid"),
        F.avg(F.when(src == C.SOURCE_MEP, bid)).alias("mep_bid"),
        F.avg(F.when(src == C.SOURCE_CRYPTO, bid)).alias("crypto_bid"),
        F.avg(F.when((name == C.OFFICIAL_WHOLESALE) & (src == C.SOURCE_OFFICIAL), bid)).alias(
            "official_wholesale"
        ),
    )
    return agg.withColumns(
        {
            "black_gap": safe_ratio("black_bid", "official_wholesale"),
            "mep_gap": safe_ratio("mep_bid", "official_wholesale"),
            "crypto_gap": safe_ratio("crypto_bid", "official_wholesale"),
        }
    )


FLAGS = ("is_high_official_gap", "is_high_mep_gap", "is_arbitrage_opportunity")


def flag_counts_by_day(mart: DataFrame, flags: Sequence[str] = FLAGS) -> DataFrame:
    """Daily counts of true, false and NULL values of each alert flag."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in flags:
        c = F.col(f)
        aggs += [
            F.count_if(c).alias(f"{f}_true"),
            F.count_if(~c).alias(f"{f}_false"),
            F.count_if(c.isNull()).alias(f"{f}_null"),
        ]
    return mart.groupBy(_local_day()).agg(*aggs)


def high_gap_alerts(mart: DataFrame) -> DataFrame:
    """Mart rows whose wholesale or MEP premium crosses its threshold."""
    hit = F.coalesce(F.col("is_high_official_gap"), F.lit(False)) | F.coalesce(
        F.col("is_high_mep_gap"), F.lit(False)
    )
    return mart.where(hit).select(
        "exchange_rate_token",
        "exchange_name",
        "source_reference",
        "extracted_ars_at",
        "processed_ars_at",
        "total_bid_price",
        "gap_over_official_wholesale_exchange_rate",
        "gap_over_mep_exchange_rate",
        "is_high_official_gap",
        "is_high_mep_gap",
    )


def approx_daily_bid_quantiles(staged_crypto: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of staged crypto total bids per UTC day."""
    # extracted_ars_at is local; the UTC day is recovered from the raw column upstream.
    return staged_crypto.groupBy("extracted_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("total_bid_price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("total_bid_price", 0.9, accuracy).alias("p90"),
    )


def approx_distinct_venues_by_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct raw venue names per UTC month."""
    return raw.groupBy(F.trunc(F.col("extracted_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("exchange_name", rsd).alias("distinct_names"),
    )


def approx_gap_quantiles_by_instrument(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each instrument's wholesale premium."""
    kept = exclude_official(history).where(
        F.col("official_wholesale_dollar").isNotNull() & (F.col("official_wholesale_dollar") != 0)
    )
    g = F.col("total_bid_price") / F.col("official_wholesale_dollar") - 1
    return (
        kept.where(g.isNotNull())
        .groupBy("source_reference", "exchange_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(g, 0.05, accuracy).alias("p05"),
            F.percentile_approx(g, 0.5, accuracy).alias("p50"),
            F.percentile_approx(g, 0.95, accuracy).alias("p95"),
        )
    )


def best_quote_venues(history: DataFrame, cfg=None) -> DataFrame:
    """Per processing run, the top venue quoting the best bid and the one quoting the best
    ask (ties: the alphabetically first name), so an arbitrage signal names the venues."""
    from pesoflow.config import MetricsConfig
    from pesoflow.operators.metrics import arbitrage_columns, qualifies_for_best

    cfg = cfg or MetricsConfig()
    q = qualifies_for_best(cfg.top_exchanges)
    bid, ask, name = F.col("total_bid_price"), F.col("total_ask_price"), F.col("exchange_name")
    kept = exclude_official(history)
    agg = kept.groupBy("processed_ars_at").agg(
        F.min_by(F.when(q & bid.isNotNull(), name), F.when(q & bid.isNotNull(), F.struct(-bid, name))).alias(
            "best_bid_venue"
        ),
        F.max(F.when(q, bid)).alias("max_total_bid_price"),
        F.min_by(F.when(q & ask.isNotNull(), name), F.when(q & ask.isNotNull(), F.struct(ask, name))).alias(
            "best_ask_venue"
        ),
        F.min(F.when(q, ask)).alias("min_total_ask_price"),
    )
    return agg.withColumns(arbitrage_columns(cfg.arbitrage_threshold))


def mep_settlement_spread_by_day(raw_mep: DataFrame, zone: str = C.LOCAL_ZONE) -> DataFrame:
    """Per local date and bond: mean immediate (ci) and next-day (24 hs) bond-implied
    prices and the next-day premium over immediate settlement. Zero or missing prices
    mean no quote and are left out."""
    name = F.col("mep_name")
    priced = raw_mep.where(
        name.isin(*[n for _, _, n in C.MEP_PATHS]) & (F.col("total_bid_price") > 0)
    )
    bond = F.split(name, " ").getItem(1)
    ci = name.endswith(" ci")
    price = F.col("total_bid_price")
    out = priced.groupBy(
        local_date(to_local_time("extracted_at", zone)).alias("local_date"), bond.alias("bond")
    ).agg(
        F.count_if(ci).alias("ci_rows"),
        F.avg(F.when(ci, price)).alias("ci_avg_price"),
        F.count_if(~ci).alias("next_day_rows"),
        F.avg(F.when(~ci, price)).alias("next_day_avg_price"),
    )
    return out.withColumn("settlement_premium", safe_ratio("next_day_avg_price", "ci_avg_price"))


def venue_quote_age_by_day(
    raw: DataFrame, lookup: DataFrame, max_age_seconds: int = 1800, accuracy: int = 10000, zone: str = C.LOCAL_ZONE
) -> DataFrame:
    """Per local date and mapped venue: how old quotes were when polled. The median is
    approximate (bounded memory per group), the maximum and the counts are exact."""
    m = mapped_quotes(raw, lookup).where(F.col("mapped_name").isNotNull())
    age = (F.unix_timestamp("extracted_at") - F.unix_timestamp("updated_at")).cast("long")
    return m.groupBy(
        local_date(to_local_time("extracted_at", zone)).alias("local_date"),
        F.col("mapped_name").alias("exchange_name"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("updated_at").isNull()).alias("undated_rows"),
        F.percentile_approx(age, 0.5, accuracy).alias("median_age_seconds"),
        F.max(age).alias("max_age_seconds"),
        F.count_if(F.col("updated_at").isNull() | (age > max_age_seconds)).alias("stale_rows"),
    )


def official_rate_crosscheck(indicators: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Mean official retail and wholesale dollar per local date, from two sources.

    The central bank's indicators are set against the prices that the dollar payloads carry
    for the same rates. A date with prices from one source alone appears too.
    """
    retail, wholesale = C.OFFICIAL_INDICATORS
    price = lambda i: F.when(F.col("indicator_id") == i, F.col("total_bid_price"))
    bank = indicators.select("extracted_at", price(retail).alias("bank_retail"), price(wholesale).alias("bank_wholesale"))
    document = F.when(is_object(F.col("payload")), F.from_json("payload", schemas.OFFICIAL_PAYLOAD))
    prices = snapshots.where(F.col("api_name") == "usd").select("snapshot_id", "landed_at", "extracted_at", document.alias("d"))
    # Only dates and prices are moved to find each snapshot's first copy, not payloads.
    first = F.min_by(F.struct("extracted_at", F.col("d.oficial.price").alias("payload_retail"), F.col("d.mayorista.price").alias("payload_wholesale")), "landed_at")
    payloads = prices.groupBy("snapshot_id").agg(first.alias("f")).select("f.*")
    names = ["bank_retail", "payload_retail", "bank_wholesale", "payload_wholesale"]
    both = bank.unionByName(payloads, allowMissingColumns=True).where(F.coalesce(*names).isNotNull())
    days = both.groupBy(F.to_date(to_local_time("extracted_at")).alias("local_date")).agg(*[F.avg(c).alias(c) for c in names])
    return days.select(
        "local_date",
        "bank_retail",
        "payload_retail",
        safe_ratio("bank_retail", "payload_retail").alias("retail_gap"),
        "bank_wholesale",
        "payload_wholesale",
        safe_ratio("bank_wholesale", "payload_wholesale").alias("wholesale_gap"),
    )
