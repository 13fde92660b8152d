"""Job entry points: each takes a Spark session and a folder of landed tables
(``<name>.parquet``) and returns the job's result as a DataFrame.

Jobs that publish tables write them into a fresh warehouse folder under the shared
root (see `Warehouse.fresh`) and return what they read back from it, so a result
always reflects the stored table. Run times default to the local midnight after the
newest raw extraction, which makes results reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow import config as C
from pesoflow import schemas
from pesoflow.functions.expressions import utc_date
from pesoflow.operators import history as H
from pesoflow.operators import metrics as M
from pesoflow.operators import payloads as P
from pesoflow.operators import quality as Q
from pesoflow.operators import reports as R
from pesoflow.operators import staging as S
from pesoflow.operators.alerts import gap_alert_episodes as _gap_alert_episodes
from pesoflow.operators.as_of import premium_over_last_known_rates as _premium_over_last_known_rates
from pesoflow.plans import runs
from pesoflow.sources.landing import store_failures, store_failures_by_rule
from pesoflow.sources.tables import SnapshotFolder, Warehouse, publish_table, read_table


def _folder(tables_dir: str) -> SnapshotFolder:
    return SnapshotFolder(tables_dir)


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _folder(tables_dir).read(spark, "venue_aliases")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _folder(tables_dir).read(spark, "quote_history")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return _folder(tables_dir).read(spark, name)


# ---- staging ---------------------------------------------------------------------------


def stage_crypto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged crypto quotes, also published as the temporary view ``stage_crypto``."""
    df = S.stage_crypto(_read(spark, tables_dir, "crypto_quotes_raw"), _lookup(spark, tables_dir))
    df.createOrReplaceTempView("stage_crypto")
    return spark.table("stage_crypto")


def stage_mep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged bond-implied quotes: zero-filled bid, UTC-day mean, fixed description, local times."""
    return S.stage_mep(_read(spark, tables_dir, "mep_quotes_raw"))


def stage_official(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged official retail and wholesale rates (indicators 4 and 5), zero-filled, with UTC-day means."""
    return S.stage_official(_read(spark, tables_dir, "indicators_raw"))


def stage_other(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged savings, tourist and informal quotes: labelled, zero-filled, UTC-day means."""
    return S.stage_other(_read(spark, tables_dir, "other_quotes_raw"))


def union_staged_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four staged sources stacked by column name, missing columns NULL."""
    return S.stage_all(runs.read_raw(spark, tables_dir), _lookup(spark, tables_dir))


def daily_source_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean zero-filled bid and ask per source and UTC extraction date."""
    return S.daily_source_averages(runs.read_raw(spark, tables_dir))


# ---- lookup ----------------------------------------------------------------------------


def load_venue_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the venue lookup (no NULLs, no repeated values) and publish it."""
    wh = Warehouse.fresh(spark, "load_venue_aliases")
    return runs.load_lookup(_lookup(spark, tables_dir), wh)


def map_venue_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw venue name with its rows and display name; unmatched names kept."""
    return R.map_venue_names(_read(spark, tables_dir, "crypto_quotes_raw"), _lookup(spark, tables_dir))


def map_venue_names_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw venue name with its rows and display name; unmatched names NULL."""
    return R.map_venue_names(
        _read(spark, tables_dir, "crypto_quotes_raw"), _lookup(spark, tables_dir), strict=True
    )


def unmapped_venue_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw venue names the lookup does not match, to keep the lookup up to date."""
    return R.unmapped_venue_names(_read(spark, tables_dir, "crypto_quotes_raw"), _lookup(spark, tables_dir))


def unused_venue_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup entries that no raw venue name matches."""
    return R.unused_venue_aliases(_read(spark, tables_dir, "crypto_quotes_raw"), _lookup(spark, tables_dir))


# ---- history ---------------------------------------------------------------------------


def build_quote_history(spark: SparkSession, tables_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Full rebuild of the history, replacing the warehouse's history table."""
    raw = runs.read_raw(spark, tables_dir)
    wh = Warehouse.fresh(spark, "build_quote_history")
    p = processed_at or runs.default_processed_at(raw)
    publish_table(H.build_history(S.stage_all(raw, _lookup(spark, tables_dir)), p), wh.path("quote_history"))
    return wh.read(spark, "quote_history")


def extend_quote_history(spark: SparkSession, tables_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Incremental run against the stored history; returns the appended rows."""
    wh = Warehouse.fresh(spark, "extend_quote_history")
    raw, lookup = runs.read_raw(spark, tables_dir), _lookup(spark, tables_dir)
    return runs.extend(raw, lookup, wh, processed_at, before=_history(spark, tables_dir))


def repair_quote_history(spark: SparkSession, tables_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Add the late quotes that incremental runs skipped and restate the benchmarks of their days.

    The landed history is first laid out by day; the repair then replaces single days."""
    wh = Warehouse.fresh(spark, "repair_quote_history")
    publish_table(runs.by_day(_history(spark, tables_dir)), wh.path("quote_history"), [runs.HISTORY_DAY])
    runs.repair_history(runs.read_raw(spark, tables_dir), _lookup(spark, tables_dir), wh, processed_at)
    return wh.read(spark, "quote_history")


def replay_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill from an empty history as one daily run per local day, appended to the history."""
    wh = Warehouse.fresh(spark, "replay_daily_runs")
    rows = H.replay_daily_runs(runs.read_raw(spark, tables_dir), _lookup(spark, tables_dir))
    publish_table(rows, wh.path("quote_history"), partition_by=None)
    return wh.read(spark, "quote_history")


def daily_elt_run(spark: SparkSession, tables_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """The daily run: extend the stored history incrementally, rebuild the mart, check and warn."""
    wh = Warehouse.fresh(spark, "daily_elt_run")
    raw, lookup = runs.read_raw(spark, tables_dir), _lookup(spark, tables_dir)
    return runs.daily_elt_run(raw, lookup, wh, processed_at, before=_history(spark, tables_dir))


def full_refresh_run(spark: SparkSession, tables_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Full refresh: rebuild the whole history from the raw tables in one run, then the mart."""
    wh = Warehouse.fresh(spark, "full_refresh_run")
    return runs.full_refresh(runs.read_raw(spark, tables_dir), _lookup(spark, tables_dir), wh, processed_at)


def payloads_to_metrics(spark: SparkSession, tables_dir: str, processed_at: dt.datetime | None = None) -> DataFrame:
    """Landed snapshots to the mart: quarantine rejects, flatten, build the history and the mart."""
    wh = Warehouse.fresh(spark, "payloads_to_metrics")
    lookup = runs.load_lookup(_lookup(spark, tables_dir), wh)
    return runs.payloads_to_metrics(_read(spark, tables_dir, "snapshots"), lookup, wh, processed_at)


def incremental_dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, staged rows an incremental run would skip as not newer than the stored mark."""
    mark, _ = H.high_water_mark(_history(spark, tables_dir))
    staged = S.stage_all(runs.read_raw(spark, tables_dir), _lookup(spark, tables_dir))
    return R.incremental_dropped_rows(staged, mark)


def history_token_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History tokens found on more than one row (the uniqueness check)."""
    return Q.repeated_values(_history(spark, tables_dir), "exchange_rate_token")


def dedupe_quote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct history rows, replacing the warehouse history atomically."""
    wh = Warehouse.fresh(spark, "dedupe_quote_history")
    publish_table(_history(spark, tables_dir).distinct(), wh.path("quote_history"))
    return wh.read(spark, "quote_history")


def official_benchmarks_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official retail and wholesale benchmarks per local extraction date."""
    return R.official_benchmarks_by_day(_read(spark, tables_dir, "indicators_raw"))


def mep_benchmark_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MEP benchmark per local date: row-weighted mean of the UTC-day means."""
    return R.mep_benchmark_by_day(S.stage_mep(_read(spark, tables_dir, "mep_quotes_raw")))


def distinct_official_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official-rate names present in the data and the benchmark column each feeds."""
    return R.distinct_official_names(_read(spark, tables_dir, "indicators_raw"))


def benchmark_restatement_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history rows whose benchmarks differ from a rebuild over the same rows."""
    return R.benchmark_restatement_check(_history(spark, tables_dir))


def days_missing_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local dates with history rows lacking an official or MEP benchmark."""
    return R.days_missing_benchmarks(_history(spark, tables_dir))


def history_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and source: rows, extraction window, zero bids and repeated-token rows."""
    return R.history_run_summary(_history(spark, tables_dir))


# ---- mart ------------------------------------------------------------------------------


def refresh_rate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the mart from the stored history, then check tokens and not-null columns."""
    wh = Warehouse.fresh(spark, "refresh_rate_metrics")
    history = _history(spark, tables_dir)
    mart = runs.publish_mart(history, wh)
    runs.post_build_checks(history, mart, wh)
    return mart


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rate_metrics(_history(spark, tables_dir))


def best_quotes_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best top-venue crypto bid and ask per processing run, with arbitrage ratio and flag."""
    return M.best_quotes(_history(spark, tables_dir), "processed_ars_at")


def best_quotes_by_local_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best top-venue crypto bid and ask per local date, comparing quotes of one day."""
    return M.best_quotes(_history(spark, tables_dir), "local_date")


def lagged_quote_changes(
    spark: SparkSession, tables_dir: str, thresholds: tuple[float, float, float] = (0.05, 0.05, 0.05)
) -> DataFrame:
    """Previous value and relative change of each instrument's bid and gaps, with alert flags."""
    return M.lagged_quote_changes(_history(spark, tables_dir), thresholds)


def flag_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of true, false and NULL alert flags in the mart."""
    return R.flag_counts_by_day(_mart(spark, tables_dir))


def premium_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily premium of each free-market instrument over the wholesale and MEP dollars."""
    return R.premium_daily_summary(_history(spark, tables_dir))


def high_gap_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows, published as a table for the notifier."""
    wh = Warehouse.fresh(spark, "high_gap_alerts")
    publish_table(R.high_gap_alerts(_mart(spark, tables_dir)), wh.path("high_gap_alerts"))
    return read_table(spark, wh.path("high_gap_alerts"))


def gap_alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unbroken spell in which an instrument's premium stays above its alert threshold."""
    return _gap_alert_episodes(_history(spark, tables_dir))


def premium_over_last_known_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crypto quote's premium over the official, bond-implied and informal dollars last known."""
    return _premium_over_last_known_rates(runs.read_raw(spark, tables_dir))


def daily_dollar_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily informal, bond-implied and crypto bids against the official wholesale rate."""
    return R.daily_dollar_board(_history(spark, tables_dir))


def approx_gap_quantiles_by_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each instrument's wholesale premium."""
    return R.approx_gap_quantiles_by_instrument(_history(spark, tables_dir))


# ---- raw-table reports -----------------------------------------------------------------


def venue_spread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapped venue: rows, quoted, missing and crossed quotes, mean fee-inclusive spread."""
    return R.venue_spread_stats(_read(spark, tables_dir, "crypto_quotes_raw"), _lookup(spark, tables_dir))


def latest_quote_per_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent raw quote of each mapped venue (the current board)."""
    return R.latest_quote_per_venue(_read(spark, tables_dir, "crypto_quotes_raw"), _lookup(spark, tables_dir))


def venue_daily_bid_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date and venue: opening, closing, lowest and highest total bid."""
    return R.venue_daily_bid_range(_read(spark, tables_dir, "crypto_quotes_raw"), _lookup(spark, tables_dir))


def venue_poll_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of polls in which each raw venue name answered."""
    return R.venue_poll_coverage(_read(spark, tables_dir, "crypto_quotes_raw"))


def stale_quotes(spark: SparkSession, tables_dir: str, max_age_seconds: int = 1800) -> DataFrame:
    """Crypto quotes already older than `max_age_seconds` when polled, or without update time."""
    return R.stale_quotes(_read(spark, tables_dir, "crypto_quotes_raw"), max_age_seconds)


def official_rate_crosscheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date, the central bank's official dollars against those in the dollar payloads."""
    return R.official_rate_crosscheck(_read(spark, tables_dir, "indicators_raw"), _read(spark, tables_dir, "snapshots"))


def indicator_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last polled value of each central-bank indicator per value date."""
    return R.indicator_daily_series(_read(spark, tables_dir, "indicators_raw"))


def indicator_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of each indicator on its clean daily series."""
    return R.indicator_daily_changes(R.indicator_daily_series(_read(spark, tables_dir, "indicators_raw")))


def approx_daily_bid_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of staged crypto total bids per UTC day."""
    raw = _read(spark, tables_dir, "crypto_quotes_raw").withColumn("extracted_date", utc_date("extracted_at"))
    staged = S.stage_crypto(raw, _lookup(spark, tables_dir))
    # The staged row's UTC day equals the local extraction time shifted back to UTC.
    staged = staged.withColumn(
        "extracted_date",
        F.to_date(F.convert_timezone(F.lit(C.LOCAL_ZONE), F.lit("UTC"), F.col("extracted_ars_at"))),
    )
    return R.approx_daily_bid_quantiles(staged)


def approx_distinct_venues_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct raw venue names per UTC month."""
    return R.approx_distinct_venues_by_month(_read(spark, tables_dir, "crypto_quotes_raw"))


def raw_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in each raw table: totals, distinct rows, repeated groups, surplus."""
    out = None
    for name in runs.RAW_TABLES.values():
        one = Q.duplicate_stats(_read(spark, tables_dir, name), name)
        out = one if out is None else out.unionByName(one)
    return out


def dedupe_crypto_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw crypto rows, replacing the warehouse's raw crypto table atomically."""
    wh = Warehouse.fresh(spark, "dedupe_crypto_quotes")
    publish_table(_read(spark, tables_dir, "crypto_quotes_raw").distinct(), wh.path("crypto_quotes_raw"))
    return wh.read(spark, "crypto_quotes_raw")


def partition_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw crypto table rewritten partitioned by UTC extraction date."""
    wh = Warehouse.fresh(spark, "partition_raw_tables")
    raw = _read(spark, tables_dir, "crypto_quotes_raw").withColumn("extracted_date", utc_date("extracted_at"))
    publish_table(raw, wh.path("crypto_quotes_raw"), ["extracted_date"])
    schema = runs.raw_table_schema("crypto", with_snapshot=False)
    return read_table(spark, wh.path("crypto_quotes_raw"), schema)


# ---- quality ---------------------------------------------------------------------------


def null_counts_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every column of the raw tables and the history, one pass per table."""
    out = None
    for name in [*runs.RAW_TABLES.values(), "quote_history"]:
        one = Q.null_counts(_read(spark, tables_dir, name), name)
        out = one if out is None else out.unionByName(one)
    return out


def check_recency(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Freshness of the four staged sources; the crypto failure row is stored."""
    rec = Q.recency(Q.newest_raw_extraction(runs.read_raw(spark, tables_dir)), now or Q.local_now(spark))
    wh = Warehouse.fresh(spark, "check_recency")
    store_failures(rec.where((F.col("model") == "stage_crypto") & F.col("stale")), "recency_stage_crypto", wh)
    return rec


RAW_NOT_NULL = {
    "crypto_quotes_raw": schemas.CRYPTO_RAW.fieldNames(),
    "mep_quotes_raw": ["mep_name", "updated_at", "extracted_at"],
    "other_quotes_raw": schemas.OTHER_RAW.fieldNames(),
    "indicators_raw": schemas.INDICATORS_RAW.fieldNames(),
}
# Per staged model, the columns whose NULLs are errors and those whose NULLs are warnings.
STAGED_NOT_NULL = {
    "stage_crypto": (
        [
            "exchange_name",
            "bid_price",
            "total_bid_price",
            "ask_price",
            "total_ask_price",
            "updated_ars_at",
            "extracted_ars_at",
        ],
        ["indicator_description", "source_reference"],
    ),
    "stage_mep": (
        ["exchange_name", "total_bid_price", "updated_ars_at", "extracted_ars_at"],
        ["indicator_description", "source_reference"],
    ),
    "stage_official": (
        ["exchange_name", "indicator_description", "total_bid_price", "updated_ars_at", "extracted_ars_at"],
        ["source_reference"],
    ),
    "stage_other": (
        [
            "exchange_name",
            "indicator_description",
            "total_bid_price",
            "total_ask_price",
            "updated_ars_at",
            "extracted_ars_at",
        ],
        ["source_reference"],
    ),
}
HISTORY_NOT_NULL = [
    "exchange_rate_token",
    "exchange_name",
    "indicator_description",
    "source_reference",
    "bid_price",
    "total_bid_price",
    "ask_price",
    "total_ask_price",
    "avg_total_bid_price",
    "avg_total_ask_price",
    "official_retailer_dollar",
    "official_wholesale_dollar",
    "avg_mep_dollar",
    "updated_ars_at",
    "extracted_ars_at",
    "processed_ars_at",
]
MART_NOT_NULL = [
    "exchange_rate_token",
    "exchange_name",
    "indicator_description",
    "source_reference",
    "updated_ars_at",
    "processed_ars_at",
]


def _declared_rules(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], list[Q.Rule]]:
    """All tables with declared rules, and the not-null and uniqueness rules."""
    raw = runs.read_raw(spark, tables_dir)
    history, lookup = _history(spark, tables_dir), _lookup(spark, tables_dir)
    tables = {name: raw[source] for source, name in runs.RAW_TABLES.items()}
    tables |= runs.staged_models(raw, lookup)
    tables |= {"quote_history": history, "venue_aliases": lookup, "metrics": M.rate_metrics(history)}
    rules = [r for t, cols in RAW_NOT_NULL.items() for r in Q.not_null_rules(t, cols)]
    for t, (errors, warnings) in STAGED_NOT_NULL.items():
        rules += Q.not_null_rules(t, errors) + Q.not_null_rules(t, warnings, "warn")
    rules += Q.not_null_rules("quote_history", HISTORY_NOT_NULL)
    rules += Q.not_null_rules("metrics", MART_NOT_NULL)
    rules += Q.not_null_rules("venue_aliases", ["exchange_name_original", "exchange_name_new"])
    rules += [
        Q.unique_rule("quote_history", "exchange_rate_token"),
        Q.unique_rule("metrics", "exchange_rate_token"),
        Q.unique_rule("venue_aliases", "exchange_name_original"),
        Q.unique_rule("venue_aliases", "exchange_name_new"),
    ]
    return tables, rules


def quality_report(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Status of every declared rule of the raw tables, the lookup, the staged models, the
    history and the mart: not-null, uniqueness and recency."""
    tables, rules = _declared_rules(spark, tables_dir)
    rec = Q.recency(Q.newest_raw_extraction(runs.read_raw(spark, tables_dir)), now or Q.local_now(spark))
    return Q.evaluate_rules(tables, rules).unionByName(Q.recency_rules_report(rec))


def store_rule_failures(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Store the failing rows of every broken data-quality rule, so that they can be mended."""
    tables, rules = _declared_rules(spark, tables_dir)
    rec = Q.recency(Q.newest_raw_extraction(runs.read_raw(spark, tables_dir)), now or Q.local_now(spark))
    return store_failures_by_rule(Q.rule_failures(tables, rules, rec), Warehouse.fresh(spark, "store_rule_failures"))


# ---- snapshots -------------------------------------------------------------------------


def decode_column_json_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the polls that were handed over as column-oriented JSON frames into typed rows."""
    return P.decode_frames(_read(spark, tables_dir, "column_frames"))


def _ingest_job(spark: SparkSession, tables_dir: str, source: str, columns: list[str]) -> DataFrame:
    wh = Warehouse.fresh(spark, f"ingest_{source}")
    snaps = _read(spark, tables_dir, "snapshots")
    runs.quarantine(snaps, wh, (source,))
    runs.ingest_source(snaps, source, wh)
    return runs.read_ingested(spark, wh, source).select(*columns)


def ingest_crypto_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten accepted crypto-venue snapshots into the raw crypto table (partitioned by UTC day)."""
    return _ingest_job(spark, tables_dir, "crypto", ["snapshot_id", *schemas.CRYPTO_RAW.fieldNames()])


def ingest_mep_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten accepted dollar snapshots into the four bond-implied rows each, into the raw MEP table."""
    return _ingest_job(spark, tables_dir, "mep", ["snapshot_id", *schemas.MEP_RAW.fieldNames()])


def ingest_other_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten accepted dollar snapshots into savings, tourist and informal rows, into the raw table."""
    return _ingest_job(spark, tables_dir, "other", ["snapshot_id", *schemas.OTHER_RAW.fieldNames()])


def ingest_indicator_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten accepted central-bank snapshots into one raw row per published indicator."""
    return _ingest_job(
        spark, tables_dir, "official", ["snapshot_id", "element_index", *schemas.INDICATORS_RAW.fieldNames()]
    )


def ingest_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected snapshots per API name and UTC day, with reasons and duplicates."""
    return P.ingest_status(_read(spark, tables_dir, "snapshots"))


def snapshot_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots that landed more than once, with copy counts and landing times."""
    return P.redelivered_snapshots(_read(spark, tables_dir, "snapshots"))


def payload_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of parsed snapshots per API name and month carrying each top-level key."""
    return P.payload_key_drift(_read(spark, tables_dir, "snapshots"))


def best_quote_venues_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, which top venues quote the best bid and ask, with the arbitrage signal."""
    return R.best_quote_venues(_history(spark, tables_dir))


def mep_settlement_spread_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date and bond, the next-day settlement premium over immediate settlement."""
    return R.mep_settlement_spread_by_day(_read(spark, tables_dir, "mep_quotes_raw"))


def venue_quote_age_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local date and mapped venue: rows, undated and stale quotes, median and maximum quote age."""
    return R.venue_quote_age_by_day(_read(spark, tables_dir, "crypto_quotes_raw"), _lookup(spark, tables_dir))
