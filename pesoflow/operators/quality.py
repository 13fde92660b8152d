"""Data-quality rules: not-null, uniqueness, recency, exact repeats, and a status report.

A rule passes when it finds no failing rows. Each check is one aggregate pass over
its table, so the cost is a scan with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow import config as C


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count of every column of one table, all computed in one pass (NaN is not NULL)."""
    cols = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(cols))
    long = counts.selectExpr("__total", f"stack({len(cols)}, {pairs}) as (column_name, null_rows)")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        F.col("__total").cast("long").alias("total_rows"),
        (F.col("null_rows") == 0).alias("passed"),
    )


def repeated_values(df: DataFrame, column: str, count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values that occur in more than one row, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def duplicate_stats(df: DataFrame, table_name: str) -> DataFrame:
    """Exact repeated rows: totals, distinct rows, repeated groups and surplus rows."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.sum("__n").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("__n") > 1).alias("repeated_groups"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("total_rows", F.lit(0).cast("long")).alias("total_rows"),
        "distinct_rows",
        "repeated_groups",
        (F.coalesce("total_rows", F.lit(0).cast("long")) - F.col("distinct_rows")).alias("surplus_rows"),
    )


def local_now(spark: SparkSession, zone: str = C.LOCAL_ZONE) -> dt.datetime:
    """Current wall-clock time in `zone`, whole seconds."""
    utc = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return spark.range(1).select(
        F.convert_timezone(F.lit("UTC"), F.lit(zone), F.lit(utc).cast("timestamp_ntz")).alias("t")
    ).first()["t"]


def recency(
    newest: DataFrame,
    now: dt.datetime,
    minutes: int = C.RECENCY_MINUTES,
    severity: str = "warn",
) -> DataFrame:
    """Flag each model whose newest extraction is older than `now` minus `minutes`, or absent.

    `newest` has columns model and newest_extracted_ars_at (one row per model).
    """
    limit = F.timestamp_add(
        "MINUTE", F.lit(-minutes), F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    )
    n = F.col("newest_extracted_ars_at")
    return newest.select(
        "model",
        n.alias("newest_extracted_ars_at"),
        (n.isNull() | (n < limit)).alias("stale"),
        F.lit(severity).alias("severity"),
    )


def newest_raw_extraction(raw: dict[str, DataFrame], zone: str = C.LOCAL_ZONE) -> DataFrame:
    """Greatest local extraction time per staged model, read straight from the raw tables
    (the staged rows of a model are its raw rows, official ones restricted to ids 4 and 5),
    so the check scans one column instead of staging the data."""
    from pesoflow.functions.expressions import to_local_time

    models = {"crypto": "stage_crypto", "mep": "stage_mep", "official": "stage_official", "other": "stage_other"}
    out = None
    for source, model in models.items():
        df = raw[source]
        if source == "official":
            df = df.where(F.col("indicator_id").isin(*C.OFFICIAL_INDICATORS))
        one = df.agg(F.max("extracted_at").alias("m")).select(
            F.lit(model).alias("model"), to_local_time("m", zone).alias("newest_extracted_ars_at")
        )
        out = one if out is None else out.unionByName(one)
    return out


def newest_extraction(staged: dict[str, DataFrame]) -> DataFrame:
    """Greatest extracted_ars_at per staged model (NULL for an empty one)."""
    out = None
    for model, df in staged.items():
        one = df.agg(F.max("extracted_ars_at").alias("newest_extracted_ars_at")).select(
            F.lit(model).alias("model"), "newest_extracted_ars_at"
        )
        out = one if out is None else out.unionByName(one)
    return out


@dataclass(frozen=True)
class Rule:
    """A declared check: its failing-row count comes from `failures(df)` over `table`."""

    name: str
    table: str
    column: str | None
    kind: str
    severity: str = "error"


def not_null_rules(table: str, columns: Sequence[str], severity: str = "error") -> list[Rule]:
    return [Rule(f"not_null_{table}_{c}", table, c, "not_null", severity) for c in columns]


def unique_rule(table: str, column: str, severity: str = "error") -> Rule:
    return Rule(f"unique_{table}_{column}", table, column, "unique", severity)


def evaluate_rules(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One status row per rule: failures, and pass, warn or error.

    Not-null rules of one table are fused into a single aggregate pass; each
    uniqueness rule is one grouped count.
    """
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind == "not_null":
            by_table.setdefault(r.table, []).append(r)
    for table, rs in by_table.items():
        counts = null_counts(tables[table], table, [r.column for r in rs])
        meta = {r.column: r for r in rs}
        sev = F.create_map(*[x for c, r in meta.items() for x in (F.lit(c), F.lit(r.severity))])
        name = F.create_map(*[x for c, r in meta.items() for x in (F.lit(c), F.lit(r.name))])
        parts.append(
            counts.select(
                name[F.col("column_name")].alias("rule_name"),
                "table_name",
                "column_name",
                F.lit("not_null").alias("kind"),
                sev[F.col("column_name")].alias("severity"),
                F.col("null_rows").alias("failures"),
            )
        )
    for r in rules:
        if r.kind == "unique":
            rep = repeated_values(tables[r.table], r.column, "__c")
            parts.append(
                rep.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(r.name).alias("rule_name"),
                    F.lit(r.table).alias("table_name"),
                    F.lit(r.column).alias("column_name"),
                    F.lit("unique").alias("kind"),
                    F.lit(r.severity).alias("severity"),
                    "failures",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "status",
        F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("error"),
    )


def rule_failures(tables: dict[str, DataFrame], rules: Sequence[Rule], recent: DataFrame) -> DataFrame:
    """One row per failure of each rule, with the failing values as JSON text.

    A table is read once for all its not-null rules: every row is tagged with those it
    breaks. A uniqueness rule lists each repeated value with its number of rows, a recency
    rule each stale model. There are as many rows as `evaluate_rules` counts failures.
    """
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind == "not_null":
            by_table.setdefault(r.table, []).append(r)
    text = lambda *values: F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("failing_row")
    tag = lambda r: F.struct(*[F.lit(v).alias(n) for n, v in (("table_name", r.table), ("column_name", r.column), ("rule", r.name), ("severity", r.severity))])
    parts = []
    for table, rs in by_table.items():
        df = tables[table]
        broken = F.array_compact(F.array(*[F.when(F.col(r.column).isNull(), tag(r)) for r in rs]))
        some = F.greatest(*[F.col(r.column).isNull() for r in rs], F.lit(False))
        parts.append(df.where(some).select(F.explode(broken).alias("r"), text("*")).select("r.*", "failing_row"))
    for r in rules:
        if r.kind == "unique":
            repeated = repeated_values(tables[r.table], r.column, "rows")
            parts.append(repeated.select(tag(r).alias("r"), text(r.column, "rows")).select("r.*", "failing_row"))
    parts.append(
        recent.where("stale").select(
            F.col("model").alias("table_name"),
            F.lit("extracted_ars_at").alias("column_name"),
            F.concat(F.lit("recency_"), "model").alias("rule"),
            "severity",
            text("newest_extracted_ars_at"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recency_rules_report(recent: DataFrame) -> DataFrame:
    """Recency results in the status-report shape."""
    return recent.select(
        F.concat(F.lit("recency_"), F.col("model")).alias("rule_name"),
        F.col("model").alias("table_name"),
        F.lit("extracted_ars_at").alias("column_name"),
        F.lit("recency").alias("kind"),
        F.col("severity"),
        F.col("stale").cast("long").alias("failures"),
    ).withColumn(
        "status",
        F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("error"),
    )


class QualityError(RuntimeError):
    """Raised when an error-severity rule fails and the job must not publish."""


def assert_clean(report: DataFrame) -> None:
    """Raise QualityError listing every failed error-severity rule."""
    bad = report.where(F.col("status") == "error").select("rule_name", "failures").collect()
    if bad:
        raise QualityError("; ".join(f"{r['rule_name']}: {r['failures']}" for r in bad))
