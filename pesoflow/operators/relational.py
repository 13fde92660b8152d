"""Generic relational helpers: per-key aggregates joined back, lookups, unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pesoflow.config import NULL_DISPLAY_NAMES


def join_per_key(df: DataFrame, stats: DataFrame, keys: Sequence[str], calendar_keys: bool = True) -> DataFrame:
    """Left-join a per-key aggregate back onto its rows, NULL keys matching NULL keys.

    This replaces a whole-partition window such as ``avg(x) over (partition by day)``:
    the aggregate is computed with map-side partial aggregation (tiny shuffle), and
    each row meets its group's values through a join, so no task ever holds a whole day
    or run. Keys that are days or run times (`calendar_keys`) number a few thousand in
    decades of data, so that side is broadcast; for others Spark decides by its size.
    """
    side = stats.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[F.col(c) for c in stats.columns if c not in keys],
    )
    cond = [df[k].eqNullSafe(side[f"__key_{i}"]) for i, k in enumerate(keys)]
    joined = df.join(F.broadcast(side) if calendar_keys else side, cond, "left")
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns: [(source, target), ...]."""
    return df.select(*[F.col(a).alias(b) for a, b in mapping])


def lookup_match(raw: Column, lookup_key: Column) -> Column:
    """Join condition of the venue lookup: the lowered raw name equals the key exactly."""
    return F.lower(raw) == lookup_key


def map_values(
    df: DataFrame,
    column: str,
    lookup: DataFrame,
    out: str | None = None,
    unmatched_to_null: bool = False,
    key: str = "exchange_name_original",
    value: str = "exchange_name_new",
) -> DataFrame:
    """Map `column` through a two-column lookup (keys must be unique).

    The lowered input must equal the key exactly; the key side is not lowered. A
    match to NULL, 'null' or 'none' gives NULL. An unmatched value is kept as it is,
    or becomes NULL with `unmatched_to_null`.
    """
    out = out or column
    side = lookup.select(F.col(key).alias("__lk_key"), F.col(value).alias("__lk_value"))
    joined = df.join(side, lookup_match(df[column], side["__lk_key"]), "left")
    matched = F.col("__lk_key").isNotNull()
    target = F.when(
        F.col("__lk_value").isNull() | F.col("__lk_value").isin(*NULL_DISPLAY_NAMES),
        F.lit(None).cast("string"),
    ).otherwise(F.col("__lk_value"))
    fallback = F.lit(None).cast("string") if unmatched_to_null else F.col(column)
    mapped = F.when(matched, target).otherwise(fallback)
    rest = [F.col(c) for c in df.columns if c != out]
    if out == column:
        cols = [mapped.alias(out) if c == column else F.col(c) for c in df.columns]
    else:
        cols = rest + [mapped.alias(out)]
    return joined.select(*cols)


def union_sources(*dfs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL by column name, padding missing columns with NULL; duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out.select(*columns) if columns else out


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column with their row counts, most frequent first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), column)
