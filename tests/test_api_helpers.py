"""Small building blocks: projections, tags, distinct values, views and tables,
snapshot archives, rule reports and lookup validation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pesoflow import schemas
from pesoflow.functions.expressions import to_local_time
from pesoflow.operators import quality as Q
from pesoflow.operators import relational as Rel
from pesoflow.operators import staging as S
from pesoflow.plans import runs
from pesoflow.sources.landing import materialize, read_snapshot_archive
from pesoflow.sources.tables import Warehouse


def test_projection_tags_and_distinct_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("a", 3.0)], "n string, v double")
    out = Rel.project_rename(df, [("v", "price"), ("n", "name")])
    assert out.columns == ["price", "name"]
    tagged = S.tag_source(out, "BCRA", "desc")
    assert {(r["source_reference"], r["indicator_description"]) for r in tagged.collect()} == {("BCRA", "desc")}
    assert [(r["n"], r["rows"]) for r in Rel.distinct_values(df, "n").collect()] == [("a", 2), ("b", 1)]


def test_view_and_table(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert materialize(df, "one_row_view").count() == 1
    wh = Warehouse.fresh(spark, "case-materialize")
    assert materialize(df, "one_row", "table", wh).count() == 1
    assert materialize(df.union(df), "one_row", "table", wh).count() == 2
    with pytest.raises(ValueError):
        materialize(df, "x", "index")


def test_snapshot_archive_formats(spark, scratch_dir):
    t = dt.datetime(2024, 1, 1, 12)
    df = spark.createDataFrame([(1, "usdt", "{}", t, t)], schemas.SNAPSHOTS)
    df.write.parquet(os.path.join(scratch_dir, "p"))
    df.write.json(os.path.join(scratch_dir, "j"))
    for fmt, sub in (("parquet", "p"), ("json", "j")):
        got = read_snapshot_archive(spark, os.path.join(scratch_dir, sub), fmt).collect()
        assert [(r["snapshot_id"], r["api_name"], r["extracted_at"]) for r in got] == [(1, "usdt", t)]


def test_error_rules_raise_and_warn_rules_do_not(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",)], "k string")
    report = Q.evaluate_rules(
        {"t": df}, [*Q.not_null_rules("t", ["k"], "warn"), Q.unique_rule("t", "k")]
    )
    status = {r["rule_name"]: (r["failures"], r["status"]) for r in report.collect()}
    assert status == {"not_null_t_k": (1, "warn"), "unique_t_k": (1, "error")}
    with pytest.raises(Q.QualityError):
        Q.assert_clean(report)


def test_lookup_validation(spark):
    bad = spark.createDataFrame([("a", "A"), ("b", "A"), (None, "C")], schemas.VENUE_ALIASES)
    with pytest.raises(runs.LookupRejected):
        runs.validate_lookup(bad)
    runs.validate_lookup(spark.createDataFrame([("a", "A")], schemas.VENUE_ALIASES))


def test_timestamp_literal_keeps_fractions(spark):
    from datetime import datetime

    from pesoflow.operators.history import timestamp_literal

    mark = datetime(2024, 5, 6, 7, 8, 9, 500_000)
    assert spark.range(1).select(timestamp_literal(mark)).first()[0] == mark


def test_local_time_on_both_sides_of_each_change(spark):
    """The fast path gives the same time as the zone's rules, daylight saving included."""
    hours = spark.sql("""select explode(sequence(timestamp_ntz'1988-01-01', timestamp_ntz'2030-01-01', interval 13 hours)) as t
                         union all select timestamp_ntz'2150-07-01' union all select null""")
    for zone in ("America/Argentina/Buenos_Aires", "America/New_York", "Asia/Tokyo"):
        slow = F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col("t"))
        assert hours.where(~to_local_time("t", zone).eqNullSafe(slow)).count() == 0
