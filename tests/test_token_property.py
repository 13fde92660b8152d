"""The row token separates distinct value tuples, whatever characters the values hold."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from pesoflow.functions.expressions import surrogate_key

TEXT = st.one_of(st.none(), st.text(alphabet="ab-:N\\0123 ", max_size=6))
NUM = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, NUM), min_size=2, max_size=12))
def test_distinct_tuples_get_distinct_tokens(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, x double")
    cols = [("a", "string"), ("b", "string"), ("x", "double")]
    got = df.select("a", "b", "x", surrogate_key(cols).alias("t")).collect()
    by_values = {}
    for r in got:
        x = r["x"]
        key = (r["a"], r["b"], None if x is None else (0.0 if x == 0 else x))
        by_values.setdefault(key, set()).add(r["t"])
    assert all(len(t) == 1 for t in by_values.values())
    tokens = [next(iter(t)) for t in by_values.values()]
    assert len(set(tokens)) == len(tokens)
