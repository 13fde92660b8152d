"""Fill-in-the-middle examples: exact forms and round trips."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from pesoflow.llm.fill_in_middle import fill_in_middle, infilled, restore_texts, restored
from pesoflow.llm.jobs import infill_examples

# Made up to resemble marks.
PARTS = ["<", "P", ">", "<S", "é", "😀", "M>", "ab", "\n", "<<"]


def test_forms_and_round_trip_at_every_cut():
    rng = random.Random(2)
    assert infilled("abcdef", "psm", 2, 3) == "<P>ab<S>def<M>c"
    assert infilled("abcdef", "spm", 2, 3) == "<S>def<P>ab<M>c"
    for _ in range(300):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(1, 8)))
        if any(m in text for m in ("<P>", "<S>", "<M>")):
            continue
        for a in range(len(text) + 1):
            for b in range(a, len(text) + 1):
                prefix, middle, suffix = text[:a], text[a:b], text[b:]
                assert infilled(text, "psm", a, b) == f"<P>{prefix}<S>{suffix}<M>{middle}"
                assert infilled(text, "spm", a, b) == f"<S>{suffix}<P>{prefix}<M>{middle}"
                assert all(restored(infilled(text, form, a, b), form) == text for form in ("psm", "spm"))


def test_tables_come_back(spark):
    rows = [(k, f"Some text é number {k}. " * (k % 7)) for k in range(400)] + [(None, "x"), (None, None), (5, None), (6, "a <S> b"), (7, "z" * 3_000_000)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, infill string")
    out = restore_texts(fill_in_middle(docs)).cache()
    assert out.count() == len(rows) and out.where(F.col("restored") != F.coalesce("text", F.lit(""))).count() == 0
    forms = {r.form: r["count"] for r in out.groupBy("infill.form").count().collect()}
    assert forms["psm"] > 2 * forms["spm"] > 0 and forms["plain"] < 150
    assert out.where("text is null or text = '' or text like '%<S>%'").where("infill.form <> 'plain'").count() == 0
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_texts_pass_one_python_worker_at_a_time(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (3, "Ñandú <P>")], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    examples = infill_examples(spark, scratch_dir)
    assert examples._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    digests = {r.doc_id: (r.n, r.restored_sha256) for r in examples.collect()}
    texts = {1: "one two three", 2: "", 3: "Ñandú <P>"}
    assert digests == {k: (len(t), sha256(t.encode()).hexdigest()) for k, t in texts.items()}
