"""Corpus operators on tables with missing values, repeated rows, clashing columns and no rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pesoflow.llm import near_duplicates, shared
from pesoflow.llm.benchmark_overlap import benchmark_passages, without_benchmark_documents
from pesoflow.llm.components import connected_components
from pesoflow.llm.jobs import token_files
from pesoflow.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from pesoflow.llm.personal_data import personal_spans, redact
from pesoflow.llm.quality_rules import good_documents, text_statistics

LONG = " ".join(f"word{k}" for k in range(60))
SCHEMA = "doc_id long, text string, n_words string, node string"  # names that the operators use themselves
ROWS = [(5, LONG), (5, LONG), (3, LONG.upper()), (9, LONG + " more"), (7, "other words here"), (None, LONG), (None, None), (1, ""), (2, None)]


def _docs(spark, rows=ROWS):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def test_near_duplicates(spark):
    groups = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(_docs(spark)).collect()}
    assert groups >= {(5, 3, False), (3, 3, True), (9, 3, False), (7, 7, True), (None, 3, False), (1, 1, True), (2, 2, True)}
    kept = without_near_duplicates(_docs(spark))
    assert kept.columns == ["doc_id", "text", "n_words", "node"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "7", "None"]
    assert near_duplicate_groups(_docs(spark, [])).count() == 0


def test_columns_with_names_in_use(spark):
    names = ["_text", "a.b", "overlap", "fixed", "_words"]
    docs = _docs(spark).select("doc_id", "text", *(F.lit("kept").alias(n) for n in names))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([(1, "Word3, word4")], "item_id long, text string")
    for out in (good_documents(docs, labels), without_near_duplicates(docs), without_benchmark_documents(docs, items), text_statistics(docs)):
        assert out.columns[: len(docs.columns)] == docs.columns
        assert {tuple(r)[2:7] for r in out.collect()} == {("kept",) * 5}
    assert personal_spans(docs).select("fixed").first() == ([],)


def test_filters_keep_clean_rows_and_columns(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    good = good_documents(_docs(spark), labels)
    assert good.columns == ["doc_id", "text", "n_words", "node"] and good.count() == 5
    items = spark.createDataFrame([(1, "Word3, word4"), (None, None)], "item_id long, text string")
    assert without_benchmark_documents(_docs(spark), items).count() == 4
    several = benchmark_passages(_docs(spark), items.union(items.selectExpr("item_id + 1", "'other words'")), most_bytes=5)
    assert sorted(r.n for r in several.selectExpr("size(overlap.items) n").collect()) == [0, 0, 0, 1, 1, 1, 1, 1, 1]
    assert without_benchmark_documents(_docs(spark).withColumnRenamed("node", "overlap"), items).count() == 4
    assert without_benchmark_documents(_docs(spark), items.limit(0)).count() == len(ROWS)
    hidden = redact(_docs(spark, [(1, "to a@b.example now"), (2, None)]))  # a made-up address
    assert [r.text for r in hidden.orderBy("doc_id").collect()] == ["to [EMAIL] now", None]


def _similar_rows() -> list[tuple]:
    """Made-up texts: a chain of edits, copies of one text with random edits, half-alike pages and odd rows."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(5000)}"
    chain = [word() for _ in range(80)]
    base = [word() for _ in range(90)]
    frame = [word() for _ in range(60)]
    texts = []
    for k in range(60):
        chain[k] = word()  # each is close to the one before and far from the first
        texts.append(" ".join(chain))
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(90)] = word()
        texts.append(" ".join(copy))
        texts.append(" ".join(frame + [word() for _ in range(rng.choice((5, 15, 40)))]))
    texts += [texts[3], texts[3].upper(), "two words", "Two  words", "", None, "one"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 1000), (3, 85, 8), (5, 80, 8)])
def test_near_duplicate_groups_equal_all_pairs(spark, words, percent, block):
    rows = _similar_rows()
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if c == old else c for i, c in component.items()}
    out = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words, percent, block)
    assert sorted(map(tuple, out.collect())) == [(i, len(sets[i]), component[i], component[i] == i) for i in sorted(sets)]


def test_token_files_are_read_by_one_python_worker(spark, scratch_dir):
    texts = {1: "one two three", 2: None, 3: "Ñandú"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    read = token_files(spark, scratch_dir)
    assert "ArrowEvalPython" not in read._jdf.queryExecution().executedPlan().toString()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: [*library.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
    assert {r.doc_id: (r.n_tokens, r.ids_crc32) for r in read.collect()} == {k: (len(v), zlib.crc32(np.array(v, "<u4").tobytes())) for k, v in ids.items()}


def test_bands_of_a_document_are_joined_as_one_row(spark, monkeypatch):
    plans = {}

    def stored(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return shared.stored(df, name)

    monkeypatch.setattr(near_duplicates, "stored", stored)
    near_duplicate_groups(spark.createDataFrame(_similar_rows(), "doc_id long, text string"), 3, 85, 8)
    plan = plans["open-bands"]
    assert "explode(keys" in plan and "Join Inner, (node" in plan[plan.index("explode(keys") :]


def test_two_texts_under_one_id_both_stay(spark):
    other = " ".join(f"term{k}" for k in range(60))
    kept = without_near_duplicates(_docs(spark, [(5, LONG), (5, other), (7, other), (8, LONG)]))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(5, LONG), (5, other)}


def test_components_of_a_star_and_a_path(spark):
    links = [(1, k) for k in range(2, 300)] + [(k, k + 1) for k in range(1000, 1040)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 300)} | {k: 1000 for k in range(1000, 1041)}
