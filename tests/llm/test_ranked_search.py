"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pesoflow.llm import ranked_search
from pesoflow.llm.ranked_search import rank_documents

_TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in _TERM.findall(text or "")]


def brute_force(docs, queries, k):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_words = sum(sum(c.values()) for _, c in counted)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms_of(text))
    out = set()
    for item, terms in wanted.items():
        scores = []
        for doc_id, c in counted:
            score = 0
            for t in terms & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for _, d in counted if t in d) + 1)))
                m = 100 - 90 + 90 * sum(c.values()) * n_docs // n_words
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out |= {(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("postings", [50, 4_000_000])  # many segments and one
def test_hits_equal_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "_RUN", 64)
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)] + ["É", "Ab", "1"]
    chances = [1 / (k + 1) for k in range(len(vocabulary))]
    text = lambda low, high: ", ".join(rng.choices(vocabulary, chances, k=rng.randint(low, high)))
    docs = [(k, text(0, 40)) for k in range(700)] + [(700, None), (701, ""), (702, "É " * 5000), (None, "w1 w2"), (3, "w50 AB")]
    queries = [(k, text(1, 12)) for k in range(25)] + [(30, None), (31, "?"), (32, "nowhere"), (1, "w59"), (None, "w58 ab")]
    expected = brute_force(docs, queries, 10)
    tables = spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(queries, "item_id long, text string")
    assert {tuple(r) for r in rank_documents(*tables).collect()} == expected
    assert {tuple(r) for r in rank_documents(*tables, most_bytes=300).collect()} == expected


def test_empty_tables_and_text_ids(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "B c")], "item_id string, text string")
    assert rank_documents(none, queries).count() == rank_documents(docs, queries.limit(0)).count() == 0
    assert rank_documents(docs.union(docs.selectExpr("doc_id + 1", "'x'")), queries).select("item_id", "rank", "doc_id").collect() == [("q", 1, 1)]
