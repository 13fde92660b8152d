"""Rank all documents for each of a set of text queries.

Documents are searched where they lie. Every task indexes its documents in segments of
bounded size, looks up each query in them and hands on its best hits alone; the best of
these are the result. A segment answers a query in two steps:

1. Term at a time: the postings of rare terms are summed into accumulators, one for each
   document that holds any of them.
2. Document at a time: the accumulators are then one more list beside those of the frequent
   terms. Every list has an upper bound. Documents found only in lists whose bounds together
   stay below the best hits so far are skipped, and the other lists are read in order.

Scores are whole numbers, so they don't depend on the order in which parts are added.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pesoflow.llm.benchmark_overlap import folded_words

#: A segment is searched once it holds so many postings.
POSTINGS = 4_000_000
_RUN = 4096  # documents that are scored together
_NO_ID = 2**63 - 1  # stands for a missing id; it sorts last


class Terms(NamedTuple):
    """Query terms in some texts: words of each text, and for each term in it the text's place, the term and its occurrences."""

    words: np.ndarray
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


def count_terms(texts: list[str | None], known: dict[bytes, int]) -> Terms:
    """Count the words of whole texts, and the known ones among them."""
    words = [folded_words(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    terms = np.fromiter((k for w in words for k in map(known.get, w, repeat(-1))), np.int64, int(sizes.sum()))
    keys = np.repeat(np.arange(len(texts)), sizes) * max(1, len(known)) + terms
    pairs, times = np.unique(keys[terms >= 0], return_counts=True)
    text, term = np.divmod(pairs, max(1, len(known)))
    return Terms(sizes, text, term, times)


class Postings(NamedTuple):
    """Documents in ascending order, what each adds to the score, and the most that one adds."""

    docs: np.ndarray
    scores: np.ndarray
    bound: int


def _summed(lists: list[Postings]) -> Postings:
    docs = np.concatenate([p.docs for p in lists])
    order = np.argsort(docs, kind="stable")
    docs, first = np.unique(docs[order], return_index=True)
    scores = np.add.reduceat(np.concatenate([p.scores for p in lists])[order], first)
    return Postings(docs, scores, int(scores.max()))


class Segment:
    """An index of some documents.

    ids: of the documents; text, term: of each posting, by text; scores: what it adds.
    """

    def __init__(self, ids: np.ndarray, text: np.ndarray, term: np.ndarray, scores: np.ndarray, n_terms: int):
        order = np.argsort(term, kind="stable")
        self._ids, self._docs, self._scores = ids, text[order], scores[order]
        self._starts = np.searchsorted(term[order], np.arange(n_terms + 1))

    def _postings(self, term: int) -> Postings | None:
        a, b = self._starts[term], self._starts[term + 1]
        return Postings(self._docs[a:b], self._scores[a:b], int(self._scores[a:b].max())) if b > a else None

    def best(self, terms: list[int], k: int, short: float = 1 / 16) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents, equal scores by id.

        short: lists are summed ahead, shortest first, while they hold no more postings
        than this share of the documents.
        """
        lists = sorted((p for t in terms if (p := self._postings(t))), key=lambda p: len(p.docs))
        sizes = np.cumsum([len(p.docs) for p in lists])
        n = int(np.searchsorted(sizes, short * len(self._ids), "right"))
        least = 0  # k documents have at least this score
        if n:
            rare = _summed(lists[:n])
            lists = [rare, *lists[n:]]
            if len(rare.docs) >= k:
                least = int(np.partition(rare.scores, -k)[-k])
        lists.sort(key=lambda p: p.bound)
        reach = np.cumsum([p.bound for p in lists])  # of each list and those before it
        docs = scores = np.zeros(0, np.int64)
        for begin in range(0, len(self._ids), _RUN):
            optional = int(np.searchsorted(reach, least))  # these lists alone can't lead to a hit
            if optional == len(lists):
                break
            total = np.zeros(_RUN, np.int64)
            for p in lists[optional:]:
                a, b = np.searchsorted(p.docs, (begin, begin + _RUN))
                total[p.docs[a:b] - begin] += p.scores[a:b]
            found = np.flatnonzero(total)
            sums = total[found]
            found = found + begin
            for j in range(optional - 1, -1, -1):
                hopeful = sums + reach[j] >= least
                found, sums = found[hopeful], sums[hopeful]
                if not len(found):
                    break
                p = lists[j]
                at = np.minimum(np.searchsorted(p.docs, found), len(p.docs) - 1)
                sums = sums + np.where(p.docs[at] == found, p.scores[at], 0)
            hopeful = sums >= max(least, 1)
            docs, scores = np.concatenate([docs, found[hopeful]]), np.concatenate([scores, sums[hopeful]])
            if len(docs) > k:
                top = np.lexsort((self._ids[docs], -scores))[:k]
                docs, scores = docs[top], scores[top]
            if len(docs) == k:
                least = max(least, int(scores.min()))
        return self._ids[docs], scores


def _collection_counts(docs: DataFrame, text: str, known: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a word, words of all documents, and the documents that hold each term."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    n = len(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n + 2, np.int64)
        for batch in batches:
            found = count_terms(batch.column(0).to_pylist(), shared.value)
            totals[:n] += np.bincount(found.term, minlength=n)
            totals[n:] += np.count_nonzero(found.words), found.words.sum()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["term", "n"])

    totals = np.zeros(n + 2, np.int64)
    for term, total in docs.select(docs[text]).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = total
    return int(totals[n]), int(totals[n + 1]), totals[:n]


def _best_hits(docs: DataFrame, queries: DataFrame, k: int, text: str) -> DataFrame:
    """Each segment's best documents for some queries that fit in memory."""
    terms: dict[object, set[bytes]] = {}
    for item, value in queries.collect():
        terms.setdefault(item, set()).update(folded_words(value))
    known = {word: i for i, word in enumerate(sorted(set().union(*terms.values())))}
    n_docs, n_words, held = _collection_counts(docs, text, known)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    items = pa.array(list(terms), to_arrow_type(queries.schema["item_id"].dataType))
    wanted = [sorted(known[w] for w in words) for words in terms.values()]
    shared = docs.sparkSession.sparkContext.broadcast((known, weights, items, wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, items, wanted = shared.value
        ids: list[np.ndarray] = []
        parts: list[tuple[np.ndarray, ...]] = []

        def hits() -> pa.RecordBatch:
            segment = Segment(np.concatenate(ids), *(np.concatenate(c) for c in zip(*parts, strict=True)), len(known))
            found = [segment.best(t, k) for t in wanted]
            item = items.take(pa.array(np.repeat(np.arange(len(found)), [len(d) for d, _ in found])))
            columns = [np.concatenate([np.zeros(0, np.int64), *(f[c] for f in found)]) for c in (0, 1)]
            return pa.RecordBatch.from_arrays([item, *map(pa.array, columns)], ["item_id", "doc_id", "score"])

        for batch in batches:
            found = count_terms(batch.column(1).to_pylist(), known)
            # Python's numbers don't overflow, however large the collection is.
            length = np.array([10 + 90 * n * n_docs // max(1, n_words) for n in found.words.tolist()], np.int64)
            scores = weights[found.term] * (1_000_000_000 * found.times // (1000 * found.times + 8 * length[found.text]))
            adds = scores > 0
            parts.append((found.text[adds] + sum(map(len, ids)), found.term[adds], scores[adds]))
            ids.append(batch.column(0).to_numpy())
            if sum(len(p[0]) for p in parts) >= POSTINGS:
                yield hits()
                ids, parts = [], []
        if ids:
            yield hits()

    rows = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID)), docs[text])
    return rows.mapInArrow(search, f"item_id {queries.schema['item_id'].dataType.simpleString()}, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", most_bytes: int = 8_000_000) -> DataFrame:
    """The k best documents of each query: item_id, rank (from 1), doc_id and score.

    docs has doc_id and a text column, queries have item_id (a number or string) and text.
    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.
    A term adds its weight, which falls with the number of documents that hold it, times a
    share that grows with its occurrences and falls with the document's length. Equal
    scores are ranked by doc_id. Documents without any of a query's terms aren't hits.

    A missing text has no terms. Every row of docs is a document of its own, also with a
    repeated or missing doc_id; a missing one comes last among equal scores. Rows of
    queries with one item_id, or without any, form one query. The terms of the queries are
    sent to every executor, so queries of over most_bytes are searched in several blocks.
    """
    queries = queries.select("item_id", "text")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // most_bytes + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    hits = None
    for b in range(blocks):
        some = _best_hits(docs, queries.where(block == b), k, text)
        hits = some if hits is None else hits.union(some)

    best_first = F.desc("score"), F.asc("doc_id")
    # First the best of many small groups, so that no task gets the hits of all segments.
    group = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    for keys in (("item_id", group), ("item_id",)):
        hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).where(F.col("rank") <= k)
    return hits.select("item_id", "rank", F.when(F.col("doc_id") < _NO_ID, F.col("doc_id")).alias("doc_id"), "score")
