"""Group documents whose sets of word shingles are nearly equal.

1. Documents with equal sets collapse to one of them.
2. A fast similarity sketch of each set is cut into bands. Sets that share a band are
   candidates; a pair at the threshold shares none with a chance of one in a million.
3. Candidates that hang together form a cluster. A small cluster is one block. A large one
   is split: sets with the same first candidate lie together, in blocks of a bounded size.
4. Each block counts the common shingles of all its pairs on the full sets, as a product of
   two matrices, and emits only a spanning forest of the links it finds.
5. Where sets of different blocks share a band but aren't linked yet, these blocks are
   compared with each other. Blocks without a common band never meet, so the work follows
   the candidates and not the square of a cluster's size.
6. Connected components of these links are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.components import connected_components
from pesoflow.llm.shared import stored
from pesoflow.llm.shingles import bands, digest, shingles, sketch

#: Coordinates of a band: more of them make fewer dissimilar candidates and more bands.
ROWS = 8
#: A block of a cluster holds about so many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1_000, 1_000_000
#: The sides of a comparison that a document stands on.
_LEFT, _RIGHT, _BOTH = 1, 2, 3


def band_count(percent: int, rows: int = ROWS, missed: float = 1e-6) -> int:
    """Bands that let a pair at the threshold slip with the given chance."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** rows))


def _described(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Store the documents with a number for each row, and their sets' sizes, digests and band keys."""
    count = band_count(percent)
    none = np.array([], np.int64)

    @F.arrow_udf("n_shingles long, low long, high long, keys array<long>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = (shingles(t.as_py(), words) for t in batch)
            rows = [(len(s), *digest(s), bands(sketch(s, count * ROWS), ROWS) if len(s) else none) for s in sets]
            ends = pa.array(np.cumsum([0, *(len(r[3]) for r in rows)]), pa.int32())
            keys = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([none, *(r[3] for r in rows)])))
            yield pa.StructArray.from_arrays([*(pa.array([r[k] for r in rows], pa.int64()) for k in range(3)), keys], ["n_shingles", "low", "high", "keys"])

    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    numbered = whole.withColumn("s", describe("doc.text")).withColumn("node", F.monotonically_increasing_id())
    return stored(numbered.select("node", F.xxhash64("doc.text").alias("text_hash"), "s.*", "doc"), "described")


def linked_roots(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of left and right, the first set it reaches over links between the two sides."""
    sets = [*left, *right]
    n, sizes = len(left), np.array([len(s) for s in sets])
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    column = np.cumsum(times > 1) - 1  # of shingles that occur in more than one set
    shared = times[place] > 1
    owner, column = owner[shared], column[place[shared]]
    common = np.zeros((n, len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    step = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + step, step))
    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        has = np.zeros((len(sets), step), np.float32)
        has[owner[a:b], column[a:b] - k * step] = 1
        common += has[:n] @ has[n:].T
    linked = 100 * common >= percent * (sizes[:n, None] + sizes[None, n:] - common)
    root = np.arange(len(sets))
    while True:
        first = root.copy()
        np.minimum(first[:n], np.where(linked, root[None, n:], len(sets)).min(1, initial=len(sets)), out=first[:n])
        np.minimum(first[n:], np.where(linked, first[:n, None], len(sets)).min(0, initial=len(sets)), out=first[n:])
        if (first == root).all():
            return root
        root = first


def _links(rows: Iterable[tuple], words: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links between the two sides of each comparison; rows are task, side, node and text, by task."""
    for _, group in groupby(rows, key=lambda r: r[0]):
        sides: tuple[list, list] = ([], [])
        for _, side, node, text in group:
            found = node, shingles(text, words)
            if side & _LEFT:
                sides[0].append(found)
            if side & _RIGHT:
                sides[1].append(found)
        if sides[0] and sides[1]:
            nodes = [node for side in sides for node, _ in side]
            roots = linked_roots(*([s for _, s in side] for side in sides), percent)
            yield from ((nodes[k], nodes[r]) for k, r in enumerate(roots.tolist()) if nodes[k] != nodes[r])


def _compared(tasks: DataFrame, words: int, percent: int) -> DataFrame:
    """Links found by comparisons, given as task, side, node and text."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns, strict=True))
        found = list(_links(rows, words, percent))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")


def _blocks(candidates: DataFrame, block_documents: int) -> DataFrame:
    """node, block, hub and large (whether its cluster has several blocks) of each candidate."""
    parts = F.ceil(F.greatest(F.count("*") / block_documents, F.sum("n") / BLOCK_SHINGLES)).alias("parts")
    near = candidates.groupBy("node").agg(F.min("first").alias("hub"), F.max("n_shingles").alias("n"))
    clusters = connected_components(candidates.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    members = clusters.join(near, "node")
    members = members.join(members.groupBy("component").agg(parts), "component").withColumn("large", F.col("parts") > 1).drop("parts")
    members = members.withColumn("together", F.when(F.col("large"), F.col("hub")).otherwise(F.col("component")))
    members = members.join(members.groupBy("together").agg(parts), "together")
    return members.select("node", F.expr("xxhash64(together, pmod(xxhash64(node), parts))").alias("block"), "hub", "large")


def _open_pairs(candidates: DataFrame, members: DataFrame, groups: DataFrame) -> DataFrame:
    """Comparisons between blocks that share a band among sets of different groups."""
    placed = members.where("large").select("node", "block").join(groups, "node", "left")
    placed = placed.select("node", "block", F.coalesce("component", "node").alias("group"))
    # A node's bands stay together in the join, which so makes one row for each node.
    keys = candidates.groupBy("node").agg(F.collect_list("key").alias("keys"))
    entries = placed.join(keys, "node").select("block", "group", F.explode("keys").alias("key")).distinct()
    mixed = entries.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    entries = stored(entries.join(mixed.select("key"), "key", "left_semi"), "open-bands")
    others = entries.groupBy("key", F.col("block").alias("other")).agg(F.min("group").alias("low"), F.max("group").alias("high"))
    pairs = entries.join(others, "key").where("block <> other and (low <> group or high <> group)").select("block", "group", "other").distinct()
    side = F.when(F.col("block") < F.col("other"), _LEFT).otherwise(_RIGHT)
    return placed.join(pairs, ["block", "group"]).select(F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias("task"), side.alias("side"), "node")


def _grouped(docs: DataFrame, words: int, percent: int, block_documents: int) -> tuple[DataFrame, DataFrame]:
    """The described documents, and for each distinct set (low, high) the row that stands for its group.

    That row has the smallest doc_id; of several with this id, the smallest hash of its text.
    """
    known = _described(docs, words, percent)
    order = F.struct(F.col("doc.doc_id").isNull().alias("missing"), F.col("doc.doc_id"), "text_hash", "node")
    sets = known.where("n_shingles > 0").groupBy("low", "high").agg(F.min("node").alias("node"), F.min(order).alias("kept"))
    sets = stored(sets, "distinct-sets")

    one = known.join(sets.select("node"), "node", "left_semi").select("node", "n_shingles", F.explode("keys").alias("key"))
    keys = one.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("sets")).where("sets > 1")
    candidates = stored(one.join(keys.drop("sets"), "key"), "candidates")
    # Only this step moves all texts; the comparisons read those of the candidates.
    members = stored(_blocks(candidates, block_documents).join(known.select("node", "doc.text"), "node"), "blocks")

    # The first candidate of a split neighbourhood joins each of its blocks, to hold them together.
    hubs = members.where("large").select(F.col("block").alias("task"), F.col("hub").alias("node")).distinct()
    hubs = hubs.join(members.where("large").select("node", "block", "text"), "node").where("task <> block")
    inside = members.select(F.col("block").alias("task"), "node", "text").union(hubs.select("task", "node", "text"))
    groups = connected_components(_compared(inside.select("task", F.lit(_BOTH).alias("side"), "node", "text"), words, percent))
    across = _open_pairs(candidates, members, groups).join(members.where("large").select("node", "text"), "node")
    across = _compared(across.select("task", "side", "node", "text"), words, percent)
    groups = connected_components(groups.toDF("a", "b").union(across))

    sets = sets.join(groups, "node", "left").select("low", "high", "kept", F.coalesce("component", "node").alias("component"))
    best = sets.groupBy("component").agg(F.min("kept").alias("kept"))
    return known, sets.drop("kept").join(best, "component").select("low", "high", "kept")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Group documents that share at least ``percent`` of all their shingles of ``words`` words.

    docs has doc_id and text. Returns one row for each of its rows: doc_id, n_shingles,
    component_id (the smallest doc_id that links lead to, itself included) and kept
    (whether that is this document). Words are runs without ASCII white space, A-Z in
    lower case; a text with fewer words is one shingle. Documents without words are
    linked with nothing. Each row counts as a document of its own, so two texts under one
    doc_id can lie in different groups. A group whose rows all lack a doc_id has no
    component_id, and one of its rows is kept. Comparisons hold some ``block_documents``
    documents on each side.
    """
    known, sets = _grouped(docs.select("doc_id", "text"), words, percent, block_documents)
    rows = known.select("node", "n_shingles", "low", "high", "doc.doc_id").join(sets, ["low", "high"], "left")
    first = F.when(F.col("kept").isNull(), F.col("doc_id")).otherwise(F.col("kept.doc_id"))
    kept = F.coalesce(F.col("doc_id") == first, F.col("node") == F.coalesce("kept.node", "node"))
    return rows.select("doc_id", "n_shingles", first.alias("component_id"), kept.alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near copies, with its own columns.

    It is the row with the smallest doc_id; of several rows with that id, one of them.
    Rows without words are no copies of each other and all stay.
    """
    known, sets = _grouped(docs, words, percent, BLOCK_DOCUMENTS)
    kept = sets.select("kept.node").distinct().union(known.where("n_shingles = 0").select("node"))
    return known.join(kept, "node", "left_semi").select("doc.*")
