"""Pack the token ids of documents into training sequences of one size.

1. Every document is encoded once. Whole sequences are cut off its front; what is left is
   shorter than a sequence. A histogram counts these lengths.
2. The histogram is packed, longest length first, each into the emptiest sequences. A run
   of sequences with equal contents is one pattern with a count, so the work depends on
   the size of a sequence and not on the number of documents. Only where the emptiest
   sequence has too little room is a document cut, and its rest is packed as a shorter one.
3. Documents of one length are numbered, and each finds its place by its number.

There are as many sequences as the ids fill. What is left over goes into sequences whose
sizes are powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import heapq
import struct
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.shared import stored
from pesoflow.llm.word_ids import WordIds

_TOGETHER = 500  # documents whose ids a task holds at once
_PIECE = pa.struct([(name, pa.int64()) for name in ("start", "length", "sequence_id", "offset")])


class Placement(NamedTuple):
    """Where the same part of many documents of one length goes.

    Documents first, first + 1, ... of this length put their ids from start on, size of
    them, at the offset in the sequences sequence, sequence + 1, ...
    """

    length: int
    start: int
    first: int
    size: int
    sequence: int
    offset: int


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Pack counted lengths, of capacity at most, into sequences without a gap."""
    total = sum(length * n for length, n in histogram.items())
    sizes = [(capacity, total // capacity)]
    sizes += [(1 << k, 1) for k in range(capacity.bit_length(), -1, -1) if total % capacity >> k & 1]
    free, made = [], 0  # patterns: room (negative, for the heap), first sequence, sequences, offset
    for size, n in sizes:
        if n:
            free.append((-size, made, n, 0))
            made += n
    heapq.heapify(free)
    # Of each length still to place: the documents' whole length, their numbers and what is placed.
    waiting = defaultdict(list, {length: [(length, 0, n, 0)] for length, n in histogram.items() if n})
    out = []
    for length in range(capacity, 0, -1):
        for whole, first, n, start in waiting.pop(length, ()):
            while n:
                room, sequence, count, offset = heapq.heappop(free)
                take, size = min(n, count), min(length, -room)
                out.append(Placement(whole, start, first, size, sequence, offset))
                if count > take:
                    heapq.heappush(free, (room, sequence + take, count - take, offset))
                if -room > size:
                    heapq.heappush(free, (room + size, sequence, take, offset + size))
                if length > size:
                    waiting[length - size].append((whole, first, take, start + size))
                first, n = first + take, n - take
    return out


class Places:
    """Finds the pieces of a document by its length and number."""

    def __init__(self, placements: list[Placement]):
        found = defaultdict(list)
        for p in sorted(placements, key=lambda p: p.first):
            found[p.length, p.start].append(p[2:])
        self._found = {key: tuple(np.array(c, np.int64) for c in zip(*rows, strict=True)) for key, rows in found.items()}

    def of(self, length: int, number: int) -> Iterator[tuple[int, int, int, int]]:
        """start, size, sequence and offset of each piece."""
        start = 0
        while start < length:
            first, size, sequence, offset = self._found[length, start]
            at = bisect_right(first, number) - 1
            taken = int(size[at])
            yield start, taken, int(sequence[at]) + number - int(first[at]), int(offset[at])
            start += taken


def _encoded(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, text: str) -> DataFrame:
    """Ids of each document, and its number among those of its task with the same rest."""
    shared = docs.sparkSession.sparkContext.broadcast(WordIds(tokenizer_file))
    end = struct.pack("<I", end_id)
    names = ["part", "doc_id", "ids", "rest", "number", "full", "full_number"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, numbers = TaskContext.get().partitionId(), Counter()
        for batch in (b.slice(k, _TOGETHER) for b in batches for k in range(0, b.num_rows, _TOGETHER)):
            rows = []
            for ids in shared.value.encode_all([t or "" for t in batch.column(1).to_pylist()]):
                full, rest = divmod(len(ids) // 4 + 1, capacity)
                rows.append((part, ids + end, rest, numbers[rest], full, numbers[capacity]))
                numbers[rest] += 1
                numbers[capacity] += full
            columns = [pa.array([r[k] for r in rows], pa.binary() if k == 1 else pa.int64()) for k in range(6)]
            yield pa.RecordBatch.from_arrays([columns[0], batch.column(0), *columns[1:]], names)

    rows = docs.select(docs["doc_id"].cast("long"), docs[text])
    return rows.mapInArrow(encode, "part long, doc_id long, ids binary, rest long, number long, full long, full_number long")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, text: str = "text") -> DataFrame:
    """Pack documents, each with end_id behind it, into sequences of capacity ids.

    Returns one row for each piece: doc_id, start (ids of its document before it), length,
    doc_tokens (ids of the whole document), sequence_id, offset (in that sequence) and ids
    (little-endian unsigned 32-bit integers). Every id lies in exactly one piece, and
    sequences have no gaps. A missing text is an empty one, with the end id alone. Every
    row of docs is a document of its own, also with a repeated or missing doc_id.
    """
    known = stored(_encoded(docs, tokenizer_file, end_id, capacity, text), "packed-ids")
    lengths = known.where("rest > 0").groupBy("part", F.col("rest").alias("length")).agg(F.count("*").alias("n"))
    full = known.groupBy("part").agg(F.sum("full").alias("n")).select("part", F.lit(capacity).cast("long").alias("length"), "n")
    # One row for each task and length that occurs: documents of that length in earlier tasks.
    counts = stored(lengths.union(full), "length-counts")
    before = counts.select("part", "length", F.expr("sum(n) over (partition by length order by part) - n").alias("before"))
    before = before.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before"))

    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(Places(pack_histogram(histogram, capacity)))

    @F.arrow_udf("array<struct<start: long, length: long, sequence_id: long, offset: long>>")
    def place(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        places = shared.value
        for batch in batches:
            out = []
            for rest, number, full, full_number in zip(*(c.to_pylist() for c in batch), strict=True):
                pieces = [(k * capacity, *p[1:]) for k in range(full) for p in places.of(capacity, full_number + k)]
                out.append(pieces + [(full * capacity + start, *p) for start, *p in places.of(rest, number)])
            yield pa.array(out, pa.list_(_PIECE))

    number = F.col("number") + F.coalesce(F.col("before")[F.col("rest")], F.lit(0))
    full_number = F.col("full_number") + F.col("before")[F.lit(capacity).cast("long")]
    placed = known.join(before, "part").withColumn("pieces", place("rest", number, "full", full_number))
    four = lambda c: (4 * c).cast("int")
    with_ids = F.transform("pieces", lambda p: p.withField("ids", F.substring("ids", four(p["start"]) + 1, four(p["length"]))))
    pieces = placed.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("doc_tokens"), F.inline(with_ids))
    return pieces.select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def join_sequences(pieces: DataFrame) -> DataFrame:
    """Put the pieces of each sequence together: sequence_id, ids and doc_starts.

    doc_starts are the places where another document begins, for attention that stays
    inside documents.
    """
    parts = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b))
    return parts.select("sequence_id", joined.alias("ids"), F.col("parts.offset").alias("doc_starts"))
