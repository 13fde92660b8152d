"""Token files: one independent zstandard frame for each document and a seek table.

A file holds documents in ascending id order. Layout:

    frame 0 .. n-1   ids of one document as little-endian unsigned 32-bit integers
    frame n          n document ids as little-endian signed 64-bit integers
    skippable frame  the seek table of the zstandard seekable format: compressed size,
                     size and checksum (low 32 bits of xxhash64) of each frame

A reader takes the seek table from the end of the file, then decompresses only the
frames of the documents asked for. Any zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pesoflow.llm.byte_tokens import ByteTokenizer
from pesoflow.llm.shared import file_system, shared_folder

_TOGETHER = 500  # documents whose ids a task holds at once
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Stands for a missing document id; it sorts first.
NO_ID = -(2**63)


class TokenFileWriter:
    """Writes one file, frame by frame; only the seek table stays in memory."""

    def __init__(self, sink):
        self._sink, self._zstd = sink, zstandard.ZstdCompressor(level=1)
        self._entries: list[tuple[int, int, int]] = []
        self._doc_ids: list[int] = []

    def _frame(self, data: bytes) -> None:
        packed = self._zstd.compress(data)
        self._sink.write(packed)
        self._entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int, ids: bytes) -> None:
        self._frame(ids)
        self._doc_ids.append(doc_id)

    def close(self) -> None:
        self._frame(np.array(self._doc_ids, "<i8").tobytes())
        table = np.array(self._entries, _ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self._entries), 0x80, _SEEKABLE)
        self._sink.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)


class TokenFile:
    """Reads documents of one file by position or id; checks each frame it opens."""

    def __init__(self, source):
        self._source, self._zstd = source, zstandard.ZstdDecompressor()
        size = source.size()
        frames, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != _SEEKABLE:
            raise ValueError("no seek table at the end of the file")
        self._table = np.frombuffer(self._at(size - 9 - frames * _ENTRY.itemsize, frames * _ENTRY.itemsize), _ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._table["compressed"], dtype=np.int64)])
        self.doc_ids = np.frombuffer(self._frame(frames - 1), "<i8")

    def _at(self, start: int, length: int) -> bytes:
        self._source.seek(start)
        return self._source.read(length)

    def _frame(self, k: int) -> bytes:
        compressed, size, checksum = (int(x) for x in self._table[k])
        data = self._zstd.decompress(self._at(int(self._starts[k]), compressed), max_output_size=size) if size else b""
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def __len__(self) -> int:
        return len(self.doc_ids)

    def tokens(self, k: int) -> np.ndarray:
        """Ids of the k-th document."""
        return np.frombuffer(self._frame(k), "<u4")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Ids of the documents with this id; repeated rows are each in the file."""
        first, last = np.searchsorted(self.doc_ids, [doc_id, doc_id + 1])
        return [self.tokens(k) for k in range(first, last)]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, text: str = "text") -> DataFrame:
    """Encode whole texts and write them to token files in ascending doc_id order.

    Each task sorts one range of ids and writes one file. A repeated task writes a file
    of its own and only the finished one is listed, so files that a lost executor left
    behind are never read. Returns one row for each file, in order: part, path,
    n_documents, n_tokens and start (tokens in all files before it). A missing text is
    an empty one, with the end id alone; rows without a doc_id come first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteTokenizer(tokenizer_file))
    end = struct.pack("<I", end_id)
    files, path = file_system(folder)
    files.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tokenizer = TaskContext.get().partitionId(), shared.value
        name = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"
        files, path = file_system(name)
        n_documents = n_tokens = 0
        with files.open_output_stream(path, compression=None) as sink:
            writer = TokenFileWriter(sink)
            for batch in (b.slice(k, _TOGETHER) for b in batches for k in range(0, b.num_rows, _TOGETHER)):
                texts = [value or "" for value in batch.column(1).to_pylist()]
                for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode_all(texts), strict=True):
                    ids += end
                    writer.add(NO_ID if doc_id is None else doc_id, ids)
                    n_documents += 1
                    n_tokens += len(ids) // 4
            writer.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]})

    # The second key splits the rows of one repeated id over several files.
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs[text].alias("text")).withColumn("tie", F.xxhash64("text"))
    parts = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    schema = "part long, path string, n_documents long, n_tokens long"
    written = sorted(tuple(r) for r in parts.mapInArrow(write, schema).collect())
    starts = accumulate((r[3] for r in written), initial=0)
    return docs.sparkSession.createDataFrame([(*r, s) for r, s in zip(written, starts, strict=False)], f"{schema}, start long")


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read back every document of the files that write_token_files lists.

    Returns doc_id, start (tokens of all documents before it), token_ids and ids_crc32
    (the checksum of these ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            source, path = file_system(row["path"])
            with source.open_input_file(path) as stream:
                file, start = TokenFile(stream), row["start"]
                for first in range(0, len(file), _TOGETHER):
                    tokens = [file.tokens(k) for k in range(first, min(first + _TOGETHER, len(file)))]
                    ends = np.cumsum([0, *map(len, tokens)])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([None if i == NO_ID else i for i in file.doc_ids[first : first + _TOGETHER].tolist()], pa.int64()),
                            pa.array(start + ends[:-1], pa.int64()),
                            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(tokens).view("<i4"))),
                            pa.array(map(zlib.crc32, tokens), pa.int64()),
                        ],
                        ["doc_id", "start", "token_ids", "ids_crc32"],
                    )
                    start += int(ends[-1])

    tasks = max(1, files.count())
    return files.repartition(tasks).mapInArrow(read, "doc_id long, start long, token_ids array<int>, ids_crc32 long")


def token_file_folder(spark: SparkSession) -> str:
    """A new folder for token files that all executors reach."""
    return shared_folder(spark, "token-files")

