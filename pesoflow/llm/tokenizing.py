"""Encode texts to token ids and decode ids, with a compiled merge automaton.

The tokenizer file is read and compiled once on the driver; the broadcast holds no
more than its vocabulary. Every text is encoded whole, in Arrow batches, without a
shuffle, so a lost executor only repeats its own batches.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pesoflow.llm.merge_automaton import MergeAutomaton

#: Words kept with their ids in each Python worker; as many older ones stay while they are used.
REMEMBERED = 150_000
_TOGETHER = 100  # texts whose new chunks are encoded with one call

# White space as Unicode defines it; str.split() would also split at \x1c to \x1f.
_CHUNK = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _read(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["decoder"] is not None or spec["model"]["type"] != "BPE":
        raise ValueError(f"{path}: not a byte-pair vocabulary of words without white space")
    return spec


class TokenLabels:
    """The label of each id: all that decoding needs."""

    def __init__(self, vocabulary: dict[str, int]):
        labels = {i: t for t, i in vocabulary.items()}
        self.labels = pa.array([labels.get(i, "") for i in range(max(labels) + 1)], pa.string())

    @classmethod
    def from_file(cls, path: str) -> TokenLabels:
        """Read the labels of a tokenizers JSON file."""
        spec = _read(path)
        return cls({**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}})

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Labels of the arcs that each list of ids names, joined by spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.labels.take(ids.values)), " ")


class WordTokenizer:
    """A tokenizer file whose pre-tokenizer splits words and drops white space.

    The file's own normaliser and pre-tokenizer split the words; the automaton encodes
    them and labels the ids.
    """

    def __init__(self, path: str):
        spec = _read(path)
        self.automaton = MergeAutomaton.from_spec(spec)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # Only the steps before the model are the library's: without vocabulary they take little memory.
        self.steps = json.dumps({**spec, "added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        self._prepare()
        if [place for _, place in self._split(self._normalize("a b"))] != [(0, 1), (2, 3)]:
            raise ValueError(f"{path}: its tokens hold white space")

    def _prepare(self) -> None:
        steps = Tokenizer.from_str(self.steps)
        self._normalize, self._split = steps.normalizer.normalize_str, steps.pre_tokenizer.pre_tokenize_str
        self._special = re.compile("|".join(f"({re.escape(s)})" for s in sorted(self.special, key=len, reverse=True)))
        # Ids of chunks and of words; the second of each pair holds those used before.
        self._chunks: tuple[dict, dict] = {}, {}
        self._words: tuple[dict, dict] = {}, {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()
        # What a worker has loaded by now stays: the garbage collector needn't visit it again.
        gc.freeze()

    def _encode_word(self, word: str) -> bytes:
        known, older = self._words
        ids = known.get(word)
        if ids is None:
            ids = older.get(word)
            if ids is None:
                ids = np.array(self.automaton.encode(word), "<i4").tobytes()
            known[word] = ids
        return ids

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """Split new chunks with one call, and encode their words."""
        text = self._normalize(" ".join(chunks))
        ends = accumulate((len(part) + 1 for part in text.split(" ")), initial=0)
        next(ends)
        found: list[list[bytes]] = []
        end = 0
        for word, (begin, _) in self._split(text):
            while begin >= end:
                end = next(ends)
                found.append([])
            found[-1].append(self._encode_word(word))
        found += [[] for _ in ends]
        return {chunk: b"".join(ids) for chunk, ids in zip(chunks, found, strict=True)}

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text."""
        out: list[bytes] = []
        for first in range(0, len(texts), _TOGETHER):
            out += self._encode_some(texts[first : first + _TOGETHER])
        return out

    def _encode_some(self, texts: Sequence[str]) -> list[bytes]:
        for name in ("_chunks", "_words"):
            if len(getattr(self, name)[0]) > REMEMBERED:
                setattr(self, name, ({}, getattr(self, name)[0]))
        known, older = self._chunks
        found, gaps = [], []
        for text in texts:
            ids: list[bytes] = []
            for part in self._special.split(text) if any(s in text for s in self.special) else (text,):
                if part in self.special:
                    ids.append(np.array([self.special[part]], "<i4").tobytes())
                elif part:
                    chunks = _CHUNK.findall(part) if _SEPARATORS.search(part) else part.split()
                    first = len(ids)
                    ids += map(known.get, chunks)
                    at = first - 1
                    for _ in range(ids[first:].count(None)):
                        at = ids.index(None, at + 1)
                        gaps.append((ids, at, chunks[at - first]))
            found.append(ids)
        if gaps:
            missing = dict.fromkeys(chunk for *_, chunk in gaps)
            new = [chunk for chunk in missing if chunk not in older]
            known.update({chunk: older[chunk] for chunk in missing if chunk in older})
            known.update(self._learn(new) if new else {})
            for ids, at, chunk in gaps:
                ids[at] = known[chunk]
        return [b"".join(ids) for ids in found]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        return TokenLabels({**self.automaton.vocabulary, **self.special}).decode(ids)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column as an array of integers.

    A missing or empty text has no ids. Other columns, repeated rows and the number of
    rows stay; a column that already has the new name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(tokenizer_file))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = shared.value
        for batch in batches:
            ids = tokenizer.encode_all([t or "" for t in batch.to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return docs.withColumn(into, encode(docs[text]))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids decodes to; missing or empty ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(TokenLabels.from_file(tokenizer_file))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield shared.value.decode(batch).fill_null("")

    return docs.withColumn(into, decode(docs[ids]))
