"""Find passages of benchmark questions and answers in documents.

Texts are compared as sequences of words: runs of digits, letters and characters
beyond ASCII, with A-Z in lower case. Every run of ``window`` consecutive words of an
item is one pattern of a single Aho-Corasick automaton; a shorter item is one pattern
as a whole. The automaton reads numbers of words, so it has a node for each word of a
pattern. Each document is scanned once, whole, and the matches are mapped back to code
points of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.shared import stored

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
# Bytes of UTF-8: words keep theirs in lower case, all else becomes a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

def _joined(runs: list[list[int]]) -> list[list[int]]:
    """Runs in order, as disjoint ones."""
    out: list[list[int]] = []
    for begin, end in runs:
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return out


_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.int64())),
        ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("runs", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
    ]
)


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text as lower-case UTF-8; none for a missing text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class PassageIndex:
    """One automaton over the word windows of all benchmark items.

    items: (id, text) pairs. Items without words match nothing; an item without an id
    still marks passages but isn't named in the result.
    """

    def __init__(self, items: Iterable[tuple[int | None, str | None]], window: int = 10):
        # Each word is one character of the patterns; the first stands for all other words.
        self._numbers: dict[bytes, str] = {}
        patterns: dict[str, set[int]] = {}
        for item, text in items:
            line = "".join(self._number(word) for word in folded_words(text))
            for i in range(max(1, len(line) - window + 1) if line else 0):
                found = patterns.setdefault(line[i : i + window], set())
                if item is not None:
                    found.add(item)
        self._automaton = ahocorasick.Automaton()
        for line, owners in patterns.items():
            self._automaton.add_word(line, (len(line), tuple(owners)))
        if patterns:
            self._automaton.make_automaton()
        self._any = bool(patterns)

    def _number(self, word: bytes) -> str:
        n = len(self._numbers) + 1
        return self._numbers.setdefault(word, chr(n if n < 0xD800 else n + 0x800))  # surrogates are no characters

    def find(self, text: str | None, earlier: dict | None = None) -> dict:
        """Count the words of a text and those inside any occurrence of a pattern.

        earlier: what another index found in this text; the result joins both.
        """
        words = folded_words(text)
        items: set[int] = set()
        runs: list[list[int]] = []  # of word positions, end exclusive, disjoint and in order
        if self._any and words:
            for last, (length, owners) in self._automaton.iter("".join(map(self._numbers.get, words, repeat("\0")))):
                items.update(owners)
                begin, end = last + 1 - length, last + 1
                while runs and runs[-1][0] >= begin:
                    runs.pop()
                if runs and runs[-1][1] >= begin:
                    runs[-1][1] = end
                else:
                    runs.append([begin, end])
        if earlier:
            items.update(earlier["items"])
            runs = _joined(sorted([*runs, *([r["begin"], r["end"]] for r in earlier["runs"])]))
        return {
            "n_words": len(words),
            "n_hit": sum(end - begin for begin, end in runs),
            "items": sorted(items),
            "passages": self._in_text(text, runs),
            "runs": [{"begin": begin, "end": end} for begin, end in runs],
        }

    @staticmethod
    def _in_text(text: str | None, runs: list[list[int]]) -> list[dict]:
        if not runs:
            return []
        wanted = {begin for begin, _ in runs} | {end - 1 for _, end in runs}
        spans = {k: m.span() for k, m in enumerate(WORD.finditer(text)) if k in wanted}
        return [{"start": spans[begin][0], "end": spans[end - 1][1]} for begin, end in runs]


_TYPE = "struct<n_words: long, n_hit: long, items: array<long>, passages: array<struct<start: long, end: long>>, runs: array<struct<begin: long, end: long>>>"


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", into: str = "overlap", most_bytes: int = 4_000_000
) -> DataFrame:
    """Add the struct column ``overlap`` to documents.

    Its fields: n_words, n_hit (words inside any benchmark window), items (ids of the
    items found, ascending), passages (code point spans of the original text, end
    exclusive) and runs (the same as word positions). A missing or empty text has no
    words; an empty benchmark hits nothing. A column with the new name is replaced.

    benchmark has the columns item_id and text. Its automaton is sent to every executor.
    A benchmark of over ``most_bytes`` is cut into several, which scan the documents in
    turn; the results in between are written to the shared folder.
    """
    items = benchmark.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // most_bytes + 1
    out = docs.drop(into)
    for k in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        earlier = out[f"`{into}`"] if k else F.lit(None).cast(_TYPE)
        out = _scanned(out, PassageIndex(map(tuple, some.collect()), window), text, into, earlier)
        if k + 1 < blocks:
            out = stored(out, "benchmark-passages")
    return out


def _scanned(docs: DataFrame, index: PassageIndex, text: str, into: str, earlier: F.Column) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(_TYPE)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            yield pa.array([shared.value.find(t.as_py(), b.as_py()) for t, b in zip(texts, before, strict=True)], _FOUND)

    return docs.withColumn(into, scan(docs[f"`{text}`"], earlier))


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark, with their own columns."""
    found = benchmark_passages(docs, benchmark, window, into="_benchmark_overlap")
    return found.where("_benchmark_overlap.n_hit = 0").select(*(f"`{c}`" for c in docs.columns))
