"""Keep token counts of documents up to date while their texts are edited.

A text is cut into segments of a few hundred characters at single spaces between words and
behind punctuation, where every tokenizer with a byte-level vocabulary starts a new token. A segment tree
holds the characters and tokens of each segment and the sums above them. An edit finds
its segments by descending the tree, re-encodes these alone, together with a neighbour
where the border between them is no longer such a place, and updates the sums above. Text
that needs more than one segment gets leaves of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.byte_tokens import ByteTokenizer

_BORDER = re.compile(r"(?<=\S) (?=\S)|(?<=[,.;:!?)、。，．：；！？）」』】])(?=[^\W_])")
_SEGMENT = 256

_TREE = "struct<characters: array<int>, tokens: array<int>>"
_INTS = pa.list_(pa.int32())


def _segments(text: str) -> list[str]:
    out, start = [], 0
    while border := _BORDER.search(text, start + _SEGMENT):
        out.append(text[start : border.start()])
        start = border.start()
    return [*out, text[start:]]


class CountTree:
    """A segment tree: node k has the children 2k and 2k + 1, the root is node 1."""

    def __init__(self, characters: list[int], tokens: list[int]):
        self.characters, self.tokens = characters, tokens
        self._leaves = len(characters) // 2

    @classmethod
    def of(cls, tokenizer: ByteTokenizer, text: str) -> CountTree:
        tree = cls([], [])
        tree._grow(cls._counted(tokenizer, text))
        return tree

    @staticmethod
    def _counted(tokenizer: ByteTokenizer, text: str) -> list[tuple[int, int]]:
        """Characters and tokens of each segment of a text."""
        parts = _segments(text)
        return [(len(part), len(ids) // 4) for part, ids in zip(parts, tokenizer.encode_all(parts), strict=True)]

    def _grow(self, segments: list[tuple[int, int]]) -> None:
        """Take these segments as leaves and add them up."""
        self._leaves = leaves = 1 << (len(segments) - 1).bit_length()
        free = [0] * (leaves - len(segments))
        self.characters, self.tokens = ([0] * leaves + [s[k] for s in segments] + free for k in (0, 1))
        for k in range(leaves - 1, 0, -1):
            self._sum(k)

    def _sum(self, k: int) -> None:
        for values in (self.characters, self.tokens):
            values[k] = values[2 * k] + values[2 * k + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a position, the last one with text for the end, and its start."""
        k, start = 1, 0
        while k < self._leaves:
            k *= 2
            if at - start >= self.characters[k] and self.characters[k + 1]:
                start += self.characters[k]
                k += 1
        return k, start

    def _set(self, leaf: int, characters: int, tokens: int) -> None:
        self.characters[leaf], self.tokens[leaf] = characters, tokens
        while leaf := leaf // 2:
            self._sum(leaf)

    def edit(self, tokenizer: ByteTokenizer, text: str, start: int, removed: int, added: str) -> tuple[str, int]:
        """Replace characters of the text that the tree counts.

        start and removed are clipped to the text. Returns the new text and how many of
        its characters were encoded again.
        """
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        new = text[:start] + added + text[end:]
        grown = len(new) - len(text)
        first, begin = self._find(start)
        last, stop = self._find(max(start, end))
        stop += self.characters[last]
        # A border next to the edit may have gone: then the neighbour's tokens change too.
        while begin > 0 and not _BORDER.match(new, begin):
            first, begin = self._find(begin - 1)
        while stop < len(text) and not _BORDER.match(new, stop + grown):
            last, at = self._find(stop)
            stop = at + self.characters[last]
        part = new[begin : stop + grown]
        if len(part) > 8 * _SEGMENT:  # much text came in: it gets leaves between the others
            leaves = list(zip(self.characters, self.tokens, strict=True))
            around = leaves[self._leaves : first], leaves[last + 1 :]
            before, after = ([leaf for leaf in side if leaf[0]] for side in around)
            self._grow([*before, *self._counted(tokenizer, part), *after])
            return new, len(part)
        for leaf in range(first + 1, last + 1):
            if self.characters[leaf]:
                self._set(leaf, 0, 0)
        self._set(first, len(part), len(tokenizer.encode(part)) // 4)
        return new, len(part)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``count_tree``, whose first sum is the number of tokens: see n_tokens().

    A missing text counts as an empty one. All rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteTokenizer(tokenizer_file, special=False))

    @F.arrow_udf(_TREE)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            trees = [CountTree.of(shared.value, t.as_py() or "") for t in batch]
            yield _packed(trees)

    return docs.withColumn("count_tree", count(docs[text]))


def _packed(trees: list[CountTree]) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array([t.characters for t in trees], _INTS), pa.array([t.tokens for t in trees], _INTS)], ["characters", "tokens"]
    )


def n_tokens(tree: str = "count_tree"):
    """The number of tokens that a count tree holds."""
    return F.get(f"{tree}.tokens", F.lit(1)).cast("long")


def apply_edits(counted: DataFrame, tokenizer_file: str, edits: str = "edits", text: str = "text") -> DataFrame:
    """Apply each row's edits to its text and count tree.

    edits is an array of (start, removed, added): characters to replace, in the text that
    the edits before have left. Positions beyond the text are clipped; missing edits
    change nothing. Adds n_encoded, the characters that were encoded again.
    """
    shared = counted.sparkSession.sparkContext.broadcast(ByteTokenizer(tokenizer_file, special=False))

    @F.arrow_udf(f"text string, tree {_TREE}, n_encoded long")
    def change(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, trees, changes in batches:
            out, sizes, new = [], [], []
            for t, packed, edits_ in zip(texts.to_pylist(), trees.to_pylist(), changes.to_pylist(), strict=True):
                tree, size = CountTree(packed["characters"], packed["tokens"]), 0
                for e in edits_ or ():
                    t, encoded = tree.edit(shared.value, t or "", e["start"] or 0, e["removed"] or 0, e["added"] or "")
                    size += encoded
                out.append(t)
                new.append(tree)
                sizes.append(size)
            yield pa.StructArray.from_arrays([pa.array(out, pa.string()), _packed(new), pa.array(sizes, pa.int64())], ["text", "tree", "n_encoded"])

    changed = counted.withColumn("_new", change(text, "count_tree", edits))
    new = {text: F.col("_new.text"), "count_tree": F.col("_new.tree"), "n_encoded": F.col("_new.n_encoded")}
    return changed.withColumns(new).drop("_new")
