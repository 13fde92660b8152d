"""Turn texts into fill-in-the-middle examples, and back.

A text is cut at two places into prefix, middle and suffix. Marks go in front of the
parts, and the parts change places so that a model sees the text around a gap before it
writes the gap:

    psm   <P> prefix <S> suffix <M> middle
    spm   <S> suffix <P> prefix <M> middle

without the spaces. The text lies in one buffer. Two neighbouring blocks trade places by
three reversals: of each block, then of both together. The same rotation undoes itself,
so the text comes back exactly from the output and its form alone.

Texts that already hold a mark stay plain, so the first mark of a kind is always the real one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKS = tuple(m.decode() for m in (PREFIX, SUFFIX, MIDDLE))
_SIZE = len(PREFIX)
_INFILL = pa.struct([("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


class Plan(NamedTuple):
    """The form of an example and its cuts in code points; plain texts have none."""

    form: str
    first: int | None = None
    second: int | None = None


def plan(doc_id: int | None, text: str, seed: int, percent: int, spm_percent: int) -> Plan:
    """Draw form and cuts from a digest of the seed and the document's id."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, changed, form = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or changed % 100 >= percent or any(m in text for m in _MARKS):
        return Plan("plain")
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    return Plan("spm" if form % 100 < spm_percent else "psm", first, second)


def rotate(buffer: bytearray, begin: int, cut: int, end: int) -> None:
    """Let the blocks before and after the cut trade places."""
    for a, b in ((begin, cut), (cut, end), (begin, end)):
        block = buffer[a:b]
        block.reverse()
        buffer[a:b] = block


def infilled(text: str, form: str, first: int, second: int) -> str:
    """The example for a text and its cuts."""
    buffer = bytearray(text.encode())
    a, b = (first, second) if len(buffer) == len(text) else (len(text[:k].encode()) for k in (first, second))
    for at, mark in ((b, SUFFIX), (a, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    rotate(buffer, 0 if form == "spm" else a + _SIZE, b + 2 * _SIZE, len(buffer))
    return buffer.decode()


def restored(output: str, form: str) -> str:
    """The text that an example was made from."""
    if form == "plain":
        return output
    buffer = bytearray(output.encode())
    size = len(buffer)
    middle = buffer.index(MIDDLE)
    if form == "spm":
        prefix = buffer.index(PREFIX)
        rotate(buffer, 0, prefix, size)
        middle, suffix = middle - prefix, size - prefix
    else:
        begin = buffer.index(SUFFIX)
        rotate(buffer, begin, middle, size)
        middle, suffix = begin, begin + size - middle
    for at in (suffix, middle, 0):
        del buffer[at : at + _SIZE]
    return buffer.decode()


def fill_in_middle(docs: DataFrame, text: str = "text", into: str = "infill", seed: int = 1, percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Add the struct column ``infill``: form, prefix_chars, middle_chars and output.

    percent of the texts are cut, spm_percent of these in the form spm; the draws depend
    on seed and doc_id alone, so repeated rows and repeated runs give the same examples.
    A missing text is an empty one and, like texts with a mark, stays plain. Rows without
    a doc_id share one draw. All rows and other columns stay; a column with the new name
    is replaced.
    """

    @F.arrow_udf("form string, prefix_chars long, middle_chars long, output string")
    def change(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            forms, prefixes, middles, outputs = [], [], [], []
            for doc_id, value in zip(ids.to_pylist(), texts, strict=True):
                value = value.as_py() or ""
                form, first, second = plan(doc_id, value, seed, percent, spm_percent)
                forms.append(form)
                prefixes.append(first)
                middles.append(None if first is None else second - first)
                outputs.append(value if first is None else infilled(value, form, first, second))
            columns = zip((forms, prefixes, middles, outputs), _INFILL, strict=True)
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in columns], fields=list(_INFILL))

    return docs.withColumn(into, change(docs["doc_id"], docs[text]))


def restore_texts(examples: DataFrame, infill: str = "infill", into: str = "restored") -> DataFrame:
    """Add the text that each example was made from, read from its output and form."""

    @F.arrow_udf("string")
    def restore(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            yield pa.array([restored(o.as_py(), f.as_py()) for o, f in zip(outputs, forms, strict=True)], pa.string())

    return examples.withColumn(into, restore(examples[infill]["output"], examples[infill]["form"]))
