"""Format conversations as token ids with a loss mask.

A turn is written as

    <turn> role <text> what was said </turn>

without the spaces. The three control strings have reserved ids above the vocabulary.
Role and text are encoded by themselves and the reserved ids are put between them, so
no text can end a turn. A control string inside a text is escaped with a backslash, and
backslashes right before it are doubled; ``unescape`` undoes both, so the decoded text
can be read back as well as the ids.

Long conversations stay in pieces: the result has one row for each turn, with its place
in the conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.byte_tokens import ByteTokenizer

CONTROLS = ("<turn>", "<text>", "</turn>")
_CONTROL = re.compile(r"(\\*)(<turn>|<text>|</turn>)")
_NONE = np.array([], "<i4")
_ESCAPED = re.compile(r"(\\*)\\(<turn>|<text>|</turn>)")


def escape(text: str) -> str:
    """Mark control strings inside a text."""
    return _CONTROL.sub(r"\1\1\\\2", text)


def unescape(text: str) -> str:
    """Undo escape()."""
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def encode_turn(tokenizer: ByteTokenizer, first_reserved: int, role: str, text: str, trained: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one turn, and a mask that is true on the ids of a trained text."""
    start, body, end = (np.array([first_reserved + k], "<i4") for k in range(len(CONTROLS)))
    spoken = np.frombuffer(tokenizer.encode(escape(text)), "<i4")
    parts = [start, np.frombuffer(tokenizer.encode(escape(role)), "<i4"), body, spoken, end]
    edges = np.cumsum([len(p) for p in parts])
    change = np.zeros(edges[-1] + 1, np.int8)
    if trained:
        change[edges[2]] += 1
        change[edges[3]] -= 1
    return np.concatenate(parts), np.cumsum(change[:-1], dtype=np.int8).astype(bool)


def format_turns(conversations: DataFrame, tokenizer_file: str, trained_role: str = "assistant") -> DataFrame:
    """Token ids and loss mask of every turn.

    conversations: conv_id, turn, role, text. Returns conv_id, place (of the turn, from
    0), start (of its ids in the conversation), token_ids and loss_mask. Turns are in the
    order of turn, then role and text; a missing turn number comes first. A missing role
    or text is an empty one. Rows without a conv_id form one conversation.
    """
    tokenizer = ByteTokenizer(tokenizer_file, special=False)
    reserved = tokenizer.size
    shared = conversations.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("token_ids array<int>, loss_mask array<boolean>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for roles, texts in batches:
            turns = [
                encode_turn(shared.value, reserved, r or "", t or "", r == trained_role)
                for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True)
            ]
            ends = pa.array(np.cumsum([0, *(len(ids) for ids, _ in turns)]), pa.int32())
            ids = pa.array(np.concatenate([_NONE, *(ids for ids, _ in turns)]))
            masks = pa.array(np.concatenate([_NONE.astype(bool), *(mask for _, mask in turns)]))
            lists = [pa.ListArray.from_arrays(ends, x) for x in (ids, masks)]
            yield pa.StructArray.from_arrays(lists, ["token_ids", "loss_mask"])

    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("coded", encode("role", "text"))
    order = "partition by conv_id order by turn, role, text"
    return rows.select(
        "conv_id",
        F.expr(f"row_number() over ({order})").cast("long").alias("nth"),
        F.expr(f"sum(size(coded.token_ids)) over ({order} rows unbounded preceding)").alias("stop"),
        "coded.*",
    ).select("conv_id", (F.col("nth") - 1).alias("place"), (F.col("stop") - F.size("token_ids")).alias("start"), "token_ids", "loss_mask")


class TurnReader:
    """Reads turns back from their ids."""

    def __init__(self, tokenizer: ByteTokenizer, first_reserved: int):
        self._tokenizer, self._reserved = tokenizer, first_reserved

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        """Role, text, text under the mask and code points of the formatted turn."""
        start, body, end = np.flatnonzero(ids >= self._reserved).tolist()
        role, text = (self._tokenizer.decode(part.tolist()) for part in (ids[start + 1 : body], ids[body + 1 : end]))
        if mask.all() or (ids[mask] >= self._reserved).any():
            raise ValueError("a control id lies under the loss mask")
        learned = text if (size := int(mask.sum())) == end - body - 1 else self._tokenizer.decode(ids[mask].tolist()) if size else ""
        size = len(role) + len(text) + sum(map(len, CONTROLS))
        return unescape(role), unescape(text), unescape(learned), size


def read_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """Digest each formatted conversation from its ids alone.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break for
    every turn), loss_chars and loss_sha256 (of all text under the mask) and
    formatted_chars. Rows are read as a stream in their order, so a conversation may be
    far longer than a task's memory.
    """
    tokenizer = ByteTokenizer(tokenizer_file, special=False)
    shared = turns.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TurnReader(shared.value, shared.value.size)
        done: list[tuple] = []
        current: list | None = None

        def close() -> None:
            if current is not None:
                conv, n, said, chars, learned, size = current
                done.append((conv, n, said.hexdigest(), chars, learned.hexdigest(), size))

        for batch in batches:
            for conv, ids, mask in zip(*batch.columns, strict=True):
                conv = conv.as_py()
                if current is None or current[0] != conv:
                    close()
                    current = [conv, 0, sha256(), 0, sha256(), 0]
                role, text, learned, size = reader.read(ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += size
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done])
                done = []
        close()
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done])

    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return in_order.select("conv_id", "token_ids", "loss_mask").mapInArrow(read, schema)
