"""Token ids of byte-level vocabularies, from the tokenizers library.

A space before a word, a single line break between two lines and a comma or full stop
after a letter or digit always start a new token, so a text can be cut there. Most
pieces repeat: each worker keeps their ids.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer

_CUT = "\0"
# Two white-space characters in a row (or a cut mark) can join in one token.
_JOINED = re.compile(r"[^\S \n]|\0")
_PAIRS = ("  ", "\n\n", " \n", "\n ")
_TOGETHER = 100
_STOP = re.compile(r"[,.](?<=[^\W_].)")


class ByteTokenizer:
    """Encodes whole texts to ids as little-endian 32-bit integers.

    special: whether strings of special tokens in a text become those tokens.
    remembered: pieces kept with their ids before the memory starts anew.
    """

    def __init__(self, file: str, special: bool = True, remembered: int = 600_000):
        with open(file, encoding="utf-8") as f:
            self.spec = f.read()
        self.special, self.remembered = special, remembered
        self._prepare()

    def _prepare(self) -> None:
        self._tokenizer = Tokenizer.from_str(self.spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not self.special
        vocabulary = self._tokenizer.get_vocab()
        self._sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._line_break = self._tokenizer.encode("\n").ids[0]
        self._known: dict[str, bytes] = {}
        self._forget()

    @property
    def size(self) -> int:
        """Ids of the vocabulary; higher ones are free."""
        return self._tokenizer.get_vocab_size()

    def __getstate__(self) -> tuple:
        return self.spec, self.special, self.remembered

    def __setstate__(self, state: tuple) -> None:
        self.spec, self.special, self.remembered = state
        self._prepare()

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: list[str]) -> None:
        """Encode new pieces in one call; the bytes that each token stands for part them again."""
        joined = [p if p[0] == " " else f"\n{p}" for p in new]
        ids = self._encode("".join(joined))
        ends = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([len(p.encode()) for p in joined])) + 1
        data, begin = ids.tobytes(), 0
        for piece, end in zip(new, ends.tolist(), strict=True):
            self._known[piece] = data[4 * (begin + (piece[0] != " ")) : 4 * end]
            begin = end

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text; new pieces of several texts are encoded together."""
        out: list[bytes] = []
        for first in range(0, len(texts), _TOGETHER):
            out += self._encode_some(texts[first : first + _TOGETHER])
        return out

    def _encode_some(self, texts: Sequence[str]) -> list[bytes]:
        if len(self._known) > self.remembered:
            self._forget()
        known = self._known
        found, gaps = [], []
        for text in texts:
            plain = text.replace("\n", " ").isprintable() or not _JOINED.search(text)
            if not plain or any(p in text for p in _PAIRS):
                found.append([self._encode(text).tobytes()])
                continue
            pieces = _STOP.sub("\0\\g<0>", text).replace(" ", "\0 ").replace("\n", "\0\n\0").split(_CUT)
            ids = list(map(known.get, pieces))
            at = -1
            for _ in range(ids.count(None)):
                at = ids.index(None, at + 1)
                gaps.append((ids, at, pieces[at]))
            found.append(ids)
        if gaps:
            self._learn(list(dict.fromkeys(piece for *_, piece in gaps)))
            for ids, at, piece in gaps:
                ids[at] = known[piece]
        return [b"".join(ids) for ids in found]

    def _forget(self) -> None:
        self._known.clear()
        self._known.update({"": b"", "\n": np.array([self._line_break], "<u4").tobytes()})

    def decode(self, ids: list[int]) -> str:
        """Text of ids that lie in the vocabulary."""
        return self._tokenizer.decode(ids, skip_special_tokens=False)
