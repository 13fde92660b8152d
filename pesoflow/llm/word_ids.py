"""Token ids of vocabularies without white space, from the tokenizers library.

No token reaches over white space, so texts can be cut there. Most of the pieces repeat:
each worker keeps their ids, in Arrow arrays that take little memory and look up the pieces
of many texts at once. New pieces are normalised and split into words together, by the
file's own rules, and new words are encoded with one call.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

# White space as Unicode defines it; \x1c to \x1f are none.
_WIDE_SPACE = r"\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE = rf"\t-\r {_WIDE_SPACE}"
_WIDE_SPACES = re.compile(f"[{_WIDE_SPACE}]")
_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_TOGETHER = 3_000_000  # characters of texts whose pieces are looked up together

# These steps only lower the letters of a piece before U+0300, where nothing composes.
_LOWERING = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_COMPOSING = re.compile("[^\x00-\u02ff]")


def _byte_letters() -> np.ndarray:
    """The letter that byte-level vocabularies write for each byte; the space stays one."""
    letters = np.arange(256, dtype="<u4")
    others = [*range(33), 127, *range(128, 161), 173]
    letters[others] = range(256, 256 + len(others))
    letters[32] = 32
    return letters


class KnownIds:
    """Ids of strings; learn gives those of new ones, most is how many are kept."""

    def __init__(self, learn: Callable[[pa.Array], pa.Array], most: int):
        self._learn, self._most = learn, most
        self._forget()

    def _forget(self) -> None:
        self._strings = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def ids(self, strings: pa.Array) -> pa.Array:
        """A list of ids for each string."""
        if len(self._strings) > self._most:
            self._forget()
        before = len(self._strings)
        # The dictionary begins with the known strings, in their order.
        found = pa.concat_arrays([self._strings, strings]).dictionary_encode()
        if len(found.dictionary) > before:
            self._ids = pa.concat_arrays([self._ids, self._learn(found.dictionary[before:])])
            self._strings = found.dictionary
        return self._ids.take(found.indices[before:])


class WordIds:
    """Encodes whole texts to ids as little-endian 32-bit integers.

    The file's special tokens keep their meaning in texts. remembered: pieces, and
    words, kept with their ids before the memory starts anew.
    """

    def __init__(self, file: str, remembered: int = 150_000):
        with open(file, encoding="utf-8") as f:
            self.spec = f.read()
        self.remembered = remembered
        spec = json.loads(self.spec)
        steps = [{k: v for k, v in s.items() if k not in ("pattern", "trim_offsets")} for s in (spec["pre_tokenizer"] or {}).get("pretokenizers", ())]
        splits = [{"type": "Split", "behavior": "Removed", "invert": True}, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]
        if steps != splits or not spec["model"]["end_of_word_suffix"]:
            raise ValueError(f"{file}: not a byte-level vocabulary of words without white space")
        # All that is read from the parsed file is kept, so that workers needn't parse it again.
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.only_lowers = (spec["normalizer"] or {}).get("normalizers") == _LOWERING
        # A space parts two pieces. Brackets in the pattern take the same view of white space.
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = f" |{pattern.replace('[^\\s', f'[^{_SPACE}')}"
        vocabulary = spec["model"]["vocab"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith(spec["model"]["end_of_word_suffix"])]] = True
        self._prepare()

    def _prepare(self) -> None:
        self._whole = Tokenizer.from_str(self.spec)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._normalize = self._whole.normalizer.normalize_str if self._whole.normalizer else str
        self._words = regex.compile(self.pattern)
        # The words' letters go to the bare model, as they are normalised and split by then.
        self._model = Tokenizer(self._whole.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        self._letters = _byte_letters()
        self._known_pieces = KnownIds(self._learn_pieces, self.remembered)
        self._known_words = KnownIds(self._learn_words, self.remembered)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    @staticmethod
    def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _normalized(self, pieces: list[str]) -> str:
        """Normalised pieces, joined by spaces."""
        text = " ".join(pieces)
        if not self.only_lowers:
            return self._normalize(text)
        if not _COMPOSING.search(text):
            return text.lower()
        return " ".join([self._normalize(p) if _COMPOSING.search(p) else p.lower() for p in pieces])

    def _learn_pieces(self, new: pa.Array) -> pa.Array:
        """Ids of new pieces, from those of their words."""
        words = pa.array(self._words.findall(self._normalized(_strings(new))), pa.large_string())
        between = pc.equal(words, " ")
        ids = self._known_words.ids(words.filter(pc.invert(between)))
        borders = np.flatnonzero(between)
        ends = np.append(borders - np.arange(len(borders)), len(ids))
        return _lists(ids.offsets.to_numpy()[ends], ids.values, new)

    def _learn_words(self, new: pa.Array) -> pa.Array:
        """Ids of new words, from the model."""
        data = np.frombuffer(" ".join(_strings(new)).encode(), np.uint8)
        ids = self._encode(self._model, self._letters[data].tobytes().decode("utf-32-le"))
        return _lists(np.flatnonzero(self.ends_word[ids]) + 1, ids, new)

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text."""
        sizes = np.cumsum([len(t) for t in texts]) // _TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        return [ids for a, b in pairwise(cuts) for ids in self._encode_some(texts[a:b])]

    def _encode_some(self, texts: Sequence[str]) -> Iterator[bytes]:
        special = {k for k, text in enumerate(texts) if any(s in text for s in self.special)}
        pieces, ends = _pieces([b"" if k in special else _WIDE_SPACES.sub(" ", t).encode() for k, t in enumerate(texts)])
        ids = self._known_pieces.ids(pieces)
        places, values = ids.offsets.to_numpy()[ends].tolist(), ids.values.to_numpy()
        for k, (a, b) in enumerate(pairwise([0, *places])):
            yield (self._encode(self._whole, texts[k]) if k in special else values[a:b]).tobytes()


def _strings(array: pa.Array) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()


def _lists(ends: np.ndarray, ids: np.ndarray | pa.Array, of: pa.Array) -> pa.Array:
    """Lists of ids that end at these places, one for each string."""
    if len(ends) != len(of):
        raise ValueError(f"{len(ends)} lists of ids for {len(of)} strings")
    return pa.LargeListArray.from_arrays(pa.array(np.append(0, ends), pa.int64()), pa.array(ids))


def _pieces(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All pieces of texts between white space, and how many there are up to the end of each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    inside = ~_IS_SPACE[data]
    borders = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, sizes = borders[::2], borders[1::2] - borders[::2]
    offsets = np.append(0, np.cumsum(sizes))
    pieces = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return pieces, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
