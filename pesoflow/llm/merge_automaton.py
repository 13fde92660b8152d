"""Byte-pair encoding as a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the ordered merge list
produces. It starts with one state that every base symbol loops on. Each merge
(u, v) -> w then adds one gadget: the arcs labelled u get a copy of their target
state that lacks the arc v, and every state with an arc u gains an arc w that leads
where u and then v led. All arcs with one label therefore end in one state, and a
state is kept as the split that made it (its parent, the arc taken away and the
merge's rank) instead of a row of 50,000 arcs.

A word has exactly one path whose labels spell it. ``encode`` finds it from left to
right: for each prefix only one token that ends there continues the path of the
shorter prefix. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence


_ONE = (1,)
_NOTED = 1_000_000  # answers about arcs that an automaton remembers
_STARTS, _SHORT = 200_000, 48  # starts of words that it remembers, and the most letters of such words
_ENDING = 4


class MergeAutomaton:
    """Deterministic token automaton of one vocabulary and its ordered merges.

    vocabulary maps token strings to ids; merges lists pairs of token strings in rank
    order. suffix is the mark that the last symbol of a word carries ('' for none).
    """

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[tuple[str, str]], suffix: str = ""):
        self.suffix = suffix
        self.vocabulary = vocabulary
        size = max(vocabulary.values()) + 1
        self._born = [-1] * size  # rank of the merge that makes a token
        self._left = [-1] * size  # its left part
        self._target = [0] * size  # state that all arcs with this label lead to
        self._parent, self._lacks, self._split = [-1], [-1], [-1]
        made = set()
        for rank, (left, right) in enumerate(merges):
            whole = left + right
            u, v, w = vocabulary[left], vocabulary[right], vocabulary[whole]
            before = self._target[u]
            if w in made or not self._has_arc(before, v):
                raise ValueError(f"merge {rank} ({left!r}, {right!r}) can never apply or repeats a token")
            made.add(w)
            self._target[w] = before if u == v else self._target[v]
            self._target[u] = len(self._parent)
            self._parent.append(before)
            self._lacks.append(v)
            self._split.append(rank)
            self._born[w], self._left[w] = rank, u
        # Whether a state has an arc, by both numbers in one: few objects, so that Python's
        # garbage collector has little to visit.
        self._arcs: dict[int, bool] = {}
        self._inner: dict[str, int] = {}  # tokens that end within a word, by their text
        self._final: dict[str, int] = {}  # tokens that end a word
        for text, token in vocabulary.items():
            ends = bool(suffix) and text.endswith(suffix)
            bare = text.removesuffix(suffix) if ends else text
            if self._born[token] >= 0 or len(bare) == 1:
                if ends or not suffix:
                    self._final[bare] = token
                if not ends:
                    self._inner[bare] = token
        self._letters = [0] * size
        for text, token in [*self._inner.items(), *self._final.items()]:
            self._letters[token] = len(text)
        self._before: dict[str, int] = {}  # last tokens of starts of words
        # Lengths that tokens can have, by their last letters; longest first.
        self._inner_sizes, self._final_sizes = _sizes(self._inner), _sizes(self._final)

    @classmethod
    def from_file(cls, path: str) -> MergeAutomaton:
        """Read the vocabulary and merges of a tokenizers JSON file with a BPE model."""
        with open(path, encoding="utf-8") as file:
            return cls.from_spec(json.load(file))

    @classmethod
    def from_spec(cls, spec: dict) -> MergeAutomaton:
        """The same from the file's parsed content."""
        model = spec["model"]
        special = {t["content"] for t in spec["added_tokens"]}
        vocabulary = {k: v for k, v in model["vocab"].items() if k not in special}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(vocabulary, merges, model.get("end_of_word_suffix") or "")

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether a state has an arc, by the splits that led to the state.

        A token older than the state came with the parent's arcs, but for the one
        taken away; a younger token was added wherever its left part had an arc.
        """
        parent, lacks, split, born, left = self._parent, self._lacks, self._split, self._born, self._left
        while state:
            if token == lacks[state]:
                return False
            if born[token] < split[state]:
                state = parent[state]
            else:
                token = left[token]
        return True

    def _allows(self, state: int, token: int) -> bool:
        both = state << 32 | token
        allowed = self._arcs.get(both)
        if allowed is None:
            allowed = self._arcs[both] = self._has_arc(state, token)
        return allowed

    def _last(self, start: str) -> int:
        """The one token that ends the path of the start of a word."""
        token = self._before.get(start)
        if token is None:
            inner, size = self._inner, len(start)
            for length in _fitting(self._inner_sizes, start[-_ENDING:]):
                token = inner.get(start[-length:]) if length <= size else None
                if token is not None and (length == size or self._allows(self._target[self._last(start[: size - length])], token)):
                    self._before[start] = token
                    return token
            raise ValueError(f"no token for a symbol of {start!r}")
        return token

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word, written in the vocabulary's byte letters.

        One token survives at the end of each start of the word: its last arc. So no path
        is ever given up. Short starts are remembered, as many words share them.
        """
        size = len(word)
        if word in self._final:
            return [self._final[word]]
        if size > _SHORT:
            return self._encode_long(word)
        if len(self._arcs) > _NOTED:
            self._arcs.clear()
        if len(self._before) > _STARTS:
            self._before.clear()
        for length in _fitting(self._final_sizes, word[-_ENDING:]) if word else ():
            token = self._final.get(word[-length:]) if length < size else None
            if token is not None:
                start = word[: size - length]
                last = self._last(start)
                if self._allows(self._target[last], token):
                    break
        else:
            if not word:
                return []
            raise ValueError(f"no token for a symbol of {word!r}")
        path = [token, last]
        while start := start[: -self._letters[last]]:
            last = self._before[start]
            path.append(last)
        path.reverse()
        return path

    def _encode_long(self, word: str) -> list[int]:
        """The same from left to right, for words whose starts would take much memory."""
        size, last = len(word), [-1]
        if len(self._arcs) > _NOTED:
            self._arcs.clear()
        for end in range(1, size + 1):
            tokens, sizes = (self._final, self._final_sizes) if end == size else (self._inner, self._inner_sizes)
            for length in _fitting(sizes, word[max(0, end - _ENDING) : end]):
                token = tokens.get(word[end - length : end]) if length <= end else None
                if token is not None and (length == end or self._allows(self._target[last[end - length]], token)):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token for a symbol of {word!r}")
        path, end = [], size
        while end:
            path.append(last[end])
            end -= self._letters[last[end]]
        path.reverse()
        return path


def _sizes(tokens: Iterable[str]) -> dict[str, tuple[int, ...]]:
    """Lengths of the tokens that a text with these last letters can end with."""
    found: dict[str, set[int]] = {}
    for text in tokens:
        found.setdefault(text[-_ENDING:], set()).add(len(text))
    for ending, sizes in found.items():
        sizes.update(k for k in range(1, len(ending)) if ending[-k:] in tokens)
    return {k: tuple(sorted(v, reverse=True)) for k, v in found.items()}


def _fitting(sizes: dict[str, tuple[int, ...]], ending: str) -> tuple[int, ...]:
    return sizes.get(ending) or sizes.get(ending[1:]) or sizes.get(ending[2:]) or _ONE
