"""Hashed word shingles of texts and fast similarity sketches of such sets."""

from __future__ import annotations

import functools

import numpy as np
import xxhash

# Odd multipliers: the golden ratio in 64 bits, and those of the splitmix64 finaliser.
_GOLDEN, _MIX1, _MIX2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    base = int(_GOLDEN)
    steps = np.full((2, size), base, np.uint64)
    steps[1] = pow(base, -1, 2**64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word; words are runs without ASCII white space, A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(12, len(data).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LOWER[data] * up[: len(data)], dtype=np.uint64)])
    return _mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has one shingle of them all; one without words has none.
    """
    words = word_hashes(text) if text else np.array([], np.uint64)
    size = min(size, len(words))
    if not size:
        return words
    out = words[: len(words) - size + 1] + np.uint64(size)
    for k in range(1, size):
        out = _mixed(out * _GOLDEN + words[k : len(words) - size + 1 + k])
    return np.unique(out)


def digest(values: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart, as two signed numbers."""
    low, high = np.frombuffer(xxhash.xxh3_128_digest(values.tobytes()), "<i8").tolist()
    return low, high


def sketch(values: np.ndarray, size: int) -> np.ndarray:
    """A fast similarity sketch: two sets agree in a coordinate as often as they are similar.

    In each round every value falls into a random bin with a random weight, and a bin
    keeps the least (round, weight). After ``size`` rounds the bins are taken in turn, so
    at the latest after twice as many every coordinate is filled. For all but small sets
    one or two rounds are enough.
    """
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    step = max(1, 4096 // len(values))
    for first in range(0, 2 * size, step):
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        x = _mixed(values + (rounds + np.uint64(1)) * _GOLDEN)
        bins = ((x >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24)
        bins = np.where(rounds < size, bins, rounds - np.uint64(size))
        weight = (rounds << np.uint64(40)) | (x & np.uint64(0xFFFFFFFFFF))
        np.minimum.at(out, bins.ravel().astype(np.intp), weight.ravel())
        if out.max() != np.iinfo(np.uint64).max:
            break
    return out


def bands(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of ``rows`` coordinates; sets that share a key are candidates."""
    table = coordinates.reshape(-1, rows)
    key = np.arange(len(table), dtype=np.uint64)
    for column in table.T:
        key = _mixed(key * _GOLDEN + column)
    return key.view(np.int64)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets share."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return int((both[1:] == both[:-1]).sum())
