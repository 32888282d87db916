"""Hashes of word n-grams of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
#: One random number per byte; A-Z share those of a-z.
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def run_hashes(raw: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, beginning and end of every run of bytes outside ``gap`` (one flag per byte value), A-Z as a-z."""
    outside = np.concatenate([[True], gap[raw], [True]])
    first, end = np.flatnonzero(outside[:-1] & ~outside[1:]), np.flatnonzero(~outside[:-1] & outside[1:])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)])
    hashes = _mixed((sums[end] - sums[first]) * _powers(_INVERSE, len(raw) + 1)[first] + (end - first).astype(np.uint64))
    return hashes, first, end


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, A-Z as a-z), and the offsets of each text's words."""
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    hashes, first, _ = run_hashes(np.frombuffer(b" ".join([*parts, b""]), np.uint8), _SPACE)
    starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
    return hashes, np.searchsorted(first, starts)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every ``size`` consecutive words of each text.

    A text of fewer words has one shingle, the whole of it; one without words has none.
    """
    words, bounds = word_hashes(texts)
    n = max(0, len(words) - size + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + words[k:k + n]
    rolled = _mixed(rolled)
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= size:
            own = np.sort(rolled[a:b - size + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = np.uint64((int(whole) * int(_BASE) + int(w)) % (1 << 64))
            sets.append(_mixed(np.array([whole])))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
