"""Word and shingle hashes of whole texts, computed on arrays of bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes that separate words: space and the controls from tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True

#: A random 64-bit value for each byte, the same for upper and lower case of A to Z.
_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]

#: Words are hashed from a text's slices of about this many bytes.
_SLICE = 1 << 20


def _powers(base: int) -> np.ndarray:
    steps = np.full(_SLICE + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hashed(data: np.ndarray) -> np.ndarray:
    """Hashes of the words of one slice: sums of byte values times powers of their place."""
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _POWERS[: len(data)], dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * _INVERSES[starts])


def _long_word(data: np.ndarray, at: int) -> tuple[np.ndarray, int]:
    """Hash and end of the word that begins at ``at``, summed slice by slice."""
    total, factor = 0, 1
    while at < len(data):
        part = data[at : at + _SLICE]
        gaps = np.flatnonzero(_SPACE[part])
        part = part[: gaps[0]] if gaps.size else part
        total += factor * int(np.sum(_VALUES[part] * _POWERS[: len(part)], dtype=np.uint64))
        factor = factor * pow(_BASE, len(part), 1 << 64) % (1 << 64)
        at += len(part)
        if gaps.size:
            break
    return mixed(np.array([total % (1 << 64)], np.uint64)), at


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, letters A to Z in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(data) <= _SLICE:
        return _hashed(data)
    out, at = [], 0
    while at < len(data):
        end = min(at + _SLICE, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if not gaps.size:
                word, at = _long_word(data, at)
                out.append(word)
                continue
            end = at + int(gaps[-1]) + 1  # cut between words
        out.append(_hashed(data[at:end]))
        at = end
    return np.concatenate(out)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words; a shorter text is one run."""
    n = min(n, len(words))
    if not n:
        return words
    h = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        h = mixed(h * np.uint64(_BASE) + words[i : len(words) - n + 1 + i])
    return h


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``n`` words."""
    return np.unique(sequence_hashes(word_hashes(text), n))
