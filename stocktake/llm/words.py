"""Words of a text as 64-bit hashes, computed on bytes with numpy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Hashes do not depend on
the process or machine, so tasks can compare them.
"""

from __future__ import annotations

import numpy as np

#: Texts are hashed in slices of about so many bytes, cut at white space, to bound memory.
SLICE_BYTES = 1 << 22

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_SPLIT_SPACE = b" \t\n\v\f\r"


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(n, _BASE, dtype=np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_TABLES = _powers(1 << 16)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_bounds(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a byte array."""
    inside = np.zeros(len(buf) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[buf]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _slices(data: bytes):
    start = 0
    while len(data) - start > SLICE_BYTES:
        stop = max(data.rfind(bytes([c]), start, start + SLICE_BYTES) for c in _SPLIT_SPACE)
        if stop <= start:  # one word fills the slice: take all of it
            later = [p for c in _SPLIT_SPACE if (p := data.find(bytes([c]), start + SLICE_BYTES)) >= 0]
            stop = min(later, default=len(data))
        yield data[start:stop]
        start = stop
    yield data[start:]


def _hash_slice(data: bytes) -> np.ndarray:
    global _TABLES
    buf = np.frombuffer(data, dtype=np.uint8)
    starts, ends = word_bounds(buf)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    if len(buf) > len(_TABLES[0]):
        _TABLES = _powers(1 << int(len(buf) - 1).bit_length())
    up, down = _TABLES
    sums = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * up[: len(buf)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of UTF-8 ``data``, in order; equal words have equal hashes."""
    if len(data) <= SLICE_BYTES:
        return _hash_slice(data)
    return np.concatenate([_hash_slice(part) for part in _slices(data)])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` successive words; none when there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += words[k:k + n]
    return mix(total)


def shingle_set(data: bytes, size: int) -> np.ndarray:
    """Sorted distinct window hashes; a shorter text is one window of all its words."""
    words = word_hashes(data)
    if 0 < len(words) < size:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(window_hashes(words, size))
