"""Vectorised text helpers for Arrow batches: words, hashes and shingles of many texts at once.

Hashes are 64-bit and the same on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are processed in groups of about this many bytes, which bounds a task's memory.
# A text longer than this is processed on its own.
GROUP_BYTES = 2_000_000

# The white space that separates words: space, tab and the ASCII line separators.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32

# An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, GROUP_BYTES + 65_536)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``values[start:end]``; equal spans have equal hashes wherever they lie.

    ``values`` are non-zero byte or character codes as uint64.
    """
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=total[1:])
    h = total[ends] - total[starts]
    h *= _power_table(_INVERSE, len(values))[starts]
    return mix(h ^ (ends - starts).astype(np.uint64))


def groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(position of the first text, texts as UTF-8) for runs of about ``limit`` bytes; null is empty."""
    texts = column.cast(pa.binary()).to_pylist()
    first, size = 0, 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if size and size + n > limit:
            yield first, [x or b"" for x in texts[first:i]]
            first, size = i, 0
        size += n
    if first < len(texts):
        yield first, [x or b"" for x in texts[first:]]


def words(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words begin (n + 1 bounds)."""
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    black = ~WHITE[buffer]
    edges = np.flatnonzero(np.diff(black.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    codes = _LOWER[buffer] if lower else buffer.astype(np.uint64)
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths + 1)]))
    # The code 0 would not count towards a hash, so codes are shifted by one.
    return span_hashes(codes + np.uint64(1), starts, ends), bounds


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` values, one for each place where a run begins."""
    width = min(size, len(word_hashes))
    n = len(word_hashes) - width + 1
    h = np.full(n if width else 0, width, dtype=np.uint64)
    for k in range(width):
        h *= np.uint64(_BASE)
        h += word_hashes[k : n + k]
        h ^= h >> np.uint64(29)
    return mix(h)


def shingle_sets(texts: list[bytes], size: int, lower: bool = True) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words.

    A shorter text is one run; a text without words has none.
    """
    h, bounds = words(texts, lower)
    every = shingles(h, size)
    for a, b in zip(bounds[:-1], bounds[1:]):
        s = every[a : b - size + 1] if b - a >= size else shingles(h[a:b], size)
        s = np.sort(s)
        yield s[np.append(True, s[1:] != s[:-1])] if len(s) else s


def parity(hashes: np.ndarray, words: int) -> np.ndarray:
    """64 * ``words`` bits, of which each hash of a set flips one; ``words`` is a power of two."""
    shift = np.uint64(64 - (64 * words).bit_length() + 1)
    odd = np.bincount((hashes >> shift).astype(np.int64), minlength=64 * words).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def signed(h: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed bigint."""
    return h.view(np.int64)
