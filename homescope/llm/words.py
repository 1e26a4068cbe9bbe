"""Vectorized word hashing over Arrow text columns.

A word is a maximal run of characters other than the space and the controls
0x09 to 0x0D; A-Z count as a-z. Every word gets a 64-bit hash that depends on
its bytes alone, so tasks on different machines agree without a shared
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)
_BYTE[65:91] = _BYTE[97:123]

_powers: dict[int, np.ndarray] = {}


def power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` holding about ``most`` bytes each, one row at least."""
    ends = np.cumsum([0 if n is None else n for n in pc.binary_length(texts).to_pylist()])
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield start, stop
        start = stop


def word_spans(texts: pa.Array, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a slice of texts: ``hashes``, byte ``starts`` and ``ends`` within the
    joined bytes, and ``bounds`` so that text i has the words bounds[i] to bounds[i + 1]. A
    null text has none. ``between`` says of every byte whether it separates words; a line feed does."""
    parts = [b"" if t is None else t for t in texts.cast(pa.large_binary()).to_pylist()]
    joined = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    space = between[joined]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE[joined] * power(_BASE, len(joined)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * power(_BASE_INVERSE, len(joined))[starts])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    return hashes, starts, ends, bounds


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of one text, sorted; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x2545F4914F6CDD1D) + words[k : len(words) - size + 1 + k]
    return np.unique(mix(total))
