"""Vectorised hashing of bytes, words and runs of tokens, one document at a time.

A run of tokens hashes to a polynomial over 64-bit integers. Prefix sums give
the hash of any run in constant time, so windows of any length cost the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Longest stretch hashed at once; longer texts are worked through in pieces.
PIECE = 1 << 20

_RNG = np.random.default_rng(20240229)
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)

#: Byte values with A-Z read as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

#: Space, tab, line feed, vertical tab, form feed and carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: list[np.ndarray] = []


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown to at least ``size`` entries."""
    if not _powers or len(_powers[0]) < size:
        length = max(1 << 14, 1 << (size - 1).bit_length())
        _powers[:] = []
        for base in (_BASE, _INVERSE):
            steps = np.full(length, base, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps, dtype=np.uint64))
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (an invertible finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Runs:
    """Hashes of runs of one token sequence of at most a piece's length."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[: len(values)], out=self._sums[1:])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of tokens ``starts[i]`` up to but without ``ends[i]``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """Hash of each run of ``length`` tokens, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def texts(column: pa.Array):
    """Each text of an Arrow string column as an array of UTF-8 bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield raw[start:end]


def word_values(text: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """One 64-bit hash per word of a text, words being runs of other than white space."""
    if len(text) <= PIECE:
        return _word_values(text, values)
    found, at = [], 0
    while at < len(text):
        end = min(at + PIECE, len(text))
        while end < len(text) and not IS_SPACE[text[end]]:
            gap = np.flatnonzero(IS_SPACE[text[end: end + PIECE]])
            end = end + int(gap[0]) if len(gap) else min(end + PIECE, len(text))
        found.append(_word_values(text[at:end], values))
        at = end
    return np.concatenate(found)


def _word_values(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(text) + 2, dtype=bool)
    inside[1:-1] = (text != 32) & (text - np.uint8(9) > 4)
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(turns):
        return np.zeros(0, dtype=np.uint64)
    return Runs(values.take(text)).at(turns[0::2], turns[1::2])
