"""Vectorised hashing of words, windows and byte strings for the tasks of this subpackage.

Everything here works on one numpy array at a time inside a Spark task. Hashes
are polynomials over random 64-bit symbol values, computed from prefix sums
modulo 2**64, so the hash of every window of a text costs a few array
operations however long the window is.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Odd multiplier of the polynomials and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed in blocks of about so many bytes, which bounds a task's memory.
BLOCK = 1 << 20
#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of `base` modulo 2**64."""
    size = max(BLOCK * 2, 1 << (count - 1).bit_length())
    return _powers(base, size)[:count]


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, whatever its place."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


def windows_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive values; empty if there are fewer."""
    starts = np.arange(max(0, len(values) - width + 1))
    return spans_hash(values, starts, starts + width)


def word_spans(data: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes without a separator (white space, unless the caller marks other bytes)."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of a UTF-8 text given as an array of bytes."""
    starts, ends = word_spans(data, separators)
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK, side="right")))
        low, high = int(starts[first]), int(ends[last - 1])
        hashes[first:last] = spans_hash(BYTE_VALUES[data[low:high]], starts[first:last] - low, ends[first:last] - low)
        first = last
    return starts, ends, hashes


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (np.minimum or np.maximum) over every run of `width` consecutive values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the smallest hash of each run of `width` consecutive hashes, ties included.

    Two equal runs choose the same places, so equal passages share their
    anchors while only about 2 of `width` places are chosen.
    """
    if len(hashes) < width:
        return np.zeros(0, dtype=np.int64)
    least = sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, dtype=np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
