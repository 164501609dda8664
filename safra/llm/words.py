"""Words, lines and hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled in chunks of about one megabyte, so
a task's memory does not depend on its number of rows; a longer text is a chunk
of its own. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, as far as they were needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            n = max(n, CHUNK_BYTES)
            self.up, self.down = (_powers(base, n) for base in (_BASE, _INVERSE))


_POWERS = _Powers()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span [start, end)."""
    _POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _POWERS.up[:len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS.down[starts])


@dataclass
class Chunk:
    """Consecutive texts: row `first` and after, their bytes, and offsets into these."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of `inside` bytes that don't cross texts: starts, ends and each text's bounds.

        Text i has the runs bounds[i] to bounds[i + 1].
        """
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        outside = np.ones(len(self.data) + 2, bool)
        np.logical_not(inside, out=outside[1:-1])
        starts = np.flatnonzero(inside & (outside[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside & (outside[2:] | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(~SPACE[self.data])


def chunks(texts: pa.Array) -> Iterator[Chunk]:
    """The texts of an Arrow column in order; a null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of `size` consecutive words that lie within one text, and bounds."""
    n = max(len(hashes) - size + 1, 0)
    joined = np.full(n, size, np.uint64)
    for k in range(size):
        joined = mix(joined * np.uint64(_BASE) + hashes[k:k + n])
    keep = np.zeros(n + 1, np.int64)
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    np.add.at(keep, bounds[:-1][counts > 0], 1)
    np.add.at(keep, (bounds[:-1] + counts)[counts > 0], -1)
    return joined[np.cumsum(keep[:n]) > 0], np.concatenate([[0], np.cumsum(counts)])


def shingles(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of `size` lower-case words, ascending, and bounds.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    data = LOWER[chunk.data]
    starts, ends, bounds = chunk.words()
    hashes = span_hashes(data, starts, ends)
    found, found_bounds = windows(hashes, bounds, size)
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for n in range(1, size):
            of = counts[short] == n
            at = bounds[:-1][short[of]]
            value = np.full(len(at), n, np.uint64)
            for k in range(n):
                value = mix(value * np.uint64(_BASE) + hashes[at + k])
            whole[of] = value
        found = np.insert(found, found_bounds[short], whole)
        found_bounds = np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, counts > 0))])
    for lo, hi in zip(found_bounds[:-1].tolist(), found_bounds[1:].tolist()):
        found[lo:hi].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[found_bounds[:-1][np.diff(found_bounds) > 0]] = True
    return found[new], np.concatenate([[0], np.cumsum(new)])[found_bounds]
