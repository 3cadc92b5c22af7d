"""Arrow batches of text columns: bounded slices, and word positions and hashes by whole arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
HASH_BLOCK = 1 << 20
# Finished sketches reach Spark's driver in this many steps, each of which is a job.
DRIVER_READS = 8

# Words are separated by these bytes, which never occur inside a multi-byte UTF-8 character.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close values end up far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
# The same table with A-Z given the values of a-z.
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` powers of the hash base modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < length:
        size = max(length, 2 * len(_powers[0]), 1 << 16)
        grown = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        _powers = grown[0], grown[1]
    return _powers


def _return_free_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their tasks, and would keep it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last
        _return_free_memory()


class Words:
    """The words of a slice of texts as positions in one byte array.

    ``starts`` and ``ends`` are byte positions of each word, ``bounds[i]:bounds[i + 1]`` the words
    of text ``i``. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = whole[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        blank = SPACE[self.data]
        starts, ends = ~blank, ~blank
        starts[1:] &= blank[:-1]
        ends[:-1] &= blank[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(blank))]
        starts[inner] = ~blank[inner]
        ends[inner - 1] = ~blank[inner - 1]
        self.blank = blank
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def hashes(self, byte_values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        """A 64-bit hash of every word, the same wherever the word stands."""
        out = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(out):
            begin = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, begin + HASH_BLOCK, "right")))
            size = self.ends[last - 1] - begin
            power, inverse = powers(size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(byte_values[self.data[begin:begin + size]] * power[:size], out=sums[1:])
            at, to = self.starts[first:last] - begin, self.ends[first:last] - begin
            out[first:last] = (sums[to] - sums[at]) * inverse[at]
            first = last
        return mix(out)

    def per_text(self, flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Sum ``flags`` over each text, whose part is ``bounds[i]:bounds[i + 1]``."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[bounds[1:]] - sums[bounds[:-1]]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = powers(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:count])


def windows_inside(bounds: np.ndarray, size: int, count: int) -> np.ndarray:
    """Mark the window starts whose ``size`` words all belong to one text."""
    inside = np.ones(max(count, 0), bool)
    for back in range(1, size):
        crossing = bounds[1:-1] - back
        inside[crossing[(crossing >= 0) & (crossing < count)]] = False
    return inside


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Mark the positions covered by runs of ``size`` that begin where ``starts`` is true."""
    steps = np.zeros(length + 1, np.int32)
    at = np.flatnonzero(starts)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + size, -1)
    return np.cumsum(steps[:-1]) > 0
