"""Hashes of all spans of a sequence, and the anchors that stand for them.

Everything works on whole Arrow batches, cut into slices of a few MB, with all documents
of a slice laid end to end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is a slice of its own.
SLICE = 1 << 21

#: Two odd multipliers: spans that agree under both are taken as equal.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit permutation that spreads every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Spans:
    """Polynomial hashes, modulo 2**64, of any span of a sequence of numbers."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        size = 1 << max(16, (len(values) + 1).bit_length())
        self.back = _powers(pow(base, -1, 1 << 64), size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, size)[:len(values)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row (exclusive), bytes and row offsets of successive slices of a batch."""
    column = batch.column(text)
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


@dataclass(frozen=True)
class Words:
    """The words of a slice: where they start and end, their hashes, and each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words, which are runs of anything but ASCII white space, of the rows of a slice."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid[:-1]])
    starts = np.flatnonzero(solid & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~solid))
    return Words(starts, ends, Spans(byte_values(data)).hashes(starts, ends), np.searchsorted(starts, offsets))


@dataclass(frozen=True)
class Blocks:
    """Runs of windows that share an anchor.

    ``first`` and ``last`` are the positions where the first and the last window of each
    block start; ``anchors`` holds the anchors' hashes and ``contents`` those of
    everything that the block's windows cover.
    """

    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray


def anchored_blocks(spans: Spans, rows: np.ndarray, window: int, seed: int) -> Blocks:
    """Winnowing: each window's anchor is its smallest ``seed``-long part by hash.

    ``rows`` are the offsets of the rows; no window crosses them. Equal windows have equal
    anchors at equal places, so windows need comparing only with those of the same anchor.
    """
    n = len(spans.sums) - 1
    none = np.empty(0, np.int64)
    if n < window:
        return Blocks(none, none, none.astype(np.uint64), none.astype(np.uint64))
    at = np.arange(n - seed + 1)
    seeds = spans.hashes(at, at + seed)
    bits = np.uint64(n.bit_length())
    least = seeds >> bits << bits | at.astype(np.uint64)
    width, reach = window - seed + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    row_end = np.repeat(rows[1:], np.diff(rows))[:len(anchor)]
    whole = np.flatnonzero(np.arange(len(anchor)) + window <= row_end)
    if not len(whole):
        return Blocks(none, none, none.astype(np.uint64), none.astype(np.uint64))
    new = np.flatnonzero(np.concatenate([[True], np.diff(anchor[whole]) != 0]))
    first, last = whole[new], whole[np.append(new[1:] - 1, len(whole) - 1)]
    chosen = anchor[first]
    contents = mixed(spans.hashes(first, last + window) + (chosen - first).astype(np.uint64))
    return Blocks(first, last, seeds[chosen], contents)
