"""Words and hashes of whole texts, found by numpy in the byte buffers of Arrow batches."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SLICE_TEXTS = 4096
_SPAN = 1 << 20  # bytes hashed at a time
_BASE = 0x9E3779B97F4A7C15 | 1


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Bytes of a word: letters, digits and everything outside ASCII; or everything but white space.
ALNUM = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NON_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

KINDS = 64
SPACE_KIND = 26


def _byte_kinds() -> np.ndarray:
    """Letters without case, white space, other ASCII, and 32 kinds of bytes outside ASCII, also without case."""
    kinds = np.full(256, SPACE_KIND + 1, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = SPACE_KIND
    for first in (0x41, 0x61):
        kinds[first:first + 26] = np.arange(26)
    kinds[0x80:] = 28 + np.arange(128) % 32
    return kinds


BYTE_KIND = _byte_kinds()  # of KINDS kinds, for models of characters


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _powers:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(_SPAN + 1, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; ``starts`` ascend. Equal bytes give equal hashes anywhere."""
    out = np.empty(len(starts), np.uint64)
    up, down = _power_tables()
    at = 0
    while at < len(starts):
        first = int(starts[at])
        stop = max(int(np.searchsorted(starts, first + _SPAN // 2)), at + 1)
        s, e = starts[at:stop] - first, ends[at:stop] - first
        long = np.flatnonzero(e - s > _SPAN // 2)
        width = min(int(e.max()), _SPAN)
        sums = np.zeros(width + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[first:first + width]] * up[:width], out=sums[1:])
        out[at:stop] = mix((sums[np.minimum(e, width)] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        for i in long:
            raw = hashlib.blake2b(data[starts[at + i]:ends[at + i]].tobytes(), digest_size=8).digest()
            out[at + i] = int.from_bytes(raw, "little")
        at = stop
    return out


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values; one for each start that has a full run."""
    n = max(len(values) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + values[k:k + n]
    return mix(out)


@dataclass
class Words:
    """Words of several texts: byte ``starts`` and ``ends``; text i has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


@dataclass
class TextSlice:
    """Consecutive texts of a batch: rows ``low:high``, text i at ``data[offsets[i]:offsets[i + 1]]``."""

    low: int
    high: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, word_bytes: np.ndarray) -> Words:
        """Maximal runs of ``word_bytes``; none reaches over the end of a text."""
        inside = word_bytes[self.data]
        n = len(inside)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, self.offsets))

    def lower_words(self) -> tuple[Words, np.ndarray]:
        """Runs of letters, digits and bytes outside ASCII, and a hash of each without regard to the case of A-Z."""
        words = self.words(ALNUM)
        return words, span_hashes(LOWER[self.data], words.starts, words.ends)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES, max_texts: int = SLICE_TEXTS) -> Iterator[TextSlice]:
    """Cut a string column without nulls into slices of whole texts, a longer text alone in its slice."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1
        high = min(max(high, low + 1), low + max_texts, n)
        yield TextSlice(low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


def per_text(reduce: np.ufunc, values: np.ndarray, first: np.ndarray, empty) -> np.ndarray:
    """``reduce`` the values of each text (``first`` as in Words); ``empty`` for a text without any."""
    out = np.full(len(first) - 1, empty, values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = reduce.reduceat(values, first[:-1][full])
    return out


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on that has so many; equal to span_hashes of them."""
    out = np.empty(max(len(data) - size + 1, 0), np.uint64)
    up, down = _power_tables()
    step = _SPAN - size
    for at in range(0, len(out), step):
        part = data[at:at + _SPAN]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * up[:len(part)], out=sums[1:])
        found = sums[size:] - sums[:-size]
        found *= down[:len(found)]
        found = mix(found + np.uint64(size))
        out[at:at + step] = found[:min(step, len(out) - at)]
    return out
