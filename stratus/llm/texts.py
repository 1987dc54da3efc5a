"""Texts of an Arrow column as flat byte arrays: runs of texts, words, hashes and lookups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# ASCII capitals to small letters, every other byte to itself.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def runs(column: pa.Array, most: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for consecutive whole texts of about ``most`` bytes; null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each text (with the number of words at the end)."""
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    edge = offsets[:-1][full]
    begins[edge] = inside[edge]
    edge = offsets[1:][full] - 1
    ends[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 19) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + block, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE[data[low:high]] * _power(_BASE, high - low), out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * _power(_INVERSE, high - low)[starts[i:j] - low]
        i = j
    return mix(out)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of every ``width`` consecutive words, sorted; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + words[i : i + len(out)]
    return np.unique(mix(out + np.uint64(width)))


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts, first)


class Lookup:
    """Values by 64-bit key: one slot of a hash table for most keys, binary search for the others."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, weight: np.ndarray):
        """``weight`` says which keys are asked for most; they get the slots."""
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        bits = max(4, int(2 * max(len(keys), 1) - 1).bit_length())
        self.shift = np.uint64(64 - bits)
        rank = np.argsort(weight[order], kind="stable")
        slot = self._slot(self.keys[rank])
        self.slots = np.full(1 << bits, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.cells = np.zeros(1 << bits, values.dtype)
        self.slots[slot], self.cells[slot] = self.keys[rank], self.values[rank]

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _ODD) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(value, whether there is one) for each key."""
        slot = self._slot(keys)
        found, out = self.slots[slot] == keys, self.cells[slot]
        rest = np.flatnonzero(~found)
        if len(rest) and len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys[rest]), len(self.keys) - 1)
            hit = self.keys[at] == keys[rest]
            out[rest[hit]], found[rest[hit]] = self.values[at[hit]], True
        out[~found] = 0
        return out, found
