"""Numpy views of Arrow text columns: the bytes, words and word windows of many
texts at once. Words are runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 2 << 20
_CHUNK = 1 << 18

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20170101)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE_FOLDED = _BYTE_CODE.copy()
_BYTE_CODE_FOLDED[65:91] = _BYTE_CODE[97:123]
_BASE = int(_rng.integers(1, 1 << 62)) * 4 + 3
_STEP_CODE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, _CHUNK + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), _CHUNK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of bounded text size, in order."""
    sizes = np.asarray(pc.binary_length(batch.column(text)).fill_null(0), np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and where each text starts; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, parting: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each text (one entry more).
    `parting` tells of each byte value whether it lies between words."""
    inside = ~parting[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | cut[1:-1]
    end[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with fold_case, A-Z count as a-z."""
    code = _BYTE_CODE_FOLDED if fold_case else _BYTE_CODE
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _CHUNK, side="right")))
        n = int(ends[j - 1] - low)
        power, inverse = (_POWER, _INVERSE) if n <= _CHUNK else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 2**64), n + 1))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(code[data[low : low + n]] * power[:n], out=total[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (total[e] - total[s]) * inverse[s]
        i = j
    return mixed(out)


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of `size` words that lie within one text, and the
    position of each window's first word. `first`: as word_spans gives it."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words[k : k + n] * _STEP_CODE[k]
    crosses = np.zeros(len(words) + 1, bool)
    for k in range(1, size):
        at = first[1:-1] - k
        crosses[at[at >= 0]] = True
    # A text boundary at word b makes the windows starting at b-size+1 .. b-1 cross it.
    at = np.flatnonzero(~crosses[:n])
    return mixed(total[at]), at


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of `values` over each text's range first[i]:first[i+1]."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
