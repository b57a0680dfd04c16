"""Word shingle sets of whole Arrow text columns, computed with numpy.

A word is a run of characters other than ASCII white space, with A-Z lower-cased.
Every word gets a 64-bit hash from prefix sums over the column's UTF-8 bytes, so no
Python object is made per word; a shingle's hash mixes the hashes of its words in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SLICE_BYTES = 1 << 20


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    """base ** 0, base ** 1 .. modulo 2 ** 64, 2 ** bits of them."""
    out = np.full(1 << bits, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``slice_bytes`` (one row at least).

    Yields the first row's number, the rows' offsets (from 0) and their lower-cased bytes;
    a null is an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        start, stop = int(offsets[row]), int(offsets[end])
        raw = data.slice(start, stop - start).to_pybytes() if stop > start else b""
        yield row, offsets[row:end + 1] - offsets[row], np.frombuffer(raw.translate(_LOWER), np.uint8)
        row = end


def _word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each row's first word (with the total at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] |= inside[1:-1][edges]
    last[edges - 1] |= inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    bits = max(int(len(data)).bit_length(), 20)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(int(_BASE), bits)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(int(_INVERSE), bits)[starts]), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct shingle hashes of each row's text, for runs of rows.

    Yields the first row's number, the hashes of all rows in one array (sorted within a row) and
    how many belong to each row.  A text of fewer than ``width`` words has its whole word sequence
    as its one shingle; a text without words, or null, has none.
    """
    for row, offsets, data in text_slices(column):
        words, first = _word_hashes(offsets, data)
        count = np.diff(first)
        sizes = np.where(count >= width, count - width + 1, np.minimum(count, 1))
        flat = np.zeros(int(sizes.sum()), np.uint64)
        full = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            full = mix(full + words[k:k + len(full)] + np.uint64(k + 1))
        long = np.repeat(count >= width, sizes)
        ends = np.repeat(first[1:], count)[:len(full)]
        flat[long] = full[np.arange(width, len(full) + width) <= ends]
        short = (count > 0) & (count < width)
        one, at, n = np.zeros(int(short.sum()), np.uint64), first[:-1][short], count[short]
        for k in range(width - 1):
            word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(at) else one
            one = np.where(k < n, mix(one + word + np.uint64(k + 1)), one)
        flat[~long] = mix(one + n.astype(np.uint64) + np.uint64(width))
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a > 1:
                flat[a:b].sort()
        fresh = np.ones(len(flat), bool)
        fresh[1:] = flat[1:] != flat[:-1]
        fresh[cuts[:-1][sizes > 0]] = True
        yield row, flat[fresh], np.bincount(np.repeat(np.arange(len(sizes)), sizes)[fresh], minlength=len(sizes))
