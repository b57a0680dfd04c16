"""Words of whole Arrow text columns as numbers of a dictionary, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def numbered_words(offsets: np.ndarray, data: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number and first byte of every word, and the distinct words by number.

    ``offsets`` and ``data`` are rows of text as ``text_slices`` gives them.  Bytes that are true in
    ``between`` (a table of 256) separate words, and so does the end of a row.
    """
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.int64), starts, pa.array([], pa.string())
    letters = data[inside]
    # Where words begin once the bytes between them are gone.
    cuts = np.append(np.flatnonzero(begins[inside]), len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(letters)).dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), starts, words.dictionary


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order, each with the sum of its weights."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(weights[order], first)
