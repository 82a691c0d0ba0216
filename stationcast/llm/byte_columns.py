"""Text columns as plain bytes, for vectorised work on whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 24
"""Texts taken at once; a longer text is taken alone."""


def contents(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets from 0, bytes) of an array of strings or bytes without nulls."""
    _, offsets, data = array.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return offsets - offsets[0], data


def strings(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """The strings that lie between consecutive ``bounds`` of UTF-8 ``data``."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)])


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` (null: empty) in runs of at most ``size`` bytes, or of one longer text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends, start = contents(texts)[0][1:], 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop
