"""Strings as flat byte arrays: joining an Arrow column, and copying pieces to computed places."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def joined(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a string or binary array and the length of each value."""
    strings = strings.cast(pa.large_binary())
    offsets = np.frombuffer(strings.buffers()[1] or bytes(8), np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], np.diff(offsets)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def flat(column: pa.ChunkedArray) -> pa.Array:
    """A table's column as one array."""
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def slices(sizes: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of values whose sizes add up to at most ``most``, or one larger value."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
