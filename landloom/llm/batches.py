"""Helpers for processing Arrow batches as flat NumPy arrays with row offsets."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, which caps the row count of slices with tiny texts.
_ROW_BYTES = 256


def release_unused_memory() -> None:
    """Release unused pool memory so reused Python workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about ``n_bytes`` of ``column`` each. Rows are never split."""
    for batch in batches:
        release_unused_memory()
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, stop in runs(sizes_to_offsets(sizes)[:-1] // n_bytes):
            yield batch.slice(start, stop - start)
    release_unused_memory()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``values`` at element ``offsets``."""
    offset_buf = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buf, data]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous row in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the half-open ``(start, stop)`` range of each run of consecutive equal rows."""
    return itertools.pairwise(
        [*np.flatnonzero(changes(*columns)).tolist(), len(columns[0])]
    )
