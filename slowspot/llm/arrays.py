"""NumPy and Arrow helpers for code that runs inside Spark tasks.

Variable-length rows are stored flattened: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Arrays derived from a text use about ten times as much memory as the text itself.
_SLICE_BYTES = 2**20


def mix_keys(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit keys, so similar keys map to unrelated values."""
    mixed = keys + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts, and the new row offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        sorted_values[start:end].sort()
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    return (
        sorted_values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert flattened rows to an Arrow list array. Spark has no uint64, so it becomes int64."""
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list column."""
    list_array = whole(column)
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy(), offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack flattened rows into an Arrow binary array, which Spark transfers as opaque bytes."""
    data = np.ascontiguousarray(values)
    byte_width = data.itemsize * int(np.prod(data.shape[1:]))
    offsets_buffer = pa.array(offsets * byte_width, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(data.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column."""
    array = whole(column).cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers outlive their tasks, and the Arrow and NumPy allocators would otherwise each retain
    their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_with_memory_release(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a task's batches, calling :func:`release_memory` before each and after the last."""
    for batch in batches:
        release_memory()
        yield batch
    release_memory()


def split_into_slices(
    batch: pa.Table | pa.RecordBatch,
) -> list[pa.Table | pa.RecordBatch]:
    """Split a batch into zero-copy slices averaging about 1 MB, keeping rows intact and in order."""
    step = math.ceil(len(batch) * _SLICE_BYTES / max(batch.nbytes, 1))
    return (
        [batch.slice(start, step) for start in range(0, len(batch), step)]
        if step
        else [batch]
    )


class KeyTable:
    """Static lookup table of uniformly hashed 64-bit keys, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._order]
        prefix_bits = min(len(keys).bit_length() + 5, 24)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def matches(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's index in ``keys`` and in the array the table was built from."""
        candidates = np.flatnonzero(
            self._occupied[(keys >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._keys, keys[candidates], "left")
        match_counts = np.searchsorted(self._keys, keys[candidates], "right") - starts
        return (
            np.repeat(candidates, match_counts),
            self._order[spans(starts, match_counts)],
        )
