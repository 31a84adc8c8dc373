"""NumPy helpers for ragged arrays, stored as a flat array of values plus the length of each list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Avoids ``np.unique``, which hashes integers and is several times slower."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def to_list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column by splitting ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_column(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_column``, but encode each list as raw bytes to avoid per-element processing in Spark."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into flat values and lengths. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert a numeric list column to a matrix, zero-padding or truncating each row to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    matrix = np.zeros((len(column), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
