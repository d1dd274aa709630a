"""Ragged arrays: variable-length rows stored as a flat array of values and an array of row lengths."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_row(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its row."""
    row_offsets = offsets(lengths)
    return np.arange(row_offsets[-1]) - np.repeat(row_offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each row of integer or boolean values."""
    return np.diff(offsets(values)[offsets(lengths)])


def split(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Split the flat array into one view per row."""
    return np.split(values, offsets(lengths)[1:])[:-1]


def run_lengths(*keys: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive elements with identical keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode each row as raw bytes, which Spark can transfer without per-element processing."""
    byte_offsets = pa.array(offsets(lengths) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(
    rows: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_binary_array` back into flat values and row lengths."""
    combined = pa.concat_arrays(
        rows.chunks if isinstance(rows, pa.ChunkedArray) else [rows]
    )
    lengths = pc.binary_length(combined).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(combined.buffers()[2], dtype, count=lengths.sum()), lengths
