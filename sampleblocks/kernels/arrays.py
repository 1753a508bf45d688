"""Conversions between Arrow columns and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack(rows: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Serialise the row slices beginning at ``starts`` as binary values, avoiding Spark's per-element overhead."""
    offsets = (np.append(starts, len(rows)) * rows[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())]
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), buffers)


def unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise the slices produced by :func:`pack` into one flat array, in order."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
