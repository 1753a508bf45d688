"""NumPy and Arrow array helpers for executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] selects the n least significant bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_ROW_OVERHEAD_BYTES = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a non-negative 64-bit integer array and each element's index into them.

    Sorting is several times faster than argsort, so the original indices are packed into the low bits of the sort keys.
    If the values are too large to leave room, their low bits are dropped for the first sort, and a second sort corrects
    the few elements left out of order.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(0, int(values.max(initial=0)).bit_length() + index_bits - 64)
    keys = values.view(np.uint64) >> dropped_bits
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = (keys & np.uint64((1 << index_bits) - 1)).view(np.int64)
    keys >>= index_bits
    if dropped_bits:
        keys = values[order]
        if (keys[1:] < keys[:-1]).any():
            order = order[np.argsort(keys, kind="stable")]
            keys = values[order]
    is_run_start = run_start_mask(keys)
    codes = np.empty_like(order)
    codes[order] = np.cumsum(is_run_start)
    codes -= 1
    return keys[np.flatnonzero(is_run_start)].view(values.dtype), codes


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges. Both ``starts`` and ``ends`` must be sorted in ascending order."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-filling past the end, and append ``padding`` zeros."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a column. The column must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode a binary column without nulls to strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def bounded_slices(row_sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` each. A row that exceeds the limit gets its own slice."""
    offsets = lengths_to_offsets(row_sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES)
    start = 0
    while start < len(row_sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, batch_size: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key_col`` into tables of about ``batch_size`` rows, keeping each key in one table."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        keys, start = pending[key_col].to_numpy(), 0
        while start + batch_size < len(keys) and keys[start + batch_size] != keys[-1]:
            end = int(np.searchsorted(keys, keys[start + batch_size], "right"))
            yield pending[start:end]
            start = end
        pending = pending[start:]
    if pending is not None and len(pending):
        yield pending
