"""Elias-Fano encoding of sorted integers, read in place from a buffer such as a memory-mapped file.

The low bits of each value are bit-packed. The high bits are stored in unary: value ``i`` sets bit ``high + i``. This
takes less than ``2 + log2(max_value / count)`` bits per value.
"""

from functools import cached_property

import numpy as np

from sampleblocks.llm.arrays import merge_ranges, concat_ranges, run_start_mask

_HEADER_BYTES = 24


def _encode_header(*fields: int) -> bytes:
    return np.array(fields, "<i8").tobytes().ljust(_HEADER_BYTES, b"\0")


class PackedArray:
    """A bit-packed array of fixed-width integers, up to 57 bits each."""

    def __init__(self, buffer: memoryview) -> None:
        self._length, self.width, n_bytes = np.frombuffer(buffer, "<i8", 3).tolist()
        self._chunks = np.ndarray(n_bytes - 7, "<u8", buffer, _HEADER_BYTES, (1,))
        self.n_bytes = _HEADER_BYTES + n_bytes

    @staticmethod
    def encode(values: np.ndarray, width: int) -> bytes:
        """Pack the lowest ``width`` bits of each value."""
        bits = np.unpackbits(
            values.astype("<i8").view(np.uint8).reshape(-1, 8), 1, width, "little"
        )
        body = np.packbits(bits, bitorder="little").tobytes() + bytes(8)
        return _encode_header(len(values), width, len(body)) + body

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        bit_pos = indexes * self.width
        return (self._chunks[bit_pos >> 3] >> (bit_pos & 7).view(np.uint64)).view(
            np.int64
        ) & (1 << self.width) - 1


class EliasFano:
    """A non-decreasing sequence with vectorized random access and successor search."""

    def __init__(self, buffer: memoryview) -> None:
        self._lows = PackedArray(buffer)
        n_bytes = int(np.frombuffer(buffer, "<i8", 1, self._lows.n_bytes)[0])
        self._unary = np.frombuffer(
            buffer, np.uint8, n_bytes, self._lows.n_bytes + _HEADER_BYTES
        )
        self.n_bytes = self._lows.n_bytes + _HEADER_BYTES + n_bytes

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode non-negative values, which must be sorted in ascending order."""
        max_value = int(values.max(initial=0))
        width = min(57, max(0, (max_value // max(1, len(values))).bit_length() - 1))
        unary = np.zeros((max_value >> width) + len(values) + 2, bool)
        unary[(values >> width) + np.arange(len(values))] = True
        body = np.packbits(unary, bitorder="little").tobytes()
        return PackedArray.encode(values, width) + _encode_header(len(body)) + body

    @cached_property
    def _ones(self) -> np.ndarray:
        """The select index of the set bits, built lazily."""
        return np.flatnonzero(np.unpackbits(self._unary, bitorder="little").view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """The start index of each high-bits bucket, derived from the zero bits. The last bucket is empty."""
        zeros = np.flatnonzero(
            np.unpackbits(~self._unary, bitorder="little").view(bool)
        )
        return np.append(0, zeros - np.arange(len(zeros)))

    def __len__(self) -> int:
        return len(self._lows)

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return self._ones[indexes] - indexes << self._lows.width | self._lows[indexes]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and value of the first element >= each target, or ``len(self)`` and -1 if there is none.

        Targets must be in ascending order. Their high bits select buckets directly, and only those are decoded.
        """
        buckets = np.minimum(targets >> self._lows.width, len(self._bucket_starts) - 2)
        buckets = buckets[run_start_mask(buckets)]
        ends = np.minimum(self._bucket_starts[buckets + 1] + 1, len(self))
        starts, ends = merge_ranges(self._bucket_starts[buckets], ends)
        indexes = concat_ranges(starts, ends - starts)
        values = self[indexes]
        positions = np.searchsorted(values, targets)
        return (
            np.append(indexes, len(self))[positions],
            np.append(values, -1)[positions],
        )
