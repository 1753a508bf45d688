"""Blockwise suffix sorting with a difference cover sample (Kärkkäinen, 2007).

The suffixes that start at the cover's residues are ranked first. For any two positions there is a shift of less than
one period that maps both into the cover, so two suffixes with a common prefix of one period can be ordered by a single
rank comparison. The remaining suffixes can therefore be sorted one bucket at a time, keeping only the text, the sample
ranks and one bucket in memory.
"""

import math
from collections.abc import Iterator

import numpy as np

from sampleblocks.llm.arrays import LOW_BYTE_MASKS, sliding_uint64, run_start_mask

# A perfect difference set: every residue modulo the period is the difference of two of these.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))
_COVERED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
SHIFTS = (_COVERED_AFTER[:, None] & _COVERED_AFTER[None, :]).argmax(axis=2)

_BUCKET_SUFFIXES = 1 << 16
_OVERSAMPLING = 32


def _tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs longer than one, given the mask of run starts."""
    return ~(is_run_start & np.append(is_run_start[1:], True))


class SuffixSorter:
    """Sorts the suffixes of a text by at least their first ``depth`` bytes. The text is zero-padded at the end."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._depth = depth
        self._chunks = sliding_uint64(text, depth + 4 * PERIOD)
        sample = np.add.outer(np.arange(0, len(text) + PERIOD, PERIOD), COVER).ravel()
        sorted_sample, is_run_start = self._sort_heads(sample)
        self._ranks = np.empty(len(sample), np.int64)
        self._ranks[self._sample_number(sorted_sample)] = np.cumsum(is_run_start)
        # Prefix doubling: the sample also contains the suffix that starts any whole number of periods later.
        n_periods = 1
        while n_periods * PERIOD < depth:
            next_ranks = self._ranks[
                np.minimum(
                    np.arange(len(sample)) + n_periods * len(COVER), len(sample) - 1
                )
            ]
            _, self._ranks = np.unique(
                self._ranks << 32 | next_ranks, return_inverse=True
            )
            n_periods *= 2

    def sorted_buckets(
        self, positions: np.ndarray, size: int = _BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets of about ``size``. Equal prefixes share a bucket."""
        prefixes = (
            self._chunks[positions] & LOW_BYTE_MASKS[min(8, self._depth)]
        ).byteswap()
        step = math.ceil(size / _OVERSAMPLING)
        splitters = np.sort(prefixes[::step])[_OVERSAMPLING::_OVERSAMPLING]
        buckets = np.searchsorted(splitters, prefixes)
        for bucket in np.flatnonzero(np.bincount(buckets)):
            yield self._resolve_ties(*self._sort_heads(positions[buckets == bucket]))

    def prefix_changes(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a mask of the sorted suffixes that differ from their predecessor in the first ``depth`` bytes."""
        matching = np.arange(1, len(suffixes))
        for offset in range(0, self._depth, 8):
            difference = (
                self._chunks[suffixes[matching] + offset]
                ^ self._chunks[suffixes[matching - 1] + offset]
            )
            matching = matching[
                difference & LOW_BYTE_MASKS[min(8, self._depth - offset)] == 0
            ]
        is_new_prefix = np.ones(len(suffixes), bool)
        is_new_prefix[matching] = False
        return is_new_prefix

    @staticmethod
    def _sample_number(positions: np.ndarray) -> np.ndarray:
        periods = positions // PERIOD
        return periods * len(COVER) + _COVER_INDEX[positions - periods * PERIOD]

    def _sort_heads(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by a prefix of at least one period; also return the start mask of equal-prefix runs."""
        keys = self._chunks[positions].byteswap()
        order = np.argsort(keys)
        positions = positions[order]
        is_run_start = run_start_mask(keys[order])
        # Subsequent sort keys pack the tie group id with as many further prefix bytes as fit.
        n_bytes = (64 - len(positions).bit_length()) // 8
        for offset in range(8, PERIOD, n_bytes):
            tied = np.flatnonzero(_tie_mask(is_run_start))
            suffixes = positions[tied]
            keys = np.cumsum(is_run_start[tied], dtype=np.uint64) << 8 * n_bytes
            keys |= self._chunks[suffixes + offset].byteswap() >> 64 - 8 * n_bytes
            # Most ties persist, and the stable sort runs in linear time on nearly sorted keys.
            order = np.argsort(keys, kind="stable")
            positions[tied], is_run_start[tied] = suffixes[order], run_start_mask(
                keys[order]
            )
        return positions, is_run_start

    def _resolve_ties(
        self, positions: np.ndarray, is_run_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all equal-prefix runs at once, comparing each suffix with its run's pivot by sample rank."""
        tied = np.flatnonzero(_tie_mask(is_run_start))
        while len(tied):
            suffixes, run_starts = positions[tied], np.flatnonzero(is_run_start[tied])
            run_lengths = np.diff(run_starts, append=len(tied))
            pivots = np.repeat(suffixes[run_starts + run_lengths // 2], run_lengths)
            shifts = SHIFTS[suffixes % PERIOD, pivots % PERIOD]
            suffix_ranks, pivot_ranks = (
                self._ranks[self._sample_number(pos + shifts)]
                for pos in (suffixes, pivots)
            )
            signs = np.sign(suffix_ranks - pivot_ranks)
            keys = np.repeat(3 * run_starts, run_lengths) + signs
            order = np.argsort(keys, kind="stable")
            positions[tied], is_run_start[tied] = suffixes[order], run_start_mask(
                keys[order]
            )
            tied = tied[(signs[order] != 0) & _tie_mask(is_run_start[tied])]
        return positions


def first_occurrences(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the first position of each distinct ``length``-byte substring among ``positions``, in ascending order."""
    sorter = SuffixSorter(text, length)
    is_first = np.zeros(len(text), bool)
    for suffixes in sorter.sorted_buckets(positions):
        is_first[
            np.minimum.reduceat(
                suffixes, np.flatnonzero(sorter.prefix_changes(suffixes))
            )
        ] = True
    return np.flatnonzero(is_first)
