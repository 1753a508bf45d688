"""T-occurrence search in an inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np

from sampleblocks.llm.arrays import merge_ranges, lengths_to_run_ids, concat_ranges

# Cost of probing a long posting list relative to merging it, as measured in the paper.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps tokens to the sets containing them. Set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``, without duplicates.

    Each posting list is stored as the sorted boundaries of its runs of consecutive set ids, so a token that appears in
    almost every set, as is common among near-duplicates, is cheap to merge. A set is in a list if an odd number of
    boundaries are less than or equal to its id.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets = offsets
        self._stride = len(offsets)
        _, self._list_of, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        postings = np.sort(
            self._list_of * self._stride + lengths_to_run_ids(np.diff(offsets))
        )
        self._keyed_bounds = np.column_stack(
            merge_ranges(postings, postings + 1)
        ).ravel()
        self._bounds = memoryview(self._keyed_bounds % self._stride)
        self._list_starts = np.searchsorted(
            self._keyed_bounds, np.arange(len(self._lengths) + 1) * self._stride
        )

    def search(
        self, query_id: int, min_overlap: int, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the sets ``i < len(thresholds)`` that share at least ``thresholds[i]`` tokens with set ``query_id``.

        Every threshold must be at least ``min_overlap``, and the query must not be among the searched sets.
        """
        list_ids = self._list_of[self._offsets[query_id] : self._offsets[query_id + 1]]
        list_ids = list_ids[self._lengths[list_ids] > 1]
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        n_long = min(
            min_overlap - 1,
            int(
                min_overlap / (_PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)
            ),
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])

        runs = np.array(
            list(self._merge_skip(short_lists, min_overlap - n_long, len(thresholds))),
            np.int64,
        ).reshape(-1, 3)
        lengths = runs[:, 1] - runs[:, 0]
        candidates = concat_ranges(runs[:, 0], lengths)
        counts = np.repeat(runs[:, 2], lengths)
        can_meet_threshold = counts + n_long >= thresholds[candidates]
        candidates = candidates[can_meet_threshold]
        counts = counts[can_meet_threshold]
        probes = np.sort(long_lists)[:, None] * self._stride + candidates
        counts += (np.searchsorted(self._keyed_bounds, probes, "right") & 1).sum(axis=0)
        return candidates[counts >= thresholds[candidates]]

    def _merge_skip(
        self, list_ids: np.ndarray, min_count: int, end: int
    ) -> Iterator[tuple[int, int, int]]:
        """Heap-merge lists, yielding each run of ids below ``end`` in at least ``min_count`` lists, with its count."""
        bounds, count = self._bounds, 0
        cursors = zip(
            self._list_starts[list_ids].tolist(),
            self._list_starts[list_ids + 1].tolist(),
        )
        heap = sorted((bounds[pos], pos, stop) for pos, stop in cursors)
        while count + len(heap) >= min_count and heap:
            # Each list adds at most one to the count, so no set before the last popped boundary can reach min_count.
            popped = [heapq.heappop(heap) for _ in range(max(1, min_count - count))]
            target = popped[-1][0]
            if target >= end:
                return
            while heap and heap[0][0] == target:
                popped.append(heapq.heappop(heap))
            for _, pos, stop in popped:
                next_pos = bisect_right(bounds, target, pos, stop)
                count += (next_pos & 1) - (pos & 1)
                if next_pos < stop:
                    heapq.heappush(heap, (bounds[next_pos], next_pos, stop))
            if count >= min_count:
                yield target, min(heap[0][0], end), count
