"""Content-defined anchors: short substrings used as keys to match identical windows of text.

A window's anchor is its leftmost substring with the smallest hash (a minimiser; Roberts et al., 2004). Identical
windows have the same anchor at the same offset, and adjacent windows usually share an anchor.
"""

from typing import NamedTuple

import numpy as np

from sampleblocks.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    HASH_MULTIPLIERS,
    sliding_uint64,
    mix,
    run_start_mask,
)

MAX_WINDOW = 1 << 15

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(2 * MAX_WINDOW - 1)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    The fields hold each run's anchor hash, text index, first window position, window count and anchor position.
    """

    keys: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


def anchor_length(window: int) -> int:
    """Return the largest power of two up to a third of the window size, with a minimum of 1.

    This keeps anchors long enough to be selective and short enough to be shared by many windows.
    """
    return 1 << max(1, window // 3).bit_length() - 1


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> AnchorRuns:
    """Group consecutive windows of the concatenated texts by anchor, excluding windows that cross a text boundary.

    Positions are relative to the start of ``data``.
    """
    length = anchor_length(window)
    chunks = sliding_uint64(data)
    n_windows = max(0, len(data) - window + 1)
    batches = [np.empty((3, 0), np.int64)]
    prev_anchor = -1
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        n_candidates = min(_WINDOWS_PER_BATCH, n_windows - start) + window - length
        hashes = _rolling_hashes(
            chunks[start : start + n_candidates + max(0, length - 8)], length
        )
        minima = _sliding_minima(
            hashes & ~_POSITION_MASK | np.arange(n_candidates, dtype=np.uint64),
            window - length + 1,
        )
        run_starts = np.flatnonzero(run_start_mask(minima))
        anchors = start + (minima[run_starts] & _POSITION_MASK).view(np.int64)
        batch = np.stack(
            [mix(hashes[anchors - start]).view(np.int64), start + run_starts, anchors]
        )
        batches.append(batch[:, anchors != prev_anchor])
        prev_anchor = anchors[-1]
    keys, starts, anchors = np.concatenate(batches, axis=1)
    text_indices = np.searchsorted(offsets, anchors, "right") - 1
    ends = np.minimum(
        np.append(starts, n_windows)[1:], offsets[text_indices + 1] - window + 1
    )
    starts = np.maximum(starts, offsets[text_indices])
    is_valid = ends > starts
    return AnchorRuns(
        keys[is_valid].view(np.uint64),
        text_indices[is_valid],
        starts[is_valid],
        (ends - starts)[is_valid],
        anchors[is_valid],
    )


def _rolling_hashes(chunks: np.ndarray, length: int) -> np.ndarray:
    hashes = (chunks & LOW_BYTE_MASKS[min(8, length)]) * GOLDEN_GAMMA
    span = 8
    hashes ^= hashes >> 32
    while span < length:
        hashes = hashes[:-span] * HASH_MULTIPLIERS[0] + hashes[span:]
        hashes ^= hashes >> 29
        span *= 2
    return hashes * HASH_MULTIPLIERS[1]


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
