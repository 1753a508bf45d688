"""Word tokenisation. A word is a run of characters delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np

from sampleblocks.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    bounded_slices,
    sliding_uint64,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rough estimate used to size tasks before word counts are available.
BYTES_PER_WORD = 6

# Process texts in small chunks so that the many intermediate arrays stay in the CPU cache.
_CHUNK_BYTES = 1 << 17


class Words(NamedTuple):
    """The words in a batch of texts. Text ``i`` has the words at indices ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split concatenated UTF-8 texts into words and compute a 64-bit hash of each, lowercasing only A-Z."""
    chunk_results = [(np.empty(0, np.uint64), *np.empty((2, 0), np.int64))]
    for text_slice in bounded_slices(np.diff(offsets), _CHUNK_BYTES):
        chunk_offsets = offsets[text_slice.start : text_slice.stop + 1]
        hashes, starts, lengths = _find_words(
            data[chunk_offsets[0] : chunk_offsets[-1]], chunk_offsets - chunk_offsets[0]
        )
        chunk_results.append((hashes, starts + chunk_offsets[0], lengths))
    hashes, starts, lengths = map(np.concatenate, zip(*chunk_results))
    return Words(hashes, starts, lengths, np.searchsorted(starts, offsets))


def _find_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    lowercased = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(
        ord("a") - ord("A")
    )
    return _hash_spans(lowercased, starts, lengths), starts, lengths


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the hashes of each span's eight-byte chunks, each salted with its distance from the span's end."""
    chunks = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix(
            (chunks[positions] & LOW_BYTE_MASKS[np.minimum(n_remaining, 8)])
            + n_remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    extra_hashes = hash_chunks(
        starts[span_indices] + chunk_offsets, lengths[span_indices] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes
