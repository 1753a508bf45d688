"""Split texts into passages and extract a fixed-length feature vector for each."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sampleblocks.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from sampleblocks.llm.words import split_words

PASSAGE_WORDS = 64

# Classes for the byte histogram. Any other byte is counted in an extra catch-all class.
_BYTE_CLASSES = [
    *(
        group.encode()
        for group in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " \t",
            "\r\n",
        )
    ),
    *(char.encode() for char in string.punctuation),
    bytes(range(0x80, 0xE0)),
    bytes(range(0xE0, 0x100)),
]
_CLASS_OF_BYTE = np.array(
    [
        next(
            (i for i, group in enumerate(_BYTE_CLASSES) if byte in group),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_N_WORD_LENGTHS = 12
_N_WORD_BUCKETS = 64
N_FEATURES = _N_CLASSES + _N_WORD_LENGTHS + _N_WORD_BUCKETS + 4


class Bags(NamedTuple):
    """Passage features grouped by document. The bag for document ``i`` is ``features[offsets[i]:offsets[i + 1]]``."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, doc_indices: np.ndarray) -> "Bags":
        """Return the bags of the documents at the given indices."""
        sizes = self.offsets[doc_indices + 1] - self.offsets[doc_indices]
        return Bags(
            self.features[concat_ranges(self.offsets[doc_indices], sizes)],
            lengths_to_offsets(sizes),
        )


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text into evenly sized passages of up to ``PASSAGE_WORDS`` words, and extract their features.

    A text with no words yields one passage. Features lie between 0 and 1: they are the square roots of the proportions
    of byte classes, word lengths, word hash buckets and three types of repetition, and of the relative passage length.
    """
    data, offsets = flatten_bytes(texts)
    words = split_words(data, offsets)
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    bag_offsets = lengths_to_offsets(n_passages)
    doc_indices = lengths_to_run_ids(n_passages)
    word_offsets = (
        words.offsets[doc_indices]
        + concat_ranges(0, n_passages) * n_words[doc_indices] // n_passages[doc_indices]
    )
    byte_offsets = np.append(words.starts, len(data))[word_offsets]
    byte_offsets[bag_offsets[:-1]] = offsets[:-1]
    word_counts = np.diff(word_offsets, append=len(words.starts))
    byte_counts = np.diff(byte_offsets, append=len(data))

    passage_salt = lengths_to_run_ids(word_counts).view(np.uint64) * GOLDEN_GAMMA
    doc_word_hashes = mix(
        words.hashes + lengths_to_run_ids(n_words).view(np.uint64) * GOLDEN_GAMMA
    )
    prev_hashes = np.roll(doc_word_hashes, 1)
    prev_hashes[words.offsets[:-1][n_words > 0]] = 0
    repeat_masks = [
        doc_word_hashes == prev_hashes,
        _is_repeated(words.hashes + passage_salt),
        _is_repeated(prev_hashes * GOLDEN_GAMMA + doc_word_hashes),
    ]
    proportions = [
        _category_proportions(_CLASS_OF_BYTE[data], _N_CLASSES, byte_counts),
        _category_proportions(
            np.minimum(words.lengths, _N_WORD_LENGTHS) - 1, _N_WORD_LENGTHS, word_counts
        ),
        _category_proportions(
            (words.hashes % _N_WORD_BUCKETS).view(np.int64),
            _N_WORD_BUCKETS,
            word_counts,
        ),
        *(_category_proportions(mask, 2, word_counts)[:, 1:] for mask in repeat_masks),
        word_counts[:, None] / PASSAGE_WORDS,
    ]
    return Bags(np.sqrt(np.hstack(proportions)).astype(np.float16), bag_offsets)


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (counts > 1)[inverse]


def _category_proportions(
    categories: np.ndarray, n_categories: int, sizes: np.ndarray
) -> np.ndarray:
    """Return the proportion of each category within consecutive segments of the given sizes."""
    bin_indices = np.repeat(np.arange(len(sizes)) * n_categories, sizes)
    bin_indices += categories
    return (
        np.bincount(bin_indices, minlength=len(sizes) * n_categories).reshape(
            -1, n_categories
        )
        / np.maximum(sizes, 1)[:, None]
    )
