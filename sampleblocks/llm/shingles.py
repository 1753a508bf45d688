"""Word shingling and Jaccard similarity thresholds."""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from sampleblocks.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    mix,
    lengths_to_offsets,
    concat_ranges,
)
from sampleblocks.llm.words import split_words


class Shingles(NamedTuple):
    """Concatenated shingle hashes for a batch of texts, with the shingle count per text."""

    keys: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    Words are ASCII-lowercased, and shingles are compared by 64-bit hash. A text shorter than ``width`` words has one
    shingle; a text with no words has none and never matches. The threshold is applied exactly, as a fraction.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self._fraction <= 1:
            raise ValueError(
                "the width must be at least 1, and the threshold above 0 and at most 1"
            )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap between a set of ``size`` shingles and any set that matches it."""
        fraction = self._fraction
        return -(-size * fraction.numerator // fraction.denominator)

    def required_overlap(self, total_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap needed for a match between two sets whose sizes sum to ``total_size``."""
        fraction = self._fraction
        return -(
            -total_size
            * fraction.numerator
            // (fraction.numerator + fraction.denominator)
        )

    def is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Return whether ``overlap`` is at least :meth:`required_overlap`."""
        numerator, denominator = self._fraction.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def is_central(
        self, size: np.ndarray, n_shared: np.ndarray, centre_size: np.ndarray
    ) -> np.ndarray:
        """Return whether a set overlaps a centre set enough to guarantee that any two such sets match.

        The overlap of two sets is at least the centre's size minus the centre shingles missing from either set.
        """
        numerator, denominator = self._fraction.as_integer_ratio()
        return (2 * n_shared - centre_size) * (
            numerator + denominator
        ) >= 2 * size * numerator

    def shingles(self, documents: pa.RecordBatch) -> Shingles:
        """Return each text's shingle hashes in order, including duplicates, and the shingle count per text."""
        words = split_words(*flatten_bytes(documents["text"]))
        n_words = np.diff(words.offsets)
        starts = lengths_to_offsets(n_words + self.width)
        padded = np.zeros(starts[-1] + self.width, np.uint64)
        padded[concat_ranges(starts[:-1], n_words)] = words.hashes
        hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(self.width):
            hashes *= GOLDEN_GAMMA
            hashes += padded[offset : offset + len(hashes)]
        counts = np.maximum(n_words - self.width + 1, n_words > 0)
        return Shingles(mix(hashes[concat_ranges(starts[:-1], counts)]), counts)
