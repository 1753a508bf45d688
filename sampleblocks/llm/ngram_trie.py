"""An Elias-Fano trie of n-grams with quantised probabilities (after Pibiri and Venturini, 2017).

Level ``k`` has one node per distinct ``k``-word prefix, in sorted order, stored as two monotone sequences. *Pointers*
give the offset of each parent's first child. *Labels* encode each node's word as an offset from the last label under
the previous parent, so a child can be found with a single successor search relative to its context.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from sampleblocks.llm.arrays import factorize, lengths_to_offsets, run_start_mask
from sampleblocks.llm.elias_fano import EliasFano, PackedArray

# A probability is stored as its negative log10, rounded to the nearest 1/256. The last code is reserved for zero.
CODE_BITS = 12
ZERO_CODE = (1 << CODE_BITS) - 1
_STEPS_PER_DECADE = 256
PROBABILITIES = np.append(10.0 ** (-np.arange(ZERO_CODE) / _STEPS_PER_DECADE), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to integer codes that index into ``PROBABILITIES``."""
    steps = -_STEPS_PER_DECADE * np.log10(
        np.maximum(probabilities, PROBABILITIES[ZERO_CODE - 1])
    )
    return np.where(probabilities > 0, np.rint(steps).astype(np.int64), ZERO_CODE)


def extend_prefixes(
    prefix_ids: np.ndarray | int, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (prefix id, word) pairs as two columns, and each input row's index into them."""
    n_bits = int(words.max(initial=0)).bit_length()
    pairs, inverse = factorize(prefix_ids << n_bits | words)
    return pairs >> n_bits, pairs & (1 << n_bits) - 1, inverse


class NgramTrie:
    """A trie with a probability code per fixed-length n-gram and a back-off code per context (the first n-1 words)."""

    def __init__(self, buffer: memoryview, length: int) -> None:
        sections = []
        for section_cls in [EliasFano] * (2 * length) + [PackedArray] * 2:
            sections.append(section_cls(buffer))
            buffer = buffer[sections[-1].n_bytes :]
        *sequences, self._backoffs, self._probabilities = sections
        self._levels = list(zip(sequences[::2], sequences[1::2]))

    @staticmethod
    def encode(
        ngrams: Sequence[np.ndarray], prob_codes: np.ndarray, backoff_codes: np.ndarray
    ) -> bytes:
        """Serialise distinct n-grams and their codes as a trie. ``ngrams`` has one column of word ids per position."""
        sections, nodes, n_nodes = [], [0], [1]
        for column in ngrams:
            parents, words, node_ids = extend_prefixes(nodes[-1], column)
            pointers = lengths_to_offsets(np.bincount(parents, minlength=n_nodes[-1]))
            label_bases = lengths_to_offsets(np.append(0, words + 1)[pointers[1:]])
            sections += [
                EliasFano.encode(pointers),
                EliasFano.encode(np.append(0, label_bases[parents] + words + 1)),
            ]
            nodes.append(node_ids)
            n_nodes.append(len(words))
        for level, codes in ((-2, backoff_codes), (-1, prob_codes)):
            node_codes = np.zeros(n_nodes[level], np.int64)
            node_codes[nodes[level]] = codes
            sections.append(PackedArray.encode(node_codes, CODE_BITS))
        return b"".join(sections)

    @classmethod
    def empty(cls, length: int) -> "NgramTrie":
        """Create a trie with no n-grams."""
        empty_array = np.empty(0, np.int64)
        return cls(
            memoryview(cls.encode([empty_array] * length, empty_array, empty_array)),
            length,
        )

    @staticmethod
    def save(content: bytes, trie_dir: str) -> str:
        """Write a trie and return its file name, which is unique so that task retries never overwrite each other."""
        filesystem, path = _resolve_filesystem(trie_dir)
        file_name = f"{uuid.uuid4().hex}.trie"
        with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
            stream.write(content)
        return file_name

    @classmethod
    def open(cls, uri: str, length: int) -> "NgramTrie":
        """Memory-map a trie file on a locally mounted file system, or read a remote one into memory."""
        filesystem, path = _resolve_filesystem(uri)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as file:
            return cls(memoryview(file.read_buffer()), length)

    def lookup(self, ngrams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return probability and back-off codes. Missing n-grams get probability 0, and missing contexts back-off 1."""
        # A prefix shared by consecutive n-grams is traversed only once. Node -1 means not found.
        is_run_start = np.arange(len(ngrams[0])) == 0
        nodes = np.zeros(1, np.int64)
        prefix_ids = np.zeros(len(is_run_start), np.int64)
        for level, words in enumerate(ngrams[:-1]):
            is_run_start |= run_start_mask(words)
            run_starts = np.flatnonzero(is_run_start)
            nodes = self._children(
                level, nodes, prefix_ids[run_starts], words[run_starts]
            )
            prefix_ids = np.cumsum(is_run_start) - 1
        leaves = self._children(len(ngrams) - 1, nodes, prefix_ids, ngrams[-1])
        return (
            _lookup_codes(leaves, self._probabilities, ZERO_CODE),
            _lookup_codes(nodes, self._backoffs, 0)[prefix_ids],
        )

    def _children(
        self,
        level: int,
        parents: np.ndarray,
        parent_indices: np.ndarray,
        words: np.ndarray,
    ) -> np.ndarray:
        """Return the child node for each word under ``parents[parent_indices]``, or -1 if there is none."""
        pointers, labels = self._levels[level]
        found = np.flatnonzero(parents >= 0)
        label_bases, label_spans = np.zeros((2, len(parents)), np.int64)
        label_bases[found] = labels[pointers[parents[found]]]
        label_spans[found] = labels[pointers[parents[found] + 1]] - label_bases[found]
        candidate_rows = np.flatnonzero(words < label_spans[parent_indices])
        targets, inverse = factorize(
            label_bases[parent_indices[candidate_rows]] + words[candidate_rows] + 1
        )
        positions, successors = labels.successors(targets)
        children = np.full(len(words), -1)
        children[candidate_rows] = np.where(successors == targets, positions - 1, -1)[
            inverse
        ]
        return children


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://"), safe=":/@"))


def _lookup_codes(
    nodes: np.ndarray, packed_codes: PackedArray, default_code: int
) -> np.ndarray:
    codes = np.full(len(nodes), default_code, np.uint16)
    found = np.flatnonzero(nodes >= 0)
    codes[found] = packed_codes[nodes[found]]
    return codes
