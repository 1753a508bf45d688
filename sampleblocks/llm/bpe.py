"""Byte-level byte-pair encoding (BPE) and decoding, using the merge ranks from a tiktoken file.

Each task pre-tokenises a few megabytes of text at a time into pieces and encodes each distinct piece once. Pieces are
bucketed by length into padded matrices, one piece per row. Each iteration merges the leftmost lowest-rank pair in every
row and shifts the remaining tokens left. Rows with no merges left are removed from the matrix.
"""

import base64
import heapq
import os
from array import array
from collections.abc import Iterator, Mapping
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    decode_strings,
)
from sampleblocks.llm.columns import text_as_bytes, with_arrow_columns

# The pre-tokenisation pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY = 1 << 20

_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 4 << 20
_PIECES_PER_BATCH = 1 << 16


class _MergeTable:
    """An open-addressing hash table that maps a pair of adjacent tokens to their merged token."""

    def __init__(self, merges: Mapping[tuple[int, int], int]) -> None:
        n_bits = (4 * len(merges) + 1).bit_length()
        self._shift = np.uint64(64 - n_bits)
        keys = self._keys_of(*np.array(list(merges), np.int64).reshape(-1, 2).T)
        order = np.argsort(self._homes(keys))
        # With keys sorted by home slot, linear probing places each in its home slot or just after the previous key.
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._homes(keys[order]) - indices) + indices
        n_slots = max(1 << n_bits, slots.max(initial=0)) + 2
        self._keys = np.full(n_slots, -1, np.int64)
        self._merged = np.full(n_slots, _NO_MERGE, np.int32)
        self._keys[slots], self._merged[slots] = (
            keys[order],
            np.array(list(merges.values()), np.int32)[order],
        )

    @staticmethod
    def _keys_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> self._shift).view(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, which is also its rank, or ``_NO_MERGE`` if there is none."""
        keys = self._keys_of(left, right).ravel()
        slots = self._homes(keys)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(pending):
            slots[pending] += 1
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys >= 0)]
        return self._merged[slots].reshape(left.shape)


class BytePairCodec:
    """A byte-level BPE tokeniser that uses merge ranks as token ids. It has no special tokens.

    The codec is serialised with every task, so its vocabulary size is limited to ``MAX_VOCABULARY``.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        if max(ranks.values()) >= MAX_VOCABULARY:
            raise ValueError(f"ranks must be below {MAX_VOCABULARY}")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        self._pairs = _MergeTable(
            {
                (ranks[a], ranks[b]): rank
                for a, b, rank in splits
                if a in ranks and b in ranks
            }
        )

    @classmethod
    def load(
        cls, file_name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a codec from a file of base64 tokens and ranks. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        fields = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in fields}, pattern
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text as a list of token ids."""
        piece_counts = np.zeros(len(texts), np.int64)
        chunks = []
        pending = []
        for row, text in enumerate(texts):
            for pieces in self._split(text):
                piece_counts[row] += len(pieces)
                pending += pieces
                if len(pending) >= _PIECES_PER_BATCH:
                    chunks.append(pa.array(pending, pa.large_string()))
                    pending = []
        pieces = pa.concat_arrays(
            [*chunks, pa.array(pending, pa.large_string())]
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary.cast(pa.large_binary())).take(
            pieces.indices
        )
        return list_column(
            ids.values, ids.offsets.to_numpy()[lengths_to_offsets(piece_counts)]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Null or out-of-vocabulary ids raise an error."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        return binary_column(
            data, offsets[lengths_to_offsets(pc.list_value_length(ids).to_numpy())]
        )

    def _split(self, text: str) -> Iterator[list[str]]:
        """Pre-tokenise a text into pieces.

        Long texts are yielded in batches, because pieces take about ten times their byte size as Python strings.
        """
        if len(text) <= _PIECES_PER_BATCH:
            yield self._pattern.findall(text, concurrent=False)
            return
        matches = self._pattern.finditer(text, concurrent=False)
        while pieces := [match[0] for match in islice(matches, _PIECES_PER_BATCH)]:
            yield pieces

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece, writing its token ids in place over its leading byte ids, then gather the results."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        buckets = np.where(in_vocab, -1, np.searchsorted(_BUCKET_WIDTHS, counts))
        ids[starts[in_vocab]], counts[in_vocab] = vocab_ids[in_vocab], 1
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            indices = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(indices), width + 2), MAX_VOCABULARY, np.int32)
            matrix[:, 1:-1][np.arange(width) < counts[indices, None]] = ids[
                concat_ranges(starts[indices], counts[indices])
            ]
            for rows, tokens in self._merge_rows(matrix):
                finished_indices = indices[rows]
                token_mask = tokens != MAX_VOCABULARY
                counts[finished_indices] = token_mask.sum(axis=1)
                ids[
                    concat_ranges(starts[finished_indices], counts[finished_indices])
                ] = tokens[token_mask]
        for index in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            tokens = self._merge_long(pieces[index].as_py())
            ids[starts[index] : starts[index] + len(tokens)], counts[index] = (
                tokens,
                len(tokens),
            )
        return list_column(
            ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )

    def _merge_rows(
        self, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges to a matrix padded on both sides, yielding the indices and tokens of rows as they finish."""
        row_ids, ranks = np.arange(len(tokens)), self._pairs.merged(
            tokens[:, :-1], tokens[:, 1:]
        )
        while len(row_ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged != _NO_MERGE
            if not active.all():
                yield row_ids[~active], tokens[~active]
                row_ids, tokens, ranks, merge_pos, merged = (
                    arr[active] for arr in (row_ids, tokens, ranks, merge_pos, merged)
                )
            rows = np.arange(len(merge_pos))
            before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            tokens[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._pairs.merged(
                tokens[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._pairs.merged(
                merged, tokens[rows, merge_pos + 1]
            )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Encode a long piece using a heap, in the same merge order as :meth:`_merge_rows` but without quadratic cost."""
        size, heap = len(piece), []
        ends = array("i", range(1, size + 1))
        prev_starts = array("i", range(-1, size))
        pair_ranks = array("i", [0]) * size

        def enqueue_pair(start: int) -> None:
            """Update the rank of the pair at ``start`` and push it if mergeable. Its older heap entries become stale."""
            has_next = ends[start] < size
            pair_ranks[start] = (
                self._ranks.get(piece[start : ends[ends[start]]], -1)
                if has_next
                else -1
            )
            if pair_ranks[start] >= 0:
                heapq.heappush(heap, pair_ranks[start] * size + start)

        for start in range(size):
            enqueue_pair(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if pair_ranks[start] == rank:
                middle, end = ends[start], ends[ends[start]]
                ends[start], ends[middle], pair_ranks[middle], prev_starts[end] = (
                    end,
                    0,
                    -1,
                    start,
                )
                enqueue_pair(start)
                if start > 0:
                    enqueue_pair(prev_starts[start])
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, empty for null or empty text. Rows are encoded independently, including duplicates."""

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [codec.encode(decode_strings(texts))]

    return with_arrow_columns(
        docs,
        "token_ids array<int>",
        encode_batch,
        text_as_bytes(text_col),
        max_bytes=_SLICE_BYTES,
    )


def decode_tokens(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes of each token list. A null list decodes to empty bytes.

    The column is binary because a token sequence may end in the middle of a multi-byte character.
    """
    ids = F.coalesce(F.col(ids_col), F.array().cast("array<int>"))
    return with_arrow_columns(
        df, "decoded binary", lambda token_ids: [codec.decode(token_ids)], ids
    )


def round_trip(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in a single pass, to verify a vocabulary on a corpus."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(decode_strings(texts))
        return [ids, codec.decode(ids)]

    schema = "token_ids array<int>, decoded binary"
    return with_arrow_columns(
        docs, schema, encode_and_decode, text_as_bytes(text_col), max_bytes=_SLICE_BYTES
    )
