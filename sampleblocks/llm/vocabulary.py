"""Sharded corpus vocabulary of word counts and compact ids. Shards are never collected to the driver."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.llm.arrays import flatten_bytes, factorize
from sampleblocks.llm.bundles import (
    Exchange,
    TaskSizing,
    Inbox,
    apply_replies,
    deserialize_documents,
    pack,
    unpack,
)
from sampleblocks.llm.scratch import ScratchDir
from sampleblocks.llm.words import split_words
from sampleblocks.sources import filesystem

UNKNOWN_ID = 0

# Approximate number of bytes per distinct word in a bundle.
_BYTES_PER_KEY = 24
_TABLE_NAME = "vocabulary"
_SHARD_SCHEMA = "shard long, body binary, n_words long, n_tokens long"

# Hash of the end-of-text token. It is the smallest possible hash, so it sorts first among each bundle's words.
_END_TOKEN_HASH = 0


class EncodedBundle(NamedTuple):
    """A bundle's documents with dictionary-encoded tokens, plus the vocabulary id and count of each distinct word."""

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    n_tokens: np.ndarray
    tokens: np.ndarray
    word_ids: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(cls, payload: bytes) -> "EncodedBundle":
        """Deserialize a payload produced by :meth:`Vocabulary.encode`."""
        return cls(*unpack(payload))


@dataclass(frozen=True)
class Vocabulary:
    """All words in a corpus, keyed by 64-bit hash. Ids start at 1, and frequent words get small ids."""

    shards: DataFrame
    n_shards: int
    n_words: int
    n_tokens: int

    @classmethod
    def count(
        cls, bundles: DataFrame, n_bytes: int, grain: TaskSizing, output_dir: ScratchDir
    ) -> "Vocabulary":
        """Count the words in document bundles, plus one end token per text, and write the table to ``output_dir``."""
        n_shards = grain.n_shards(n_bytes / _BYTES_PER_KEY)

        def count_bundle_words(payload: bytes) -> tuple[np.ndarray, ...]:
            hashes, counts = np.unique(
                _tokenise(deserialize_documents(payload))[0], return_counts=True
            )
            return _get_shard_ids(hashes, n_shards), hashes, counts

        def build_shard(key: tuple, messages: pa.Table) -> pa.Table:
            hashes, counts = Inbox(messages).columns
            hashes, inverse = np.unique(hashes, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
            ids = np.empty_like(hashes)
            ids[np.argsort(-counts, kind="stable")] = (
                np.arange(len(ids)) * n_shards + key[0].as_py() + 1
            )
            body = pack(hashes.view(np.uint64), ids, counts)
            return pa.table(
                {
                    "shard": key,
                    "body": [body],
                    "n_words": [len(ids)],
                    "n_tokens": [counts.sum()],
                }
            )

        exchange = Exchange(bundles, count_bundle_words, n_shards, grain)
        output_dir.keep(
            exchange.at_shards.applyInArrow(build_shard, _SHARD_SCHEMA), _TABLE_NAME
        )
        return cls.load(bundles.sparkSession, output_dir.path, n_shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str, n_shards: int) -> "Vocabulary":
        """Load a vocabulary written by :meth:`count`."""
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(
            filesystem.escape(f"{path}/{_TABLE_NAME}")
        )
        n_words, n_tokens = shards.agg(F.sum("n_words"), F.sum("n_tokens")).first()
        return cls(
            shards.select("shard", "body"), n_shards, n_words or 0, n_tokens or 0
        )

    def encode(self, bundles: DataFrame, n_bytes: int, grain: TaskSizing) -> DataFrame:
        """Encode bundles of ``doc_id`` and ``text`` as bundles whose payload is a packed :class:`EncodedBundle`."""
        n_shards = self.n_shards

        def build_requests(payload: bytes) -> tuple[np.ndarray, ...]:
            hashes, _ = np.unique(
                _tokenise(deserialize_documents(payload))[0], return_counts=True
            )
            return _get_shard_ids(hashes, n_shards), hashes

        def look_up_words(messages: pa.Table, shard: pa.Table) -> pa.Table:
            inbox = Inbox(messages, 1)
            hashes, ids, counts = (
                np.append(column, UNKNOWN_ID) for column in Inbox(shard, 3).columns
            )
            indices = np.searchsorted(hashes[:-1], inbox.columns[0])
            indices[hashes[indices] != inbox.columns[0]] = -1
            return inbox.reply(ids[indices], counts[indices])

        def encode_bundle(payload: bytes, replies: pa.Table) -> pa.Table:
            documents = deserialize_documents(payload)
            hashes, n_tokens = _tokenise(documents)
            _, tokens = factorize(hashes)
            doc_ids = documents["doc_id"].fill_null(0).to_numpy().view(np.uint64)
            is_null_id = documents["doc_id"].is_null().to_numpy(zero_copy_only=False)
            encoded = EncodedBundle(
                doc_ids, is_null_id, n_tokens, tokens, *Inbox(replies).columns
            )
            return pa.table(
                {"bundle": replies["bundle"][:1], "payload": [pack(*encoded)]}
            )

        n_replicas = grain.n_replicas(n_shards, n_bytes / _BYTES_PER_KEY)
        exchange = Exchange(
            bundles, build_requests, n_shards, grain, n_replicas=n_replicas
        )
        return apply_replies(
            bundles,
            exchange.look_up(self.shards, look_up_words),
            encode_bundle,
            "bundle long, payload binary",
        )


def _tokenise(documents: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(*flatten_bytes(documents["text"]))
    return (
        np.insert(words.hashes, words.offsets[1:], _END_TOKEN_HASH),
        np.diff(words.offsets) + 1,
    )


def _get_shard_ids(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return (hashes >> 32) * np.uint64(n_shards) >> 32
