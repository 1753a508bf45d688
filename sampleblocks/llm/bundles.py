"""Batched lookups of corpus-wide statistics for every word, shingle or anchor of every document.

One Spark row per token would make shuffles many times larger than the text, so documents are stored in *bundles* of a
few megabytes. Each bundle deduplicates its keys, sends one packed array per *shard* of the key space, and receives
replies in the same order. Spark shuffles and groups these messages. Bundles and shards have a bounded size, and their
counts grow with the corpus.

If every bundle wrote to every shard, messages would shrink to single keys on a large corpus, so fan-out is capped at a
few hundred destinations. Beyond that, messages are routed through *relays*, each of which pre-aggregates requests from
a subset of senders for one shard range. Even a key in every document reaches any task at most a few hundred times.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.llm.arrays import bounded_slices, lengths_to_offsets, run_start_mask
from sampleblocks.llm.scratch import ScratchDir

MESSAGE_SCHEMA = "bundle long, shard long, body binary"

_COMPRESSION_LEVEL = 1


@dataclass(frozen=True)
class TaskSizing:
    """Limits on how much data a task holds in memory. These settings do not affect results."""

    bundle_bytes: int = 3 << 20
    shard_keys: int = 1 << 20
    fan_out: int = 512

    def n_shards(self, n_keys: float) -> int:
        """Return the number of shards needed for an estimated ``n_keys`` keys."""
        return max(1, math.ceil(n_keys / self.shard_keys))

    def n_replicas(self, n_shards: int, n_keys: float) -> int:
        """Return the replication factor that ``n_shards`` existing shards need to serve about ``n_keys`` lookups."""
        return max(1, round(self.n_shards(n_keys) / n_shards))

    def spans(self, n_shards: int) -> list[int]:
        """Return the number of shards per destination at each hop. The last hop targets individual shards."""
        n_hops = max(1, math.ceil(math.log(n_shards, self.fan_out)))
        return [
            math.ceil(n_shards ** (1 / n_hops)) ** hop
            for hop in reversed(range(n_hops))
        ]


def pack(*columns: np.ndarray) -> bytes:
    """Compress arrays of unsigned or 64-bit integers as byte planes, omitting all-zero high planes."""
    return zstandard.compress(
        _encode_frame([_to_planes(column) for column in columns]), _COMPRESSION_LEVEL
    )


def unpack(body: bytes) -> list[np.ndarray]:
    """Decompress the output of :func:`pack` into arrays of 64-bit integers."""
    return [
        _from_planes(planes) for planes in _decode_frame(zstandard.decompress(body))
    ]


def _to_planes(column: np.ndarray) -> np.ndarray:
    """Split values into a matrix with one row per byte plane, from the lowest byte to the highest in use."""
    width = (
        int(column.view(f"u{column.itemsize}").max(initial=0)).bit_length() + 7
    ) // 8
    return np.ascontiguousarray(
        np.ascontiguousarray(column)
        .view(np.uint8)
        .reshape(-1, column.itemsize)
        .T[:width]
    )


def _from_planes(*parts: np.ndarray) -> np.ndarray:
    """Decode byte-plane matrices and concatenate their values."""
    offsets = lengths_to_offsets(np.array([part.shape[1] for part in parts])).tolist()
    planes = np.zeros((max(map(len, parts)), offsets[-1]), np.uint8)
    for part, (start, end) in zip(parts, pairwise(offsets)):
        planes[: len(part), start:end] = part
    values = np.zeros(offsets[-1], np.min_scalar_type(256 ** len(planes) - 1))
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index :: values.itemsize] = plane
    return values.astype(np.int64)


def _encode_frame(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize the column count, each column's length and width, and then the byte planes."""
    header = [len(columns), *(dim for planes in columns for dim in planes.T.shape)]
    return b"".join(
        [
            struct.pack(f"<{len(header)}q", *header),
            *(planes.tobytes() for planes in columns),
        ]
    )


def _decode_frame(frame: bytes) -> list[np.ndarray]:
    offset = 8 + 16 * int.from_bytes(frame[:8], "little")
    columns = []
    for length, width in struct.iter_unpack("<2q", frame[8:offset]):
        columns.append(np.ndarray((width, length), np.uint8, frame, offset))
        offset += width * length
    return columns


def _messages(
    bundles: Any, shards: Any, offsets: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Pack one message per offset range. There are many small messages, so byte planes are computed once for all."""
    planes = [_to_planes(column) for column in columns]
    compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
    parts = (
        [matrix[:, start:end].copy() for matrix in planes]
        for start, end in pairwise(offsets.tolist())
    )
    bodies = [compress(_encode_frame(part)) for part in parts]
    return pa.table(
        {"bundle": bundles, "shard": shards, "body": pa.array(bodies, pa.binary())}
    )


def _build_messages(
    sender_id: int, span: int, shards: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Build one message per ``span`` shards from rows sorted by shard. Messages to relays include the shard ids."""
    destinations = shards // span
    starts = np.flatnonzero(run_start_mask(destinations))
    content = (shards, *columns) if span > 1 else columns
    return _messages(
        np.full(len(starts), sender_id),
        destinations[starts],
        np.append(starts, len(shards)),
        content,
    )


class Inbox:
    """Messages received by a shard, relay or bundle. ``columns`` holds their rows, concatenated in shard order."""

    def __init__(self, messages: pa.Table, n_columns: int = 0) -> None:
        self._messages = messages.sort_by("shard")
        decompress = zstandard.ZstdDecompressor().decompress
        parts = [
            _decode_frame(decompress(body))
            for body in self._messages["body"].to_pylist()
        ]
        self._offsets = lengths_to_offsets(
            np.array([part[0].shape[1] for part in parts], np.int64)
        )
        self.columns = [_from_planes(*column) for column in zip(*parts)] or [
            np.empty(0, np.int64)
        ] * n_columns

    def reply(self, *results: np.ndarray) -> pa.Table:
        """Build reply messages for the senders, with one result per received row."""
        return _messages(
            self._messages["bundle"], self._messages["shard"], self._offsets, results
        )


def bundle_documents(
    df: DataFrame, scratch: ScratchDir, grain: TaskSizing
) -> tuple[DataFrame, int]:
    """Persist rows with binary ``text`` as a table of ``bundle`` and ``payload``; return it and total text bytes."""

    def serialize_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 1), use_threads=False
        )
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for part in bounded_slices(sizes, grain.bundle_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write(batch[part])
                yield pa.record_batch(
                    {
                        "payload": [sink.getvalue().to_pybytes()],
                        "n_bytes": [int(sizes[part].sum())],
                    }
                )

    payloads = df.mapInArrow(serialize_bundles, "payload binary, n_bytes long")
    bundles = scratch.keep(
        payloads.withColumn("bundle", F.monotonically_increasing_id())
    )
    return (
        bundles.select("bundle", "payload"),
        bundles.agg(F.sum("n_bytes")).first()[0] or 0,
    )


def deserialize_documents(payload: bytes) -> pa.RecordBatch:
    """Deserialize a bundle payload into a record batch of documents."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


class Exchange:
    """Routes lookup requests from bundles to shards, and replies back to the bundles.

    ``build_requests`` maps a payload to sorted shard ids and the columns to send to them. The first ``n_key_columns``
    columns form the lookup key; any others are counts, which relays sum. Shards sized for a smaller corpus than the
    querying one are replicated ``n_replicas`` times, and each bundle queries one replica.
    """

    def __init__(
        self,
        bundles: DataFrame,
        build_requests: Callable[[bytes], Sequence[np.ndarray]],
        n_shards: int,
        grain: TaskSizing,
        n_key_columns: int = 1,
        n_replicas: int = 1,
    ) -> None:
        spans = grain.spans(n_shards * n_replicas)

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle, payload in zip(batch["bundle"], batch["payload"]):
                    shards, *columns = build_requests(payload.as_py())
                    shard_offset = (
                        zlib.crc32(str(bundle).encode()) % n_replicas * n_shards
                    )
                    yield from _build_messages(
                        bundle.as_py(),
                        spans[0],
                        shard_offset + shards.astype(np.int64),
                        *columns,
                    ).to_batches()

        messages = bundles.select("bundle", "payload").mapInArrow(
            emit_requests, MESSAGE_SCHEMA
        )
        self._relays = []
        self._n_key_columns = n_key_columns
        self._replicas = F.expr(
            f"explode(sequence(shard, {n_shards * n_replicas - 1}L, {n_shards}L))"
        )
        for span, next_span in zip(spans, spans[1:]):
            relay_id = F.col("shard") * span + F.pmod(F.xxhash64("bundle"), F.lit(span))
            self._relays.append(messages.withColumn("relay", relay_id).groupBy("relay"))
            messages = self._relays[-1].applyInArrow(
                _make_forwarder(next_span, n_key_columns), MESSAGE_SCHEMA
            )
        self.at_shards = messages.groupBy("shard")

    def look_up(
        self, lookup_table: DataFrame, handler: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> DataFrame:
        """Apply ``handler`` to each shard's requests and ``lookup_table`` rows, and route the replies back."""
        shards = lookup_table.withColumn("shard", self._replicas).groupBy("shard")
        return self.to_bundles(
            self.at_shards.cogroup(shards).applyInArrow(handler, MESSAGE_SCHEMA)
        )

    def to_bundles(self, replies: DataFrame) -> DataFrame:
        """Route shard replies back through the relays to the requesting bundles."""
        n_key_columns = self._n_key_columns

        def fan_out_replies(requests: pa.Table, relay_replies: pa.Table) -> pa.Table:
            inbox = Inbox(requests)
            _, inverse = _merge_rows(inbox.columns, n_key_columns)
            return inbox.reply(
                *(column[inverse] for column in Inbox(relay_replies).columns)
            )

        for relays in reversed(self._relays):
            replies = relays.cogroup(replies.groupBy("bundle")).applyInArrow(
                fan_out_replies, MESSAGE_SCHEMA
            )
        return replies


def _make_forwarder(
    span: int, n_key_columns: int
) -> Callable[[tuple, pa.Table], pa.Table]:
    return lambda key, messages: _build_messages(
        key[0].as_py(), span, *_merge_rows(Inbox(messages).columns, n_key_columns)[0]
    )


def _merge_rows(
    columns: Sequence[np.ndarray], n_key_columns: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Group by shard and key and sum the counts. Return the sorted groups and each input row's group index."""
    keys = columns[: 1 + n_key_columns]
    counts = columns[1 + n_key_columns :]
    order = np.lexsort(keys[::-1])
    is_group_start = np.logical_or.reduce(
        [run_start_mask(column[order]) for column in keys]
    )
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_group_start) - 1
    sums = (
        np.add.reduceat(column[order], np.flatnonzero(is_group_start))
        for column in counts
    )
    return [*(column[order[is_group_start]] for column in keys), *sums], inverse


def apply_replies(
    bundles: DataFrame,
    replies: DataFrame,
    func: Callable[[bytes, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each bundle's payload and replies, and union the resulting tables."""
    cogrouped = (
        bundles.select("bundle", "payload")
        .groupBy("bundle")
        .cogroup(replies.groupBy("bundle"))
    )
    return cogrouped.applyInArrow(
        lambda bundle, messages: func(bundle["payload"][0].as_py(), messages), schema
    )


def map_with_frequencies(
    bundles: DataFrame,
    grain: TaskSizing,
    n_keys: float,
    extract: Callable[[pa.RecordBatch], Any],
    func: Callable[[pa.RecordBatch, Any, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func(documents, features, frequencies)`` for each bundle, where ``features`` is ``extract(documents)``.

    ``features.keys`` holds 64-bit hashes, about ``n_keys`` across all bundles, and ``frequencies`` holds their
    corpus-wide counts. Only 32 bits of a key are sent to its shard, so a few keys in ten thousand collide and share a
    count. A frequency is therefore never underestimated, and is the same for every occurrence of a key.
    """
    n_shards = grain.n_shards(n_keys)

    def to_buckets(keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * np.uint64(n_shards) >> 32 << 32 | keys & np.uint64(
            0xFFFFFFFF
        )

    def build_requests(payload: bytes) -> tuple[np.ndarray, ...]:
        buckets, counts = np.unique(
            to_buckets(extract(deserialize_documents(payload)).keys), return_counts=True
        )
        return buckets >> 32, buckets.astype(np.uint32), counts

    def sum_counts(messages: pa.Table) -> pa.Table:
        inbox = Inbox(messages)
        buckets, counts = inbox.columns
        _, inverse = np.unique(buckets, return_inverse=True)
        return inbox.reply(np.bincount(inverse, counts).astype(np.int64)[inverse])

    def process_bundle(payload: bytes, replies: pa.Table) -> pa.Table:
        documents = deserialize_documents(payload)
        features = extract(documents)
        _, inverse = np.unique(to_buckets(features.keys), return_inverse=True)
        return func(documents, features, Inbox(replies, 1).columns[0][inverse])

    exchange = Exchange(bundles, build_requests, n_shards, grain)
    return apply_replies(
        bundles,
        exchange.to_bundles(
            exchange.at_shards.applyInArrow(sum_counts, MESSAGE_SCHEMA)
        ),
        process_bundle,
        schema,
    )
