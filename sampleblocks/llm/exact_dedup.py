"""Exact deduplication using Patricia tries.

Each scan task pre-aggregates its texts in a trie and spills the largest subtree to the shuffle when the trie is full,
so even a text with a billion copies is emitted only a few times per task. The shuffle partitions by length and content
hash, and a second trie compares the texts byte for byte and selects the id to keep.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sampleblocks.llm import scratch
from sampleblocks.llm.columns import text_as_bytes, unique_column_name, flatten_struct
from sampleblocks.llm.radix_trie import Entry, RadixTrie

TRIE_BYTES = 32 << 20

_ENTRY_SCHEMA = "text binary, owner long, n_copies long"
_N_COMMONEST = 50_000


def find_duplicate_groups(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return one row per distinct text, with ``keep_id``, ``group_size`` and ``text_sha256``.

    Texts are compared byte for byte, and null is treated as empty. ``keep_id`` is the ``"smallest"`` or ``"largest"``
    id in the group; it is null only if all ids in the group are. ``trie_bytes`` is a soft size limit for each trie.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', got {keep!r}")
    # Tries keep the smallest id. Bitwise NOT reverses the sort order of ids and is its own inverse.
    apply_id_order = F.bitwise_not if keep == "largest" else lambda ids: ids
    texts = docs.select(
        text_as_bytes(text_col).alias("text"),
        apply_id_order(F.col(id_col).cast("long")).alias("owner"),
    )
    return (
        texts.mapInArrow(
            partial(_partial_aggregate, trie_bytes=trie_bytes), _ENTRY_SCHEMA
        )
        .withColumns({"length": F.length("text"), "content_hash": F.xxhash64("text")})
        .repartition("length", "content_hash")
        .sortWithinPartitions("content_hash", "length")
        .mapInArrow(partial(_final_aggregate, trie_bytes=trie_bytes), _ENTRY_SCHEMA)
        .select(
            apply_id_order(F.col("owner")).alias("keep_id"),
            F.col("n_copies").alias("group_size"),
            F.lower(F.hex("text")).alias("text_sha256"),
        )
    )


def mark_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the columns of :func:`find_duplicate_groups` and a ``kept`` flag that is true for one row per distinct text.

    If several rows in a group have its ``keep_id``, one is kept without shuffling them all to a single task.
    """
    group_col = unique_column_name(docs, "group")
    digest_col = unique_column_name(docs, "digest")
    groups = scratch.keep(find_duplicate_groups(docs, keep, id_col, text_col))
    joined = _join_duplicate_groups(
        docs.withColumn(digest_col, F.sha2(text_as_bytes(text_col), 256)),
        groups,
        id_col,
        digest_col,
        group_col,
    )
    has_keep_id = F.col(id_col).eqNullSafe(F.col(group_col)["keep_id"])
    needs_tiebreak = has_keep_id & (F.col(group_col)["group_size"] > 1)
    resolved = joined.filter(~needs_tiebreak).withColumn("kept", has_keep_id)
    return flatten_struct(
        resolved.union(
            _mark_one_per_key(joined.filter(needs_tiebreak), group_col)
        ).drop(digest_col),
        group_col,
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, with the input schema unchanged."""
    key_col = unique_column_name(docs, "owner")
    keep_keys = find_duplicate_groups(docs, keep, id_col, text_col).select(
        F.struct("keep_id", "text_sha256").alias(key_col)
    )
    row_key = F.struct(
        F.col(id_col).cast("long").alias("keep_id"),
        F.sha2(text_as_bytes(text_col), 256).alias("text_sha256"),
    )
    return (
        docs.withColumn(key_col, row_key)
        .join(keep_keys.hint("merge"), key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _join_duplicate_groups(
    df: DataFrame, groups: DataFrame, id_col: str, digest_col: str, group_col: str
) -> DataFrame:
    """Join ``groups`` on ``digest_col`` and add the matching row as the struct column ``group_col``.

    To avoid skew, hot keys are resolved by a broadcast join, then go through the shuffle join with salted keys that
    match nothing. No remaining text can account for more than one in ``_N_COMMONEST`` rows.
    """
    hot_group_col = unique_column_name(df, "common")
    key_col = unique_column_name(df, "key")
    hot_groups = (
        groups.filter(F.col("group_size") > 1)
        .orderBy(F.desc("group_size"), "text_sha256")
        .limit(_N_COMMONEST)
    )
    lookup_cols = "text_sha256", F.struct(*groups.columns)
    salted_key = F.concat_ws(":", F.spark_partition_id(), F.col(id_col))
    return (
        df.join(
            F.broadcast(
                hot_groups.select(*lookup_cols).toDF(digest_col, hot_group_col)
            ),
            digest_col,
            "left",
        )
        .withColumn(
            key_col,
            F.when(F.col(hot_group_col).isNull(), F.col(digest_col)).otherwise(
                salted_key
            ),
        )
        .join(
            groups.select(*lookup_cols).toDF(key_col, group_col).hint("merge"),
            key_col,
            "left",
        )
        .withColumn(group_col, F.coalesce(hot_group_col, group_col))
        .drop(hot_group_col, key_col)
    )


def _mark_one_per_key(df: DataFrame, key_col: str) -> DataFrame:
    """Set ``kept`` for one row per key: pick a candidate in each partition, then pick among only those candidates."""
    partition_col = unique_column_name(df, "task")
    candidate_col = unique_column_name(df, "is_pick")

    def is_first(salt: Column) -> Column:
        # Use a struct: with two separate columns, Spark would reuse any existing partitioning by key and keep the skew.
        return (
            F.row_number().over(
                Window.partitionBy(F.struct(key_col, salt)).orderBy(partition_col)
            )
            == 1
        )

    return (
        df.withColumn(partition_col, F.spark_partition_id())
        .withColumn(candidate_col, is_first(F.col(partition_col)))
        .withColumn(
            "kept",
            F.col(candidate_col)
            & is_first(F.when(~F.col(candidate_col), F.col(partition_col))),
        )
        .drop(partition_col, candidate_col)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as ``(text, id, ...)``. Null ids become infinity so that they sort last."""
    for batch in batches:
        for text, doc_id, *rest in zip(
            batch["text"], *(column.to_pylist() for column in batch.columns[1:])
        ):
            yield text.as_py(), math.inf if doc_id is None else doc_id, *rest


def _entries_to_batch(entries: list[Entry]) -> pa.RecordBatch:
    texts, doc_ids, counts = zip(*entries)
    doc_ids = pa.array(
        [None if doc_id == math.inf else doc_id for doc_id in doc_ids], pa.int64()
    )
    return pa.record_batch(
        {"text": pa.array(texts, pa.binary()), "owner": doc_ids, "n_copies": counts}
    )


def _entries_to_digest_batch(entries: list[Entry]) -> pa.RecordBatch:
    return _entries_to_batch(
        [
            (hashlib.sha256(text).digest(), doc_id, count)
            for text, doc_id, count in entries
        ]
    )


def _partial_aggregate(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie()
    for text, doc_id in _iter_rows(batches):
        trie.insert(text, doc_id)
        yield from map(_entries_to_batch, trie.spill(down_to=trie_bytes))
    yield from map(_entries_to_batch, trie.spill())


def _final_aggregate(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge the partial aggregates for each text, and replace the text with its SHA-256 digest."""
    trie, previous_key = RadixTrie(), None
    for text, doc_id, count, *partition_key in _iter_rows(batches):
        # The input is sorted, so all subtrees are complete and safe to spill when the (length, hash) key changes.
        if partition_key != previous_key:
            yield from map(_entries_to_digest_batch, trie.spill(down_to=trie_bytes))
        trie.insert(text, doc_id, count)
        previous_key = partition_key
    yield from map(_entries_to_digest_batch, trie.spill())
