"""Partition tables, batch directories and text into block stores with a single shuffle."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sampleblocks.functions.draws import DEFAULT_SEED, relative_file_position
from sampleblocks.operators.blocks import assign_blocks, rename_conflicting_columns
from sampleblocks.sources import filesystem
from sampleblocks.sources.batches import (
    list_batches,
    assign_batch_numbers,
    read_batches,
)
from sampleblocks.sources.block_files import BlockFiles
from sampleblocks.sources.labelled import as_labelled
from sampleblocks.sources.store import BlockStore, is_store
from sampleblocks.sources.text import read_lines

log = logging.getLogger(__name__)


def cut_table(
    spark: SparkSession,
    source: str,
    target: str,
    n_blocks: int,
    key: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    files_per_block: int = 1,
) -> BlockStore:
    """Partition a Parquet table of any schema, or an existing block store, into blocks.

    Without a ``key``, even duplicate rows are assigned independently. Source columns named ``block_no`` or
    ``arrival_no`` are kept with a ``source_`` prefix.
    """
    if is_store(spark, source):
        store = BlockStore.open(spark, source)
        df = store.read_in_batches()
        default_key = store.row_key
        file_format = store.file_format
        batches = store.batches()
    else:
        df = spark.read.parquet(source)
        default_key = relative_file_position(spark, source)
        file_format = "parquet"
        batches = None
    df = assign_blocks(
        rename_conflicting_columns(df, "block_no", "arrival_no"),
        n_blocks,
        key or default_key,
        seed,
    )
    return BlockStore.create(
        df, target, n_blocks, file_format, batches, files_per_block
    )


def cut_batches(
    spark: SparkSession,
    source: str,
    target: str,
    n_blocks: int | None = None,
    key: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    vectors: bool = False,
    files_per_block: int = 1,
) -> BlockStore:
    """Partition a directory of labelled Parquet batches into blocks that each sample every batch, in arrival order.

    ``n_blocks`` defaults to the number of batches. The store keeps the label, features, ``batch_no`` and ``key``
    columns. Features are stored as arrays, or as MLlib vectors if ``vectors`` is set.
    """
    batches = assign_batch_numbers(list_batches(spark, source))
    records = as_labelled(
        read_batches(spark, source, "parquet", batches), [*key, "batch_no"], vectors
    )
    if n_blocks is None:
        n_blocks = len(batches)
    assigned_df = assign_blocks(
        records, n_blocks, key or relative_file_position(spark, source), seed
    )
    return BlockStore.create(
        assigned_df, target, n_blocks, batches=batches, files_per_block=files_per_block
    )


def import_block_files(
    spark: SparkSession, source: str, target: str, extra_cols: Sequence[str] = ()
) -> BlockStore:
    """Copy a plain directory of labelled block files into an appendable store. Not needed for read-only access."""
    files = BlockFiles.open(spark, source)
    return BlockStore.create(
        as_labelled(files.read(), [*extra_cols, "block_no"]), target, files.n_blocks
    )


def _derive_output_path(
    spark: SparkSession, source: str, suffix: str, parent: str | None
) -> str:
    """Return the path ``<source name>_<suffix>`` under ``parent``, which defaults to the source's parent directory."""
    source_parent, _, name = filesystem.qualify_path(spark, source).rpartition("/")
    return f"{parent or source_parent}/{name}_{suffix}"


def cut_text(
    spark: SparkSession,
    source: str,
    n_blocks: int,
    seed: int = DEFAULT_SEED,
    parent: str | None = None,
) -> BlockStore:
    """Partition a text file or directory into blocks of unmodified lines, stored as ``<source>_<n>_blocks``."""
    lines = assign_blocks(
        read_lines(spark, source, keep_marks=True), n_blocks, ["line_id"], seed
    )
    target = _derive_output_path(spark, source, f"{n_blocks}_blocks", parent)
    return BlockStore.create(lines, target, n_blocks, "text")


@dataclass(frozen=True)
class TextPartitionResult:
    """The result of :func:`cut_text_batches`."""

    store: BlockStore
    n_batches_read: int
    n_blocks_made: int


def cut_text_batches(
    spark: SparkSession,
    source: str,
    n_blocks: int,
    seed: int = DEFAULT_SEED,
    parent: str | None = None,
) -> TextPartitionResult:
    """Partition a directory of text batches into blocks in arrival order, stored as ``<source>_<n>_ordered_blocks``.

    Block files contain only the raw lines. The store records each batch's start offset in those files, so that
    :meth:`BlockStore.read_in_batches` can map every line to its batch.
    """
    target = _derive_output_path(spark, source, f"{n_blocks}_ordered_blocks", parent)
    batches = assign_batch_numbers(list_batches(spark, source))
    lines = assign_blocks(
        read_batches(spark, source, "text", batches), n_blocks, ["line_id"], seed
    )
    store = BlockStore.create(lines, target, n_blocks, "text", batches)
    result = TextPartitionResult(store, len(batches), len(store.blocks()))
    log.info(
        "read %d batches and made %d blocks in %s",
        result.n_batches_read,
        result.n_blocks_made,
        target,
    )
    return result
