"""Block store maintenance: append, compact, merge, split and expire.

Appending adds files in place. All other jobs write a new store, so readers of the original are unaffected.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import collect_bounded_summary, require_positive
from sampleblocks.functions.draws import (
    DEFAULT_SEED,
    FILE_POSITION,
    Key,
    relative_file_position,
)
from sampleblocks.operators.blocks import assign_blocks, merge_blocks, split_blocks
from sampleblocks.sources import filesystem
from sampleblocks.sources.batches import (
    list_batches,
    assign_batch_numbers,
    read_batches,
    tag_batches,
)
from sampleblocks.sources.labelled import as_labelled, has_vectors
from sampleblocks.sources.store import CHECKPOINT_DIR, BlockStore


def append_batches(
    store: BlockStore,
    rows: DataFrame,
    key: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> dict[str, int]:
    """Append the rows of each ``file_path`` not yet ingested, distributing them across the store's blocks.

    Returns the new batches with their batch numbers. Rows and file names are committed atomically, so the job is
    idempotent and safe to rerun after an interruption.
    """
    file_paths = [
        row.file_path
        for row in collect_bounded_summary(rows.select("file_path").distinct())
    ]
    return _ingest_new_batches(
        store,
        file_paths,
        lambda batches: tag_batches(rows, batches),
        key or FILE_POSITION,
        seed,
    )


def append_batch_folder(
    store: BlockStore, folder: str, key: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> dict[str, int]:
    """Append a directory of labelled Parquet batches, like :func:`append_batches`. Only new files are read."""
    extra_cols = [
        name
        for name in store.schema.names
        if name not in ("label", "features", "block_no")
    ]

    def load_batches(batches: dict[str, int]) -> DataFrame:
        return as_labelled(
            read_batches(store.spark, folder, "parquet", batches),
            extra_cols,
            has_vectors(store.schema),
        )

    return _ingest_new_batches(
        store,
        list_batches(store.spark, folder),
        load_batches,
        key or relative_file_position(store.spark, folder),
        seed,
    )


def _ingest_new_batches(
    store: BlockStore,
    file_paths: list[str],
    read_fn: Callable[[dict[str, int]], DataFrame],
    key: Key,
    seed: int,
) -> dict[str, int]:
    if filesystem.exists(store.spark, f"{store.path}/{CHECKPOINT_DIR}"):
        raise ValueError(
            f"{store.path} belongs to a stream; hand the new files to that"
        )
    # Get this before listing ingested files, so that only one of two concurrent jobs with the same list can commit.
    arrival_no = store.next_arrival()
    ingested_batches = store.batches()
    new_files = set(file_paths).difference(ingested_batches)
    if not new_files:
        return {}
    if ingested_batches:
        max_batch_no = max(ingested_batches.values())
    else:
        max_batch_no = (
            store.read_in_batches().selectExpr("coalesce(max(batch_no), -1)").first()[0]
        )
    batches = assign_batch_numbers(new_files, max_batch_no + 1)
    assigned_df = assign_blocks(read_fn(batches), store.n_blocks, key, seed)
    if not store.append(assigned_df.select(store.schema.names), arrival_no, batches):
        raise FileExistsError(
            f"another job appended to {store.path} at the same time; run this one again"
        )
    return batches


def _rewrite_store(
    store: BlockStore, rows: DataFrame, target: str, n_blocks: int
) -> BlockStore:
    return BlockStore.create(
        rows,
        target,
        n_blocks,
        store.file_format,
        store.batches(),
        store.files_per_block,
    )


def compact_store(store: BlockStore, target: str) -> BlockStore:
    """Rewrite a store as one file per block, with earlier batches first."""
    return _rewrite_store(store, store.read_in_batches(), target, store.n_blocks)


def merge_store(store: BlockStore, target: str, n_blocks: int) -> BlockStore:
    """Rewrite a store as fewer, larger blocks. They are evenly sized if ``n_blocks`` divides the original count."""
    if n_blocks > store.n_blocks:
        raise ValueError(f"cannot merge {store.n_blocks} blocks into {n_blocks}")
    return _rewrite_store(
        store, merge_blocks(store.read_in_batches(), n_blocks), target, n_blocks
    )


def split_store(
    store: BlockStore,
    target: str,
    factor: int,
    key: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> BlockStore:
    """Rewrite a store with each block randomly split into ``factor`` smaller blocks."""
    split_df = split_blocks(
        store.read_in_batches(), store.n_blocks, factor, key or store.row_key, seed
    )
    return _rewrite_store(store, split_df, target, store.n_blocks * factor)


def expire_batches(store: BlockStore, target: str, n_kept: int) -> DataFrame:
    """Copy a store to ``target``, retaining only the rows of its latest ``n_kept`` batches.

    Returns ``n_kept``, ``n_removed`` and ``first_batch`` per block. A completed copy is not rewritten, so the
    job is idempotent. The copy still tracks the expired files and will not ingest them again.
    """
    require_positive(n_kept=n_kept)
    df = store.read_in_batches()
    latest_batches = (
        df.select("batch_no").distinct().orderBy(F.desc("batch_no")).limit(n_kept)
    )
    cutoff_batch_no = latest_batches.selectExpr("coalesce(min(batch_no), 0)").first()[0]
    is_retained = f"batch_no >= {cutoff_batch_no}"
    if not filesystem.exists(store.spark, target):
        _rewrite_store(store, df.filter(is_retained), target, store.n_blocks)
    elif (
        BlockStore.open(store.spark, target).read().count()
        != df.filter(is_retained).count()
    ):
        raise FileExistsError(
            f"{target} is not what is left of {store.path} with {n_kept} batches"
        )
    return df.groupBy("block_no").agg(
        F.expr(f"count_if({is_retained}) AS n_kept"),
        F.expr(f"count(*) - count_if({is_retained}) AS n_removed"),
        F.expr(f"min(if({is_retained}, batch_no, NULL)) AS first_batch"),
    )
