"""Subcommands that create and maintain block stores."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.cli import options as o
from sampleblocks.cli.options import Args, command, option
from sampleblocks.plans import chains, cut, maintain
from sampleblocks.plans.convert import convert_lines
from sampleblocks.plans.reconcile import reconcile_store
from sampleblocks.sources.block_files import open_blocks
from sampleblocks.sources.labelled import as_vectors, write_balanced_files
from sampleblocks.sources.store import BlockStore

_OPTIONAL_BLOCKS = option(
    "--blocks", "the number of blocks, if not one per batch", type=int
)
_PARENT = option(
    "--parent", "the folder to put the store in, if not next to the source"
)


@command(
    o.SOURCE,
    o.TARGET,
    o.LINE_FORMAT,
    o.STRICT,
    o.VECTORS,
    option("--files", "the number of files", type=int),
)
def convert(spark: SparkSession, args: Args) -> None:
    """Convert raw lines to a Parquet table, quarantining malformed lines."""
    line_format = o.line_format(spark, args)
    convert_lines(
        spark,
        args.source,
        args.target,
        line_format,
        args.files,
        args.strict,
        args.keyed,
        args.vectors,
    )


@command(
    o.SOURCE,
    o.TARGET,
    option("--files", "the number of files", type=int, required=True),
    o.VECTORS,
)
def rebalance(spark: SparkSession, args: Args) -> None:
    """Rewrite a Parquet table as files with nearly equal row counts."""
    df = spark.read.parquet(args.source)
    write_balanced_files(
        as_vectors(df) if args.vectors else df, args.target, args.files
    )


@command(o.SOURCE, o.TARGET, o.BLOCKS, o.KEY, o.SEED, o.FILES_PER_BLOCK)
def cut_table(spark: SparkSession, args: Args) -> None:
    """Cut any Parquet table, or a store anew, into random sample blocks."""
    cut.cut_table(
        spark,
        args.source,
        args.target,
        args.blocks,
        args.key,
        args.seed,
        args.files_per_block,
    )


@command(
    o.SOURCE, o.TARGET, _OPTIONAL_BLOCKS, o.KEY, o.SEED, o.VECTORS, o.FILES_PER_BLOCK
)
def cut_batches(spark: SparkSession, args: Args) -> None:
    """Partition a directory of labelled Parquet batches into blocks, preserving arrival order."""
    cut.cut_batches(
        spark,
        args.source,
        args.target,
        args.blocks,
        args.key,
        args.seed,
        args.vectors,
        args.files_per_block,
    )


@command(o.SOURCE, o.BLOCKS, o.SEED, _PARENT)
def cut_text(spark: SparkSession, args: Args) -> None:
    """Partition text lines into blocks, stored as SOURCE_N_blocks."""
    cut.cut_text(spark, args.source, args.blocks, args.seed, args.parent)


@command(o.SOURCE, o.BLOCKS, o.SEED, _PARENT)
def cut_text_batches(spark: SparkSession, args: Args) -> None:
    """Partition a directory of text batches into blocks in arrival order, stored as SOURCE_N_ordered_blocks."""
    cut.cut_text_batches(spark, args.source, args.blocks, args.seed, args.parent)


@command(o.SOURCE, o.TARGET, o.LINE_FORMAT, o.BLOCKS, o.SEED)
def lines_to_blocks(spark: SparkSession, args: Args) -> None:
    """Convert raw lines and partition them into blocks (resumable)."""
    line_format = o.line_format(spark, args)
    chains.lines_to_blocks(
        spark, args.source, args.target, line_format, args.blocks, args.seed, args.keyed
    )


@command(
    o.SOURCE,
    o.TARGET,
    option("--keep", "columns to keep besides label and features", [], nargs="+"),
)
def adopt(spark: SparkSession, args: Args) -> None:
    """Import a plain directory of labelled block files into a new store that supports appends."""
    cut.import_block_files(spark, args.source, args.target, args.keep)


@command(o.STORE, o.SOURCE, o.KEY, o.SEED)
def append(spark: SparkSession, args: Args) -> DataFrame:
    """Distribute a directory's batches across a store's blocks, skipping batches already ingested."""
    appended_batches = maintain.append_batch_folder(
        BlockStore.open(spark, args.store), args.source, args.key, args.seed
    )
    return create_local_dataframe(
        spark, appended_batches.items(), "batch string, batch_no int"
    )


@command(o.STORE, o.TARGET)
def compact(spark: SparkSession, args: Args) -> None:
    """Write a compacted copy of a store with one file per block, ordered by batch."""
    maintain.compact_store(BlockStore.open(spark, args.store), args.target)


@command(o.STORE, o.TARGET, o.BLOCKS)
def merge(spark: SparkSession, args: Args) -> None:
    """Copy a store, merging its blocks into fewer, larger ones."""
    maintain.merge_store(BlockStore.open(spark, args.store), args.target, args.blocks)


@command(
    o.STORE,
    o.TARGET,
    option("--factor", "the number of new blocks per old one", 4),
    o.KEY,
    o.SEED,
)
def split(spark: SparkSession, args: Args) -> None:
    """Copy a store, randomly splitting each block into smaller ones."""
    maintain.split_store(
        BlockStore.open(spark, args.store),
        args.target,
        args.factor,
        args.key,
        args.seed,
    )


@command(
    o.STORE,
    o.TARGET,
    option("--keep", "the number of batches to keep", type=int, required=True),
    o.OUTPUT,
)
def expire(spark: SparkSession, args: Args) -> DataFrame:
    """Copy a store without its oldest batches."""
    return maintain.expire_batches(
        BlockStore.open(spark, args.store), args.target, args.keep
    )


@command(o.SOURCE, o.ANY_BLOCKS, o.OUTPUT)
def reconcile(spark: SparkSession, args: Args) -> DataFrame:
    """Reconcile blocks against their source and list missing, duplicated or modified records."""
    return reconcile_store(open_blocks(spark, args.store), args.source).differences
