"""Streaming subcommands that process files as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cli import options as o
from sampleblocks.cli.options import Args, command, option
from sampleblocks.sources.block_files import open_blocks
from sampleblocks.sources.labelled import as_arrays, parse_schema
from sampleblocks.streaming import ingest, monitors, scoring
from sampleblocks.streaming.feeds import (
    BatchFileStream,
    read_line_stream,
    read_parquet_stream,
)
from sampleblocks.streaming.totals import read_totals

_STREAM_OPTIONS = [
    *option("source", "the folder in which files arrive"),
    *option(
        "target",
        "the folder for the output and the checkpoint; name it again to resume",
    ),
    *option(
        "--files-per-increment", "take at most this many files at a time", type=int
    ),
    *option(
        "--poll", "keep running, and look for new files every so many seconds", type=int
    ),
]
_SCHEMA_HELP = "the columns of the files, in DDL with the added type vector"
_PARQUET_STREAM_OPTIONS = [
    *_STREAM_OPTIONS,
    *option("--schema", _SCHEMA_HELP, "label double, features array<double>"),
]


def _read_record_stream(spark: SparkSession, args: Args) -> DataFrame:
    return as_arrays(
        read_parquet_stream(
            spark, args.source, parse_schema(args.schema), args.files_per_increment
        )
    )


def _batches(spark: SparkSession, args: Args) -> BatchFileStream:
    return BatchFileStream(spark, args.source, args.files_per_increment, args.poll)


def _read_line_stream(spark: SparkSession, args: Args) -> DataFrame:
    return read_line_stream(spark, args.source, args.keyed, args.files_per_increment)


@command(_STREAM_OPTIONS, o.LINE_FORMAT, o.VECTORS)
def stream_convert(spark: SparkSession, args: Args) -> None:
    """Convert raw lines as they arrive, quarantining malformed lines."""
    ingest.ingest_lines(
        _read_line_stream(spark, args),
        args.target,
        o.line_format(spark, args),
        args.poll,
        args.vectors,
    )


@command(
    _STREAM_OPTIONS,
    option("--schema", f"{_SCHEMA_HELP}, if not those of the first file"),
    o.BLOCKS,
    o.KEY,
    o.SEED,
)
def stream_blocks(spark: SparkSession, args: Args) -> None:
    """Distribute rows from incoming Parquet files across a store's blocks, preserving file order."""
    schema = args.schema and parse_schema(args.schema)
    ingest.ingest_parquet_batches(
        _batches(spark, args), args.target, args.blocks, args.key, args.seed, schema
    )


@command(_STREAM_OPTIONS, o.BLOCKS, o.SEED)
def stream_text_blocks(spark: SparkSession, args: Args) -> None:
    """Distribute incoming text lines across a store's blocks."""
    ingest.ingest_text_batches(
        _batches(spark, args), args.target, args.blocks, args.seed
    )


@command(_PARQUET_STREAM_OPTIONS, o.FEATURE)
def watch_distribution(spark: SparkSession, args: Args) -> DataFrame:
    """Maintain one feature's frequency table per block and for the whole stream."""
    return monitors.watch_distribution(
        _read_record_stream(spark, args), args.target, args.feature, args.poll
    )


@command(_PARQUET_STREAM_OPTIONS, o.WIDTH, o.BLOCKS, o.KEY, o.SEED)
def watch_block_means(spark: SparkSession, args: Args) -> DataFrame:
    """Monitor feature means per block and for the whole stream."""
    records = _read_record_stream(spark, args)
    key = o.key(spark, args)
    return monitors.watch_block_means(
        records, args.target, args.width, args.blocks, key, args.seed, args.poll
    )


@command(
    _PARQUET_STREAM_OPTIONS,
    option("--time-column", "when a record was measured", "recorded_at"),
)
def watch_daily_labels(spark: SparkSession, args: Args) -> DataFrame:
    """Monitor the daily class distribution by event time."""
    return monitors.monitor_daily_labels(
        _read_record_stream(spark, args), args.target, args.time_column, args.poll
    )


@command(_PARQUET_STREAM_OPTIONS, o.ANY_BLOCKS, o.WIDTH)
def watch_drift(spark: SparkSession, args: Args) -> DataFrame:
    """Monitor drift in each incoming file's feature means, using a store as the baseline."""
    records = _read_record_stream(spark, args).select("_metadata.file_path", "features")
    baseline_df = open_blocks(spark, args.store).records()
    return monitors.watch_drift(
        records, baseline_df, args.target, args.width, poll_seconds=args.poll
    )


@command(_STREAM_OPTIONS, o.CANDIDATES, o.KEYED)
def watch_itemsets(spark: SparkSession, args: Args) -> DataFrame:
    """Monitor the support of candidate itemsets."""
    candidates = spark.read.parquet(args.candidates)
    return monitors.monitor_itemset_support(
        _read_line_stream(spark, args), candidates, args.target, args.poll
    )


@command(option("source", "the target folder of a watch command"), o.OUTPUT)
def totals(spark: SparkSession, args: Args) -> DataFrame:
    """Read the running counts and sums accumulated by a watch command."""
    return read_totals(spark, args.source)


@command(_PARQUET_STREAM_OPTIONS, o.ANY_BLOCKS, o.SHAPE, o.ONE_MODEL)
def stream_score(spark: SparkSession, args: Args) -> None:
    """Score incoming records with a classifier fitted once on a store."""
    train_df = open_blocks(spark, args.store).records()
    scoring.score_arrivals(
        _read_record_stream(spark, args),
        train_df,
        args.target,
        o.shape(args),
        o.build_estimator(args),
        args.poll,
    )


@command(
    _PARQUET_STREAM_OPTIONS,
    o.SHAPE,
    o.ONE_MODEL,
    o.BLOCKS,
    o.KEY,
    option(
        "--max-train-rows",
        "the most rows of the block that a refit takes",
        scoring.MAX_TRAIN_ROWS,
    ),
)
def stream_refit(spark: SparkSession, args: Args) -> None:
    """Score incoming records with a classifier that is refitted on one block as it accumulates rows."""
    records = _read_record_stream(spark, args)
    estimator = o.build_estimator(args)
    key = o.key(spark, args)
    scoring.score_and_refit(
        records,
        args.target,
        o.shape(args),
        estimator,
        args.blocks,
        key,
        args.seed,
        args.poll,
        args.max_train_rows,
    )
