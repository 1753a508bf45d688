"""Streaming ingestion: parse raw lines and append to block stores."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.functions.draws import (
    DEFAULT_SEED,
    FILE_POSITION,
    Key,
    relative_file_position,
)
from sampleblocks.functions.lines import LineFormat
from sampleblocks.operators.blocks import assign_blocks, rename_conflicting_columns
from sampleblocks.operators.lines import parse_lines, sorted_out
from sampleblocks.plans.convert import QUARANTINE_DIR, RECORDS_DIR
from sampleblocks.sources import filesystem
from sampleblocks.sources.batches import assign_batch_numbers, read_batches
from sampleblocks.sources.labelled import as_vectors
from sampleblocks.sources.store import BlockStore
from sampleblocks.streaming.feeds import BatchFileStream, run_micro_batches
from sampleblocks.streaming.tables import append_once, read_appended


def ingest_lines(
    lines_df: DataFrame,
    target: str,
    line_format: LineFormat,
    poll_seconds: int | None = None,
    vectors: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Append parsed lines to ``target/records`` and invalid lines to ``target/quarantine``, and return both tables.

    Features are arrays, or MLlib vectors if ``vectors`` is set. A restart must use the same format.
    """
    spark = lines_df.sparkSession
    records_path = f"{target}/{RECORDS_DIR}"
    quarantine_path = f"{target}/{QUARANTINE_DIR}"
    filesystem.init_output_folder(
        spark,
        target,
        job="convert",
        format=repr(line_format),
        columns=lines_df.columns,
        vectors=vectors,
    )

    def to_output_format(records_df: DataFrame) -> DataFrame:
        return as_vectors(records_df) if vectors else records_df

    def process_micro_batch(df: DataFrame, arrival_no: int) -> None:
        with sorted_out(df, line_format) as (valid_df, invalid_df):
            append_once(to_output_format(valid_df), records_path, arrival_no)
            append_once(invalid_df, quarantine_path, arrival_no)

    run_micro_batches(lines_df, target, process_micro_batch, poll_seconds)
    schema = to_output_format(
        parse_lines(lines_df.drop("file_path"), line_format)
    ).schema
    return read_appended(spark, records_path, schema), read_appended(
        spark, quarantine_path, lines_df.schema
    )


def grow_store(
    stream: DataFrame,
    target: str,
    n_blocks: int,
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
    poll_seconds: int | None = None,
) -> BlockStore:
    """Partition every micro-batch across the same blocks, so each block stays a random sample of the stream so far."""
    assigned_df = assign_blocks(
        rename_conflicting_columns(stream, "block_no", "arrival_no"),
        n_blocks,
        key,
        seed,
    )
    store = BlockStore.open_or_start(assigned_df, target, n_blocks)
    run_micro_batches(assigned_df, target, store.append, poll_seconds)
    return store


def ingest_parquet_batches(
    source: BatchFileStream,
    target: str,
    n_blocks: int,
    key: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    schema: StructType | None = None,
) -> BlockStore:
    """Ingest Parquet files into a block store like :func:`grow_store`, treating each file as one batch.

    Rows get the ``batch_no`` of their file, and blocks preserve batch order even if a backlog is processed in one
    micro-batch. If ``schema`` is omitted, at least one file must exist to infer it from.
    """
    spark = source.spark
    schema = schema or spark.read.parquet(source.first_file()).schema

    def read_and_assign_blocks(batches: dict[str, int]) -> DataFrame:
        df = rename_conflicting_columns(
            read_batches(spark, source.folder, "parquet", batches, schema=schema),
            "block_no",
            "arrival_no",
        )
        return assign_blocks(
            df, n_blocks, key or relative_file_position(spark, source.folder), seed
        )

    template_df = rename_conflicting_columns(
        create_local_dataframe(spark, [], schema), "batch_no", "block_no", "arrival_no"
    )
    store = BlockStore.open_or_start(
        template_df.selectExpr("*", "0 AS batch_no", "0 AS block_no"), target, n_blocks
    )
    return _stream_to_store(source, store, read_and_assign_blocks)


def ingest_text_batches(
    source: BatchFileStream, target: str, n_blocks: int, seed: int = DEFAULT_SEED
) -> BlockStore:
    """Like :func:`ingest_parquet_batches` for text lines, which have no key and are identified by batch and position."""

    def read_and_assign_blocks(batches: dict[str, int]) -> DataFrame:
        lines_df = read_batches(source.spark, source.folder, "text", batches)
        return assign_blocks(lines_df, n_blocks, ["batch_no", "line_id"], seed)

    template_df = create_local_dataframe(source.spark, [], "block_no int, line string")
    return _stream_to_store(
        source,
        BlockStore.open_or_start(template_df, target, n_blocks, "text"),
        read_and_assign_blocks,
    )


def _stream_to_store(
    source: BatchFileStream,
    store: BlockStore,
    read_and_assign_blocks: Callable[[dict[str, int]], DataFrame],
) -> BlockStore:
    def process_files(file_names: list[str], arrival_no: int) -> None:
        latest_arrival_no, latest_batches = next(store.batches_by_arrival(), (-1, {}))
        if file_names and latest_arrival_no < arrival_no:
            batches = assign_batch_numbers(
                file_names, max(latest_batches.values(), default=-1) + 1
            )
            store.append(read_and_assign_blocks(batches), arrival_no, batches)

    source.run(store.path, process_files)
    return store
