"""Block store maintenance queries: append, compact, merge, split and expire."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.cluster import scratch_path
from sampleblocks.operators import blocks
from sampleblocks.plans.maintain import append_batches, compact_store, expire_batches
from sampleblocks.queries.tables import BLOCK_COUNTS, ROW_KEY, Tables
from sampleblocks.sources.store import BlockStore
from sampleblocks.streaming.ingest import grow_store


def append_batches_to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new batches to a store without rewriting existing rows, ingesting each batch only once."""
    tables = Tables(spark, data_dir)
    store = tables.copy_as_store("collision_blocks", scratch_path(spark, "grown"))
    append_batches(store, tables.read("collision_batches"), ROW_KEY)
    return store.read(with_arrival=True).select(
        "batch_no",
        "row_id",
        "block_no",
        F.expr("arrival_no > 0 AS is_new"),
        "label",
        "features",
    )


def order_blocks_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each block as one file sorted by batch, and return each row's position within its block."""
    store = Tables(spark, data_dir).copy_as_store(
        "collision_blocks", scratch_path(spark, "compacted")
    )
    return store.read_numbered().select("row_id", "block_no", "batch_no", "row_no")


def compact_grown_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream into ten blocks, one file per block per micro-batch, then compact each block to one file."""
    records = (
        Tables(spark, data_dir)
        .parquet_stream("collision_batches")
        .select("row_id", "label", "features")
    )
    store = grow_store(records, scratch_path(spark, "grown"), 10, ROW_KEY)
    return compact_store(store, scratch_path(spark, "compacted")).read_numbered()


def merge_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge 100 blocks into 10 larger ones that are still random samples, without resampling."""
    n_blocks = 10
    merged_rows = blocks.merge_blocks(
        Tables(spark, data_dir).read("collision_blocks"), n_blocks
    )
    store = BlockStore.create(merged_rows, scratch_path(spark, "merged"), n_blocks)
    return store.read().withColumnRenamed("block_no", "new_block_no")


MERGED_BLOCKS_SQL = "SELECT row_id, block_no % 10 AS new_block_no, batch_no, label, features FROM collision_blocks"


def split_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each block of an oversized store into four smaller random samples."""
    n_blocks = BLOCK_COUNTS["terrain_blocks"]
    factor = 4
    split_rows = blocks.split_blocks(
        Tables(spark, data_dir).read("terrain_blocks"), n_blocks, factor, ROW_KEY
    )
    store = BlockStore.create(
        split_rows, scratch_path(spark, "split"), n_blocks * factor
    )
    return store.read().selectExpr(
        "row_id",
        f"int(block_no div {factor}) AS block_no",
        "block_no AS new_block_no",
        "batch_no",
        "label",
    )


def expire_old_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain only the latest 60 batches, so that every block is a sample of recent data."""
    return expire_batches(
        Tables(spark, data_dir).store("collision_blocks"),
        scratch_path(spark, "recent"),
        60,
    )


EXPIRED_COUNTS_SQL = """
    WITH aged AS (SELECT *, dense_rank() OVER (ORDER BY batch_no DESC) <= 60 AS kept FROM collision_blocks)
    SELECT block_no, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_removed,
           min(batch_no) FILTER (kept) AS first_batch
    FROM aged GROUP BY 1"""
