"""Queries that audit incoming batches and partition batches, tables and text into blocks."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cluster import scratch_path
from sampleblocks.functions.lines import LabelFirst
from sampleblocks.operators import batches, blocks
from sampleblocks.plans.chains import lines_to_blocks
from sampleblocks.plans.cut import cut_batches, cut_table, cut_text, cut_text_batches
from sampleblocks.queries import sql
from sampleblocks.queries.tables import COLLISION_SHAPE, ROW_KEY, Tables
from sampleblocks.sources.batches import read_batches
from sampleblocks.sources.labelled import (
    as_labelled,
    read_balanced_files,
    write_balanced_files,
)


def batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the batch files and count their rows, identifying empty, unlisted and late-arriving files."""
    tables = Tables(spark, data_dir)
    return batches.build_batch_inventory(
        tables.read("collision_batches"),
        tables.read("file_listing"),
        "collision_batches",
    )


_LISTED_BATCHES_SQL = """(
    SELECT file_path, modified_at, (row_number() OVER (ORDER BY file_path) - 1)::INT AS batch_no
    FROM file_listing WHERE folder = 'collision_batches' AND NOT contains(file_path, 'SUCCESS'))"""

BATCH_INVENTORY_SQL = f"""
    WITH listed AS {_LISTED_BATCHES_SQL},
    flagged AS (
        SELECT *, EXISTS (
            SELECT 1 FROM listed AS later WHERE later.batch_no > this.batch_no AND later.modified_at < this.modified_at
        ) AS landed_late
        FROM listed AS this),
    counted AS (SELECT file_path, count(*) AS n FROM collision_batches GROUP BY 1)
    SELECT file_path, batch_no, coalesce(n, 0) AS n_rows, landed_late
    FROM flagged FULL JOIN counted USING (file_path)"""


def labelled_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that are invalid for classifier training, by batch and reason."""
    return batches.audit_records(
        Tables(spark, data_dir).read("collision_batches"), COLLISION_SHAPE
    )


BATCH_AUDIT_SQL = f"""
    WITH checked AS (
        SELECT file_path, (label IN (0, 1)) IS TRUE AS good_label, (len(features) = 28) IS TRUE AS good_width,
               {sql.is_complete(28)} IS TRUE AS complete
        FROM collision_batches)
    SELECT file_path, count(*) AS n_rows,
           count(*) FILTER (NOT good_label) AS n_bad_label,
           count(*) FILTER (good_label AND NOT good_width) AS n_bad_width,
           count(*) FILTER (good_label AND good_width AND NOT complete) AS n_bad_value,
           count(*) FILTER (good_label AND complete) AS n_usable
    FROM checked GROUP BY 1"""


def scan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of Parquet batches, tagging each row with its batch number."""
    folder = Tables(spark, data_dir).batch_folder("collision_batches", "parquet")
    return read_batches(spark, folder).select("row_id", "batch_no", "label", "features")


NUMBERED_BATCH_ROWS_SQL = f"""
    SELECT row_id, batch_no, label, features FROM collision_batches JOIN {_LISTED_BATCHES_SQL} USING (file_path)"""


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored records (batch 0) with the incoming records (batch 1)."""
    tables = Tables(spark, data_dir)
    return batches.union_batches(
        [
            as_labelled(tables.read(name), ROW_KEY)
            for name in ("collision_blocks", "collision_batches")
        ]
    )


UNION_BATCHES_SQL = """
    SELECT row_id, label, features, 0 AS batch_no FROM collision_blocks
    UNION ALL SELECT row_id, label, features, 1 FROM collision_batches"""


def rebalance_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition heavily skewed files into 100 files with nearly equal row counts, for use as batches."""
    target = scratch_path(spark, "even-files")
    write_balanced_files(
        as_labelled(Tables(spark, data_dir).read("collision_batches"), ROW_KEY),
        target,
        n_files=100,
    )
    return read_balanced_files(spark, target).select(
        "row_id", "file_no", "label", "features"
    )


def assign_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incoming record to one of 100 blocks, without repartitioning the data."""
    records = Tables(spark, data_dir).read("collision_batches")
    return blocks.assign_blocks(records, 100, ROW_KEY).select(
        "row_id", "file_path", "block_no"
    )


def batches_to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the N listed Parquet batches into N blocks, each sampling every batch in arrival order."""
    folder = Tables(spark, data_dir).batch_folder("collision_batches", "parquet")
    store = cut_batches(spark, folder, scratch_path(spark, "blocks"), key=ROW_KEY)
    return store.read().select("row_id", "batch_no", "block_no", "label", "features")


def table_to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition a table that has no unique key into 100 blocks."""
    rows = cut_table(
        spark,
        Tables(spark, data_dir).path("lineitem"),
        scratch_path(spark, "blocks"),
        100,
    ).read()
    return rows.select("block_no", *rows.drop("block_no").columns)


def text_to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition text files into ten blocks of raw lines."""
    folder = Tables(spark, data_dir).text_folder("text_lines")
    return cut_text(spark, folder, 10, parent=scratch_path(spark, "text-blocks")).read()


def text_batches_to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the listed text batches into ten blocks of raw lines, in arrival order."""
    folder = Tables(spark, data_dir).batch_folder("text_lines", "text")
    result = cut_text_batches(
        spark, folder, 10, parent=scratch_path(spark, "text-blocks")
    )
    return result.store.read_in_batches().select("batch_no", "block_no", "line")


def csv_to_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable pipeline that converts label-first CSV to 100 batches and then to 100 blocks."""
    source = Tables(spark, data_dir).text_folder("collision_lines", keyed=True)
    target = scratch_path(spark, "chain")
    store = lines_to_blocks(
        spark, source, target, LabelFirst(COLLISION_SHAPE.width), 100, keyed=True
    )
    return store.read().select("line_id", "batch_no", "block_no", "label", "features")
