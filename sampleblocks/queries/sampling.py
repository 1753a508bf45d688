"""Queries for block selection, block sampling and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.functions.draws import DEFAULT_SEED
from sampleblocks.operators.blocks import assign_splits
from sampleblocks.queries import sql
from sampleblocks.queries.tables import ROW_KEY, Tables
from sampleblocks.sources.block_files import BlockFiles


def read_chosen_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an explicit list of blocks without scanning the rest."""
    return Tables(spark, data_dir).store("collision_blocks").read([5, 0, 7, 6, 71, 5])


SELECTED_BLOCKS_SQL = (
    "SELECT * FROM collision_blocks WHERE block_no IN (0, 5, 6, 7, 71)"
)


def sample_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample four whole blocks without scanning the rest."""
    return Tables(spark, data_dir).store("collision_blocks").sample(4).rows


FOUR_SAMPLED_BLOCKS_SQL = f"SELECT * FROM {sql.sampled_rows('collision_blocks', 4)}"


def sample_one_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample one block, reading only a single file."""
    return Tables(spark, data_dir).store("terrain_blocks").sample(1).rows


ONE_SAMPLED_BLOCK_SQL = f"SELECT * FROM {sql.sampled_rows('terrain_blocks', 1)}"


def draw_from_plain_block_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample four whole files from an externally written block folder, reading them in place."""
    sample_df = (
        BlockFiles.open(spark, Tables(spark, data_dir).block_folder("collision_blocks"))
        .sample(4)
        .rows
    )
    return sample_df.selectExpr(
        "row_id", "block_no AS file_no", "_metadata.file_name", "label", "features"
    )


FOUR_SAMPLED_FILES_SQL = f"""
    SELECT row_id, file_no, printf('part-%05d.parquet', block_no) AS file_name, label, features
    FROM collision_blocks JOIN (
        SELECT * FROM (SELECT block_no, row_number() OVER (ORDER BY block_no)::INT - 1 AS file_no
                       FROM collision_blocks GROUP BY 1)
        ORDER BY sha256('{DEFAULT_SEED}:' || file_no) LIMIT 4) USING (block_no)"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the records 90/10 into training and test sets."""
    records_df = Tables(spark, data_dir).read("collision_blocks")
    return assign_splits(records_df, key=ROW_KEY).select(
        "row_id", "block_no", "label", "split"
    )
