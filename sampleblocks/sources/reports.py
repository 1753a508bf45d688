"""Write report files for manual inspection and plotting tools."""

from pyspark.sql import DataFrame

from sampleblocks.sources import filesystem
from sampleblocks.sources.layout import write_named_files


def write_report(df: DataFrame, target: str, file_format: str = "csv") -> None:
    """Write a DataFrame as a single headerless file in the folder ``target``; fails if ``target`` exists."""
    with filesystem.publishing(df.sparkSession, target) as staging_dir:
        df.repartition(1).write.format(file_format).save(staging_dir)


def write_block_reports(df: DataFrame, target: str, blocks: list[int]) -> None:
    """Write one headerless CSV file per block, e.g. ``block-7.csv`` for block 7; fails if ``target`` exists."""
    spark = df.sparkSession
    name_template = "block-{}.csv"
    with filesystem.publishing(spark, target) as staging_dir:
        written = write_named_files(
            df,
            staging_dir,
            "block_no",
            max(blocks, default=0) + 1,
            "csv",
            name_template,
        )
        for block in set(blocks).difference(written):
            filesystem.write_bytes(
                spark, f"{staging_dir}/{name_template.format(block)}", b""
            )
