"""Convert raw text files to Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.bounds import require_positive
from sampleblocks.functions.lines import LineFormat
from sampleblocks.operators.lines import sorted_out
from sampleblocks.sources import filesystem
from sampleblocks.sources.labelled import as_vectors
from sampleblocks.sources.text import read_lines

RECORDS_DIR = "records"
QUARANTINE_DIR = "quarantine"


def convert_lines(
    spark: SparkSession,
    source: str,
    target: str,
    line_format: LineFormat,
    n_files: int | None = None,
    strict: bool = False,
    keyed: bool = False,
    vectors: bool = False,
) -> DataFrame:
    """Convert the lines at ``source`` to Parquet in one pass and return the records. Fails if ``target`` exists.

    Valid records are written to ``target/records``. If ``n_files`` is set, they are repartitioned evenly into that
    many files, which can then serve as batches. Features are stored as arrays, or as MLlib vectors if ``vectors``
    is set. Malformed lines are written unchanged to ``target/quarantine`` with their ID and source file. If
    ``strict`` is set, a malformed line fails the job instead and nothing is written.
    """
    if n_files is not None:
        require_positive(n_files=n_files)
    lines = read_lines(spark, source, keyed)
    with filesystem.publishing(spark, target) as staging_path, sorted_out(
        lines, line_format, strict
    ) as (records, malformed_df):
        records = records.repartition(n_files) if n_files else records
        records = as_vectors(records) if vectors else records
        records.write.parquet(f"{staging_path}/{RECORDS_DIR}")
        if not strict:
            malformed_df.write.parquet(f"{staging_path}/{QUARANTINE_DIR}")
    return spark.read.schema(records.schema).parquet(
        filesystem.escape(f"{target}/{RECORDS_DIR}")
    )
