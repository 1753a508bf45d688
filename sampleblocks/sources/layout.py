"""Write one file per block, batch or report. The output file count depends only on the arguments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import estimate_input_bytes
from sampleblocks.sources import filesystem

# Keep row groups small so that many tasks can read a single block in parallel.
_ROW_GROUP_BYTES = 16 << 20
_INPUT_BYTES_PER_TASK = 32 << 20


def quote_columns(names: Sequence[str]) -> list[str]:
    """Backtick-quote column names so that Spark treats dots and other special characters literally."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def repartition_and_sort(
    df: DataFrame,
    partition_column: str,
    n_partitions: int,
    sort_by: Sequence[str] = (),
    files_per_partition: int = 1,
) -> DataFrame:
    """Shuffle and sort once, so that each integer value of ``partition_column`` yields one file sorted by ``sort_by``.

    If ``files_per_partition`` is greater than 1, each value's rows are hash-partitioned across that many sorted files,
    each written by a separate task.
    """
    if files_per_partition == 1:
        # A task may write several small files.
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(
            n_partitions, max(cores, estimate_input_bytes(df) // _INPUT_BYTES_PER_TASK)
        )
        task_id = F.col(partition_column)
    else:
        hashable_columns = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        bucket = F.pmod(
            F.hash(*quote_columns(hashable_columns)), F.lit(files_per_partition)
        )
        n_tasks = n_partitions * files_per_partition
        task_id = F.col(partition_column) * files_per_partition + bucket
    return df.repartitionById(max(1, n_tasks), task_id).sortWithinPartitions(
        partition_column, *sort_by
    )


def write_partitioned(
    sorted_df: DataFrame, folder: str, partition_column: str, file_format: str
) -> None:
    """Write the result of :func:`repartition_and_sort`, partitioned by ``partition_column``."""
    writer = sorted_df.write.format(file_format).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.option("maxRecordsPerFile", 0).partitionBy(partition_column).save(folder)


def write_named_files(
    df: DataFrame,
    folder: str,
    partition_column: str,
    n_partitions: int,
    file_format: str,
    name_template: str,
) -> list[int]:
    """Write each partition to the file ``folder/name_template.format(value)`` and return the values written."""
    spark = df.sparkSession
    with filesystem.temporary_folder(spark, folder) as temp_dir:
        write_partitioned(
            repartition_and_sort(df, partition_column, n_partitions),
            temp_dir,
            partition_column,
            file_format,
        )
        paths = filesystem.glob(spark, temp_dir, f"{partition_column}=*/part-*")
        files = {int(path.split("/")[-2].partition("=")[2]): path for path in paths}
        filesystem.rename_all(
            spark,
            {
                path: f"{folder}/{name_template.format(value)}"
                for value, path in files.items()
            },
        )
    return sorted(files)
