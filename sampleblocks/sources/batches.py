"""Read and write batch folders, where each batch is either a file or a subfolder of part files."""

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sampleblocks.bounds import broadcast_if_small, create_local_dataframe
from sampleblocks.operators.blocks import rename_conflicting_columns
from sampleblocks.sources import filesystem
from sampleblocks.sources.layout import write_named_files
from sampleblocks.sources.text import find_files_with_bom, read_text_files

# Files whose names contain this string mark a completed write and are not treated as batches.
SUCCESS_MARKER = "SUCCESS"

_EXTENSIONS = {"parquet": "parquet", "text": "txt"}


def list_batches(spark: SparkSession, folder: str) -> list[str]:
    """List the batch names in a folder in code-point order, including empty batches."""
    return [
        name
        for name in filesystem.list_visible_names(spark, folder)
        if SUCCESS_MARKER not in name
    ]


def assign_batch_numbers(names: Iterable[str], start: int = 0) -> dict[str, int]:
    """Map batch names to consecutive numbers in code-point order, beginning at ``start``."""
    return {name: batch_no for batch_no, name in enumerate(sorted(names), start)}


def tag_batches(
    df: DataFrame,
    batches: Mapping[str, int],
    name_column: str = "file_path",
    number: str = "batch_no",
) -> DataFrame:
    """Add the batch number as column ``number``, dropping rows whose batch is not in ``batches``."""
    lookup_df = create_local_dataframe(
        df.sparkSession, batches.items(), f"_name string, {number} int"
    )
    # Join on an expression, because joining on a shared column name would hide the scan's file position metadata.
    join_condition = F.col(name_column) == F.col("_name")
    return (
        rename_conflicting_columns(df, number)
        .join(broadcast_if_small(lookup_df, len(batches)), join_condition)
        .drop("_name")
    )


def read_batches(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    batches: Mapping[str, int] | None = None,
    number: str = "batch_no",
    schema: StructType | None = None,
) -> DataFrame:
    """Read a batch folder in one scan, adding the batch number as column ``number``. Text is read as raw lines.

    ``batches`` maps the names of the batches to read to their numbers, and defaults to all batches. Other entries,
    including any that arrive after the folder is listed, are not opened.
    """
    if batches is None:
        batches = assign_batch_numbers(list_batches(spark, folder))
    if not batches:
        raise ValueError(f"there is no batch to read in {folder}")
    root = filesystem.qualify_path(spark, folder)
    paths = [filesystem.escape(f"{root}/{name}") for name in batches]
    df = spark.read.load(paths, file_format, schema, recursiveFileLookup=True)
    # Spark reports URL-encoded paths. Decode them here once per file rather than once per row.
    uris = [uri.replace(":///", ":/", 1) for uri in df.inputFiles()]
    path_column = "_metadata.file_path"
    if file_format == "text":
        files = list(map(unquote, uris))
        df, path_column = (
            read_text_files(spark, files, find_files_with_bom(spark, files)),
            "file_path",
        )
    depth = root.count("/") + 1
    batch_name = F.substring_index(
        F.substring_index(path_column, "/", depth + 1), "/", -1
    )
    batch_numbers = {
        encoded: batches[unquote(encoded)]
        for encoded in {uri.split("/")[depth] for uri in uris}
    }
    return tag_batches(
        df.withColumn("_entry", batch_name), batch_numbers, "_entry", number
    ).drop("_entry")


def write_batches(
    df: DataFrame, target: str, n_batches: int, file_format: str = "parquet"
) -> None:
    """Write one file per ``batch_no``, with file names and modification times both in batch order.

    Empty batches are written as empty folders so that :func:`read_batches` numbers later batches correctly.
    """
    spark = df.sparkSession
    name_template = f"batch-{{:0{len(str(n_batches))}d}}.{_EXTENSIONS[file_format]}"
    with filesystem.publishing(spark, target) as staging_dir:
        written = write_named_files(
            df, staging_dir, "batch_no", n_batches, file_format, name_template
        )
        filesystem.set_ascending_mtimes(
            spark,
            [f"{staging_dir}/{name_template.format(batch_no)}" for batch_no in written],
        )
        if n_batches and not written:
            # Write one empty file so that readers can infer the schema.
            df.drop("batch_no").limit(0).write.format(file_format).save(
                f"{staging_dir}/{name_template.format(0)}"
            )
        for batch_no in set(range(n_batches)).difference(written):
            filesystem.make_folder(
                spark, f"{staging_dir}/{name_template.format(batch_no)}"
            )
        filesystem.write_bytes(spark, f"{staging_dir}/_{SUCCESS_MARKER}", b"")
