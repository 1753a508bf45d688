"""Read text files as DataFrames with one row per line.

In a *keyed* file every line starts with its ID and a tab, so that upstream IDs are preserved in the output. Otherwise
IDs are derived from line positions and depend only on the files' names and contents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.sources import filesystem

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Split files at the same offsets on every cluster, with one task per split.
_SPLIT_BYTES = 64 << 20
_FIXED_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": _SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": _SPLIT_BYTES,
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}
# monotonically_increasing_id() stores the row number within a task in the lower 33 bits.
_IDS_PER_TASK = 2**33

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def as_lines(raw_df: DataFrame, keyed: bool = False) -> DataFrame:
    """Convert a batch or streaming text scan to ``file_path`` and ``line``, plus ``line_id`` if keyed."""
    if not keyed:
        return raw_df.selectExpr("_metadata.file_path AS file_path", "value AS line")
    return raw_df.selectExpr(
        r"bigint(substring_index(value, '\t', 1)) AS line_id",
        "_metadata.file_path AS file_path",
        r"substring(value, instr(value, '\t') + 1) AS line",
    )


def find_files_with_bom(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Return the files that start with U+FEFF, which Spark's reader strips as a byte order mark (BOM)."""
    return filesystem.filter_by_content_prefix(spark, files, _BYTE_ORDER_MARK.encode())


def read_text_files(
    spark: SparkSession, files: Sequence[str], bom_files: Sequence[str] = ()
) -> DataFrame:
    """Read files as ``line_id``, ``file_path`` and ``line``, restoring the leading U+FEFF in ``bom_files``.

    The IDs are unique and independent of the files' location and the session's split settings.
    """
    empty_df = create_local_dataframe(
        spark, [], "line_id bigint, file_path string, line string"
    )
    if not files:
        return empty_df
    # A scan uses the config of the session that created it, even after the union moves it to the caller's session.
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in _FIXED_SPLIT_CONF.items():
        scan_session.conf.set(name, value)
    raw_df = scan_session.read.text(
        [filesystem.escape(file) for file in sorted(files)]
    ).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "value",
    )
    is_first_line = F.expr(f"file_block_start = 0 AND line_id % {_IDS_PER_TASK} = 0")
    has_bom = F.expr("url_decode(replace(file_path, '+', '%2B'))").isin(list(bom_files))
    line = F.when(
        is_first_line & has_bom, F.concat(F.lit(_BYTE_ORDER_MARK), "value")
    ).otherwise(F.col("value"))
    return empty_df.union(
        raw_df.select("line_id", "file_path", line if bom_files else "value")
    )


def read_lines(
    spark: SparkSession, path: str, keyed: bool = False, keep_marks: bool = False
) -> DataFrame:
    """Read a text file or directory as ``line_id``, ``file_path`` and ``line``, including empty lines.

    A byte order mark at the start of a file is stripped, unless ``keep_marks`` preserves it in the first line.
    """
    raw_df = spark.read.text(path)
    if keyed:
        return as_lines(raw_df, keyed)
    files = filesystem.list_input_files(raw_df)
    return read_text_files(
        spark, files, find_files_with_bom(spark, files) if keep_marks else ()
    )


def as_text(lines_df: DataFrame, keyed: bool = False) -> DataFrame:
    """Serialize lines to a single text column that round-trips through :func:`read_lines`."""
    return lines_df.selectExpr(
        r"concat(line_id, '\t', line) AS value" if keyed else "line AS value"
    )


def read_csv_fields(spark: SparkSession, path: str, keyed: bool = False) -> DataFrame:
    """Read headerless CSV as ``line_id``, ``file_path`` and ``fields``, a string array of all fields in the line.

    A blank line yields one empty field. A double-quoted field may contain commas and doubled quotes, but no line break.
    """

    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    fields = F.when(
        F.col("line").contains('"'), F.transform(raw_fields, unquote)
    ).otherwise(F.split("line", ","))
    return read_lines(spark, path, keyed).select(
        "line_id", "file_path", fields.alias("fields")
    )
