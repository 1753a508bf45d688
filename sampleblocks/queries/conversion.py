"""Queries that convert raw text to labelled tables and item sets, and read and write the file formats involved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.cluster import scratch_path
from sampleblocks.functions.lines import (
    Baskets,
    LabelFirst,
    LabelLast,
    LineFormat,
    clamp_label,
)
from sampleblocks.operators.distribution import select_feature
from sampleblocks.operators.lines import diagnose_bad_csv_lines
from sampleblocks.plans.convert import convert_lines
from sampleblocks.queries import sql
from sampleblocks.queries.tables import COLLISION_SHAPE, ROW_KEY, Tables
from sampleblocks.sources.labelled import (
    as_vectors,
    read_labelled,
    write_balanced_files,
)
from sampleblocks.sources.text import read_csv_fields, read_lines


def _convert(
    tables: Tables, table_name: str, line_format: LineFormat, n_files: int | None
) -> DataFrame:
    source = tables.text_folder(table_name, keyed=True)
    target = scratch_path(tables.spark, "converted")
    return convert_lines(tables.spark, source, target, line_format, n_files, keyed=True)


def etl_label_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert label-first CSV files to a labelled table of 100 files, clamping negative labels to 0."""
    return _convert(
        Tables(spark, data_dir),
        "collision_lines",
        LabelFirst(COLLISION_SHAPE.width),
        n_files=100,
    )


LABEL_FIRST_RECORDS_SQL = f"""
    WITH split AS (SELECT line_id, string_split(line, ',')[1:29] AS fields FROM collision_lines),
    good AS (
        SELECT line_id, [try_cast(trim(replace(f, '"', '')) AS DOUBLE) FOR f IN fields] AS numbers
        FROM split WHERE len([f FOR f IN fields IF regexp_full_match(f, '{sql.CSV_NUMBER_PATTERN}')]) = 29)
    SELECT line_id, if(numbers[1] < 0, 0, numbers[1]) AS label, numbers[2:] AS features FROM good"""


def etl_label_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert label-last text files to a labelled table of 12 files."""
    return _convert(Tables(spark, data_dir), "terrain_lines", LabelLast(), n_files=12)


LABEL_LAST_RECORDS_SQL = f"""
    WITH split AS (SELECT line_id, string_split(rtrim(line, ','), ',') AS fields FROM terrain_lines),
    good AS (
        SELECT line_id, [try_cast(trim(f) AS DOUBLE) FOR f IN fields] AS numbers
        FROM split WHERE list_bool_and([regexp_full_match(f, '{sql.NUMBER_PATTERN}') FOR f IN fields]))
    SELECT line_id, numbers[-1] AS label, numbers[1:len(numbers) - 1] AS features FROM good"""


def etl_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert lines of comma-separated integers to a table of item sets."""
    return _convert(Tables(spark, data_dir), "basket_lines", Baskets(), n_files=None)


BASKETS_SQL = """
    WITH split AS (SELECT line_id, string_split(rtrim(line, ','), ',') AS fields FROM basket_lines)
    SELECT line_id, list_sort(list_distinct([try_cast(f AS INT) FOR f IN fields])) AS item_set
    FROM split
    WHERE list_bool_and([regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS INT) IS NOT NULL FOR f IN fields])"""


def csv_bad_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every CSV line that cannot be parsed, with its first invalid field."""
    bad_lines = diagnose_bad_csv_lines(
        Tables(spark, data_dir).read("collision_lines"), COLLISION_SHAPE.width
    )
    return bad_lines.select("line_id", "file_path", "field_no", "reason", "n_fields")


BAD_CSV_LINES_SQL = f"""
    WITH checked AS (
        SELECT line_id, file_path, string_split(line, ',') AS fields, unnest(range(29))::INT AS field_no
        FROM collision_lines)
    SELECT line_id, file_path, field_no,
           CASE WHEN field_no >= len(fields) THEN 'absent'
                WHEN regexp_full_match(fields[field_no + 1], ' *') THEN 'empty'
                ELSE 'malformed' END AS reason,
           len(fields)::INT AS n_fields
    FROM checked
    WHERE regexp_full_match(fields[field_no + 1], '{sql.CSV_NUMBER_PATTERN}') IS NOT TRUE
    QUALIFY field_no = min(field_no) OVER (PARTITION BY line_id)"""


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of headerless CSV files, keeping all fields as strings."""
    folder = Tables(spark, data_dir).text_folder("collision_lines", keyed=True)
    return read_csv_fields(spark, folder, keyed=True).select("line_id", "fields")


CSV_FIELDS_SQL = """
    SELECT line_id,
           [if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM collision_lines"""


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of text files, one row per line."""
    return read_lines(
        spark, Tables(spark, data_dir).text_folder("text_lines"), keep_marks=True
    ).select("line")


TEXT_LINES_SQL = "SELECT line FROM text_lines"


def project_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the label and features columns of a Parquet dataset."""
    return read_labelled(spark, Tables(spark, data_dir).path("collision_batches"))


LABELS_AND_FEATURES_SQL = "SELECT label, features FROM collision_batches"


def export_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a labelled table with MLlib vectors, for tools that require them, and read it back."""
    target = scratch_path(spark, "vectors")
    records = read_labelled(
        spark, Tables(spark, data_dir).path("terrain_blocks"), ROW_KEY
    )
    write_balanced_files(as_vectors(records), target, n_files=12)
    return read_labelled(spark, target, ROW_KEY)


VECTOR_RECORDS_SQL = """
    SELECT row_id, label, [coalesce(x, 'nan'::DOUBLE) FOR x IN features] AS features FROM terrain_blocks"""


def clamp_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp negative labels to 0, so that -1/1 labels become 0/1."""
    records = Tables(spark, data_dir).read("collision_batches")
    return records.select("row_id", clamp_label(F.col("label")).alias("label"))


CLAMPED_LABELS_SQL = (
    "SELECT row_id, if(label < 0, 0, label) AS label FROM collision_batches"
)


def extract_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first feature of each record, dropping records where it is missing."""
    return select_feature(Tables(spark, data_dir).read("terrain_blocks"), 0, ROW_KEY)


FIRST_FEATURES_SQL = "SELECT row_id, features[1] AS value FROM terrain_blocks WHERE features[1] IS NOT NULL"
