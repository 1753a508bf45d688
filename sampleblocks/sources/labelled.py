"""Labelled tables in Parquet, with features stored as arrays or as MLlib vectors."""

import re
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType

from sampleblocks.bounds import require_positive
from sampleblocks.sources import filesystem


def parse_schema(ddl: str) -> StructType:
    """Parse a DDL schema string, with added support for a ``vector`` type, which Spark DDL lacks."""
    fields = StructType.fromDDL(re.sub(r"(?i)\svector\s*(?=,|$)", " void", ddl))
    return StructType(
        [
            StructField(f.name, VectorUDT()) if f.dataType == NullType() else f
            for f in fields
        ]
    )


def has_vectors(schema: StructType) -> bool:
    """Return whether the schema has a ``features`` column of MLlib vectors."""
    return "features" in schema.names and isinstance(
        schema["features"].dataType, VectorUDT
    )


def as_arrays(df: DataFrame) -> DataFrame:
    """Convert ``features`` from dense or sparse vectors to arrays, if needed."""
    if not has_vectors(df.schema):
        return df
    return df.withColumn(
        "features", F.when(F.isnotnull("features"), vector_to_array(F.col("features")))
    )


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert ``features`` from arrays to MLlib vectors, if needed. Null elements become NaN."""
    if has_vectors(df.schema):
        return df
    filled_features = F.expr(
        "transform(features, value -> coalesce(value, double('nan')))"
    )
    return df.withColumn(
        "features", F.when(F.isnotnull("features"), array_to_vector(filled_features))
    )


def resolve_labelled_columns(columns: Sequence[str]) -> list[str]:
    """Return the column names ``label`` and ``features`` if both exist, otherwise the first two column names."""
    return (
        ["label", "features"]
        if {"label", "features"} <= set(columns)
        else list(columns[:2])
    )


def as_labelled(
    df: DataFrame, keep_columns: Sequence[str] = (), use_vectors: bool = False
) -> DataFrame:
    """Select ``keep_columns``, ``label`` as a double, and ``features``; see :func:`resolve_labelled_columns`.

    Features are returned as ``array<double>``, or as MLlib vectors (preserving sparsity) if ``use_vectors``.
    """
    label_column, features_column = resolve_labelled_columns(
        [name for name in df.columns if name not in keep_columns]
    )
    is_vector = isinstance(df.schema[features_column].dataType, VectorUDT)
    features = (
        df[features_column] if is_vector else df[features_column].cast("array<double>")
    )
    labelled_df = df.select(
        *keep_columns,
        df[label_column].cast("double").alias("label"),
        features.alias("features")
    )
    return as_vectors(labelled_df) if use_vectors else as_arrays(labelled_df)


def read_labelled(
    spark: SparkSession, path: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a labelled Parquet file, folder or block store; see :func:`as_labelled`."""
    return as_labelled(spark.read.parquet(path), keep_columns)


def write_balanced_files(df: DataFrame, target: str, n_files: int) -> None:
    """Repartition and write ``n_files`` Parquet files with nearly equal row counts; fails if ``target`` exists."""
    require_positive(n_files=n_files)
    with filesystem.publishing(df.sparkSession, target) as staging_dir:
        df.repartition(n_files).write.parquet(staging_dir)


def read_balanced_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_balanced_files`, adding a zero-based ``file_no`` column."""
    file_no = F.expr(
        "int(substring_index(substring_index(_metadata.file_name, '-', 2), '-', -1))"
    )
    return spark.read.parquet(filesystem.escape(path)).withColumn("file_no", file_no)
