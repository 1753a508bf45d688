"""Helpers for reading document id and text columns, and adding derived columns while preserving the rest."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sampleblocks.llm.arrays import bounded_slices

_MAX_ID = 2**63 - 1


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def text_as_bytes(text_col: str) -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty(text_col).cast("binary")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that identifies documents and sorts them by id (nulls last), then by text hash."""
    return F.struct(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_MAX_ID)).alias("rank"),
        F.xxhash64(F.col(id_col).isNull(), text_or_empty(text_col)).alias("variant"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def flatten_struct(df: DataFrame, name: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting existing columns with the same names."""
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Sequence[pa.Array]],
    *inputs: Column,
    max_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``inputs`` as Arrow arrays.

    The first input must be a non-null binary or list column. ``compute`` receives about ``max_bytes`` of it per call,
    regardless of Spark's batch size. The other columns of ``df`` never leave the JVM.
    """
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            first = batch.field(0)
            sizes = (
                pc.list_value_length(first)
                if pa.types.is_list(first.type)
                else pc.binary_length(first)
            )
            for part in bounded_slices(sizes.to_numpy(), max_bytes):
                yield pa.StructArray.from_arrays(
                    compute(*batch[part].flatten()), field_names
                )

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its output.
    compute_udf = F.arrow_udf(compute_in_slices, return_type).asNondeterministic()
    temp_col = unique_column_name(df, "computed")
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return flatten_struct(df.withColumn(temp_col, compute_udf(input_struct)), temp_col)
