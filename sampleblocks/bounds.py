"""Size limits for collected and broadcast data, and validation of count arguments."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SUMMARY_ROWS = 2_000_000
MAX_BROADCAST_ROWS = 500_000


def require_positive(**counts: int) -> None:
    """Raise ``ValueError`` if any of the named counts is less than 1."""
    for name, count in counts.items():
        if count < 1:
            raise ValueError(f"{name} must be at least 1, got {count}")


def collect_bounded_summary(
    summary: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a summary with one row per block, batch or feature, sorted by its leading key columns.

    Raises ``ValueError`` instead of truncating if the summary exceeds ``max_rows``.
    """
    rows = summary.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {summary.columns}")
    return sorted(rows)


def collect_as_array(values: DataFrame, max_rows: int = MAX_SUMMARY_ROWS) -> Column:
    """Return a scalar subquery that aggregates all rows of a small DataFrame into an array of structs."""
    if values.count() > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {values.columns}")
    return values.agg(F.collect_list(F.struct(*values.columns))).scalar()


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``n_rows`` is within the limit, otherwise a sort-merge join. Assumes narrow rows."""
    return F.broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows.hint("merge")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading them launches no Spark tasks."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    if not records:
        # Arrow has no type for MLlib vectors, but an empty DataFrame may still need a vector column.
        return (
            spark.range(0)
            .select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in spark_schema
                )
            )
            .limit(0)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of all inputs to ``rows`` without running a job. Unknown sizes count as very large."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
