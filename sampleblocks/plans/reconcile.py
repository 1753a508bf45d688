"""Verify that blocks contain exactly the records of their source, without relying on a primary key."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.cluster import materialise
from sampleblocks.sources.blocks import Blocks
from sampleblocks.sources.labelled import as_arrays, as_labelled
from sampleblocks.sources.layout import quote_columns
from sampleblocks.sources.store import BlockStore
from sampleblocks.sources.text import read_lines

log = logging.getLogger(__name__)

_PLACEMENT_COLUMNS = "block_no", "batch_no", "arrival_no"


class ReconciliationResult(NamedTuple):
    """Records with mismatched counts, and the total numbers of missing and surplus rows in the store."""

    differences: DataFrame
    n_missing: int
    n_surplus: int


def reconcile(source_df: DataFrame, store_df: DataFrame) -> ReconciliationResult:
    """Compare per-record counts, ``n_source`` and ``n_store``, between two DataFrames with the same columns.

    Null equals null, NaN equals NaN and -0 equals 0. Counts are aggregated map-side before the single shuffle, so
    heavily duplicated records do not cause skew. A modified record appears as one missing and one surplus row.
    """
    record = F.struct(*quote_columns(source_df.columns)).alias("record")
    combined_df = source_df.select(record, F.lit(True).alias("is_source")).union(
        store_df.select(record, F.lit(False))
    )
    count_exprs = F.expr("count_if(is_source) AS n_source"), F.expr(
        "count_if(NOT is_source) AS n_store"
    )
    diff_df = materialise(
        combined_df.groupBy("record").agg(*count_exprs).filter("n_source != n_store")
    )
    totals = diff_df.selectExpr(
        "sum(greatest(n_source - n_store, 0))", "sum(greatest(n_store - n_source, 0))"
    ).first()
    n_missing, n_surplus = (total or 0 for total in totals)
    log.info("%d rows are missing and %d are surplus", n_missing, n_surplus)
    return ReconciliationResult(
        diff_df.select("record.*", "n_source", "n_store"), n_missing, n_surplus
    )


def reconcile_store(store: Blocks, source: str) -> ReconciliationResult:
    """Compare blocks with the Parquet or text at ``source`` on all shared columns except ``_PLACEMENT_COLUMNS``.

    Vectors are compared as arrays. Neither dataset is modified.
    """
    if isinstance(store, BlockStore) and store.file_format == "text":
        source_df = read_lines(store.spark, source, keep_marks=True)
    else:
        source_df = as_arrays(store.spark.read.parquet(source))
    store_df = as_arrays(store.read()).drop(*_PLACEMENT_COLUMNS)
    if set(store_df.columns).isdisjoint(source_df.columns):
        source_df, store_df = as_labelled(source_df), as_labelled(store_df)
    shared_cols = quote_columns(
        [name for name in store_df.columns if name in source_df.columns]
    )
    return reconcile(source_df.select(shared_cols), store_df.select(shared_cols))
