"""Batch-level operators used before block assignment: inventory, ordering and data quality checks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sampleblocks.bounds import broadcast_if_small
from sampleblocks.cluster import checkpoint_summary
from sampleblocks.functions.records import RecordShape, has_width, is_complete
from sampleblocks.sources.batches import SUCCESS_MARKER


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union the batches by column name, tagging each row with its batch's list index as ``batch_no``."""
    if not batches:
        raise ValueError("there is no batch to unite")
    tagged = (
        batch.withColumn("batch_no", F.lit(batch_no))
        for batch_no, batch in enumerate(batches)
    )
    return reduce(DataFrame.unionByName, tagged)


def filter_batch_files(listing: DataFrame, folder: str) -> DataFrame:
    """Filter a file listing (``file_path``, ``folder``, ``modified_at``) to the batch files in ``folder``."""
    return listing.filter(
        (F.col("folder") == folder) & ~F.contains("file_path", F.lit(SUCCESS_MARKER))
    )


def build_batch_inventory(df: DataFrame, listing: DataFrame, folder: str) -> DataFrame:
    """Number a folder's listed batches in file name order and count their rows.

    An empty batch has 0 rows. A file that has rows but is not listed gets a null ``batch_no``. ``landed_late``
    flags a batch that arrived after one whose name sorts later.
    """
    batches = _number_files_by_name(
        filter_batch_files(listing, folder).select("folder", "file_path", "modified_at")
    )
    return batches.join(
        df.groupBy("file_path").count(), "file_path", "full"
    ).selectExpr("file_path", "batch_no", "coalesce(count, 0) AS n_rows", "landed_late")


def _number_files_by_name(files: DataFrame) -> DataFrame:
    """Number files in name order and flag late arrivals.

    Each task numbers one range partition and needs only the sizes and earliest timestamps of the others.
    """
    n_ranges = files.sparkSession.sparkContext.defaultParallelism
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    files = checkpoint_summary(
        files.repartitionByRange(n_ranges, "file_path").withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_stats = files.groupBy("folder", "range_no").agg(
        F.count("*").alias("size"), F.min("modified_at").alias("earliest")
    )
    folder_window = Window.partitionBy("folder")
    range_window = Window.partitionBy("range_no")
    later_ranges_window = folder_window.orderBy(F.desc("range_no")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = range_stats.select(
        "range_no",
        (F.sum("size").over(folder_window.orderBy("range_no")) - F.col("size")).alias(
            "n_before"
        ),
        F.min("earliest").over(later_ranges_window).alias("earliest_after"),
    )
    earliest = F.least(
        F.min("modified_at").over(range_window.orderBy(F.desc("file_path"))),
        "earliest_after",
    )
    return files.join(broadcast_if_small(range_offsets, n_ranges), "range_no").select(
        "file_path",
        (F.col("n_before") + F.row_number().over(range_window.orderBy("file_path")) - 1)
        .cast("int")
        .alias("batch_no"),
        (earliest < F.col("modified_at")).alias("landed_late"),
    )


def audit_records(
    records: DataFrame, shape: RecordShape, by: str = "file_path"
) -> DataFrame:
    """Count usable and invalid training records per batch, classifying each by its first failed check."""
    statuses = ("bad_label", "bad_width", "bad_value", "usable")
    status = (
        F.when(~shape.has_class(), "bad_label")
        .when(~has_width(shape.width), "bad_width")
        .when(~is_complete(shape.width), "bad_value")
        .otherwise("usable")
    )
    counts = [F.expr(f"count_if(verdict = '{name}') AS n_{name}") for name in statuses]
    return (
        records.withColumn("verdict", status)
        .groupBy(by)
        .agg(F.expr("count(*) AS n_rows"), *counts)
    )


def daily_label_counts(
    records: DataFrame, time_column: str = "recorded_at"
) -> DataFrame:
    """Count records with label 0, label 1 and any other label per UTC day, regardless of the session time zone."""
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(time_column) / (24 * 60 * 60)).cast("int")
    )
    return (
        records.filter(F.isnotnull(time_column))
        .groupBy(day.alias("day"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(label = 0) AS n_label_0"),
            F.expr("count_if(label = 1) AS n_label_1"),
        )
        .withColumn("n_other", F.expr("n_rows - n_label_0 - n_label_1"))
    )
