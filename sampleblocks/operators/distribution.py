"""Feature frequency tables and histograms, per block and for the full dataset.

Rows are pre-aggregated per block before the shuffle to limit skew. Even a value that makes up a third of the
table contributes only one row per block to the cross-block windows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import (
    broadcast_if_small,
    collect_bounded_summary,
    require_positive,
    create_local_dataframe,
)
from sampleblocks.functions.records import (
    feature,
    is_complete,
    is_finite,
    truncate_to_int,
)


def select_feature(
    records: DataFrame, feature_no: int = 0, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Select one feature as the column ``value``, dropping records where it is null or missing."""
    return records.select(*keep_columns, feature(feature_no).alias("value")).filter(
        "value IS NOT NULL"
    )


def explode_features(
    records: DataFrame, width: int, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode each complete record into one row per feature, with ``feature_no`` and ``value``."""
    return records.filter(is_complete(width)).selectExpr(
        *keep_columns, "posexplode(features) AS (feature_no, value)"
    )


def build_frequency_table(
    records: DataFrame,
    feature_no: int = 0,
    by: Sequence[str] = (),
    bin_first: bool = False,
) -> DataFrame:
    """Count the records per value of one feature, returning the value truncated to an int as ``data``.

    Values are grouped before truncation, so 1.2 and 1.7 produce two rows with ``data`` 1. With
    ``bin_first`` they produce one.
    """
    values = select_feature(records, feature_no, by)
    truncated_value = truncate_to_int("value").alias("data")
    if bin_first:
        return values.groupBy(*by, truncated_value).count()
    return values.groupBy(*by, "value").count().select(*by, truncated_value, "count")


def count_values_by_block(records: DataFrame, feature_no: int = 0) -> DataFrame:
    """Count the records per block and finite ``value`` of one feature, as ``block_count``."""
    values = select_feature(records, feature_no, ["block_no"]).filter(
        is_finite("value")
    )
    return values.groupBy("block_no", "value").agg(F.expr("count(*) AS block_count"))


def with_total_counts(counts: DataFrame) -> DataFrame:
    """Add each value's ``total_count`` across all blocks to the output of :func:`count_values_by_block`."""
    return counts.selectExpr(
        "*", "sum(block_count) OVER (PARTITION BY value) AS total_count"
    )


def compare_block_and_total_counts(
    counts: DataFrame, sampled_blocks: Sequence[int]
) -> DataFrame:
    """Compare each value's count in each sampled block with its total count, including zero counts.

    ``counts`` is the output of :func:`count_values_by_block`.
    """
    block_structs = ", ".join(
        f"named_struct('draw_no', {draw_no}, 'block_no', {block:d}, "
        f"'block_count', sum(if(block_no = {block:d}, block_count, 0)))"
        for draw_no, block in enumerate(sampled_blocks, 1)
    )
    return (
        counts.groupBy("value")
        .agg(
            F.expr("sum(block_count) AS total_count"),
            F.expr(f"array({block_structs}) AS draws"),
        )
        .selectExpr("value", "total_count", "inline(draws)")
        .select("draw_no", "value", "block_no", "total_count", "block_count")
    )


def _count_feature_values(records: DataFrame, width: int) -> DataFrame:
    values = explode_features(records, width, ["block_no"])
    return values.groupBy("feature_no", "value", "block_no").agg(
        F.expr("count(*) AS block_count")
    )


def feature_frequency_tables(records: DataFrame, width: int) -> DataFrame:
    """Count the complete records and the blocks that contain each value of each feature."""
    return (
        _count_feature_values(records, width)
        .groupBy("feature_no", "value")
        .agg(F.expr("sum(block_count) AS count"), F.expr("count(*) AS n_blocks"))
    )


def total_variation(records: DataFrame, width: int) -> DataFrame:
    """Compute the total variation ``distance`` between each block and the full dataset for every feature.

    Both distributions sum to 1, so the distance is the sum of the positive differences (block share minus
    overall share). Values missing from a block therefore need no rows; they are only counted, as ``n_missing``.
    """
    block_sizes = collect_bounded_summary(
        records.filter(is_complete(width)).groupBy("block_no").count()
    )
    block_sizes_df = create_local_dataframe(
        records.sparkSession, block_sizes, "block_no int, block_rows bigint"
    )
    total_rows = sum(n_rows for _, n_rows in block_sizes)
    value_window = "OVER (PARTITION BY feature_no, value)"
    return (
        _count_feature_values(records, width)
        .selectExpr(
            "*",
            f"sum(block_count) {value_window} AS total_count",
            f"block_no = min(block_no) {value_window} AS opens_value",
        )
        .join(broadcast_if_small(block_sizes_df, len(block_sizes)), "block_no")
        .groupBy("block_no", "feature_no")
        .agg(
            F.expr(
                f"sum(greatest(block_count / block_rows - total_count / {total_rows}, 0)) AS distance"
            ),
            F.expr("count(*) AS n_held"),
            F.expr("count_if(opens_value) AS n_opened"),
        )
        .selectExpr(
            "block_no",
            "feature_no",
            "distance",
            "sum(n_opened) OVER (PARTITION BY feature_no) - n_held AS n_missing",
        )
    )


def histograms(records: DataFrame, width: int, n_bins: int = 20) -> DataFrame:
    """Compute per-block and overall histograms of every feature on shared bins, including empty bins."""
    require_positive(n_bins=n_bins)
    last_bin = n_bins - 1
    values = explode_features(records, width, ["block_no"])
    feature_ranges = values.groupBy("feature_no").agg(
        F.expr("min(value) AS lo"), F.expr("max(value) AS hi")
    )
    bin_no = (
        f"int(least(floor(try_divide({n_bins} * (value - lo), hi - lo)), {last_bin}))"
    )
    return (
        values.join(broadcast_if_small(feature_ranges, width), "feature_no")
        .groupBy("block_no", "feature_no", F.expr(f"{bin_no} AS bin_no"))
        .count()
        .repartition("feature_no")
        .groupBy("block_no", "feature_no")
        .agg(F.expr("map_from_entries(collect_list(struct(bin_no, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, {last_bin})) AS bin_no")
        .withColumn("block_count", F.expr("coalesce(counts[bin_no], 0)"))
        .withColumn(
            "total_count",
            F.expr("sum(block_count) OVER (PARTITION BY feature_no, bin_no)"),
        )
        .join(broadcast_if_small(feature_ranges, width), "feature_no")
        .select(
            "block_no", "feature_no", "bin_no", "lo", "hi", "block_count", "total_count"
        )
    )
