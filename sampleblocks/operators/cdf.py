"""Exact Kolmogorov-Smirnov (KS) distances between subsets of a dataset and the full dataset.

The KS distance requires sorting all values of a feature, which is too much data for one task. Each feature is
therefore partitioned at its quantiles into ranges of bounded size. A task sorts one range and computes how the
difference between the two CDFs changes within it; a running sum over the ranges then combines the results. The
range boundaries only affect load balancing: the result is exact for any boundaries.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import (
    broadcast_if_small,
    collect_bounded_summary,
    require_positive,
    create_local_dataframe,
)
from sampleblocks.cluster import checkpoint_summary
from sampleblocks.functions.records import is_complete, is_finite
from sampleblocks.kernels import cdf as kernel
from sampleblocks.operators.distribution import select_feature

ROWS_PER_RANGE = 2_000_000

_MIN_CURVE_RANGES = 16
_MAX_CUT_POINTS = 8_000_000
_SAMPLED_ROWS_PER_RANGE = 200
_VALUES_PER_TASK = 1_000_000
_MAX_TASKS = 100_000


def cdf_gaps(
    records: DataFrame,
    width: int,
    unit_columns: Mapping[str, str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Compute the KS distance between each unit and the full dataset for every feature of the complete records.

    A unit is a group of records. ``unit_columns`` maps each kind of unit to its non-null int grouping column,
    such as ``{"block": "block_no"}``. All kinds share one shuffle and one sort.
    """
    complete_records = records.filter(is_complete(width)).select(
        "features", *unit_columns.values()
    )
    memberships = complete_records.select(F.posexplode(F.array(*unit_columns.values())))
    unit_sizes = collect_bounded_summary(
        memberships.groupBy(*memberships.columns).count()
    )
    gaps = _compute_max_cdf_gaps(complete_records, width, unit_sizes, rows_per_range)
    kind_names = list(unit_columns)
    units = create_local_dataframe(
        records.sparkSession,
        [
            (unit, kind_names[kind], unit_no, n_rows)
            for unit, (kind, unit_no, n_rows) in enumerate(unit_sizes)
        ],
        "unit int, kind string, unit_no int, n_rows bigint",
    )
    return gaps.join(broadcast_if_small(units, len(unit_sizes)), "unit").select(
        "kind", "unit_no", "feature_no", "n_rows", "gap"
    )


def error_curve(
    records: DataFrame, feature_no: int = 0, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Measure how a feature's mean and CDF converge to the full dataset's as blocks are pooled in order.

    The rows are scanned once and counted per block and value. Only those counts are range-partitioned.
    """
    require_positive(rows_per_range=rows_per_range)
    values = select_feature(records, feature_no, ["block_no"]).filter(
        is_finite("value")
    )
    value_counts = checkpoint_summary(values.groupBy("block_no", "value").count())
    block_stats = collect_bounded_summary(
        value_counts.groupBy("block_no").agg(
            F.sum("count"), F.expr("sum(count * value)"), F.count("*")
        )
    )
    block_numbers, block_sizes, block_sums, n_cells = (
        np.array([row[i] for row in block_stats]) for i in range(4)
    )
    cumulative_counts = np.cumsum(block_sizes)
    n_cells = max(1, int(n_cells.sum()))
    means = np.cumsum(block_sums) / cumulative_counts

    n_ranges = min(
        max(_MIN_CURVE_RANGES, math.ceil(n_cells / rows_per_range)), _MAX_CUT_POINTS
    )
    [(boundaries, _)] = _compute_range_boundaries(
        value_counts.selectExpr("array(value) AS features"), 1, n_cells, n_ranges
    )
    bucketizer = Bucketizer(
        splits=np.union1d(boundaries, [-np.inf, 0, np.inf]),
        inputCol="value",
        outputCol="range_no",
    )
    gaps = _merge_range_summaries(
        bucketizer.transform(value_counts)
        .withColumn("range_no", F.expr("int(range_no)"))
        .repartition(min(n_ranges, _MAX_TASKS), "range_no")
        .groupBy("range_no")
        .applyInArrow(
            lambda table: kernel.compute_pool_deltas(
                block_numbers, cumulative_counts, table
            ),
            kernel.CDF_DELTA_SCHEMA,
        )
    )
    pooled_stats = create_local_dataframe(
        records.sparkSession,
        [
            (unit, unit + 1, cumulative_counts[unit], means[unit], means[-1])
            for unit in range(len(block_stats))
        ],
        "unit int, n_blocks int, n_rows bigint, mean double, total_mean double",
    )
    return gaps.join(
        broadcast_if_small(pooled_stats, len(block_stats)), "unit"
    ).selectExpr("n_blocks", "n_rows", "mean", "total_mean", "gap AS cdf_gap")


def _compute_range_boundaries(
    df: DataFrame, width: int, n_rows: int, n_ranges: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the ascending boundaries that split each feature into about ``n_ranges`` equal-sized ranges.

    Each boundary is paired with the number of ranges that end on it, which is large for a very frequent value.
    """
    boundaries_by_feature = {}
    if n_ranges > 1:
        sample = df.sample(
            min(1.0, _SAMPLED_ROWS_PER_RANGE * n_ranges / n_rows), seed=0
        )
        # The sample has a bounded size, so its values can be ranked directly.
        ranked = sample.selectExpr(
            "posexplode(features) AS (feature_no, value)"
        ).selectExpr(
            "*",
            f"ntile({n_ranges}) OVER (PARTITION BY feature_no ORDER BY value) AS tile",
        )
        upper_bounds = ranked.groupBy("feature_no", "tile").agg(
            F.expr("max(value) AS top")
        )
        boundaries_by_feature = dict(
            collect_bounded_summary(
                upper_bounds.groupBy("feature_no").agg(F.collect_list("top")),
                max_rows=width,
            )
        )
    return [
        np.unique(boundaries_by_feature.get(feature_no, []), return_counts=True)
        for feature_no in range(width)
    ]


def _compute_max_cdf_gaps(
    df: DataFrame, width: int, unit_sizes: Sequence[tuple], rows_per_range: int
) -> DataFrame:
    """Compute the maximum CDF ``gap`` per ``feature_no`` and ``unit``, where ``unit`` indexes ``unit_sizes``.

    ``df`` has ``features`` followed by one column per kind of unit. ``unit_sizes`` lists each unit's kind,
    number and row count, in ascending order.
    """
    require_positive(rows_per_range=rows_per_range)
    size_array = np.array(unit_sizes, dtype=np.int64).reshape(-1, 3)
    n_rows = int(size_array[size_array[:, 0] == 0, 2].sum())
    n_ranges = max(1, min(math.ceil(n_rows / rows_per_range), _MAX_CUT_POINTS // width))
    sc = df.sparkSession.sparkContext
    units = sc.broadcast(
        [
            size_array[size_array[:, 0] == kind, 1:].T
            for kind in range(len(df.columns) - 1)
        ]
    )
    boundaries = sc.broadcast(_compute_range_boundaries(df, width, n_rows, n_ranges))
    n_tasks = max(sc.defaultParallelism, math.ceil(n_rows * width / _VALUES_PER_TASK))
    partition_keys = ["feature_no", "range_no", "salt"]
    return _merge_range_summaries(
        df.mapInArrow(
            partial(kernel.cut_into_ranges, boundaries, units), kernel.PIECE_SCHEMA
        )
        .repartition(min(n_tasks, _MAX_TASKS), *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(
            lambda table: kernel.compute_range_deltas(units, table),
            kernel.CDF_DELTA_SCHEMA,
        )
    )


def _merge_range_summaries(deltas: DataFrame) -> DataFrame:
    """Combine per-range CDF deltas into the maximum ``gap`` per feature and unit."""
    preceding_window = "PARTITION BY feature_no, unit ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        deltas.groupBy("feature_no", "unit", "range_no")
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("max(highest) AS highest"),
            F.expr("min(lowest) AS lowest"),
        )
        .selectExpr("*", f"coalesce(sum(step) OVER ({preceding_window}), 0) AS start")
        .groupBy("feature_no", "unit")
        .agg(
            F.expr(
                "least(max(greatest(abs(start + highest), abs(start + lowest))), 1) AS gap"
            )
        )
    )
