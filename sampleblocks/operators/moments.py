"""Feature means, standard deviations and covariances, computed over complete records."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import collect_bounded_summary
from sampleblocks.functions.records import is_complete
from sampleblocks.kernels import covariance as kernel
from sampleblocks.operators.distribution import explode_features


def compute_feature_moments(
    records: DataFrame, width: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum and maximum of each feature per group."""
    return (
        explode_features(records, width, group_cols)
        .groupBy(*group_cols, "feature_no")
        .agg(
            F.expr("count(*) AS n_rows"),
            # Clamp to [min, max] so that rounding error cannot make a constant feature vary between groups.
            F.expr("least(greatest(avg(value), min(value)), max(value)) AS mean"),
            F.expr("stddev_samp(value) AS stddev"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )


def block_moments(records: DataFrame, width: int) -> DataFrame:
    """Run :func:`compute_feature_moments` per block and add the overall mean and stddev, pooled across blocks."""
    window_sql = "OVER (PARTITION BY feature_no)"
    sum_squares_sql = "(n_rows - 1) * pow(coalesce(stddev, 0), 2) + n_rows * pow(mean - total_mean, 2)"
    return (
        compute_feature_moments(records, width, ["block_no"])
        .selectExpr(
            "*",
            f"sum(n_rows * mean) {window_sql} / sum(n_rows) {window_sql} AS total_mean",
        )
        .selectExpr(
            "*",
            f"sqrt(try_divide(sum({sum_squares_sql}) {window_sql}, sum(n_rows) {window_sql} - 1)) AS total_stddev",
        )
    )


def compute_covariance(
    records: DataFrame, width: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, mean vector and sample covariance matrix (all zeros for fewer than two records).

    A single pass sums the outer products of the offsets from a reference record. This is numerically stable when a
    feature's mean is much larger than its standard deviation, and gives sums of exactly 0 for a constant feature.
    """
    vectors = records.filter(is_complete(width)).select("features")
    origin = vectors.first()
    if origin is None:
        return 0, np.zeros(width), np.zeros((width, width))
    origin = np.array(origin.features)
    partial_sums = vectors.mapInArrow(
        partial(kernel.sum_outer_products, origin), "cell int, total double"
    )
    cells = collect_bounded_summary(
        partial_sums.groupBy("cell").sum("total"), max_rows=(width + 1) ** 2
    )
    products = np.array([total for _, total in cells]).reshape(width + 1, width + 1)
    n_rows = products[0, 0]
    mean_offset = products[0, 1:] / products[0, 0]
    scatter_matrix = products[1:, 1:] - n_rows * np.outer(mean_offset, mean_offset)
    return int(n_rows), origin + mean_offset, scatter_matrix / max(n_rows - 1, 1)


def compute_correlation(covariances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the correlation matrix and inverse standard deviations; both are 0 for a constant feature."""
    stddevs = np.sqrt(np.maximum(np.diag(covariances), 0))
    inv_stddevs = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    return np.clip(covariances * np.outer(inv_stddevs, inv_stddevs), -1, 1), inv_stddevs


def joint_distance(records: DataFrame, width: int) -> DataFrame:
    """Compute Hotelling's ``t_squared`` of each block mean against the overall mean. Expect values near ``width``."""
    _, means, covariances = compute_covariance(records, width)
    # Invert the correlation matrix rather than the covariance matrix so the singularity threshold is scale-invariant.
    correlations, inv_stddevs = compute_correlation(covariances)
    precision = np.linalg.pinv(correlations, 1e-10, hermitian=True) * np.outer(
        inv_stddevs, inv_stddevs
    )
    squared_mahalanobis_udf = F.arrow_udf(
        lambda offsets: kernel.squared_mahalanobis(precision, offsets), "double"
    )
    means_sql = ", ".join(f"{mean!r}D" for mean in means.tolist())
    return (
        explode_features(records, width, ["block_no"])
        .groupBy("block_no", "feature_no")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"avg(value - array({means_sql})[feature_no]) AS shift"),
        )
        .groupBy("block_no", "n_rows")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(feature_no, shift))).shift AS offset"
            )
        )
        .select(
            "block_no",
            "n_rows",
            (F.col("n_rows") * squared_mahalanobis_udf("offset")).alias("t_squared"),
        )
    )
