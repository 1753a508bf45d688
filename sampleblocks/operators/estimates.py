"""Estimates of full-dataset statistics from a sample of blocks."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import broadcast_if_small, create_local_dataframe
from sampleblocks.functions.draws import DEFAULT_SEED, FILE_POSITION, Key
from sampleblocks.functions.records import floor_to_multiple, is_finite
from sampleblocks.operators.blocks import mark_sampled_blocks
from sampleblocks.operators.distribution import explode_features, select_feature
from sampleblocks.operators.moments import compute_correlation, compute_covariance
from sampleblocks.sources.blocks import BlockSample

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Values of this magnitude or larger cannot be safely cast to a 64-bit integer.
_LARGEST_COUNTED_VALUE = 1e18


def _fill_missing_features(
    estimates: DataFrame, sample: BlockSample, width: int
) -> DataFrame:
    """Add the list of sampled blocks and keep a row per feature, even if the sample has no complete records."""
    features = estimates.sparkSession.range(width, numPartitions=1).selectExpr(
        "int(id) AS feature_no"
    )
    return (
        features.withColumn("blocks", F.lit(sample.block_list))
        .join(broadcast_if_small(estimates, width), "feature_no", "left")
        .fillna(0, ["n_rows"])
    )


def feature_means(sample: BlockSample, width: int) -> DataFrame:
    """Estimate each feature's mean by averaging the block means, with a standard error from their spread."""
    estimates = (
        explode_features(sample.rows, width, ["block_no"])
        .groupBy("feature_no", "block_no")
        .agg(F.expr("count(*) AS n_rows"), F.expr("avg(value) AS mean"))
        .groupBy("feature_no")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("avg(mean) AS estimate"),
            F.expr("stddev_samp(mean) / sqrt(count(*)) AS std_error"),
        )
    )
    return _fill_missing_features(estimates, sample, width)


def feature_quantiles(
    sample: BlockSample,
    width: int,
    percents: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate each feature's quantiles using mergeable sketches with a rank error of at most ``rank_error``."""
    approx_quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percents], int(1 / rank_error)
    )
    estimates = (
        explode_features(sample.rows, width)
        .groupBy("feature_no")
        .agg(F.expr("count(*) AS n_rows"), approx_quantiles.alias("quantiles"))
    )
    return (
        _fill_missing_features(estimates, sample, width)
        .select("*", F.posexplode(F.lit(list(percents))).alias("position", "percent"))
        .selectExpr(
            "feature_no",
            "percent",
            "blocks",
            "n_rows",
            "quantiles[position] AS estimate",
        )
    )


def feature_correlations(sample: BlockSample, width: int) -> DataFrame:
    """Estimate the Pearson correlation of each feature pair; null if either feature is constant."""
    n_rows, _, covariances = compute_covariance(sample.rows, width)
    correlations, scales = compute_correlation(covariances)
    rows = [
        (
            a,
            b,
            sample.block_list,
            n_rows,
            correlations[a, b] if scales[a] and scales[b] else None,
        )
        for a, b in combinations(range(width), 2)
    ]
    schema = (
        "feature_a int, feature_b int, blocks string, n_rows bigint, estimate double"
    )
    return create_local_dataframe(sample.rows.sparkSession, rows, schema)


def class_counts(
    sample: BlockSample, feature_no: int = 0, band_width: float = 100.0
) -> DataFrame:
    """Estimate full-dataset row counts by label and fixed-width bin (``band``) of one feature."""
    if not band_width > 0:
        raise ValueError(f"band_width must be positive, got {band_width}")
    return (
        select_feature(sample.rows, feature_no, ["label"])
        .filter(is_finite("label") & is_finite("value"))
        .groupBy("label", floor_to_multiple(F.col("value"), band_width).alias("band"))
        .agg(
            F.lit(sample.block_list).alias("blocks"), F.expr("count(*) AS sample_count")
        )
        .withColumn("estimate", F.col("sample_count") * sample.scale)
    )


def compare_estimated_value_counts(
    df: DataFrame,
    column: str,
    n_blocks: int = 10,
    n_drawn: int = 4,
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare block-sample estimates with exact counts for each value of a column, truncated to an integer.

    This evaluates block sampling on an ordinary table in one pass, without writing a block store.
    """
    in_range_df = df.filter(F.abs(column) < _LARGEST_COUNTED_VALUE)
    return (
        mark_sampled_blocks(in_range_df, n_blocks, n_drawn, key, seed)
        .groupBy(F.col(column).cast("bigint").alias("data"))
        .agg(
            F.expr("count(*) AS total_count"),
            F.expr("count_if(is_drawn) AS sample_count"),
        )
        .withColumn("estimate", F.col("sample_count") * (n_blocks / n_drawn))
    )


def compare_estimated_totals(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    n_blocks: int = 100,
    n_drawn: int = 10,
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare block-sample estimates with the exact count and sum of finite values per group."""
    marked_df = mark_sampled_blocks(
        df.filter(is_finite(column)), n_blocks, n_drawn, key, seed
    )
    scale = n_blocks / n_drawn
    return marked_df.groupBy(*by).agg(
        F.count("*").alias("total_rows"),
        F.sum(column).alias("total_sum"),
        F.rint(F.count_if("is_drawn") * scale).cast("bigint").alias("est_rows"),
        (F.sum(F.when(F.col("is_drawn"), F.col(column)).otherwise(0)) * scale).alias(
            "est_sum"
        ),
    )
