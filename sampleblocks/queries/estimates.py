"""Queries that estimate full-dataset statistics from a sample of blocks."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.operators import estimates
from sampleblocks.operators.cdf import error_curve
from sampleblocks.plans.progressive import estimate_means_progressively
from sampleblocks.queries import sql
from sampleblocks.queries.tables import COLLISION_SHAPE, Tables

_TEN_SAMPLED_BLOCKS_SQL = sql.feature_values(
    sql.sampled_rows("collision_blocks", 10), 28
)


def estimate_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every feature's mean from ten sampled blocks, with a standard error based on the block means."""
    return estimates.feature_means(
        Tables(spark, data_dir).store("collision_blocks").sample(10),
        COLLISION_SHAPE.width,
    )


ESTIMATED_MEANS_SQL = f"""
    SELECT feature_no, {sql.sampled_block_list("collision_blocks", 10)} AS blocks, sum(n)::BIGINT AS n_rows,
           avg(mean) AS estimate, stddev_samp(mean) / sqrt(count(*)) AS std_error
    FROM (SELECT feature_no, block_no, count(*) AS n, avg(value) AS mean FROM {_TEN_SAMPLED_BLOCKS_SQL} GROUP BY 1, 2)
    GROUP BY 1"""


def estimate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every feature's quantiles from ten sampled blocks."""
    sample = Tables(spark, data_dir).store("collision_blocks").sample(10)
    return estimates.feature_quantiles(sample, COLLISION_SHAPE.width)


def estimate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feature correlation matrix from ten sampled blocks."""
    sample = Tables(spark, data_dir).store("collision_blocks").sample(10)
    return estimates.feature_correlations(sample, COLLISION_SHAPE.width)


ESTIMATED_CORRELATIONS_SQL = f"""
    WITH cells AS {_TEN_SAMPLED_BLOCKS_SQL}
    SELECT a.feature_no AS feature_a, b.feature_no AS feature_b, {sql.sampled_block_list("collision_blocks", 10)} AS blocks,
           count(*) AS n_rows, nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS estimate
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.feature_no < b.feature_no GROUP BY 1, 2"""


def estimate_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row counts by class and elevation band from four sampled blocks."""
    return estimates.class_counts(
        Tables(spark, data_dir).store("terrain_blocks").sample(4)
    )


ESTIMATED_CLASS_COUNTS_SQL = f"""
    SELECT label, floor(features[1] / 100) * 100 + 0.0 AS band, {sql.sampled_block_list("terrain_blocks", 4)} AS blocks,
           count(*) AS sample_count,
           count(*) * (SELECT greatest(count(DISTINCT block_no) / 4, 1) FROM terrain_blocks) AS estimate
    FROM {sql.sampled_rows("terrain_blocks", 4)} WHERE isfinite(label) AND isfinite(features[1]) GROUP BY 1, 2"""


def estimate_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first feature's estimation error by number of blocks, to help choose a sample size."""
    return error_curve(Tables(spark, data_dir).read("collision_blocks"))


ERROR_CURVE_SQL = """
    WITH counted AS (
        SELECT dense_rank() OVER (ORDER BY block_no) AS position, features[1] AS value
        FROM collision_blocks WHERE isfinite(features[1])),
    pools AS (SELECT *, unnest(range(1, (SELECT max(position) + 1 FROM counted)))::INT AS n_blocks FROM counted),
    gaps AS (
        SELECT *, position <= n_blocks AS pooled,
               abs(count_if(pooled) OVER up_to / count_if(pooled) OVER (PARTITION BY n_blocks)
                   - cume_dist() OVER up_to) AS gap
        FROM pools WINDOW up_to AS (PARTITION BY n_blocks ORDER BY value))
    SELECT n_blocks, count(*) FILTER (pooled) AS n_rows, avg(value) FILTER (pooled) AS mean,
           avg(value) AS total_mean, max(gap) AS cdf_gap
    FROM gaps GROUP BY 1"""


def progressive_mean_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's mean by reading five blocks at a time until the standard error is within tolerance."""
    return estimate_means_progressively(
        Tables(spark, data_dir).store("collision_blocks"), COLLISION_SHAPE.width
    )


PROGRESSIVE_MEANS_SQL = f"""
    WITH cells AS (
        SELECT *, stddev_samp(value) OVER (PARTITION BY feature_no ORDER BY block_no) AS spread
        FROM {sql.feature_values("collision_blocks", 28)}),
    steps AS (
        SELECT feature_no, count(*) OVER so_far::INT AS n_blocks, sum(count(*)) OVER so_far::BIGINT AS n_rows,
               avg(avg(value)) OVER so_far AS estimate,
               stddev_samp(avg(value)) OVER so_far / sqrt(n_blocks) AS std_error,
               (std_error <= 0.02 * max(spread)) IS TRUE AS converged,
               n_blocks = count(*) OVER (PARTITION BY feature_no) AS is_last
        FROM cells GROUP BY feature_no, block_no WINDOW so_far AS (PARTITION BY feature_no ORDER BY block_no))
    SELECT * EXCLUDE (is_last) FROM steps WHERE is_last OR (converged AND n_blocks % 5 = 0)
    QUALIFY n_blocks = min(n_blocks) OVER (PARTITION BY feature_no)"""


def event_value_block_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a numeric column's distribution from four of ten blocks, and compare it with the exact counts."""
    tables = Tables(spark, data_dir)
    return estimates.compare_estimated_value_counts(
        tables.read("events"), "value", key=tables.position_key("events")
    )


def estimate_grouped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate grouped counts and sums from ten of 100 blocks, and compare them with the exact totals."""
    tables = Tables(spark, data_dir)
    line_items = tables.read("lineitem")
    key = tables.position_key("lineitem")
    totals = estimates.compare_estimated_totals(
        line_items, ["l_returnflag", "l_linestatus"], "l_extendedprice", key=key
    )
    return totals.withColumnsRenamed(
        {"total_sum": "total_price", "est_sum": "est_price"}
    )
