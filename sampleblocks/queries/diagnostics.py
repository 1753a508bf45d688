"""Queries that check whether a store's blocks are complete and representative of the full dataset."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.operators import cdf, coverage, moments
from sampleblocks.queries import sql
from sampleblocks.queries.tables import (
    BLOCK_COUNTS,
    BLOCK_AND_BATCH_COLUMNS,
    COLLISION_SHAPE,
    Tables,
)


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each block's row count, batch count and batch range, including empty blocks."""
    rows = Tables(spark, data_dir).read("collision_blocks")
    return coverage.summarise_blocks(rows, BLOCK_COUNTS["collision_blocks"])


BLOCK_SUMMARY_SQL = """
    SELECT block_no, count(row_id) AS n_rows, count(DISTINCT batch_no) AS n_batches,
           min(batch_no) AS first_batch, max(batch_no) AS last_batch
    FROM (SELECT range::INT AS block_no FROM range(100)) LEFT JOIN collision_blocks USING (block_no) GROUP BY 1"""


def block_batch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected row counts per block and batch to detect lost or partial writes."""
    batch_coverage = coverage.compute_batch_coverage(
        Tables(spark, data_dir).read("collision_blocks")
    )
    return batch_coverage.select(
        "block_no", "batch_no", "n_rows", "expected", "coverage"
    )


BATCH_COVERAGE_SQL = """
    WITH cells AS (
        SELECT unnest((SELECT list(DISTINCT block_no) FROM collision_blocks)) AS block_no, batch_no,
               count(*) / (SELECT count(DISTINCT block_no) FROM collision_blocks) AS expected
        FROM collision_blocks GROUP BY batch_no)
    SELECT block_no, batch_no, count(row_id) AS n_rows, expected, count(row_id) / expected AS coverage
    FROM cells LEFT JOIN collision_blocks USING (block_no, batch_no) GROUP BY block_no, batch_no, expected"""


def block_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-block and overall class distributions, showing rare classes missing from a block."""
    return coverage.compute_label_shares(Tables(spark, data_dir).read("terrain_blocks"))


LABEL_SHARES_SQL = """
    WITH counted AS (SELECT * FROM terrain_blocks WHERE isfinite(label)),
    cells AS (
        SELECT unnest((SELECT list(DISTINCT block_no) FROM counted)) AS block_no, label,
               count(*) / (SELECT count(*) FROM counted) AS total_share
        FROM counted GROUP BY label)
    SELECT block_no, label, count(row_id) AS n_rows,
           count(row_id) / sum(count(row_id)) OVER (PARTITION BY block_no) AS share, total_share
    FROM cells LEFT JOIN counted USING (block_no, label) GROUP BY block_no, label, total_share"""


def block_prefix_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each block's cumulative label share with that of the full stream after every batch."""
    return coverage.compare_cumulative_label_shares(
        Tables(spark, data_dir).read("collision_blocks")
    )


PREFIX_AGREEMENT_SQL = """
    WITH counted AS (SELECT * FROM collision_blocks WHERE label IN (0, 1)),
    cells AS (
        SELECT unnest((SELECT list(DISTINCT block_no) FROM counted)) AS block_no, batch_no
        FROM counted GROUP BY batch_no)
    SELECT DISTINCT block_no, batch_no,
           count(label) OVER own AS block_rows, avg(label) OVER own AS block_share,
           count(label) OVER stream AS stream_rows, avg(label) OVER stream AS stream_share
    FROM cells LEFT JOIN counted USING (block_no, batch_no)
    WINDOW own AS (PARTITION BY block_no ORDER BY batch_no), stream AS (ORDER BY batch_no)"""


def block_randomness_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests on both stores for uniform block size and independence from batch and label."""
    collision_results, terrain_results = (
        coverage.run_randomness_tests(Tables(spark, data_dir).read(store)).selectExpr(
            f"'{store}' AS store", "*"
        )
        for store in BLOCK_COUNTS
    )
    return collision_results.union(terrain_results)


RANDOMNESS_TESTS_SQL = """
    WITH stored AS (
        SELECT 'collision_blocks' AS store, block_no, batch_no, label FROM collision_blocks
        UNION ALL SELECT 'terrain_blocks', block_no, batch_no, label FROM terrain_blocks),
    tested AS (
        SELECT store, 'size' AS test, block_no, 0.0::DOUBLE AS category FROM stored
        UNION ALL SELECT store, 'batch', block_no, batch_no FROM stored
        UNION ALL SELECT store, 'label', block_no, label FROM stored WHERE isfinite(label)),
    cells AS (
        SELECT *, coalesce(n, 0) AS observed,
               if(test = 'size', n_rows / n_blocks, block_rows * category_rows / n_rows) AS expected
        FROM (SELECT store, test, count(*) AS n_rows, count(DISTINCT block_no) AS n_blocks,
                     count(DISTINCT category) AS n_categories FROM tested GROUP BY ALL)
        JOIN (SELECT store, test, block_no, count(*) AS block_rows FROM tested GROUP BY ALL) USING (store, test)
        JOIN (SELECT store, test, category, count(*) AS category_rows FROM tested GROUP BY ALL) USING (store, test)
        LEFT JOIN (SELECT *, count(*) AS n FROM tested GROUP BY ALL) USING (store, test, block_no, category))
    SELECT store, test, n_rows, sum((observed - expected) ** 2 / expected) AS chi_square,
           (n_blocks - 1) * if(test = 'size', 1, n_categories - 1) AS dof
    FROM cells GROUP BY ALL"""


def block_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every feature, per block and for the full dataset."""
    return moments.block_moments(
        Tables(spark, data_dir).read("collision_blocks"), COLLISION_SHAPE.width
    )


FEATURE_MOMENTS_SQL = f"""
    WITH cells AS {sql.feature_values("collision_blocks", 28)}
    SELECT *
    FROM (SELECT block_no, feature_no, count(*) AS n_rows, avg(value) AS mean, stddev_samp(value) AS stddev,
                 min(value) AS min_value, max(value) AS max_value FROM cells GROUP BY 1, 2)
    JOIN (SELECT feature_no, avg(value) AS total_mean, stddev_samp(value) AS total_stddev FROM cells GROUP BY 1)
    USING (feature_no)"""


def block_and_batch_cdf_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random blocks with batches by each one's Kolmogorov-Smirnov distance from the full dataset."""
    return cdf.cdf_gaps(
        Tables(spark, data_dir).read("collision_blocks"),
        COLLISION_SHAPE.width,
        BLOCK_AND_BATCH_COLUMNS,
    )


CDF_GAPS_SQL = f"""
    WITH ranked AS (
        SELECT *, cume_dist() OVER whole AS whole_up_to,
               (rank() OVER whole - 1) / count(*) OVER (PARTITION BY feature_no) AS whole_below
        FROM {sql.feature_values("collision_blocks", 28)} WINDOW whole AS (PARTITION BY feature_no ORDER BY value)),
    units AS (
        SELECT 'block' AS kind, block_no AS unit_no, * FROM ranked UNION ALL SELECT 'batch', batch_no, * FROM ranked),
    gaps AS (
        SELECT *, cume_dist() OVER own - whole_up_to AS at_value,
               (rank() OVER own - 1) / count(*) OVER (PARTITION BY kind, unit_no, feature_no) - whole_below AS below
        FROM units WINDOW own AS (PARTITION BY kind, unit_no, feature_no ORDER BY value))
    SELECT kind, unit_no, feature_no, count(*) AS n_rows, max(greatest(abs(at_value), abs(below))) AS gap
    FROM gaps GROUP BY ALL"""


def block_joint_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate distance for each block over all features, to detect unrepresentative blocks."""
    return moments.joint_distance(
        Tables(spark, data_dir).read("collision_blocks"), COLLISION_SHAPE.width
    )
