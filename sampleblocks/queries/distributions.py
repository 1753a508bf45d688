"""Feature frequency tables and histograms, per block and for the full dataset."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cluster import scratch_path
from sampleblocks.functions.lines import LabelLast
from sampleblocks.operators.distribution import (
    feature_frequency_tables,
    histograms,
    total_variation,
)
from sampleblocks.plans.chains import lines_to_distribution_reports
from sampleblocks.plans.reports import (
    report_block_distributions,
    report_total_distribution,
)
from sampleblocks.queries import sql
from sampleblocks.queries.tables import COLLISION_SHAPE, TERRAIN_SHAPE, Tables

_TRUNCATED_VALUE_SQL = (
    "if(isnan(value), 0, trunc(greatest(least(value, 2147483647), -2147483648)))::INT"
)


def total_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per value of the first feature, and write the frequency report."""
    source = Tables(spark, data_dir).path("terrain_blocks")
    return report_total_distribution(
        spark, source, scratch_path(spark, "total-distribution")
    )


TOTAL_DISTRIBUTION_SQL = f"""
    SELECT {_TRUNCATED_VALUE_SQL} AS data, count(*) AS count
    FROM (SELECT features[1] AS value FROM terrain_blocks) WHERE value IS NOT NULL GROUP BY value"""


def binned_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the frequency report of a continuous feature binned to integers, and read it back."""
    target = scratch_path(spark, "binned-distribution")
    counts = report_total_distribution(
        spark, Tables(spark, data_dir).path("collision_blocks"), target, bin_first=True
    )
    return spark.read.csv(target, counts.schema)


BINNED_DISTRIBUTION_SQL = f"""
    SELECT {_TRUNCATED_VALUE_SQL} AS data, count(*) AS count
    FROM (SELECT features[1] AS value FROM collision_blocks) WHERE value IS NOT NULL GROUP BY 1"""


def block_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per value of the first feature in four sampled blocks, and write a report for each."""
    store = Tables(spark, data_dir).store("terrain_blocks")
    return report_block_distributions(store, scratch_path(spark, "block-distributions"))


BLOCK_DISTRIBUTION_SQL = f"""
    SELECT block_no, {_TRUNCATED_VALUE_SQL} AS data, count(*) AS count
    FROM (SELECT block_no, features[1] AS value FROM {sql.sampled_rows("terrain_blocks", 4)})
    WHERE value IS NOT NULL GROUP BY block_no, value"""


def text_to_distribution_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert label-last text to 12 blocks, and report the first feature's distribution overall and in four blocks."""
    source = Tables(spark, data_dir).text_folder("terrain_lines", keyed=True)
    return lines_to_distribution_reports(
        spark, source, scratch_path(spark, "chain"), LabelLast(), 12, keyed=True
    )


def all_feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables for all features, with the number of blocks containing each value."""
    return feature_frequency_tables(
        Tables(spark, data_dir).read("terrain_blocks"), TERRAIN_SHAPE.width
    )


FEATURE_DISTRIBUTIONS_SQL = f"""
    SELECT feature_no, value + 0.0 AS value, count(*) AS count, count(DISTINCT block_no) AS n_blocks
    FROM {sql.feature_values("terrain_blocks", 54)} GROUP BY 1, 2"""


def block_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total variation distance between each block and the full dataset, for every feature."""
    return total_variation(
        Tables(spark, data_dir).read("terrain_blocks"), TERRAIN_SHAPE.width
    )


TOTAL_VARIATION_SQL = f"""
    WITH cells AS {sql.feature_values("terrain_blocks", 54)},
    whole AS (
        SELECT feature_no, value, count(*) / sum(count(*)) OVER (PARTITION BY feature_no) AS total_share
        FROM cells GROUP BY 1, 2),
    own AS (
        SELECT block_no, feature_no, value, count(*) / sum(count(*)) OVER (PARTITION BY block_no, feature_no) AS share
        FROM cells GROUP BY 1, 2, 3)
    SELECT block_no, feature_no, sum(abs(coalesce(share, 0) - total_share)) / 2 AS distance,
           count(*) - count(share) AS n_missing
    FROM (SELECT DISTINCT block_no, feature_no FROM cells)
    JOIN whole USING (feature_no) LEFT JOIN own USING (block_no, feature_no, value)
    GROUP BY 1, 2"""


def block_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of every feature using 20 shared bins, per block and for the full dataset."""
    return histograms(
        Tables(spark, data_dir).read("collision_blocks"), COLLISION_SHAPE.width
    )


HISTOGRAMS_SQL = f"""
    WITH ranged AS (
        SELECT *, min(value) OVER feature AS lo, max(value) OVER feature AS hi
        FROM {sql.feature_values("collision_blocks", 28)} WINDOW feature AS (PARTITION BY feature_no)),
    counted AS (
        SELECT block_no, feature_no, if(value = hi, 19, floor(20 * (value - lo) / (hi - lo)))::INT AS bin_no,
               count(*) AS n
        FROM ranged GROUP BY ALL),
    bins AS (SELECT *, unnest(range(20))::INT AS bin_no FROM (SELECT DISTINCT block_no, feature_no, lo, hi FROM ranged))
    SELECT block_no, feature_no, bin_no, lo, hi, coalesce(n, 0) AS block_count,
           sum(coalesce(n, 0)) OVER (PARTITION BY feature_no, bin_no)::BIGINT AS total_count
    FROM bins LEFT JOIN counted USING (block_no, feature_no, bin_no)"""
