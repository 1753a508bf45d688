"""Frequency, support and training reports. Each job returns the rows it wrote, and fails if its target exists."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cluster import checkpoint_summary
from sampleblocks.functions.draws import DEFAULT_SEED, relative_file_position
from sampleblocks.functions.lines import Baskets
from sampleblocks.functions.records import RecordShape
from sampleblocks.learning.experiments import block_vs_full, block_vs_table
from sampleblocks.operators.distribution import build_frequency_table
from sampleblocks.operators.itemsets import CandidateItemsets
from sampleblocks.operators.lines import sorted_out
from sampleblocks.plans.convert import QUARANTINE_DIR
from sampleblocks.sources import filesystem
from sampleblocks.sources.blocks import Blocks
from sampleblocks.sources.labelled import read_labelled
from sampleblocks.sources.reports import write_block_reports, write_report
from sampleblocks.sources.text import read_lines


def report_total_distribution(
    spark: SparkSession,
    source: str,
    target: str,
    feature_no: int = 0,
    bin_first: bool = False,
) -> DataFrame:
    """Write one feature's frequency table for a full labelled dataset, as a CSV file of values and counts."""
    filesystem.require_absent(spark, target)
    counts = checkpoint_summary(
        build_frequency_table(
            read_labelled(spark, source), feature_no, bin_first=bin_first
        )
    )
    write_report(counts, target)
    return counts


def report_block_distributions(
    store: Blocks,
    target: str,
    feature_no: int = 0,
    n_drawn: int = 4,
    seed: int = DEFAULT_SEED,
    bin_first: bool = False,
) -> DataFrame:
    """Write one feature's frequency table for each of ``n_drawn`` sampled blocks, as one CSV file per block."""
    filesystem.require_absent(store.spark, target)
    sample = store.sample(n_drawn, seed, labelled=True)
    counts = checkpoint_summary(
        build_frequency_table(sample.rows, feature_no, ["block_no"], bin_first)
    )
    write_block_reports(counts, target, sample.blocks)
    return counts


def report_itemset_support(
    spark: SparkSession,
    source: str,
    candidates: DataFrame,
    target: str,
    strict: bool = False,
    keyed: bool = False,
) -> DataFrame:
    """Count the support of candidate itemsets in basket text files, and write lines like ``{1,2}: 3``.

    Writes the report to ``target/support``. Malformed lines are written to ``target/quarantine``, or fail the
    job if ``strict`` is set.
    """
    lines = read_lines(spark, source, keyed)
    with filesystem.publishing(spark, target) as staging_path, sorted_out(
        lines, Baskets(), strict
    ) as (baskets, malformed_df):
        support_df = (
            CandidateItemsets.of(candidates)
            .support(baskets)
            .select("itemset", "support")
        )
        write_report(
            support_df.selectExpr("concat(itemset, ': ', support)"),
            f"{staging_path}/support",
            "text",
        )
        if not strict:
            malformed_df.write.parquet(f"{staging_path}/{QUARANTINE_DIR}")
    return support_df


def report_block_vs_full(
    store: Blocks,
    target: str,
    shape: RecordShape,
    estimators: Mapping[str, Estimator],
    key: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    whole_block: bool = True,
    full: str | None = None,
) -> DataFrame:
    """Compare training on one block with training on 90% of the full dataset, and write JSON results to ``target``.

    The full dataset is the store itself, unless ``full`` gives the path of a separate labelled table.
    """
    spark = store.spark
    filesystem.require_absent(spark, target)
    if full is None:
        results = block_vs_full(
            store.records(), shape, estimators, key or store.row_key, seed, whole_block
        )
    else:
        full_df = read_labelled(spark, full, key)
        results = block_vs_table(
            store,
            full_df,
            shape,
            estimators,
            key or relative_file_position(spark, full),
            seed,
        )
    with filesystem.publishing(spark, target) as staging_path:
        filesystem.write_json(
            spark, staging_path, [row.asDict() for row in results.collect()]
        )
    return results
