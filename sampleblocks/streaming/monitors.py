"""Incrementally maintained summary tables. Each applies a batch operator to every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import broadcast_if_small
from sampleblocks.cluster import checkpoint_summary
from sampleblocks.functions.draws import DEFAULT_SEED, FILE_POSITION, Key
from sampleblocks.functions.lines import Baskets
from sampleblocks.operators.batches import daily_label_counts
from sampleblocks.operators.blocks import assign_blocks
from sampleblocks.operators.distribution import (
    explode_features,
    count_values_by_block,
    with_total_counts,
)
from sampleblocks.operators.itemsets import CandidateItemsets
from sampleblocks.operators.lines import parse_lines
from sampleblocks.operators.moments import compute_feature_moments
from sampleblocks.streaming.totals import maintain_running_totals


def watch_distribution(
    records_df: DataFrame,
    target: str,
    feature_no: int = 0,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain one feature's frequency table, per block and overall, from a stream with a ``block_no`` column."""
    return maintain_running_totals(
        records_df.select("block_no", "features"),
        target,
        lambda df: count_values_by_block(df, feature_no),
        ["block_no", "value"],
        with_total_counts,
        poll_seconds,
        feature_no=feature_no,
    )


def monitor_daily_labels(
    records_df: DataFrame,
    target: str,
    time_column: str = "recorded_at",
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the label distribution per event date. Late-arriving rows update the counts for their event date."""
    return maintain_running_totals(
        records_df.select(time_column, "label"),
        target,
        lambda df: daily_label_counts(df, time_column),
        ["day"],
        poll_seconds=poll_seconds,
        time_column=time_column,
    )


def monitor_itemset_support(
    lines_df: DataFrame,
    candidates_df: DataFrame,
    target: str,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain the support of candidate itemsets over a stream of basket lines.

    A candidate added on restart is not backfilled; its ``n_baskets`` covers only the baskets seen since then.
    """
    baskets_df = parse_lines(lines_df.select("line"), Baskets())
    return maintain_running_totals(
        baskets_df,
        target,
        CandidateItemsets.of(candidates_df).support,
        ["itemset"],
        poll_seconds=poll_seconds,
    )


def _feature_sums(records_df: DataFrame, width: int, group_column: str) -> DataFrame:
    values_df = explode_features(records_df, width, [group_column])
    return values_df.groupBy(group_column, "feature_no").agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(value) AS total")
    )


def watch_block_means(
    records_df: DataFrame,
    target: str,
    width: int,
    n_blocks: int,
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Assign incoming records to blocks, and maintain per-block and overall feature means."""
    zero_totals_df = records_df.sparkSession.range(
        n_blocks * width, numPartitions=1
    ).selectExpr(
        f"int(id div {width}) AS block_no",
        f"int(id % {width}) AS feature_no",
        "0L AS n_rows",
        "0D AS total",
    )
    feature_window = "OVER (PARTITION BY feature_no)"

    def with_means(sums_df: DataFrame) -> DataFrame:
        return (
            sums_df.union(zero_totals_df)
            .repartition("feature_no")
            .groupBy("block_no", "feature_no")
            .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(total) AS total"))
            .selectExpr(
                "*",
                "try_divide(total, n_rows) AS mean",
                f"sum(n_rows) {feature_window} AS total_rows",
                f"try_divide(sum(total) {feature_window}, sum(n_rows) {feature_window}) AS total_mean",
            )
        )

    return maintain_running_totals(
        assign_blocks(records_df, n_blocks, key, seed).select("block_no", "features"),
        target,
        lambda df: _feature_sums(df, width, "block_no"),
        ["block_no", "feature_no"],
        with_means,
        poll_seconds,
        width=width,
        n_blocks=n_blocks,
    )


def watch_drift(
    records_df: DataFrame,
    reference_df: DataFrame,
    target: str,
    width: int,
    batch_column: str = "file_path",
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each batch's feature means and their ``drift`` from ``reference_df``, in its standard deviations."""
    baseline_df = checkpoint_summary(
        compute_feature_moments(reference_df, width).selectExpr(
            "feature_no", "mean AS stored_mean", "stddev"
        )
    )

    def with_drift(sums_df: DataFrame) -> DataFrame:
        return sums_df.join(
            broadcast_if_small(baseline_df, width), "feature_no", "left"
        ).selectExpr(
            *sums_df.columns,
            "total / n_rows AS mean",
            "try_divide(total / n_rows - stored_mean, stddev) AS drift",
        )

    return maintain_running_totals(
        records_df.select(batch_column, "features"),
        target,
        lambda df: _feature_sums(df, width, batch_column),
        [batch_column, "feature_no"],
        with_drift,
        poll_seconds,
        width=width,
    )
