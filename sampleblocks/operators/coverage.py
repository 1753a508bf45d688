"""Checks that rows are evenly distributed across blocks: overall, per batch and per class.

Each check first aggregates the rows to counts per block and batch or class. All later steps, including window
functions, run on those aggregates, whose size does not grow with the row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import collect_as_array
from sampleblocks.cluster import checkpoint_summary
from sampleblocks.functions.records import is_finite


def _fill_missing_cells(counts: DataFrame, category: str) -> DataFrame:
    """Add zero counts for missing combinations of block and category."""
    counts = checkpoint_summary(counts)
    all_cells = (
        counts.select(category)
        .distinct()
        .select("*", F.inline(collect_as_array(counts.select("block_no").distinct())))
    )
    measures = [name for name in counts.columns if name not in ("block_no", category)]
    return all_cells.join(counts, ["block_no", category], "left").fillna(0, measures)


def _count_cells(df: DataFrame, category: str) -> DataFrame:
    return df.groupBy("block_no", category).agg(F.expr("count(*) AS n_rows"))


def summarise_blocks(df: DataFrame, n_blocks: int) -> DataFrame:
    """Summarise the rows and batches in each of ``n_blocks`` blocks, including empty blocks."""
    block_stats = (
        _count_cells(df, "batch_no")
        .groupBy("block_no")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(batch_no) AS n_batches"),
            F.expr("min(batch_no) AS first_batch"),
            F.expr("max(batch_no) AS last_batch"),
        )
    )
    all_blocks = df.sparkSession.range(n_blocks, numPartitions=1).selectExpr(
        "int(id) AS block_no"
    )
    return all_blocks.join(block_stats, "block_no", "left").fillna(
        0, ["n_rows", "n_batches"]
    )


def compute_batch_coverage(df: DataFrame) -> DataFrame:
    """Compute each block's row count per batch relative to an even split. A lost write shows as coverage 0."""
    return (
        _fill_missing_cells(_count_cells(df, "batch_no"), "batch_no")
        .selectExpr("*", "avg(n_rows) OVER (PARTITION BY batch_no) AS expected")
        .selectExpr("*", "n_rows / expected AS coverage")
    )


def compute_label_shares(records: DataFrame) -> DataFrame:
    """Compute each finite label's share of each block and of the full dataset."""
    return (
        _fill_missing_cells(
            _count_cells(records.filter(is_finite("label")), "label"), "label"
        )
        .selectExpr("*", "sum(n_rows) OVER (PARTITION BY label) AS label_rows")
        .selectExpr(
            "block_no",
            "label",
            "n_rows",
            "n_rows / sum(n_rows) OVER (PARTITION BY block_no) AS share",
            "label_rows / sum(label_rows) OVER (PARTITION BY block_no) AS total_share",
        )
    )


def compare_cumulative_label_shares(records: DataFrame) -> DataFrame:
    """Compare each block's cumulative share of label 1 with the full stream's after each batch."""
    counts = (
        records.filter("label IN (0, 1)")
        .groupBy("block_no", "batch_no")
        .agg(F.expr("count(*) AS n_rows"), F.expr("count_if(label = 1) AS n_ones"))
    )
    cumulative_window = "OVER (PARTITION BY block_no ORDER BY batch_no)"
    batch_window = "OVER (PARTITION BY batch_no)"
    return (
        _fill_missing_cells(counts, "batch_no")
        .selectExpr(
            "*",
            f"sum(n_rows) {cumulative_window} AS block_rows",
            f"sum(n_ones) {cumulative_window} AS block_ones",
        )
        .selectExpr(
            "block_no",
            "batch_no",
            "block_rows",
            "try_divide(block_ones, block_rows) AS block_share",
            f"sum(block_rows) {batch_window} AS stream_rows",
            f"sum(block_ones) {batch_window} / sum(block_rows) {batch_window} AS stream_share",
        )
    )


def _run_equal_size_test(counts: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test that the non-empty blocks are equal in size, returning one row."""
    return (
        counts.groupBy("block_no")
        .agg(F.expr("sum(count) AS count"))
        .selectExpr(
            "coalesce(sum(count), 0) AS n_rows",
            "coalesce(count(*) * var_pop(count) / avg(count), 0) AS chi_square",
            "greatest(count(*) - 1, 0) AS dof",
        )
    )


def _run_independence_test(counts: DataFrame, category: str) -> DataFrame:
    """Run Pearson's chi-square test of independence between block and ``category``, returning one row.

    The statistic equals ``n * (sum(observed^2 / (block total * category total)) - 1)``. Empty cells contribute
    nothing to that sum, so they do not need to be filled in.
    """
    category_window = f"OVER (PARTITION BY {category})"
    return (
        counts.groupBy("block_no", category)
        .agg(F.expr("sum(count) AS n_rows"))
        .selectExpr(
            "block_no",
            "n_rows",
            f"n_rows / sum(n_rows) {category_window} AS category_share",
            f"block_no = min(block_no) {category_window} AS opens_category",
        )
        .groupBy("block_no")
        .agg(
            F.expr("sum(n_rows) AS block_rows"),
            F.expr("sum(n_rows * category_share) / sum(n_rows) AS term"),
            F.expr("count_if(opens_category) AS n_categories"),
        )
        .selectExpr(
            "coalesce(sum(block_rows), 0) AS n_rows",
            "greatest(sum(block_rows) * (sum(term) - 1), 0) AS chi_square",
            "coalesce((count(*) - 1) * (sum(n_categories) - 1), 0) AS dof",
        )
    )


def run_randomness_tests(records: DataFrame) -> DataFrame:
    """Run the ``size``, ``batch`` and ``label`` tests. For random blocks, ``chi_square`` is close to ``dof``."""
    counts = checkpoint_summary(
        records.groupBy("block_no", "batch_no", "label").count()
    )
    return (
        _run_equal_size_test(counts)
        .selectExpr("'size' AS test", "*")
        .union(
            _run_independence_test(counts, "batch_no").selectExpr(
                "'batch' AS test", "*"
            )
        )
        .union(
            _run_independence_test(
                counts.filter(is_finite("label")), "label"
            ).selectExpr("'label' AS test", "*")
        )
    )
