"""Subcommands for sampling, validation and summary statistics."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cli import options as o
from sampleblocks.cli.options import Args, command, option
from sampleblocks.operators import cdf, coverage, distribution, estimates, moments
from sampleblocks.operators.batches import audit_records
from sampleblocks.operators.lines import diagnose_bad_csv_lines
from sampleblocks.plans import chains, reports
from sampleblocks.plans.progressive import estimate_means_progressively
from sampleblocks.sources.block_files import open_blocks
from sampleblocks.sources.labelled import read_labelled
from sampleblocks.sources.store import BlockStore
from sampleblocks.sources.text import read_lines

_BIN_FIRST = option(
    "--bin-first", "truncate values before counting them, not after", False
)
_PRECISION = option(
    "--precision", "the standard error wanted, in standard deviations", 0.02
)

_CHECKS = {
    "summary": lambda store: coverage.summarise_blocks(
        store.read_in_batches(), store.n_blocks
    ),
    "coverage": lambda store: coverage.compute_batch_coverage(store.read_in_batches()),
    "randomness": lambda store: coverage.run_randomness_tests(store.read_in_batches()),
    "prefixes": lambda store: coverage.compare_cumulative_label_shares(
        store.read_in_batches()
    ),
    "labels": lambda store: coverage.compute_label_shares(store.read()),
}
_COMPARISONS = {
    "moments": moments.block_moments,
    "frequencies": distribution.feature_frequency_tables,
    "histograms": distribution.histograms,
    "total-variation": distribution.total_variation,
    "cdf-gaps": lambda records, width: cdf.cdf_gaps(
        records, width, {"block": "block_no"}
    ),
    "joint": moments.joint_distance,
}
_ESTIMATES = {
    "means": estimates.feature_means,
    "quantiles": estimates.feature_quantiles,
    "correlations": estimates.feature_correlations,
}


@command(o.SOURCE, o.WIDTH, o.KEYED, o.OUTPUT)
def bad_lines(spark: SparkSession, args: Args) -> DataFrame:
    """List malformed label-first CSV lines with the first invalid field of each."""
    return diagnose_bad_csv_lines(
        read_lines(spark, args.source, args.keyed), args.width
    )


@command(o.SOURCE, o.SHAPE, o.OUTPUT)
def audit(spark: SparkSession, args: Args) -> DataFrame:
    """Count the records that are invalid for training in each labelled Parquet file."""
    return audit_records(
        read_labelled(spark, args.source).select("*", "_metadata.file_path"),
        o.shape(args),
    )


@command(
    o.ANY_BLOCKS,
    o.DRAW,
    option("--choose", "read these blocks instead", type=int, nargs="+"),
    o.SEED,
    o.OUTPUT,
)
def sample(spark: SparkSession, args: Args) -> DataFrame:
    """Read only the randomly sampled or explicitly selected blocks."""
    store = open_blocks(spark, args.store)
    return (
        store.read(args.choose)
        if args.choose
        else store.sample(args.draw, args.seed).rows
    )


@command(option("what", "the check", choices=_CHECKS), o.STORE, o.OUTPUT)
def check(spark: SparkSession, args: Args) -> DataFrame:
    """Check that rows, batches and classes are evenly distributed across blocks."""
    return _CHECKS[args.what](BlockStore.open(spark, args.store))


@command(
    option("what", "the comparison", choices=_COMPARISONS),
    o.ANY_BLOCKS,
    o.WIDTH,
    o.OUTPUT,
)
def compare(spark: SparkSession, args: Args) -> DataFrame:
    """Compare each block's feature distributions with those of the full dataset."""
    return _COMPARISONS[args.what](open_blocks(spark, args.store).records(), args.width)


@command(
    option("what", "the statistic", choices=_ESTIMATES),
    o.ANY_BLOCKS,
    o.WIDTH,
    o.DRAW,
    o.SEED,
    o.OUTPUT,
)
def estimate(spark: SparkSession, args: Args) -> DataFrame:
    """Estimate a statistic for every feature from sampled blocks."""
    block_sample = open_blocks(spark, args.store).sample(
        args.draw, args.seed, labelled=True
    )
    return _ESTIMATES[args.what](block_sample, args.width)


@command(
    o.ANY_BLOCKS,
    o.FEATURE,
    option("--band", "the width of a band", 100.0),
    o.DRAW,
    o.SEED,
    o.OUTPUT,
)
def estimate_classes(spark: SparkSession, args: Args) -> DataFrame:
    """Estimate row counts by label and bin of one feature from sampled blocks."""
    block_sample = open_blocks(spark, args.store).sample(
        args.draw, args.seed, labelled=True
    )
    return estimates.class_counts(block_sample, args.feature, args.band)


@command(o.ANY_BLOCKS, o.WIDTH, _PRECISION, o.OUTPUT)
def refine_means(spark: SparkSession, args: Args) -> DataFrame:
    """Read blocks until every feature's estimated mean reaches the target precision."""
    return estimate_means_progressively(
        open_blocks(spark, args.store), args.width, args.precision
    )


@command(o.ANY_BLOCKS, o.FEATURE, o.OUTPUT)
def error_curve(spark: SparkSession, args: Args) -> DataFrame:
    """Show how the estimation error for one feature decreases as blocks are added."""
    return cdf.error_curve(open_blocks(spark, args.store).records(), args.feature)


@command(o.SOURCE, o.TARGET, o.FEATURE, _BIN_FIRST)
def total_distribution(spark: SparkSession, args: Args) -> None:
    """Write one feature's frequency table for a full labelled dataset."""
    reports.report_total_distribution(
        spark, args.source, args.target, args.feature, args.bin_first
    )


@command(o.ANY_BLOCKS, o.TARGET, o.FEATURE, o.DRAW, o.SEED, _BIN_FIRST)
def block_distribution(spark: SparkSession, args: Args) -> None:
    """Write one feature's frequency table for each sampled block."""
    store = open_blocks(spark, args.store)
    reports.report_block_distributions(
        store, args.target, args.feature, args.draw, args.seed, args.bin_first
    )


@command(o.SOURCE, o.TARGET, o.LINE_FORMAT, o.BLOCKS, o.FEATURE, o.DRAW, o.SEED)
def lines_to_distributions(spark: SparkSession, args: Args) -> None:
    """Convert raw lines, partition them into blocks and write frequency reports (resumable)."""
    line_format = o.line_format(spark, args)
    chains.lines_to_distribution_reports(
        spark,
        args.source,
        args.target,
        line_format,
        args.blocks,
        args.feature,
        args.draw,
        args.seed,
        args.keyed,
    )
