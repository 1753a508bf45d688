"""Subcommands that fit, apply and compare classifiers."""

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cli import options as o
from sampleblocks.cli.options import Args, command, option
from sampleblocks.learning import ensembles, experiments, inspection, selection
from sampleblocks.learning.block_trees import block_tree_vote
from sampleblocks.learning.classifiers import Classifier, fit
from sampleblocks.plans.chains import lines_to_model_comparison
from sampleblocks.plans.progressive import fit_progressive_ensemble
from sampleblocks.plans.reports import report_block_vs_full
from sampleblocks.sources.block_files import open_blocks
from sampleblocks.sources.labelled import as_arrays, read_labelled
from sampleblocks.sources.store import BlockStore

_TEST = option("test", "a labelled Parquet table to score on")
_BLOCK_COUNTS = option(
    "--draw", "the numbers of blocks to fit on", [1, 10], type=int, nargs="+"
)
_KEEP = option("--keep", "columns to carry into the result", [], nargs="+")


def _read_store_records(spark: SparkSession, args: Args) -> DataFrame:
    return open_blocks(spark, args.store).records()


@command(
    o.ANY_BLOCKS,
    o.TARGET,
    o.SHAPE,
    o.ONE_MODEL,
    option("--draw", "fit on this many blocks, not all", type=int),
    option(
        "--partitions",
        "the number of partitions to fit on, if not chosen by row count and tree size",
        type=int,
    ),
)
def train(spark: SparkSession, args: Args) -> None:
    """Fit a classifier and save it."""
    store = open_blocks(spark, args.store)
    records = (
        store.records()
        if args.draw is None
        else store.sample(args.draw, args.seed, labelled=True).rows
    )
    classifier = fit(
        o.build_estimator(args),
        records,
        o.shape(args),
        key=store.row_key,
        n_partitions=args.partitions,
    )
    classifier.save(spark, args.target)


@command(option("model", "a saved classifier"), o.SOURCE, _KEEP, o.OUTPUT)
def predict(spark: SparkSession, args: Args) -> DataFrame:
    """Predict the class of every record in a labelled Parquet table."""
    return Classifier.load(spark, args.model).predict(
        read_labelled(spark, args.source, args.keep)
    )


@command(
    o.ANY_BLOCKS,
    o.TARGET,
    o.SHAPE,
    o.MODELS,
    o.KEY,
    option(
        "--exclude-test",
        "leave the test rows out of the block before fitting on it",
        False,
    ),
    option(
        "--full",
        "a labelled Parquet table to take the nine tenths and the test rows from, instead of the store",
    ),
)
def block_vs_full(spark: SparkSession, args: Args) -> DataFrame:
    """Compare accuracy and fit time when training on one block versus 90 percent of a store."""
    store = open_blocks(spark, args.store)
    estimators = o.build_estimators(args)
    use_whole_block = not args.exclude_test
    return report_block_vs_full(
        store,
        args.target,
        o.shape(args),
        estimators,
        args.key,
        args.seed,
        use_whole_block,
        args.full,
    )


@command(o.SOURCE, o.TARGET, o.LINE_FORMAT, o.BLOCKS, o.SHAPE, o.MODELS)
def lines_to_models(spark: SparkSession, args: Args) -> DataFrame:
    """Convert raw lines, partition them into blocks and compare block and full training (resumable)."""
    line_format = o.line_format(spark, args)
    shape = o.shape(args)
    estimators = o.build_estimators(args)
    return lines_to_model_comparison(
        spark,
        args.source,
        args.target,
        line_format,
        args.blocks,
        shape,
        estimators,
        args.seed,
        args.keyed,
    )


@command(o.ANY_BLOCKS, o.SHAPE, o.ONE_MODEL, o.KEY, o.OUTPUT)
def confusion(spark: SparkSession, args: Args) -> DataFrame:
    """Compute confusion matrices for block and full training."""
    records = _read_store_records(spark, args)
    shape = o.shape(args)
    return experiments.confusion_matrices(
        records, shape, o.build_estimator(args), o.key(spark, args), args.seed
    )


@command(o.ANY_BLOCKS, o.SHAPE, o.MODELS, _BLOCK_COUNTS, o.KEY, o.OUTPUT)
def fit_times(spark: SparkSession, args: Args) -> DataFrame:
    """Measure the trade-off between fit time and accuracy when training on a few blocks."""
    records = _read_store_records(spark, args)
    shape = o.shape(args)
    return experiments.fit_time_by_blocks(
        records,
        shape,
        o.build_estimators(args),
        args.draw,
        o.key(spark, args),
        args.seed,
    )


@command(o.ANY_BLOCKS, _TEST, o.SHAPE, o.ONE_MODEL, o.OUTPUT)
def learning_curve(spark: SparkSession, args: Args) -> DataFrame:
    """Show how accuracy improves with the number of training blocks."""
    test_df = read_labelled(spark, args.test)
    return selection.learning_curve(
        _read_store_records(spark, args),
        test_df,
        o.shape(args),
        o.build_estimator(args),
    )


@command(
    o.ANY_BLOCKS,
    o.SHAPE,
    o.ONE_MODEL,
    option("--folds", "the number of folds", 4),
    o.OUTPUT,
)
def cross_validate(spark: SparkSession, args: Args) -> DataFrame:
    """Cross-validate a classifier with groups of blocks as folds."""
    return selection.cross_validate(
        _read_store_records(spark, args),
        o.shape(args),
        o.build_estimator(args),
        args.folds,
    )


@command(
    o.ANY_BLOCKS,
    _TEST,
    o.SHAPE,
    option("--max-depths", "the depths to try", [5, 10, 15], type=int, nargs="+"),
    option("--min-leaves", "the leaf sizes to try", [1, 10, 100], type=int, nargs="+"),
    o.SEED,
    o.OUTPUT,
)
def tune(spark: SparkSession, args: Args) -> DataFrame:
    """Tune decision tree hyperparameters on two blocks, then refit on all blocks."""
    store = open_blocks(spark, args.store)
    test_df = read_labelled(spark, args.test)
    return selection.tune_tree(
        store, test_df, o.shape(args), args.max_depths, args.min_leaves, args.seed
    )


@command(
    o.ANY_BLOCKS,
    o.SHAPE,
    option("--per-block", "fit every block on its own", False),
    o.OUTPUT,
)
def odds_ratios(spark: SparkSession, args: Args) -> DataFrame:
    """Compute each feature's odds ratio from a binary logistic regression."""
    report_fn = (
        ensembles.block_odds_ratios if args.per_block else inspection.odds_ratios
    )
    return report_fn(_read_store_records(spark, args), o.shape(args))


@command(o.STORE, _TEST, o.SHAPE, o.OUTPUT)
def block_vs_batch(spark: SparkSession, args: Args) -> DataFrame:
    """Evaluate binary logistic regression models fitted per block and per batch."""
    train_df = as_arrays(BlockStore.open(spark, args.store).read_in_batches())
    test_df = read_labelled(spark, args.test)
    return ensembles.accuracy_per_unit(
        train_df, test_df, o.shape(args), {"block": "block_no", "batch": "batch_no"}
    )


@command(o.ANY_BLOCKS, o.SOURCE, o.SHAPE, _KEEP, o.OUTPUT)
def vote(spark: SparkSession, args: Args) -> DataFrame:
    """Classify records by majority vote, using one decision tree per block."""
    store = open_blocks(spark, args.store)
    records = read_labelled(spark, args.source, args.keep)
    return block_tree_vote(store, records, o.shape(args))


@command(
    o.ANY_BLOCKS,
    _TEST,
    o.SHAPE,
    option("--min-gain", "stop when five more trees gain less", 0.001),
    o.OUTPUT,
)
def grow_ensemble(spark: SparkSession, args: Args) -> DataFrame:
    """Add per-block trees to an ensemble until its accuracy stops improving."""
    store = open_blocks(spark, args.store)
    test_df = read_labelled(spark, args.test)
    return fit_progressive_ensemble(
        store, test_df, o.shape(args), min_gain=args.min_gain
    )
