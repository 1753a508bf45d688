"""Queries that compare training on blocks with training on the full dataset, and run model selection on blocks."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cluster import scratch_path
from sampleblocks.functions.lines import LabelFirst
from sampleblocks.learning import ensembles, experiments, selection
from sampleblocks.learning.classifiers import (
    decision_tree,
    logistic_regression,
    random_forest,
    default_estimators,
)
from sampleblocks.plans.chains import lines_to_model_comparison
from sampleblocks.plans.reports import report_block_vs_full
from sampleblocks.queries.tables import (
    BLOCK_AND_BATCH_COLUMNS,
    COLLISION_SHAPE,
    ROW_KEY,
    TERRAIN_SHAPE,
    Tables,
)


def _compare_binary_block_vs_full(
    tables: Tables, estimators: Mapping[str, Estimator]
) -> DataFrame:
    store = tables.store("collision_blocks")
    target = scratch_path(tables.spark, "block-vs-full")
    return report_block_vs_full(
        store, target, COLLISION_SHAPE, estimators, ROW_KEY
    ).drop("algorithm", "fit_seconds")


def decision_tree_block_vs_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a decision tree fitted on 90% of the store with one fitted on a random block."""
    return _compare_binary_block_vs_full(
        Tables(spark, data_dir), {"decision_tree": decision_tree()}
    )


def random_forest_block_vs_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a random forest fitted on 90% of the store with one fitted on a random block."""
    return _compare_binary_block_vs_full(
        Tables(spark, data_dir), {"random_forest": random_forest()}
    )


def logistic_regression_block_vs_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a logistic regression fitted on 90% of the store with one fitted on a random block."""
    return _compare_binary_block_vs_full(
        Tables(spark, data_dir), {"logistic_regression": logistic_regression()}
    )


def multiclass_block_vs_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training on 90% of a seven-class dataset with training on one block, for all three classifiers."""
    store = Tables(spark, data_dir).store("terrain_blocks")
    target = scratch_path(spark, "block-vs-full")
    return report_block_vs_full(
        store, target, TERRAIN_SHAPE, default_estimators(), ROW_KEY
    ).drop("n_correct", "fit_seconds")


def held_out_block_vs_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare block and full training of a decision tree, with fit times, excluding test rows from the block too.

    A tree partly memorises its training rows, so test rows leaking into the block slightly inflate its accuracy.
    """
    records = Tables(spark, data_dir).store("terrain_blocks").read()
    estimators = {"decision_tree": decision_tree()}
    return experiments.block_vs_full(
        records, TERRAIN_SHAPE, estimators, ROW_KEY, whole_block=False
    )


def block_vs_separate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all three classifiers fitted on one stored block with those fitted on 90% of the incoming table."""
    tables = Tables(spark, data_dir)
    target = scratch_path(spark, "block-vs-table")
    store = tables.store("collision_blocks")
    full_path = tables.path("collision_batches")
    results = report_block_vs_full(
        store, target, COLLISION_SHAPE, default_estimators(), ROW_KEY, full=full_path
    )
    return results.drop("n_correct", "fit_seconds")


def csv_to_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from label-first CSV to 100 blocks, and compare block and full training on them."""
    source = Tables(spark, data_dir).text_folder("collision_lines", keyed=True)
    target = scratch_path(spark, "chain")
    results = lines_to_model_comparison(
        spark,
        source,
        target,
        LabelFirst(COLLISION_SHAPE.width),
        100,
        COLLISION_SHAPE,
        default_estimators(),
        keyed=True,
    )
    return results.select(
        "algorithm", "trained_on", "n_usable", "n_train", "n_test", "accuracy"
    )


def multiclass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices to show which classes lose accuracy when a decision tree is fitted on one block."""
    records = Tables(spark, data_dir).read("terrain_blocks")
    return experiments.confusion_matrices(
        records, TERRAIN_SHAPE, decision_tree(), ROW_KEY
    ).selectExpr(
        "trained_on",
        "int(label) AS label",
        "int(prediction) AS prediction",
        "n_rows",
        "label_rows",
        "n_train",
    )


def training_time_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's fit time and accuracy on one block and on ten blocks with full training."""
    records = Tables(spark, data_dir).store("collision_blocks").read()
    return experiments.fit_time_by_blocks(
        records, COLLISION_SHAPE, default_estimators(), key=ROW_KEY
    )


def block_vs_batch_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model per block and per batch, to show that accuracy is consistent across blocks but not batches."""
    tables = Tables(spark, data_dir)
    train = tables.read("collision_blocks")
    test = tables.read("collision_batches")
    return ensembles.accuracy_per_unit(
        train, test, COLLISION_SHAPE, BLOCK_AND_BATCH_COLUMNS
    )


def learning_curve_by_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a decision tree's learning curve: accuracy by number of training blocks."""
    tables = Tables(spark, data_dir)
    train = tables.read("collision_blocks")
    test = tables.read("collision_batches")
    return selection.learning_curve(train, test, COLLISION_SHAPE, decision_tree())


def block_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a decision tree, using four groups of existing blocks as random folds."""
    return selection.cross_validate(
        Tables(spark, data_dir).read("terrain_blocks"), TERRAIN_SHAPE, decision_tree()
    )


def tune_on_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and leaf size on two blocks to reduce cost, then refit the best model on the full store."""
    tables = Tables(spark, data_dir)
    return selection.tune_tree(
        tables.store("collision_blocks"),
        tables.read("collision_batches"),
        COLLISION_SHAPE,
    )
