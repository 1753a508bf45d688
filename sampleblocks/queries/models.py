"""Queries that train classifiers on the block store, inspect the models and score new records."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from sampleblocks.learning import ensembles, inspection
from sampleblocks.learning.block_trees import block_tree_vote
from sampleblocks.learning.classifiers import (
    CONVERGENCE_TOLERANCE,
    Classifier,
    correct_predictions,
    count_correct,
    decision_tree,
    fit,
    logistic_regression,
    random_forest,
    with_accuracy,
)
from sampleblocks.plans.progressive import fit_progressive_ensemble
from sampleblocks.queries.tables import COLLISION_SHAPE, ROW_KEY, Tables


def _fit_on_store(tables: Tables, estimator: Estimator) -> Classifier:
    return fit(estimator, tables.read("collision_blocks"), COLLISION_SHAPE, key=ROW_KEY)


def _predict_new_records(
    tables: Tables, estimator: Estimator, with_probability: bool = False
) -> DataFrame:
    new_records_df = tables.read("collision_batches").select(
        "row_id", "label", "features"
    )
    return (
        _fit_on_store(tables, estimator)
        .predict(new_records_df, with_probability)
        .drop("features")
    )


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the full store and predict the class of each new record."""
    return _predict_new_records(Tables(spark, data_dir), decision_tree())


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the full store and predict the class of each new record."""
    return _predict_new_records(Tables(spark, data_dir), random_forest())


def logistic_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the full store and predict a probability and class for each new record."""
    estimator = logistic_regression(tolerance=CONVERGENCE_TOLERANCE)
    return _predict_new_records(
        Tables(spark, data_dir), estimator, with_probability=True
    )


def _predict_with_block_model(tables: Tables) -> DataFrame:
    classifier = fit(
        logistic_regression(),
        tables.store("collision_blocks").sample(1).rows,
        COLLISION_SHAPE,
    )
    return classifier.predict(
        tables.read("collision_batches").filter(COLLISION_SHAPE.is_usable())
    )


def correctly_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new records correctly classified by a logistic regression fitted on a single block."""
    return correct_predictions(
        _predict_with_block_model(Tables(spark, data_dir))
    ).select("row_id", "label", "prediction")


def accuracy_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class accuracy on new records for a logistic regression fitted on a single block."""
    return with_accuracy(
        count_correct(_predict_with_block_model(Tables(spark, data_dir)), ["label"])
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on the full store and return its split and leaf nodes."""
    return inspection.tree_nodes(
        spark, _fit_on_store(Tables(spark, data_dir), decision_tree())
    )


def random_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the full store and return its feature importances."""
    return inspection.feature_importances(
        spark, _fit_on_store(Tables(spark, data_dir), random_forest())
    )


def logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression to convergence on the full store and return each feature's odds ratio."""
    return inspection.odds_ratios(
        Tables(spark, data_dir).read("collision_blocks"), COLLISION_SHAPE
    )


def block_logistic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression per block and pool the coefficients to show their stability across blocks."""
    return ensembles.block_odds_ratios(
        Tables(spark, data_dir).read("collision_blocks"), COLLISION_SHAPE
    )


def block_ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree per block and classify new records by majority vote."""
    tables = Tables(spark, data_dir)
    new_records_df = (
        tables.read("collision_batches")
        .filter(COLLISION_SHAPE.has_class())
        .select("row_id", "label", "features")
    )
    votes_df = block_tree_vote(
        tables.store("collision_blocks"), new_records_df, COLLISION_SHAPE
    )
    return votes_df.selectExpr(
        "row_id", "label", "n_models", "votes[1] AS votes", "prediction"
    )


def progressive_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-block trees to a voting ensemble, five at a time, until its accuracy stops improving."""
    tables = Tables(spark, data_dir)
    return fit_progressive_ensemble(
        tables.store("collision_blocks"),
        tables.read("collision_batches"),
        COLLISION_SHAPE,
    )
