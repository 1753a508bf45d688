"""Inspect fitted models as DataFrames: decision tree nodes, feature importances and odds ratios."""

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.cluster import cached, scratch_path
from sampleblocks.functions.records import RecordShape
from sampleblocks.learning.classifiers import (
    CONVERGENCE_TOLERANCE,
    VECTOR_COL,
    Classifier,
    as_examples,
    fit,
    logistic_regression,
)


def tree_nodes(spark: SparkSession, tree: Classifier) -> DataFrame:
    """Return one row per decision tree node, with the root as node 0.

    A record goes to ``left_node`` if its feature value is at most ``threshold``. The split and child columns are null
    for leaf nodes.
    """
    # PySpark exposes tree nodes only through the debug string or the saved model.
    model_path = scratch_path(spark, "tree")
    tree.model.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").selectExpr(
        "id AS node_no",
        "nullif(split.featureIndex, -1) AS feature_no",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "nullif(leftChild, -1) AS left_node",
        "nullif(rightChild, -1) AS right_node",
        "rawCount AS n_rows",
        "impurity",
        "prediction",
    )
    return nodes.withColumn("prediction", tree.shape.label_of(nodes["prediction"]))


def feature_importances(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return the normalised, impurity-based feature importances of a tree or forest."""
    importances = enumerate(classifier.model.featureImportances.toArray())
    return create_local_dataframe(
        spark, importances, "feature_no int, importance double"
    )


def odds_ratios(
    records: DataFrame, shape: RecordShape, reg_param: float = 0.1
) -> DataFrame:
    """Fit a binary logistic regression and return each feature's odds ratio per standard deviation.

    The higher label is the positive class. Feature -1 holds the baseline odds, with every feature at its mean.
    """
    if len(shape.classes) != 2:
        raise ValueError(f"odds ratios need two classes, got {shape.classes}")
    with cached(as_examples(records.select("label", "features"), shape)) as examples:
        fitted = fit(
            logistic_regression(reg_param=reg_param, tolerance=CONVERGENCE_TOLERANCE),
            examples,
            shape,
        )
        means, stddevs = examples.select(
            Summarizer.metrics("mean", "std").summary(F.col(VECTOR_COL))
        ).first()[0]
    coefficients = fitted.model.coefficients.toArray()
    weights = [
        fitted.model.intercept + means.dot(coefficients),
        *(coefficients * stddevs.toArray()),
    ]
    rows = [
        (feature_no, fitted.n_train, ratio)
        for feature_no, ratio in enumerate(np.exp(weights), -1)
    ]
    return create_local_dataframe(
        records.sparkSession, rows, "feature_no int, n_train bigint, odds_ratio double"
    )
