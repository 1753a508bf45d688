"""Fit, apply and evaluate MLlib classifiers on labelled records."""

from __future__ import annotations

import logging
import math
import time
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Model, classification
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.bounds import collect_bounded_summary, require_positive
from sampleblocks.cluster import cached
from sampleblocks.functions.draws import DEFAULT_SEED, Key
from sampleblocks.functions.records import RecordShape, is_complete
from sampleblocks.sources import filesystem

log = logging.getLogger(__name__)

# Stopping tolerance for when the weights themselves are the result, not just the predictions. With a tighter value,
# the line search spends many passes on differences that are lost in floating-point noise.
CONVERGENCE_TOLERANCE = 3e-8

# Name of the MLlib feature vector column.
VECTOR_COL = "_vector"

_ROWS_IN_ONE_PARTITION = 1_000
_MAX_PARTITION_ROWS = 1_000_000

# Shuffle budget per fit, in node histograms (a few kB each): the larger of a fixed count and one per N rows.
_FIXED_HISTOGRAMS = 1 << 18
_ROWS_PER_HISTOGRAM = 100

# A task reading cached data from disk buffers 100 batches, which is a million rows at Spark's default batch size.
_CACHED_BATCH_ROWS = 1_000


def decision_tree(
    max_depth: int = 10, min_leaf: int = 10, seed: int = DEFAULT_SEED
) -> Estimator:
    """Create a Gini decision tree with at least ``min_leaf`` rows in each leaf."""
    return DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_leaf, seed=seed
    )


def random_forest(
    n_trees: int = 20, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> Estimator:
    """Create a random forest of Gini trees."""
    return RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)


def logistic_regression(
    max_iter: int = 500, reg_param: float = 0.1, tolerance: float = 1e-6
) -> Estimator:
    """Create a logistic regression with an L2 penalty on standardised features; multinomial beyond two classes."""
    return LogisticRegression(maxIter=max_iter, regParam=reg_param, tol=tolerance)


def default_estimators(seed: int = DEFAULT_SEED) -> dict[str, Estimator]:
    """Return all three estimators with their default settings, keyed by name."""
    return {
        "decision_tree": decision_tree(seed=seed),
        "random_forest": random_forest(seed=seed),
        "logistic_regression": logistic_regression(),
    }


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its expected record shape, training row count and training time."""

    model: Model
    shape: RecordShape
    n_train: int
    fit_seconds: float

    def predict(self, records: DataFrame, with_probability: bool = False) -> DataFrame:
        """Add ``prediction`` to a batch or streaming DataFrame, and optionally the highest label's ``probability``.

        All rows are preserved. Rows with incomplete features get nulls.
        """
        # MLlib fails on invalid vectors, so score a zero vector for those rows and discard the result.
        features = F.expr(
            f"if(_is_complete, features, array_repeat(0D, {self.shape.width}))"
        )
        flagged = records.withColumn("_is_complete", is_complete(self.shape.width))
        vectors = flagged.withColumn(VECTOR_COL, array_to_vector(features))
        scored = _apply_model(self.model, vectors, "_class_no", with_probability)
        outputs = {"prediction": self.shape.label_of(F.col("_class_no"))}
        if with_probability:
            probability = F.get(
                vector_to_array(F.col("_chances")), len(self.shape.classes) - 1
            )
            outputs = {"probability": F.coalesce(probability, F.lit(0.0)), **outputs}
        masked = {
            name: F.when(F.col("_is_complete"), output)
            for name, output in outputs.items()
        }
        return scored.withColumns(masked).drop(
            "_is_complete", VECTOR_COL, "_class_no", "_chances"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to ``path``; fails if the path already exists."""
        metadata = {
            "model": type(self.model).__name__,
            "width": self.shape.width,
            "classes": list(self.shape.classes),
            "n_train": self.n_train,
            "fit_seconds": self.fit_seconds,
        }
        with filesystem.publishing(spark, path) as staging_path:
            self.model.save(f"{staging_path}/model")
            filesystem.write_json(spark, f"{staging_path}/classifier.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by :meth:`save`."""
        metadata = filesystem.read_json(spark, f"{path}/classifier.json")
        shape = RecordShape(metadata["width"], tuple(metadata["classes"]))
        model = getattr(classification, metadata["model"]).load(f"{path}/model")
        return cls(model, shape, metadata["n_train"], metadata["fit_seconds"])


def _apply_model(
    model: Model, vectors: DataFrame, output_col: str, with_probability: bool = False
) -> DataFrame:
    """Add the predicted class index as ``output_col``, computing probabilities only if requested."""
    params = {
        model.featuresCol: VECTOR_COL,
        model.predictionCol: output_col,
        model.probabilityCol: "_chances" if with_probability else "",
        model.rawPredictionCol: "",
    }
    return model.transform(vectors, params)


def as_examples(records: DataFrame, shape: RecordShape) -> DataFrame:
    """Convert the valid records to MLlib's input format, preserving all other columns.

    :func:`fit` and :func:`score` accept the result in place of records. Conversion dominates the cost of a
    pass, so callers that fit several models should convert once and cache.
    """
    if VECTOR_COL in records.columns:
        return records
    columns = {
        "label": shape.class_no().cast("double"),
        VECTOR_COL: array_to_vector(F.col("features")),
    }
    return records.filter(shape.is_usable()).withColumns(columns).drop("features")


@dataclass(frozen=True)
class TrainingSet:
    """Training examples cached on the executors for reuse across fits."""

    rows: DataFrame
    shape: RecordShape
    n_rows: int

    def fit(self, estimator: Estimator) -> Classifier:
        """Fit an estimator, timing only the fit itself."""
        # Class and feature counts in the metadata save trees the passes to infer them. Logistic regression infers
        # the class count and must not be given it: it would treat all-first-class data as all-second-class.
        label_meta = {
            "ml_attr": {"type": "nominal", "num_vals": len(self.shape.classes)}
        }
        examples = self.rows.select(
            F.col("label").alias(
                "label",
                metadata=(
                    {} if isinstance(estimator, LogisticRegression) else label_meta
                ),
            ),
            F.col(VECTOR_COL).alias(
                "features", metadata={"ml_attr": {"num_attrs": self.shape.width}}
            ),
        )
        start_time = time.perf_counter()
        model = estimator.fit(examples)
        fit_seconds = time.perf_counter() - start_time
        log.info(
            "fitted %s on %d rows in %.3f s",
            type(estimator).__name__,
            self.n_rows,
            fit_seconds,
        )
        return Classifier(model, self.shape, self.n_rows, fit_seconds)


def choose_num_partitions(n_rows: int, estimators: Iterable[Estimator] = ()) -> int:
    """Choose a cluster-independent partition count. Count and size both grow with ``n_rows``, up to a size limit.

    For each tree node that MLlib tries to split, every partition shuffles a feature histogram, however few
    of its rows reach that node. Fewer partitions are therefore used if any of the ``estimators`` can grow many nodes.
    """
    n_splits = max([1, *(_max_splits(estimator, n_rows) for estimator in estimators)])
    histogram_budget = max(_FIXED_HISTOGRAMS, n_rows // _ROWS_PER_HISTOGRAM)
    target_partitions = min(
        math.sqrt(n_rows / _ROWS_IN_ONE_PARTITION), histogram_budget // n_splits
    )
    return math.ceil(max(target_partitions, n_rows / _MAX_PARTITION_ROWS))


def _max_splits(estimator: Estimator, n_rows: int) -> int:
    if not isinstance(estimator, DecisionTreeClassifier | RandomForestClassifier):
        return 0
    n_trees = (
        estimator.getNumTrees() if isinstance(estimator, RandomForestClassifier) else 1
    )
    return n_trees * min(
        2 ** estimator.getMaxDepth() - 1, n_rows // estimator.getMinInstancesPerNode()
    )


@contextmanager
def training_set(
    records: DataFrame,
    shape: RecordShape,
    n_rows: int | None = None,
    key: Key = (),
    n_partitions: int | None = None,
    estimators: Iterable[Estimator] = (),
) -> Iterator[TrainingSet]:
    """Convert the valid records, repartition them evenly into ``n_partitions``, and cache them within the context.

    Pass ``n_rows`` if the valid record count is known. MLlib samples per partition, so a model depends on the
    partitioning. A ``key`` that uniquely identifies each record makes the partitioning deterministic across clusters.
    The default partition count depends on the row count and ``estimators``; see :func:`choose_num_partitions`.
    """
    examples = as_examples(
        records.withColumn("_place", F.xxhash64(*key)) if key else records, shape
    )
    n_rows = examples.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError(
            f"no record has {shape.width} finite features and a label in {shape.classes}"
        )
    n_partitions = (
        choose_num_partitions(n_rows, estimators)
        if n_partitions is None
        else n_partitions
    )
    require_positive(n_partitions=n_partitions)
    if key:
        repartitioned = examples.repartition(
            n_partitions, "_place"
        ).sortWithinPartitions("_place")
    else:
        repartitioned = examples.repartition(n_partitions)
    with cached(
        repartitioned.select("label", VECTOR_COL), _CACHED_BATCH_ROWS
    ) as cached_examples:
        cached_examples.select().write.format("noop").mode("append").save()
        yield TrainingSet(cached_examples, shape, n_rows)


def fit(
    estimator: Estimator,
    records: DataFrame,
    shape: RecordShape,
    n_train: int | None = None,
    key: Key = (),
    n_partitions: int | None = None,
) -> Classifier:
    """Fit an estimator on the valid records; see :func:`training_set`."""
    with training_set(
        records, shape, n_train, key, n_partitions, [estimator]
    ) as examples:
        return examples.fit(estimator)


class Score(NamedTuple):
    """A classifier's evaluation result on a test set."""

    n_test: int
    n_correct: int

    @property
    def accuracy(self) -> float | None:
        """The fraction of test rows predicted correctly, or None for an empty test set."""
        return self.n_correct / self.n_test if self.n_test else None


def score(classifiers: Sequence[Classifier], records: DataFrame) -> list[Score]:
    """Evaluate classifiers that share a record shape on the valid records, in a single pass."""
    if not classifiers:
        return []
    scored = as_examples(records, classifiers[0].shape)
    for i, classifier in enumerate(classifiers):
        scored = _apply_model(classifier.model, scored, f"guess_{i}")
    correct_count_exprs = [
        f"count_if(guess_{i} = label)" for i in range(len(classifiers))
    ]
    n_test, *n_correct = scored.selectExpr("count(*)", *correct_count_exprs).first()
    return [Score(n_test, n) for n in n_correct]


def confusion(classifier: Classifier, records: DataFrame) -> Counter:
    """Return the confusion matrix over the valid records, as counts keyed by (label, prediction)."""
    scored = _apply_model(
        classifier.model, as_examples(records, classifier.shape), "guess"
    )
    cells = collect_bounded_summary(scored.groupBy("label", "guess").count())
    labels = classifier.shape.classes
    return Counter(
        {
            (labels[int(actual)], labels[int(predicted)]): n_rows
            for actual, predicted, n_rows in cells
        }
    )


def correct_predictions(scored: DataFrame) -> DataFrame:
    """Return the rows whose ``prediction`` equals their ``label``."""
    return scored.filter("prediction = label")


def count_correct(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count non-null predictions (``n_scored``) and correct predictions (``n_correct``) per group."""
    return scored.groupBy(*group_cols).agg(
        F.expr("count(prediction) AS n_scored"),
        F.expr("count_if(prediction = label) AS n_correct"),
    )


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` to the output of :func:`count_correct`; null where no rows were scored."""
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_scored"))
