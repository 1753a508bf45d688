"""Train one MLlib decision tree per block and combine their predictions by voting."""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.cluster import run_concurrently, materialise
from sampleblocks.functions.records import RecordShape, is_complete
from sampleblocks.kernels import models, trees
from sampleblocks.learning.classifiers import Classifier, decision_tree, fit
from sampleblocks.sources.blocks import Blocks

# Maximum number of tree nodes (40 bytes each) sent to executors per batch, unless a single tree can exceed it.
NODES_PER_BATCH = 2_000_000

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def flatten_tree(tree: Classifier) -> dict:
    """A fitted tree in the form that :mod:`sampleblocks.kernels.trees` applies, with its ``n_train``."""
    # The debug string lists nodes depth first, with exact thresholds. It is the only view that needs no Spark job.
    nodes, parent_stack = [], []
    for node_no, (feature, threshold, prediction) in enumerate(
        _NODE.findall(tree.model.toDebugString)
    ):
        if prediction:
            nodes.append([0, 0.0, node_no, node_no, int(float(prediction))])
            if parent_stack:
                parent_stack.pop()[3] = node_no + 1
        else:
            nodes.append([int(feature), float(threshold), node_no + 1, None, 0])
            parent_stack.append(nodes[-1])
    columns = zip(
        ("feature", "threshold", "left", "right", "class_no"),
        map(np.array, zip(*nodes)),
    )
    return {"n_train": tree.n_train, **dict(columns)}


def fit_block_trees(
    store: Blocks,
    blocks: Iterable[int],
    shape: RecordShape,
    estimator: DecisionTreeClassifier,
) -> list[dict]:
    """Fit a tree on each given block that has valid rows. Fits run concurrently, each reading only its own block."""

    def fit_block(block: int) -> dict | None:
        records = store.records([block])
        n_train = records.filter(shape.is_usable()).count()
        return (
            flatten_tree(fit(estimator.copy(), records, shape, n_train, store.row_key))
            if n_train
            else None
        )

    return list(
        filter(None, run_concurrently(store.spark, fit_block, blocks, tasks_per_job=1))
    )


def init_votes(records: DataFrame, shape: RecordShape) -> DataFrame:
    """Filter to records with complete features and initialise ``votes`` to 0 for each class."""
    return records.filter(is_complete(shape.width)).withColumn(
        "votes", F.array_repeat(F.lit(0), len(shape.classes))
    )


def add_votes(
    records: DataFrame, shape: RecordShape, tree_batch: Sequence[dict]
) -> DataFrame:
    """Add the trees' votes to ``votes`` and set ``prediction`` to the most-voted label. Ties go to the lower label."""
    update_votes = partial(
        models.add_votes, trees.predict, list(tree_batch), shape.width
    )
    votes = F.arrow_udf(
        lambda features, counts: update_votes(features, counts), "array<int>"
    )("features", "votes")
    prediction = shape.label_of(F.expr("array_position(votes, array_max(votes)) - 1"))
    return records.withColumn("votes", votes).withColumn("prediction", prediction)


def vote(
    records: DataFrame, shape: RecordShape, tree_batches: Iterable[Sequence[dict]]
) -> DataFrame:
    """Classify records with complete features by voting, adding ``votes`` per class, ``prediction`` and ``n_models``.

    Only one batch of trees is held in memory at a time.
    """
    scored = init_votes(records, shape).withColumn(
        "prediction", shape.label_of(F.lit(0))
    )
    n_models = 0
    for tree_batch in tree_batches:
        scored = add_votes(
            materialise(scored) if n_models else scored, shape, tree_batch
        )
        n_models += len(tree_batch)
    return scored.withColumn("n_models", F.lit(n_models))


def block_tree_vote(
    store: Blocks,
    records: DataFrame,
    shape: RecordShape,
    estimator: DecisionTreeClassifier | None = None,
) -> DataFrame:
    """Fit a tree on every block and classify ``records`` with the ensemble; see :func:`vote`."""
    return vote(
        records, shape, _fit_tree_batches(store, shape, estimator or decision_tree())
    )


def _fit_tree_batches(
    store: Blocks, shape: RecordShape, estimator: DecisionTreeClassifier
) -> Iterator[list[dict]]:
    blocks = store.blocks()
    batch_size = max(1, NODES_PER_BATCH >> estimator.getMaxDepth() + 1)
    for start in range(0, len(blocks), batch_size):
        yield fit_block_trees(
            store, blocks[start : start + batch_size], shape, estimator
        )
