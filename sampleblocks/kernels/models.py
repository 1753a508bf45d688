"""Fit one model per group, and apply multiple models to a partition.

A model is a dict of arrays and scalars. ``fit`` trains one from a feature matrix and class indices, and
``predict`` returns the class indices for a model and a feature matrix.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from sampleblocks.kernels.arrays import as_lists, as_matrix


def fit_group(fit: Callable, width: int, schema: pa.Schema, rows: pa.Table) -> pa.Table:
    """Fit on one group's ``features`` and ``class_no``, and return its key, size and model as a row of ``schema``."""
    model = fit(as_matrix(rows["features"], width), rows["class_no"].to_numpy())
    key_col = schema.names[0]
    return pa.Table.from_pylist(
        [{key_col: rows[key_col][0].as_py(), "n_train": len(rows), **model}], schema
    )


def add_votes(
    predict: Callable,
    models: list[dict],
    width: int,
    features: pa.Array,
    votes: pa.Array,
) -> pa.Array:
    """Add the models' votes to ``votes``, which holds a count per class for each row."""
    matrix = as_matrix(features, width)
    counts = as_matrix(votes, len(votes[0])).copy()
    row_indices = np.arange(len(matrix))
    for model in models:
        counts[row_indices, predict(model, matrix)] += 1
    return as_lists(counts)


def count_correct(
    predict: Callable, models: Broadcast, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each model, count a partition's rows and correct ``class_no`` predictions."""
    n_test, n_correct = np.zeros((2, len(models.value)), np.int64)
    for batch in batches:
        matrix, class_nos = (
            as_matrix(batch["features"], width),
            batch["class_no"].to_numpy(),
        )
        n_correct += [
            np.count_nonzero(predict(model, matrix) == class_nos)
            for model in models.value
        ]
        n_test += len(batch)
    model_nos = np.arange(len(n_test), dtype=np.int32)
    yield pa.record_batch(
        {"model_no": model_nos, "n_test": n_test, "n_correct": n_correct}
    )
