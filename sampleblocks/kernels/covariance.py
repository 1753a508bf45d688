"""Partial aggregates for covariance matrices, and Mahalanobis distances."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sampleblocks.kernels.arrays import as_matrix


def sum_outer_products(
    origin: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum ``v v'`` over a partition, where ``v = [1, features - origin]``, and yield one row per matrix cell."""
    total = np.zeros((len(origin) + 1, len(origin) + 1))
    for batch in batches:
        vectors = np.insert(
            as_matrix(batch["features"], len(origin)) - origin, 0, 1.0, axis=1
        )
        total += vectors.T @ vectors
    yield pa.record_batch(
        {"cell": np.arange(total.size, dtype=np.int32), "total": total.ravel()}
    )


def squared_mahalanobis(precision: np.ndarray, vectors: pa.Array) -> pa.Array:
    """Return each vector's squared Mahalanobis norm, given the inverse covariance matrix ``precision``."""
    matrix = as_matrix(vectors, len(precision))
    return pa.array(np.maximum(((matrix @ precision) * matrix).sum(axis=1), 0))
