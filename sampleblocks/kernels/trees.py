"""Vectorised inference for fitted decision trees.

A tree is a dict of arrays with one element per node, root first. A row goes to ``left`` if its ``feature``
is at most ``threshold``, and otherwise to ``right``. A leaf points to itself and predicts its ``class_no``.
"""

import numpy as np


def predict(tree: dict, matrix: np.ndarray) -> np.ndarray:
    """Return the predicted class index for each row."""
    row_offsets = np.arange(len(matrix)) * matrix.shape[1]
    children = np.column_stack([tree["left"], tree["right"]])
    nodes = np.zeros(len(matrix), np.int64)
    while True:
        goes_right = matrix.take(row_offsets + tree["feature"].take(nodes)) > tree[
            "threshold"
        ].take(nodes)
        nodes, parents = children.take(2 * nodes + goes_right), nodes
        if np.array_equal(nodes, parents):
            return tree["class_no"].take(nodes)
