"""Binary logistic regression using Newton's method.

Each iteration needs only sums over the rows, so the same solver works whether a group fits in one task or is
distributed across many.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sampleblocks.kernels.arrays import as_matrix

_MAX_STEPS = 100
_TOLERANCE = 1e-10


class NewtonSolver:
    """Solver that minimises mean log-loss plus ``reg_param / 2`` times the squared standardised weights.

    Features with zero standard deviation get zero weight. Single-class input gives an infinite intercept, so the
    model always predicts that class.
    """

    def __init__(
        self,
        means: np.ndarray,
        stddevs: np.ndarray,
        positive_rate: float,
        reg_param: float,
    ) -> None:
        self._means = means
        self._scales = np.divide(
            1, stddevs, out=np.zeros(len(means)), where=stddevs > 0
        )
        self._penalties = np.append(0, np.full(len(means), reg_param))
        with np.errstate(divide="ignore"):
            self._weights = np.append(
                np.log(positive_rate) - np.log1p(-positive_rate), np.zeros(len(means))
            )
        self._step = 0
        self._least_loss = np.inf
        self._n_steps = 0
        self.is_done = positive_rate in (0, 1)

    def sums(self, matrix: np.ndarray, class_nos: np.ndarray) -> np.ndarray:
        """Return a batch's row count, loss, gradient and Hessian at the current weights, as one vector."""
        design = np.insert((matrix - self._means) * self._scales, 0, 1.0, axis=1)
        margins = design @ self._weights
        probabilities = (1 + np.tanh(margins / 2)) / 2
        loss = np.sum(np.logaddexp(0, margins) - class_nos * margins)
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design
        return np.concatenate(
            [
                [len(design), loss],
                design.T @ (probabilities - class_nos),
                hessian.ravel(),
            ]
        )

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from the :meth:`sums` of all rows, or backtrack by half a step if the loss increased."""
        n_weights = len(self._weights)
        (_, loss), gradient, hessian = np.split(sums / sums[0], [2, 2 + n_weights])
        loss += self._penalties @ self._weights**2 / 2
        self._n_steps += 1
        if self._n_steps > _MAX_STEPS:
            raise ArithmeticError("the logistic regression does not converge")
        if loss > self._least_loss + _TOLERANCE:
            self._step /= 2
            self._weights += self._step
            return
        hessian = hessian.reshape(n_weights, n_weights) + np.diag(self._penalties)
        self._step, self._least_loss = (
            np.linalg.solve(hessian, gradient + self._penalties * self._weights),
            loss,
        )
        self._weights -= self._step
        self.is_done = self._step @ self._step < _TOLERANCE

    def model(self) -> dict:
        """Return the standardised ``weights``, plus ``coefficients`` and ``intercept`` on the original scale."""
        coefficients = self._weights[1:] * self._scales
        intercept = self._weights[0] - coefficients @ self._means
        return {
            "weights": self._weights[1:],
            "coefficients": coefficients,
            "intercept": intercept,
        }


def fit_logistic(matrix: np.ndarray, class_nos: np.ndarray, reg_param: float) -> dict:
    """Fit a logistic regression on an in-memory feature matrix."""
    stddevs = matrix.std(axis=0, ddof=min(1, len(matrix) - 1)) * (
        np.ptp(matrix, axis=0) > 0
    )
    solver = NewtonSolver(matrix.mean(axis=0), stddevs, class_nos.mean(), reg_param)
    while not solver.is_done:
        solver.advance(solver.sums(matrix, class_nos))
    return solver.model()


def sum_by_group(
    searches: dict, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each ``group_no`` in a partition, compute the partial sums for its solver's next iteration."""
    totals = defaultdict(float)
    for batch in batches:
        matrix = as_matrix(batch["features"], width)
        class_nos = batch["class_no"].to_numpy()
        order = np.argsort(batch["group_no"])
        group_nos, starts = np.unique(batch["group_no"].take(order), return_index=True)
        for group_no, row_indices in zip(group_nos, np.split(order, starts[1:])):
            totals[group_no] += searches[group_no].sums(
                matrix[row_indices], class_nos[row_indices]
            )
    if totals:
        yield pa.record_batch(
            {"group_no": np.array(list(totals)), "sums": list(totals.values())}
        )


def predict(model: dict, matrix: np.ndarray) -> np.ndarray:
    """Predict class 1 where its probability exceeds 0.5, and class 0 otherwise."""
    return (matrix @ model["coefficients"] + model["intercept"] > 0).astype(np.int32)
