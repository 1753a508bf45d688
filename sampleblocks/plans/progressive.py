"""Jobs that read a store incrementally, a few blocks at a time, and stop early once the result converges."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import accumulate, islice

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame

from sampleblocks.bounds import (
    collect_bounded_summary,
    require_positive,
    create_local_dataframe,
)
from sampleblocks.cluster import cached
from sampleblocks.functions.records import RecordShape
from sampleblocks.learning.block_trees import add_votes, fit_block_trees, init_votes
from sampleblocks.learning.classifiers import Score, count_correct, decision_tree
from sampleblocks.operators.moments import compute_feature_moments
from sampleblocks.sources.blocks import Blocks


def _iter_block_summaries(
    store: Blocks, step: int, summary_fn: Callable[[list[int]], list]
) -> Iterator[list]:
    """Lazily read blocks and yield their summaries, ``step`` blocks at a time.

    ``summary_fn`` returns one summary per block with usable rows. Other blocks do not count toward a step.
    """
    require_positive(step=step)
    remaining_blocks = iter(store.blocks())
    while True:
        summaries = []
        while blocks := list(islice(remaining_blocks, step - len(summaries))):
            summaries += summary_fn(blocks)
        if not summaries:
            return
        yield summaries


def estimate_means_progressively(
    store: Blocks, width: int, precision: float = 0.02, step: int = 5
) -> DataFrame:
    """Estimate each feature's mean, using only as many blocks as it needs to converge.

    A feature has ``converged`` once its standard error is at most ``precision`` times its standard deviation.
    """

    def collect_block_moments(blocks: list[int]) -> list[np.ndarray]:
        moments = collect_bounded_summary(
            compute_feature_moments(store.records(blocks), width, ["block_no"]),
            step * width,
        )
        return list(
            np.reshape(
                [(row.n_rows, row.mean, row.stddev or 0.0) for row in moments],
                (-1, width, 3),
            )
        )

    results = {feature_no: (0, 0, None, None, False) for feature_no in range(width)}
    pending = list(results)
    for moments in accumulate(
        _iter_block_summaries(store, step, collect_block_moments)
    ):
        moments_by_feature = np.transpose(moments, (1, 2, 0))
        results.update(
            {
                i: _check_mean_convergence(*moments_by_feature[i], precision)
                for i in pending
            }
        )
        pending = [i for i in pending if not results[i][-1]]
        if not pending:
            break
    schema = "feature_no int, n_blocks int, n_rows bigint, estimate double, std_error double, converged boolean"
    return create_local_dataframe(
        store.spark,
        [(feature_no, *result) for feature_no, result in results.items()],
        schema,
    )


def _check_mean_convergence(
    sizes: np.ndarray, means: np.ndarray, stddevs: np.ndarray, precision: float
) -> tuple:
    """Return a feature's block count, row count, estimate, standard error and convergence flag from block moments."""
    n_blocks, n_rows = len(sizes), int(sizes.sum())
    if n_blocks == 1:
        return n_blocks, n_rows, means[0], None, False
    # Subtract the first block's mean so that the variance terms of a constant feature are exactly 0.
    offsets = means - means[0]
    std_error = offsets.std(ddof=1) / np.sqrt(n_blocks)
    sum_squares = (sizes - 1) @ stddevs**2 + sizes @ (
        offsets - sizes @ offsets / n_rows
    ) ** 2
    return (
        n_blocks,
        n_rows,
        means.mean(),
        std_error,
        bool(std_error <= precision * np.sqrt(sum_squares / (n_rows - 1))),
    )


def fit_progressive_ensemble(
    store: Blocks,
    test: DataFrame,
    shape: RecordShape,
    estimator: DecisionTreeClassifier | None = None,
    min_gain: float = 0.001,
    step: int = 5,
) -> DataFrame:
    """Fit a voting ensemble with one tree per block, adding ``step`` trees at a time.

    Stops early once a step improves accuracy on ``test`` by less than ``min_gain``. Returns the ensemble's size and
    accuracy after each step. Accumulated votes are cached, so each step evaluates only its new trees.
    """
    estimator = estimator or decision_tree()
    votes_df = init_votes(
        test.filter(shape.has_class()).select("label", "features"), shape
    )
    history = []
    n_models = 0
    n_train = 0
    prev_n_correct = 0
    with ExitStack() as cache_stack:
        for trees in _iter_block_summaries(
            store, step, lambda blocks: fit_block_trees(store, blocks, shape, estimator)
        ):
            prev_votes_df, votes_df = votes_df, cache_stack.enter_context(
                cached(add_votes(votes_df, shape, trees))
            )
            score = Score(*count_correct(votes_df).first())
            prev_votes_df.unpersist()
            n_models, n_train = n_models + len(trees), n_train + sum(
                tree["n_train"] for tree in trees
            )
            history.append(
                (len(history) + 1, n_models, n_train, score.n_test, score.accuracy)
            )
            if (
                len(history) > 1
                and (score.n_correct - prev_n_correct) / max(score.n_test, 1) < min_gain
            ):
                break
            prev_n_correct = score.n_correct
    schema = (
        "round_no int, n_models int, n_train bigint, n_test bigint, accuracy double"
    )
    return create_local_dataframe(store.spark, history, schema)
