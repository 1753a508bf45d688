"""Model selection using blocks as precomputed random samples: learning curves, cross-validation and low-cost tuning."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import accumulate, product

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from sampleblocks.bounds import (
    collect_bounded_summary,
    require_positive,
    create_local_dataframe,
)
from sampleblocks.cluster import cached, run_concurrently
from sampleblocks.functions.draws import DEFAULT_SEED
from sampleblocks.functions.records import RecordShape
from sampleblocks.learning.classifiers import (
    Classifier,
    as_examples,
    decision_tree,
    fit,
    score,
    training_set,
)
from sampleblocks.learning.experiments import sample_usable_blocks
from sampleblocks.sources.blocks import Blocks


def _block_sizes(usable_df: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty block, ordered by block number."""
    return dict(collect_bounded_summary(usable_df.groupBy("block_no").count()))


def _cached_examples(
    records: DataFrame, shape: RecordShape
) -> AbstractContextManager[DataFrame]:
    return cached(as_examples(records.select("block_no", "label", "features"), shape))


def learning_curve(
    train_df: DataFrame, test_df: DataFrame, shape: RecordShape, estimator: Estimator
) -> DataFrame:
    """Return the test accuracy of models fitted on the first 1, 2, 4, ... blocks of ``train_df`` and on all blocks."""
    with _cached_examples(train_df, shape) as examples:
        sizes = _block_sizes(examples)
        blocks = list(sizes)
        train_sizes = list(accumulate(sizes.values()))
        block_counts = [
            n
            for n in range(len(blocks), 0, -1)
            if n == len(blocks) or n.bit_count() == 1
        ]

        def fit_first_blocks(n_blocks: int) -> Classifier:
            return fit(
                estimator,
                examples.filter(f"block_no <= {blocks[n_blocks - 1]}"),
                shape,
                train_sizes[n_blocks - 1],
            )

        classifiers = run_concurrently(
            train_df.sparkSession, fit_first_blocks, block_counts
        )
    points = [
        (n_blocks, classifier.n_train, result.n_test, result.accuracy)
        for n_blocks, classifier, result in zip(
            block_counts, classifiers, score(classifiers, test_df)
        )
    ]
    schema = "n_blocks int, n_train bigint, n_test bigint, accuracy double"
    return create_local_dataframe(train_df.sparkSession, sorted(points), schema)


def cross_validate(
    records: DataFrame, shape: RecordShape, estimator: Estimator, n_folds: int = 4
) -> DataFrame:
    """Run k-fold cross-validation. Folds are assigned by ``block_no`` modulo ``n_folds``, so no sampling is needed."""
    require_positive(n_folds=n_folds)
    with _cached_examples(records, shape) as examples:
        sizes = _block_sizes(examples)

        def evaluate_fold(fold_no: int) -> tuple:
            n_test = sum(
                size for block, size in sizes.items() if block % n_folds == fold_no
            )
            n_train = sum(sizes.values()) - n_test
            if n_train == 0:
                return fold_no, n_train, n_test, None
            fold_filter = f"pmod(block_no, {n_folds}) = {fold_no}"
            classifier = fit(
                estimator, examples.filter(f"NOT {fold_filter}"), shape, n_train
            )
            return (
                fold_no,
                n_train,
                n_test,
                score([classifier], examples.filter(fold_filter))[0].accuracy,
            )

        results = run_concurrently(
            records.sparkSession,
            evaluate_fold,
            sorted({block % n_folds for block in sizes}),
        )
    return create_local_dataframe(
        records.sparkSession,
        results,
        "fold_no int, n_train bigint, n_test bigint, accuracy double",
    )


def tune_tree(
    store: Blocks,
    test_df: DataFrame,
    shape: RecordShape,
    max_depths: Sequence[int] = (5, 10, 15),
    min_leaves: Sequence[int] = (1, 10, 100),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid-search decision tree hyperparameters, then refit the best combination on all blocks.

    The search trains on one random block and validates on another, so only the refit scans the full store. Ties in
    validation accuracy go to the simplest tree. The best combination is marked ``chosen``, and its ``final_accuracy``
    is measured on ``test_df``.
    """
    spark = store.spark
    (train_block, n_train), (val_block, _) = sample_usable_blocks(
        store, shape, 2, seed
    ).items()
    param_grid = list(
        product(sorted(set(max_depths)), sorted(set(min_leaves), reverse=True))
    )
    with training_set(
        store.records([train_block]), shape, n_train, store.row_key
    ) as examples:
        trees = run_concurrently(
            spark, examples.fit, [decision_tree(*params, seed) for params in param_grid]
        )
    val_scores = dict(zip(param_grid, score(trees, store.records([val_block]))))
    best_params = max(param_grid, key=lambda params: val_scores[params].n_correct)
    (test_score,) = score(
        [
            fit(
                decision_tree(*best_params, seed),
                store.records(),
                shape,
                key=store.row_key,
            )
        ],
        test_df,
    )
    final_accuracies = {best_params: test_score.accuracy}
    results = [
        (
            *params,
            train_block,
            val_block,
            val_score.accuracy,
            params == best_params,
            final_accuracies.get(params),
        )
        for params, val_score in val_scores.items()
    ]
    schema = """max_depth int, min_leaf int, train_block int, check_block int, check_accuracy double,
                chosen boolean, final_accuracy double"""
    return create_local_dataframe(spark, results, schema)
