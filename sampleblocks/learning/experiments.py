"""Experiments that compare the accuracy and fit time of training on blocks with training on the full dataset.

Input records must have a ``block_no`` column. When they come from a block store, fitting on a subset of blocks reads
only the files of those blocks.

To keep fit times comparable, every input is read, converted and cached before timing starts, every estimator gets an
untimed warm-up run on the smallest input, and timed fits run sequentially.
"""

from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import (
    collect_bounded_summary,
    require_positive,
    create_local_dataframe,
)
from sampleblocks.cluster import run_concurrently
from sampleblocks.functions.draws import (
    DEFAULT_SEED,
    FILE_POSITION,
    Key,
    sample_blocks,
    shuffle_blocks,
)
from sampleblocks.functions.records import RecordShape
from sampleblocks.learning.classifiers import (
    Classifier,
    TrainingSet,
    confusion,
    score,
    training_set,
)
from sampleblocks.operators.blocks import assign_splits
from sampleblocks.sources.blocks import Blocks

Preparation = AbstractContextManager[TrainingSet]


@dataclass(frozen=True)
class Holdout:
    """A train/test split of the records, with usable row counts per block and per label."""

    records: DataFrame
    shape: RecordShape
    key: Key
    block_sizes: Mapping[str, Counter]
    label_sizes: Counter

    @classmethod
    def of(
        cls, records: DataFrame, shape: RecordShape, key: Key, seed: int
    ) -> "Holdout":
        """Create a 90/10 train/test split and count its usable records in a single scan."""
        records = assign_splits(records, key=key, seed=seed)
        counts = (
            records.filter(shape.is_usable())
            .groupBy("split", "block_no", "label")
            .count()
        )
        block_sizes = {"train": Counter(), "test": Counter()}
        label_sizes = Counter()
        for split, block, label, n_rows in collect_bounded_summary(counts):
            block_sizes[split][block] += n_rows
            label_sizes[label] += n_rows
        if not block_sizes["train"]:
            raise ValueError(
                f"no training row has {shape.width} finite features and a label in {shape.classes}"
            )
        return cls(records, shape, key, block_sizes, label_sizes)

    @property
    def test(self) -> DataFrame:
        """The held-out records of all blocks."""
        return self.records.filter("split = 'test'")

    def sizes(self, include_test: bool = False) -> Counter:
        """Return training row counts for non-empty blocks, counting test rows too if ``include_test`` is set."""
        return (
            self.block_sizes["train"] + self.block_sizes["test"]
            if include_test
            else self.block_sizes["train"]
        )

    def prepare(
        self,
        blocks: list[int] | None = None,
        include_test: bool = False,
        estimators: Iterable[Estimator] = (),
    ) -> Preparation:
        """Prepare a training set from ``blocks`` (default: all), adding their test rows if ``include_test`` is set."""
        train_df, sizes = (
            self.records if include_test else self.records.filter("split = 'train'")
        ), self.sizes(include_test)
        if blocks is not None:
            train_df, sizes = train_df.filter(F.col("block_no").isin(blocks)), Counter(
                {block: sizes[block] for block in blocks}
            )
        return training_set(
            train_df, self.shape, sizes.total(), self.key, estimators=estimators
        )


def sample_usable_blocks(
    store: Blocks, shape: RecordShape, n_blocks: int, seed: int
) -> dict[int, int]:
    """Sample uniformly from the blocks that have usable rows, and return the usable row count of each.

    Blocks are read in random order, stopping as soon as ``n_blocks`` have been found.
    """
    sampled_sizes = {}
    for block in shuffle_blocks(store.blocks(), seed):
        if n_usable := store.records([block]).filter(shape.is_usable()).count():
            sampled_sizes[block] = n_usable
        if len(sampled_sizes) == n_blocks:
            return sampled_sizes
    raise ValueError(
        f"{n_blocks} blocks with usable rows are needed, and {store.path} has {len(sampled_sizes)}"
    )


def _timed_fits(
    estimators: Mapping[str, Estimator], inputs: Mapping[Hashable, Preparation]
) -> dict[tuple[str, Hashable], Classifier]:
    """Fit every estimator on every input.

    Inputs must be ordered smallest first. Each estimator's fits are returned largest first.
    """
    fits = {}
    for name, preparation in inputs.items():
        with preparation as examples:
            if not fits:
                run_concurrently(
                    examples.rows.sparkSession, examples.fit, estimators.values()
                )
            fits |= {
                (algorithm, name): examples.fit(estimator)
                for algorithm, estimator in estimators.items()
            }
    return {trial: fits[trial] for trial in product(estimators, reversed(inputs))}


def _compare(
    holdout: Holdout,
    estimators: Mapping[str, Estimator],
    block: int,
    block_input: Preparation,
) -> DataFrame:
    full_input = holdout.prepare(estimators=estimators.values())
    fits = _timed_fits(
        estimators, {("block", block): block_input, ("full", None): full_input}
    )
    results = [
        (
            algorithm,
            *trial,
            holdout.label_sizes.total(),
            fitted.n_train,
            *result,
            result.accuracy,
            fitted.fit_seconds,
        )
        for ((algorithm, trial), fitted), result in zip(
            fits.items(), score(list(fits.values()), holdout.test)
        )
    ]
    schema = """algorithm string, trained_on string, block_no int, n_usable bigint, n_train bigint,
                n_test bigint, n_correct bigint, accuracy double, fit_seconds double"""
    return create_local_dataframe(holdout.records.sparkSession, results, schema)


def block_vs_full(
    records: DataFrame,
    shape: RecordShape,
    estimators: Mapping[str, Estimator],
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
    whole_block: bool = True,
) -> DataFrame:
    """Fit each estimator on 90% of the usable rows and on one random block, then evaluate on the held-out 10%.

    By default the entire block is used for training, so about 10% of its rows also appear in the test set. Set
    ``whole_block=False`` to exclude them.
    """
    holdout = Holdout.of(records, shape, key, seed)
    (block,) = sample_blocks(holdout.sizes(whole_block), 1, seed)
    return _compare(
        holdout,
        estimators,
        block,
        holdout.prepare([block], whole_block, estimators.values()),
    )


def block_vs_table(
    store: Blocks,
    table: DataFrame,
    shape: RecordShape,
    estimators: Mapping[str, Estimator],
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Like :func:`block_vs_full`, but sample the block from ``store`` and split ``table`` 90/10 by ``key``."""
    [(block, n_usable)] = sample_usable_blocks(store, shape, 1, seed).items()
    holdout = Holdout.of(table.withColumn("block_no", F.lit(0)), shape, key, seed)
    block_input = training_set(
        store.records([block]),
        shape,
        n_usable,
        store.row_key,
        estimators=estimators.values(),
    )
    return _compare(holdout, estimators, block, block_input)


def confusion_matrices(
    records: DataFrame,
    shape: RecordShape,
    estimator: Estimator,
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return test set confusion matrices for models fitted on all training rows and on one block's training rows."""
    spark = records.sparkSession
    holdout = Holdout.of(records, shape, key, seed)
    blocks = {"full": None, "block": sample_blocks(holdout.sizes(), 1, seed)}

    def compute_matrix(trained_on: str) -> list[tuple]:
        with holdout.prepare(blocks[trained_on], estimators=[estimator]) as examples:
            counts = confusion(examples.fit(estimator), holdout.test)
        return [
            (
                trained_on,
                label,
                prediction,
                counts[label, prediction],
                holdout.label_sizes[label],
                examples.n_rows,
            )
            for label, prediction in product(shape.classes, repeat=2)
        ]

    cells = chain.from_iterable(run_concurrently(spark, compute_matrix, blocks))
    schema = "trained_on string, label double, prediction double, n_rows bigint, label_rows bigint, n_train bigint"
    return create_local_dataframe(spark, cells, schema)


def fit_time_by_blocks(
    records: DataFrame,
    shape: RecordShape,
    estimators: Mapping[str, Estimator],
    block_counts: Sequence[int] = (1, 10),
    key: Key = FILE_POSITION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the fit time, test accuracy and ``speedup`` of training on random subsets of blocks and on all blocks."""
    require_positive(block_counts=min(block_counts))
    holdout = Holdout.of(records, shape, key, seed)
    total_blocks = len(holdout.sizes())
    prepare = partial(holdout.prepare, estimators=estimators.values())
    inputs = {
        n: prepare(sample_blocks(holdout.sizes(), n, seed))
        for n in sorted(block_counts)
        if n < total_blocks
    }
    fits = _timed_fits(estimators, inputs | {total_blocks: prepare()})
    results = []
    for ((algorithm, n_blocks), fitted), result in zip(
        fits.items(), score(list(fits.values()), holdout.test)
    ):
        speedup = fits[algorithm, total_blocks].fit_seconds / fitted.fit_seconds
        results.append(
            (
                algorithm,
                n_blocks,
                fitted.n_train,
                result.n_test,
                result.accuracy,
                fitted.fit_seconds,
                speedup,
            )
        )
    schema = """algorithm string, n_blocks int, n_train bigint, n_test bigint, accuracy double,
                fit_seconds double, speedup double"""
    return create_local_dataframe(records.sparkSession, results, schema)
