"""Test individual classifiers and the experiments that use them."""

import numpy as np
import pytest

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.functions.records import RecordShape
from sampleblocks.learning import classifiers, experiments, inspection, selection
from sampleblocks.learning.classifiers import Classifier, decision_tree, fit, score
from sampleblocks.sources.store import BlockStore
from tests.helpers import (
    RECORDS_SCHEMA,
    assert_same_rows,
    make_noisy_dataset,
    fit_reference_logistic,
    make_records_df,
    collect_rows,
)

SHAPE = RecordShape(4)


@pytest.fixture(scope="module")
def train(spark):
    return make_records_df(spark, *make_noisy_dataset(1500), n_blocks=3)


@pytest.fixture(scope="module")
def held_out(spark):
    return make_records_df(spark, *make_noisy_dataset(500, seed=1))


def test_default_classifiers_reach_expected_held_out_accuracy(train, held_out):
    models = [
        fit(estimator, train, SHAPE)
        for estimator in classifiers.default_estimators().values()
    ]

    assert [classifier.n_train for classifier in models] == [1500] * 3
    assert all(
        result.n_test == 500 and 0.85 < result.accuracy < 0.96
        for result in score(models, held_out)
    )


def test_fit_requires_only_one_valid_row(spark, held_out):
    single_row_df = create_local_dataframe(
        spark, [(0, 0, 0, 0.0, [1.0] * 4)], RECORDS_SCHEMA
    )
    for estimator in classifiers.default_estimators().values():
        predictions_df = (
            fit(estimator, single_row_df, SHAPE)
            .predict(held_out)
            .select("prediction")
            .distinct()
        )
        assert_same_rows(predictions_df, [(0.0,), (None,)])
    with pytest.raises(ValueError, match="no record"):
        fit(decision_tree(), single_row_df, RecordShape(5))


def test_reloaded_classifier_predicts_same_labels_and_skips_incomplete_rows(
    spark, train, tmp_path
):
    records_df = train.selectExpr("row_id", "label * 8 - 1 AS label", "features")
    classifier = fit(decision_tree(3), records_df, RecordShape(4, (-1, 7)))
    classifier.save(spark, f"{tmp_path}/model")

    scored_df = Classifier.load(spark, f"{tmp_path}/model").predict(records_df)

    assert_same_rows(scored_df, classifier.predict(records_df))
    assert all(
        (row.prediction is None) == (row.row_id >= 1500) for row in scored_df.collect()
    )
    n_scored, n_correct, accuracy = classifiers.with_accuracy(
        classifiers.count_correct(scored_df)
    ).first()
    assert (n_scored, n_correct) == (
        1500,
        classifiers.correct_predictions(scored_df).count(),
    )
    assert accuracy > 0.8


def test_keyed_forest_fit_is_independent_of_input_partitioning(train):
    def fit_and_describe(df, n_partitions=None):
        classifier = fit(
            classifiers.random_forest(3),
            df,
            SHAPE,
            key=["row_id"],
            n_partitions=n_partitions,
        )
        return classifier.model.toDebugString.partition("\n")[2]

    assert (
        fit_and_describe(train.coalesce(1))
        == fit_and_describe(train.repartition(7))
        != fit_and_describe(train, n_partitions=5)
    )
    assert [
        classifiers.choose_num_partitions(n_rows)
        for n_rows in (1, 64_000, 10**8, 10**10)
    ] == [1, 8, 317, 10_000]


def test_partition_count_is_reduced_only_for_large_trees(spark):
    def get_partition_counts(*estimators):
        return [
            classifiers.choose_num_partitions(n_rows, estimators)
            for n_rows in (1, 64_000, 7 * 10**6, 10**8, 10**10)
        ]

    assert get_partition_counts(*classifiers.default_estimators().values()) == [
        1,
        8,
        84,
        317,
        10_000,
    ]
    assert (
        get_partition_counts(decision_tree(0))
        == get_partition_counts(decision_tree(15, 10**6))
        == [1, 8, 84, 317, 10_000]
    )
    assert get_partition_counts(decision_tree(5), decision_tree(15, 1)) == [
        1,
        8,
        8,
        100,
        10_000,
    ]
    assert get_partition_counts(classifiers.random_forest(20, 10)) == [
        1,
        8,
        12,
        100,
        10_000,
    ]


def test_training_set_is_cached_in_small_batches_without_changing_session_config(
    spark, train
):
    with classifiers.training_set(train, SHAPE, n_partitions=1) as training_set:
        cache = (
            spark._jsparkSession.sharedState()
            .cacheManager()
            .lookupCachedData(training_set.rows._jdf)
            .get()
        )

        assert (
            cache.cachedRepresentation().cacheBuilder().cachedColumnBuffers().count()
            == 2
        )
        assert spark.conf.get("spark.sql.inMemoryColumnarStorage.batchSize") == "10000"


def test_timed_fits_are_warmed_up_and_do_not_read_source_files(train, tmp_path):
    store = BlockStore.create(train, f"{tmp_path}/store", 3)
    train_counts = []

    class SourceHidingEstimator:
        def fit(self, df):
            (tmp_path / "store").rename(tmp_path / "out of reach")
            try:
                train_counts.append(df.count())
                return decision_tree(2).fit(df)
            finally:
                (tmp_path / "out of reach").rename(tmp_path / "store")

    full_result, block_result = experiments.block_vs_full(
        store.records(), SHAPE, {"tree": SourceHidingEstimator()}
    ).collect()

    assert train_counts == [
        block_result.n_train,
        block_result.n_train,
        full_result.n_train,
    ]


def test_accuracy_is_null_for_empty_input(spark):
    empty_df = create_local_dataframe(spark, [], "label double, prediction double")
    assert collect_rows(
        classifiers.with_accuracy(classifiers.count_correct(empty_df))
    ) == [(0, 0, None)]


def test_odds_ratios_match_reference_logistic_regression(spark):
    matrix, labels = make_noisy_dataset(400)
    matrix[:, 3] = 0.1
    intercept, weights, _ = fit_reference_logistic(matrix, labels)

    result = sorted(
        inspection.odds_ratios(make_records_df(spark, matrix, labels), SHAPE).collect()
    )

    assert [row.odds_ratio for row in result] == pytest.approx(
        np.exp([intercept, *weights]), rel=1e-6
    )


def test_tree_inspection_reports_leaf_sizes_and_feature_importances(spark, train):
    tree = fit(decision_tree(3, 50), train, SHAPE)
    leaf_sizes = [
        node.n_rows
        for node in inspection.tree_nodes(spark, tree).collect()
        if node.left_node is None
    ]
    importances = dict(collect_rows(inspection.feature_importances(spark, tree)))

    assert (sum(leaf_sizes), min(leaf_sizes) >= 50, len(leaf_sizes) <= 8) == (
        1500,
        True,
        True,
    )
    assert importances[0] + importances[1] == pytest.approx(1)


@pytest.mark.parametrize("whole_block", [True, False])
def test_block_and_full_fits_share_one_test_set(train, whole_block):
    estimators = {"tree": decision_tree(4)}
    full_result, block_result = experiments.block_vs_full(
        train, SHAPE, estimators, ["row_id"], whole_block=whole_block
    ).collect()

    assert (
        full_result.block_no,
        full_result.n_train + full_result.n_test,
        full_result.n_usable,
    ) == (None, 1500, 1500)
    assert 110 < block_result.n_test == full_result.n_test < 190
    assert (
        block_result.n_train == 500 if whole_block else 420 < block_result.n_train < 480
    )
    assert min(full_result.accuracy, block_result.accuracy) > 0.78
    assert min(full_result.fit_seconds, block_result.fit_seconds) > 0


def test_single_fold_cross_validation_has_no_training_rows(held_out):
    assert collect_rows(selection.cross_validate(held_out, SHAPE, decision_tree())) == [
        (0, 0, 500, None)
    ]


def test_tuning_selects_simplest_tree_on_accuracy_tie(spark, tmp_path):
    labels = np.arange(400.0) // 200
    records_df = make_records_df(spark, np.tile(labels[:, None], 4), labels, n_blocks=2)
    store = BlockStore.create(records_df, f"{tmp_path}/store", 2)

    result = selection.tune_tree(
        store, records_df, SHAPE, max_depths=[2, 1], min_leaves=[1, 5]
    ).collect()

    assert {row.check_accuracy for row in result} == {1.0}
    assert [
        (row.max_depth, row.min_leaf, row.final_accuracy)
        for row in result
        if row.chosen
    ] == [(1, 5, 1.0)]


def test_tuning_selects_best_hyperparameters_using_two_blocks(
    spark, tmp_path, monkeypatch
):
    """The positive class requires three splits and is too rare for a large minimum leaf size."""
    matrix = np.random.default_rng(0).integers(0, 2, (1600, 4)).astype(float)
    records_df = make_records_df(spark, matrix, matrix[:, :3].prod(axis=1), n_blocks=4)
    store = BlockStore.create(records_df, f"{tmp_path}/store", 4)
    read_calls = []
    original_read = BlockStore.read
    monkeypatch.setattr(
        BlockStore,
        "read",
        lambda self, blocks: read_calls.append(blocks) or original_read(self, blocks),
    )

    result = selection.tune_tree(
        store, records_df, SHAPE, max_depths=[1, 3], min_leaves=[5, 150]
    ).collect()

    (best,) = (row for row in result if row.chosen)
    assert (
        best.max_depth,
        best.min_leaf,
        best.check_accuracy,
        best.final_accuracy,
    ) == (3, 5, 1.0, 1.0)
    assert all(
        row.check_accuracy < 0.93 and row.final_accuracy is None
        for row in result
        if not row.chosen
    )
    assert ({block for (block,) in read_calls[:-1]}, read_calls[-1]) == (
        {best.train_block, best.check_block},
        None,
    )


def test_deep_tree_trains_on_all_rows_with_fewer_partitions(
    spark, tmp_path, monkeypatch
):
    """Low-cardinality features make the tree independent of the rows sampled to compute split thresholds."""
    records_df = spark.range(120_000).selectExpr(
        "id AS row_id",
        "int(id % 13) AS block_no",
        "double(id % 3 = 0 AND id % 5 < 3) AS label",
        "array(double(id % 2), id % 3, id % 5, id % 7) AS features",
    )
    store = BlockStore.create(records_df, f"{tmp_path}/store", 13)
    deep_tree = decision_tree(15, 1)
    expected = fit(
        deep_tree, records_df, SHAPE, n_partitions=11
    ).model.toDebugString.partition("\n")[2]
    fit_calls = []
    original_fit = classifiers.TrainingSet.fit

    def fit_spy(training_set, estimator):
        tree = original_fit(training_set, estimator)
        tree_structure = tree.model.toDebugString.partition("\n")[2]
        fit_calls.append(
            (
                training_set.rows.count(),
                training_set.rows.rdd.getNumPartitions(),
                tree_structure,
            )
        )
        return tree

    monkeypatch.setattr(classifiers.TrainingSet, "fit", fit_spy)

    (tuning_result,) = selection.tune_tree(
        store, records_df, SHAPE, max_depths=[15], min_leaves=[1]
    ).collect()
    assert (fit_calls[-1], tuning_result.final_accuracy) == (
        (120_000, 8, expected),
        1.0,
    )

    full_result, _ = experiments.block_vs_full(
        records_df, SHAPE, {"tree": deep_tree}, ["row_id"]
    ).collect()
    assert fit_calls[-1] == (120_000 - full_result.n_test, 8, expected)
