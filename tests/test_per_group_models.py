"""One model per block, fitted in a task or on the cluster, and ensembles of them."""

import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from sampleblocks.functions.records import RecordShape
from sampleblocks.kernels import cdf, covariance, logistic, models, trees
from sampleblocks.learning import block_trees, ensembles
from sampleblocks.learning.classifiers import decision_tree, fit
from sampleblocks.learning.per_group import fit_per_group, iter_model_batches
from sampleblocks.plans import progressive
from sampleblocks.sources.store import BlockStore
from tests.helpers import (
    assert_same_rows,
    block_files,
    make_noisy_dataset,
    fit_reference_logistic,
    make_records_df,
)

SHAPE = RecordShape(4)


def get_decision_path(tree, row):
    path = [0]
    while tree["left"][path[-1]] != path[-1]:
        node = path[-1]
        path.append(
            tree[
                (
                    "left"
                    if row[tree["feature"][node]] <= tree["threshold"][node]
                    else "right"
                )
            ][node]
        )
    return path


def predict_with_tree(tree, features):
    return np.array(
        [tree["class_no"][get_decision_path(tree, row)[-1]] for row in features]
    )


def test_kernels_unpickle_without_package_installed():
    pickled_kernels = cloudpickle.dumps([cdf, covariance, logistic, models, trees])
    load_script = "import pickle, sys; sys.modules['sampleblocks'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_kernels,
        check=True,
        timeout=120,
    )


def test_flattened_tree_predictions_match_original_model(spark):
    features, labels = make_noisy_dataset(900)
    shape = RecordShape(4, (0, 1, 2))
    records_df = make_records_df(spark, features * 1e-7, labels + (features[:, 2] > 50))
    model = fit(decision_tree(12, 1), records_df.filter("row_id < 500"), shape)

    expected = [
        row.prediction
        for row in sorted(model.predict(records_df.filter("row_id < 900")).collect())
    ]
    assert (
        list(trees.predict(block_trees.flatten_tree(model), features * 1e-7))
        == expected
    )


@pytest.mark.parametrize(
    "max_task_values", [10**6, 4 * 150, 0], ids=["in tasks", "mixed", "on the cluster"]
)
def test_task_local_and_distributed_logistic_models_match_reference(
    spark, max_task_values
):
    features, labels = make_noisy_dataset(500)
    features[:, 2] = 0.1
    records_df = make_records_df(spark, features, labels).selectExpr(
        "int(row_id >= 100) AS block_no", "label", "features"
    )

    fitted_models = sorted(
        fit_per_group(records_df, SHAPE, max_task_values=max_task_values).collect()
    )

    assert [(model.block_no, model.n_train) for model in fitted_models] == [
        (0, 100),
        (1, 400),
    ]
    for model, block_slice in zip(fitted_models, [slice(100), slice(100, 500)]):
        _, weights, margin_fn = fit_reference_logistic(
            features[block_slice], labels[block_slice]
        )
        assert model.weights == pytest.approx(weights, abs=1e-6)
        assert features @ model.coefficients + model.intercept == pytest.approx(
            margin_fn(features), abs=1e-5
        )


@pytest.mark.parametrize(
    "max_task_values", [10**6, 0], ids=["in tasks", "on the cluster"]
)
def test_both_training_modes_handle_groups_with_single_class_or_no_valid_rows(
    spark, max_task_values
):
    records_df = make_records_df(spark, np.eye(4), [0.0, 1.0, None, 0.0], n_blocks=3)
    models_df = fit_per_group(records_df, SHAPE, max_task_values=max_task_values)
    assert_same_rows(
        models_df.select("block_no", "n_train", "intercept"),
        [(0, 2, -np.inf), (1, 1, np.inf)],
    )


def test_logistic_solver_converges_after_overshooting():
    features = np.append(np.zeros(999), 1.0)[:, None]
    labels = np.append(np.zeros(999), 1.0)
    model = logistic.fit_logistic(features, labels, 0.001)

    residuals = (
        1 / (1 + np.exp(-(features @ model["coefficients"] + model["intercept"])))
        - labels
    )
    gradient = (
        residuals @ (features - features.mean()) / features.std(ddof=1) / 1000
        + 0.001 * model["weights"]
    )
    assert [residuals.mean(), *gradient] == pytest.approx([0, 0], abs=1e-9)


def test_models_are_yielded_in_batches(spark):
    models_df = fit_per_group(
        make_records_df(spark, *make_noisy_dataset(90), n_blocks=3), SHAPE
    )
    batches = [
        [model["block_no"] for model in batch]
        for batch in iter_model_batches(models_df, 2)
    ]
    assert [len(batch) for batch in batches] == [2, 1]
    assert sorted(sum(batches, [])) == [0, 1, 2]


def test_fits_one_tree_per_block_with_valid_rows(spark, tmp_path):
    labels = [None if i % 6 == 5 else float(i % 2) for i in range(60)]
    store = BlockStore.create(
        make_records_df(spark, make_noisy_dataset(60)[0], labels, n_blocks=6),
        f"{tmp_path}/store",
        6,
    )
    fitted_trees = block_trees.fit_block_trees(
        store, store.blocks(), SHAPE, decision_tree()
    )
    assert [(tree["n_train"], list(tree["class_no"])) for tree in fitted_trees] == [
        (10, [block % 2]) for block in range(5)
    ]


def test_votes_accumulate_across_tree_batches(spark, tmp_path):
    train_df = make_records_df(spark, *make_noisy_dataset(1800)).selectExpr(
        "int(least(row_id div 400, 2)) AS block_no", "label", "features"
    )
    features, labels = make_noisy_dataset(400, seed=1)
    store = BlockStore.create(train_df, f"{tmp_path}/store", 3)
    fitted_trees = block_trees.fit_block_trees(store, range(3), SHAPE, decision_tree())
    tree_predictions = [predict_with_tree(tree, features) for tree in fitted_trees]

    votes_df = block_trees.vote(
        make_records_df(spark, features, labels),
        SHAPE,
        [fitted_trees[:2], fitted_trees[2:]],
    )

    assert [tree["n_train"] for tree in fitted_trees] == [400, 400, 1000]
    assert all(np.mean(predictions == labels) > 0.8 for predictions in tree_predictions)
    assert_same_rows(
        votes_df.select("row_id", "n_models", "votes", "prediction"),
        [
            (i, 3, [3 - n_positive, n_positive], float(n_positive > 1))
            for i, n_positive in enumerate(sum(tree_predictions))
        ],
    )


def test_tied_vote_predicts_lower_label(spark, tmp_path):
    records_df = make_records_df(spark, np.ones((2, 4)), [1.0, 0.0], n_blocks=2)
    votes_df = block_trees.block_tree_vote(
        BlockStore.create(records_df, f"{tmp_path}/store", 2), records_df, SHAPE
    )
    assert_same_rows(votes_df.select("votes", "prediction"), [([1, 1], 0.0)] * 2)


def test_single_class_group_model_always_predicts_that_class(spark):
    features, labels = make_noisy_dataset(300)
    features = features[np.argsort(labels)]
    labels = np.sort(labels)
    records_df = make_records_df(spark, features, labels, n_batches=3)
    margins = fit_reference_logistic(features[100:200], labels[100:200])[2](features)
    accuracies = [1 - labels.mean(), np.mean((margins > 0) == labels), labels.mean()]

    assert_same_rows(
        ensembles.accuracy_per_unit(
            records_df, records_df, SHAPE, {"batch": "batch_no"}
        ),
        [
            ("batch", batch, 100, 300, accuracy)
            for batch, accuracy in enumerate(accuracies)
        ],
    )
    empty_test_accuracy_df = ensembles.accuracy_per_unit(
        records_df, records_df.limit(0), SHAPE, {"block": "block_no"}
    )
    assert_same_rows(empty_test_accuracy_df, [("block", 0, 300, 0, None)])


def test_progressive_ensemble_skips_unlabelled_blocks_and_stops_early(
    spark, tmp_path, monkeypatch
):
    records_df = make_records_df(spark, *make_noisy_dataset(1400), n_blocks=7)
    partially_labelled_df = records_df.selectExpr(
        "block_no", "if(block_no = 1, NULL, label) AS label", "features"
    )
    store = BlockStore.create(partially_labelled_df, f"{tmp_path}/store", 7)
    block_files(store)[5][0].write_bytes(b"made-up damage")
    features, labels = make_noisy_dataset(300, seed=1)
    applied_trees = []

    def spy_add_votes(votes_df, shape, tree_batch):
        applied_trees.extend(tree_batch)
        return block_trees.add_votes(votes_df, shape, tree_batch)

    monkeypatch.setattr(progressive, "add_votes", spy_add_votes)
    test_df = make_records_df(spark, features, labels)
    history = progressive.fit_progressive_ensemble(
        store, test_df, SHAPE, min_gain=0.2, step=2
    ).collect()

    assert [tuple(row)[:4] for row in history] == [(1, 2, 400, 300), (2, 4, 800, 300)]
    assert len(applied_trees) == 4
    assert (
        history[-1].accuracy
        == np.mean(
            (sum(predict_with_tree(tree, features) for tree in applied_trees) > 2)
            == labels
        )
        > 0.8
    )
