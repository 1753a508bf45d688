"""Tests for model and estimate queries on the standard tables, using row counts, NumPy and held-out accuracy."""

import numpy as np
import pytest

from sampleblocks.functions.draws import sample_blocks
from sampleblocks.queries import diagnostics, estimates, experiments, models, sql
from sampleblocks.queries.conversion import LABEL_FIRST_RECORDS_SQL
from tests.helpers import fit_reference_logistic, run_sql


def usable(data_dir, table, columns):
    return run_sql(
        data_dir,
        f"SELECT {columns} FROM {table} WHERE label IN (0, 1) AND {sql.is_complete(28)}",
    )[1]


@pytest.fixture(scope="module")
def stored(data_dir):
    return [
        np.array(column)
        for column in zip(
            *usable(data_dir, "collision_blocks", "block_no, label, features")
        )
    ]


@pytest.fixture(scope="module")
def arrived(data_dir):
    return [
        np.array(column)
        for column in zip(
            *usable(data_dir, "collision_batches", "row_id, label, features")
        )
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.decision_tree_predictions,
        models.random_forest_predictions,
        models.block_ensemble_vote,
    ],
)
def test_accuracy_on_new_records_is_in_expected_range(spark, data_dir, arrived, query):
    predictions = {
        row.row_id: row.prediction for row in query(spark, data_dir).collect()
    }
    row_ids, labels, _ = arrived
    assert 0.75 < np.mean([predictions[row_id] for row_id in row_ids] == labels) < 0.9


def test_logistic_probabilities_match_reference_model(spark, data_dir, stored, arrived):
    rows = {
        row.row_id: row
        for row in models.logistic_regression_predictions(spark, data_dir).collect()
    }
    margins = fit_reference_logistic(stored[2], stored[1])[2](arrived[2])

    assert [rows[row_id].probability for row_id in arrived[0]] == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-6
    )
    assert all(
        row.prediction == (row.probability and row.probability > 0.5)
        for row in rows.values()
    )


def test_block_odds_ratios_are_pooled_by_geometric_mean(spark, data_dir, stored):
    blocks, labels, features = stored
    rows = sorted(models.block_logistic_weights(spark, data_dir).collect())
    weights = np.log([row.odds_ratio for row in rows]).reshape(-1, 28)
    block_mask = blocks == blocks.min()

    assert len(weights) == len(set(blocks))
    assert weights[0] == pytest.approx(
        fit_reference_logistic(features[block_mask], labels[block_mask])[1], abs=1e-7
    )
    assert [row.pooled_odds_ratio for row in rows[:28]] == pytest.approx(
        np.exp(weights.mean(axis=0))
    )


def test_worst_block_model_outperforms_worst_batch_model(
    spark, data_dir, stored, arrived
):
    rows = experiments.block_vs_batch_accuracy(spark, data_dir).collect()
    block_rows, batch_rows = (
        [row for row in rows if row.kind == kind] for kind in ("block", "batch")
    )

    assert (
        sum(row.n_train for row in block_rows)
        == sum(row.n_train for row in batch_rows)
        == len(stored[0])
    )
    assert {row.n_test for row in rows} == {len(arrived[0])}
    assert (
        min(row.accuracy for row in block_rows)
        > min(row.accuracy for row in batch_rows) + 0.1
    )


@pytest.mark.parametrize(
    ("query", "least_accuracy"),
    [
        (experiments.decision_tree_block_vs_full, 0.72),
        (experiments.random_forest_block_vs_full, 0.75),
        (experiments.logistic_regression_block_vs_full, 0.75),
    ],
)
def test_block_model_trains_on_entire_block(
    spark, data_dir, stored, query, least_accuracy
):
    full, block = query(spark, data_dir).collect()

    assert full.n_usable == full.n_train + full.n_test == len(stored[0])
    assert block.n_train == np.sum(stored[0] == block.block_no)
    assert block.n_test == full.n_test == pytest.approx(full.n_usable / 10, rel=0.15)
    assert least_accuracy < full.accuracy == full.n_correct / full.n_test < 0.9
    assert 0.5 < block.accuracy < full.accuracy


def test_held_out_rows_are_excluded_from_block_training(spark, data_dir):
    full, block = experiments.held_out_block_vs_full(spark, data_dir).collect()
    block_filter = f"block_no = {block.block_no} AND label BETWEEN 1 AND 7 AND {sql.is_complete(54)}"
    [(n_in_block,)] = run_sql(
        data_dir, f"SELECT count(*) FROM terrain_blocks WHERE {block_filter}"
    )[1]

    assert 0.84 < block.n_train / n_in_block < 0.96
    assert 0.55 < block.accuracy < full.accuracy < 0.95
    assert min(block.fit_seconds, full.fit_seconds) > 0


def test_stored_block_models_are_compared_with_separate_table_models(
    spark, data_dir, stored, arrived
):
    rows = experiments.block_vs_separate_table(spark, data_dir).collect()

    assert len({(row.algorithm, row.trained_on) for row in rows}) == 6
    for full, block in zip(rows[::2], rows[1::2]):
        assert (full.block_no, full.n_usable, full.n_train + block.n_test) == (
            None,
            len(arrived[0]),
            len(arrived[0]),
        )
        assert block.n_train == np.sum(stored[0] == rows[1].block_no)
        assert 0.5 < block.accuracy < full.accuracy and 0.72 < full.accuracy < 0.9


def test_csv_pipeline_compares_models_on_all_valid_records(spark, data_dir):
    rows = experiments.csv_to_model_comparison(spark, data_dir).collect()
    n_usable = len(usable(data_dir, f"({LABEL_FIRST_RECORDS_SQL})", "label"))
    full_rows, block_rows = (
        [row for row in rows if row.trained_on == kind] for kind in ("full", "block")
    )

    assert (
        len({row.algorithm for row in full_rows})
        == len({row.algorithm for row in block_rows})
        == 3
    )
    assert all(
        row.n_usable == row.n_train + row.n_test == n_usable
        and 0.62 < row.accuracy < 0.92
        for row in full_rows
    )
    assert all(0 < row.n_train < n_usable / 30 for row in block_rows)


def test_training_time_is_measured_on_one_ten_and_all_blocks(spark, data_dir, stored):
    rows = sorted(experiments.training_time_scaling(spark, data_dir).collect())

    assert [row.n_blocks for row in rows] == [1, 10, len(set(stored[0]))] * 3
    for one_block, ten_blocks, full in zip(rows[::3], rows[1::3], rows[2::3]):
        assert (
            5 * one_block.n_train
            < ten_blocks.n_train
            < full.n_train
            == len(stored[0]) - one_block.n_test
        )
        assert (ten_blocks.speedup, full.speedup) == (
            full.fit_seconds / ten_blocks.fit_seconds,
            1,
        )
        assert one_block.accuracy < full.accuracy < 0.9


def test_tuning_selects_hyperparameters_with_best_validation_accuracy(spark, data_dir):
    rows = experiments.tune_on_blocks(spark, data_dir).collect()
    best = max(rows, key=lambda row: (row.check_accuracy, -row.max_depth, row.min_leaf))

    assert {row[:2] for row in rows} == {
        (depth, min_leaf) for depth in (5, 10, 15) for min_leaf in (1, 10, 100)
    }
    assert [row for row in rows if row.chosen or row.final_accuracy] == [best]
    assert best.train_block != best.check_block and 0.7 < best.final_accuracy < 0.9
    assert best.check_accuracy > min(row.check_accuracy for row in rows)


def test_progressive_ensemble_stops_when_accuracy_plateaus(
    spark, data_dir, stored, arrived
):
    rows = models.progressive_ensemble(spark, data_dir).collect()
    train_sizes = np.cumsum(np.unique(stored[0], return_counts=True)[1])
    *gains, last_gain = np.diff([row.accuracy for row in rows])

    assert [row[:4] for row in rows] == [
        (n, 5 * n, train_sizes[5 * n - 1], len(arrived[0]))
        for n in range(1, len(rows) + 1)
    ]
    assert last_gain < 0.001 <= min(gains, default=1)
    assert 0.7 < rows[-1].accuracy < 0.9


def test_correct_predictions_and_per_label_accuracy_match_single_block_model(
    spark, data_dir, stored, arrived
):
    blocks, labels, features = stored
    block_mask = blocks == sample_blocks(set(blocks.tolist()), 1)[0]
    margins = fit_reference_logistic(features[block_mask], labels[block_mask])[2](
        arrived[2]
    )
    correct_rows = models.correctly_predicted(spark, data_dir).collect()

    mismatched_ids = {row.row_id for row in correct_rows} ^ set(
        arrived[0][(margins > 0) == arrived[1]]
    )
    assert mismatched_ids <= set(arrived[0][np.abs(margins) < 1e-3])
    counts = [
        (
            label,
            np.sum(arrived[1] == label),
            sum(row.label == label for row in correct_rows),
        )
        for label in (0, 1)
    ]
    assert sorted(models.accuracy_by_label(spark, data_dir).collect()) == [
        (*row, row[2] / row[1]) for row in counts
    ]


def test_decision_tree_nodes_are_consistent_with_training_data(spark, data_dir, stored):
    nodes = {
        node.node_no: node
        for node in models.decision_tree_nodes(spark, data_dir).collect()
    }
    queue = [(0, 0, np.arange(len(stored[0])))]
    for node_no, depth, indices in queue:
        node = nodes[node_no]
        assert node.n_rows == len(indices) >= 10 and depth <= 10
        assert np.mean(stored[1][indices] == node.prediction) >= 0.5
        if node.left_node is not None:
            is_left = stored[2][indices, node.feature_no] <= node.threshold
            queue += [
                (node.left_node, depth + 1, indices[is_left]),
                (node.right_node, depth + 1, indices[~is_left]),
            ]
    assert len(queue) == len(nodes) > 100


def test_top_random_forest_feature_correlates_with_label(spark, data_dir, stored):
    importances = [
        row.importance
        for row in sorted(models.random_forest_importances(spark, data_dir).collect())
    ]
    abs_correlations = [
        abs(np.corrcoef(values.argsort().argsort(), stored[1])[0, 1])
        for values in stored[2].T
    ]

    assert len(importances) == 28 and sum(importances) == pytest.approx(1)
    assert np.argmax(importances) in np.argsort(abs_correlations)[-3:]


def test_odds_ratios_match_reference_model(spark, data_dir, stored):
    intercept, weights, _ = fit_reference_logistic(stored[2], stored[1])
    odds_ratios = [
        row.odds_ratio
        for row in sorted(models.logistic_weights(spark, data_dir).collect())
    ]
    assert odds_ratios == pytest.approx(np.exp([intercept, *weights]), rel=1e-5)


def load_complete_records(data_dir, table, group_col):
    rows = run_sql(
        data_dir,
        f"SELECT {group_col}, features FROM {table} WHERE {sql.is_complete(28)}",
    )[1]
    return [np.array(column) for column in zip(*rows)]


def test_estimated_quantiles_have_expected_ranks_in_sampled_blocks(spark, data_dir):
    blocks, features = load_complete_records(data_dir, "collision_blocks", "block_no")
    rows = estimates.estimate_quantiles(spark, data_dir).collect()
    sampled_features = features[
        np.isin(blocks, [int(block) for block in rows[0].blocks.split(",")])
    ]

    assert len(rows) == 28 * 7 and {row.n_rows for row in rows} == {
        len(sampled_features)
    }
    for row in rows:
        values = sampled_features[:, row.feature_no]
        assert (
            np.mean(values < row.estimate) - 0.003
            <= row.percent / 100
            <= np.mean(values <= row.estimate) + 0.003
        )


def test_joint_distances_match_numpy(spark, data_dir):
    blocks, features = load_complete_records(data_dir, "collision_blocks", "block_no")
    precision = np.linalg.inv(np.cov(features.T))
    rows = diagnostics.block_joint_distance(spark, data_dir).collect()

    assert {row[0] for row in rows} == set(blocks)
    for block, n_rows, distance in rows:
        offset = features[blocks == block].mean(axis=0) - features.mean(axis=0)
        assert (n_rows, distance) == (
            np.sum(blocks == block),
            pytest.approx(n_rows * offset @ precision @ offset),
        )


def test_all_classifiers_learn_seven_classes_from_one_block(spark, data_dir):
    rows = experiments.multiclass_block_vs_full(spark, data_dir).collect()
    assert len({(row.algorithm, row.trained_on) for row in rows}) == 6
    assert len({(row.block_no, row.n_train, row.n_test) for row in rows}) == 2
    assert all(0.6 < row.accuracy < 0.95 for row in rows)


def test_confusion_matrices_use_same_test_set(spark, data_dir):
    rows = sorted(experiments.multiclass_confusion(spark, data_dir).collect())
    block_matrix, full_matrix = np.reshape([row.n_rows for row in rows], (2, 7, 7))

    assert list(block_matrix.sum(axis=1)) == list(full_matrix.sum(axis=1))
    assert full_matrix.sum() == pytest.approx(
        sum(row.label_rows for row in rows[:49:7]) / 10, rel=0.2
    )
    assert (
        0.6
        < block_matrix.trace() / block_matrix.sum()
        < full_matrix.trace() / full_matrix.sum()
        < 0.95
    )


def test_accuracy_improves_with_more_blocks(spark, data_dir, stored):
    rows = experiments.learning_curve_by_blocks(spark, data_dir).collect()
    train_sizes = np.cumsum(np.unique(stored[0], return_counts=True)[1])

    assert [row.n_blocks for row in rows] == [1, 2, 4, 8, 16, 32, 64, len(train_sizes)]
    assert all(row.n_train == train_sizes[row.n_blocks - 1] for row in rows)
    assert rows[-1].accuracy > max(rows[0].accuracy, 0.75)


def test_cross_validation_tests_every_row_once(spark, data_dir):
    rows = experiments.block_cross_validation(spark, data_dir).collect()
    assert [row.fold_no for row in rows] == [0, 1, 2, 3]
    assert {row.n_train + row.n_test for row in rows} == {
        sum(row.n_test for row in rows)
    }
    assert all(0.7 < row.accuracy < 0.95 for row in rows)
