"""Tests for distances, covariances and estimates, checked against NumPy reference implementations."""

import numpy as np
import pytest

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.operators import cdf, coverage, estimates, moments
from sampleblocks.plans.progressive import estimate_means_progressively
from sampleblocks.sources.blocks import BlockSample
from sampleblocks.sources.store import BlockStore
from tests.helpers import (
    RECORDS_SCHEMA,
    assert_same_rows,
    block_files,
    make_records_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def matrix():
    """Return four feature columns: drifting, skewed (one value in about half the rows), three-valued and constant."""
    rng = np.random.default_rng(3)
    skewed = np.where(rng.random(600) < 0.5, 0.25, rng.normal(size=600))
    return np.column_stack(
        [
            np.sort(rng.normal(size=600)),
            skewed,
            rng.choice([-0.0, 0.0, 1.0], 600),
            np.full(600, 0.1),
        ]
    )


def compute_reference_ks_statistic(sample, population):
    return float(
        max(abs(np.mean(sample <= x) - np.mean(population <= x)) for x in population)
    )


@pytest.mark.parametrize("rows_per_range", [10**6, 45])
def test_cdf_gaps_are_exact_regardless_of_range_partitioning(
    spark, matrix, rows_per_range
):
    records_df = make_records_df(spark, matrix, np.zeros(600), n_blocks=5, n_batches=3)
    groups = {("block", block): matrix[block::5] for block in range(5)}
    groups |= {("batch", batch): rows for batch, rows in enumerate(np.split(matrix, 3))}

    assert_same_rows(
        cdf.cdf_gaps(
            records_df, 4, {"block": "block_no", "batch": "batch_no"}, rows_per_range
        ),
        [
            (
                *key,
                n,
                len(rows),
                compute_reference_ks_statistic(rows[:, n], matrix[:, n]),
            )
            for key, rows in groups.items()
            for n in range(4)
        ],
    )


@pytest.mark.parametrize("rows_per_range", [10**6, 45])
def test_error_curve_is_exact_and_ends_at_zero(spark, matrix, rows_per_range):
    records_df = make_records_df(spark, matrix, np.zeros(600), n_blocks=5).filter(
        "row_id < 600"
    )
    values = matrix[:, 1]
    samples = [values[np.arange(600) % 5 < n_blocks] for n_blocks in range(1, 6)]

    curve = sorted(collect_rows(cdf.error_curve(records_df, 1, rows_per_range)))

    assert_same_rows(
        curve,
        [
            (
                n,
                len(sample),
                sample.mean(),
                values.mean(),
                compute_reference_ks_statistic(sample, values),
            )
            for n, sample in enumerate(samples, 1)
        ],
    )
    assert curve[-1][-1] == 0


def test_error_curve_finds_cdf_gaps_within_high_cardinality_ranges(spark):
    values = np.random.default_rng(5).normal(size=20_000)
    blocks = (np.arange(20_000) % 7)[np.argsort(values)]
    expected_gaps = [
        np.abs(np.cumsum((blocks < n) / np.sum(blocks < n) - 1 / 20_000)).max()
        for n in range(1, 8)
    ]

    curve_df = cdf.error_curve(
        make_records_df(spark, values[:, None], np.zeros(20_000), 7).filter(
            "row_id < 20000"
        )
    )

    assert [row.cdf_gap for row in sorted(curve_df.collect())] == pytest.approx(
        expected_gaps, abs=1e-10
    )


def test_only_skewed_values_are_split_across_tasks(spark, matrix):
    features_df = create_local_dataframe(
        spark, [[row] for row in matrix], "features array<double>"
    )
    (_, unskewed_task_counts), (boundaries, task_counts), *_ = (
        cdf._compute_range_boundaries(features_df, 4, 600, 20)
    )

    assert set(unskewed_task_counts) == set(task_counts[boundaries != 0.25]) == {1}
    assert 9 <= task_counts[boundaries == 0.25][0] <= 11


def test_joint_distance_is_scale_invariant_and_handles_singular_covariance(
    spark, matrix
):
    collinear = np.column_stack([matrix, matrix[:, 0] - matrix[:, 1]])
    precision = np.linalg.pinv(np.cov(collinear.T), 1e-10)
    offsets = [
        collinear[block::5].mean(axis=0) - collinear.mean(axis=0) for block in range(5)
    ]
    rescaled = collinear * [1e-7, 1e6, 1, 1, 1] + [0, 0, 1e5, 0, 0]

    result = sorted(
        collect_rows(
            moments.joint_distance(
                make_records_df(spark, rescaled, np.zeros(600), 5), 5
            )
        )
    )

    assert [row[:2] for row in result] == [(block, 120) for block in range(5)]
    assert [row[2] for row in result] == pytest.approx(
        [120 * d @ precision @ d for d in offsets], rel=1e-6
    )


def test_correlations_are_numerically_stable_with_large_offset(spark, matrix):
    sample = BlockSample(make_records_df(spark, matrix + 1e7, np.zeros(600)), [0], 1)
    result = {
        row[:2]: row.estimate
        for row in estimates.feature_correlations(sample, 4).collect()
    }

    assert result[0, 1] == pytest.approx(
        np.corrcoef(matrix[:, 0], matrix[:, 1])[0, 1], abs=1e-8
    )
    assert result[0, 3] is None


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    values = np.random.default_rng(4).exponential(size=(30_000, 1))
    sample = BlockSample(make_records_df(spark, values, np.zeros(len(values))), [0], 1)

    result = estimates.feature_quantiles(sample, 1).collect()

    assert sorted(row.percent for row in result) == list(estimates.PERCENTILES)
    for row in result:
        assert row.estimate in values
        assert np.mean(values <= row.estimate) == pytest.approx(
            row.percent / 100, abs=0.001
        )


def test_class_counts_floor_values_to_bin_lower_bounds(spark):
    rows = [
        (0, 3, 0, 1.0, [value]) for value in (-1e-20, -100.0, -0.0, 99.9, 2.0**80 * 100)
    ]
    counts_df = estimates.class_counts(
        BlockSample(create_local_dataframe(spark, rows, RECORDS_SCHEMA), [7, 3], 5)
    )
    assert_same_rows(
        counts_df.drop("label"),
        [(-100.0, "3,7", 2, 5.0), (0.0, "3,7", 2, 5.0), (2.0**80 * 100, "3,7", 1, 2.5)],
    )


def test_empty_input_returns_empty_results_or_nulls(spark):
    empty_df = create_local_dataframe(spark, [], RECORDS_SCHEMA)
    sample = BlockSample(empty_df, [], 0)

    assert_same_rows(
        estimates.feature_means(sample, 2), [(n, "", 0, None, None) for n in range(2)]
    )
    assert_same_rows(
        estimates.feature_quantiles(sample, 1, [50]), [(0, 50, "", 0, None)]
    )
    assert_same_rows(estimates.feature_correlations(sample, 2), [(0, 1, "", 0, None)])
    assert_same_rows(
        coverage.run_randomness_tests(empty_df),
        [(test, 0, 0.0, 0) for test in ("size", "batch", "label")],
    )
    assert_same_rows(coverage.summarise_blocks(empty_df, 1), [(0, 0, 0, None, None)])
    assert not collect_rows(coverage.compute_batch_coverage(empty_df))
    assert not collect_rows(cdf.cdf_gaps(empty_df, 2, {"block": "block_no"}))
    assert not collect_rows(cdf.error_curve(empty_df))
    assert not collect_rows(moments.joint_distance(empty_df, 2))


def test_progressive_means_stop_reading_after_convergence(spark, matrix, tmp_path):
    store = BlockStore.create(
        make_records_df(spark, matrix, np.zeros(600), 6), f"{tmp_path}/store", 6
    )
    block_files(store)[5][0].write_bytes(b"made-up damage")

    result = sorted(
        estimate_means_progressively(store, 4, precision=0.5, step=2).collect()
    )

    assert [(row.n_blocks, row.n_rows, row.converged) for row in result] == [
        (2, 200, True)
    ] * 4
    assert [row.estimate for row in result] == pytest.approx(
        matrix[np.arange(600) % 6 < 2].mean(axis=0)
    )
