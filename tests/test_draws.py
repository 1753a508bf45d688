"""Tests for random assignment of rows to blocks and splits."""

from collections import Counter

import pytest

from sampleblocks.cluster import materialise
from sampleblocks.functions.draws import sample_blocks
from sampleblocks.operators.blocks import (
    assign_blocks,
    assign_splits,
    merge_blocks,
    split_blocks,
)
from tests.helpers import assert_uniform_distribution, get_physical_plan, collect_rows


def test_blocks_are_uniform_and_independent_of_position(spark):
    blocks = [
        block
        for _, block in sorted(
            collect_rows(assign_blocks(spark.range(40_000), 10, ["id"]))
        )
    ]

    assert_uniform_distribution(blocks, 10)
    assert_uniform_distribution(blocks[::10], 10)
    assert_uniform_distribution(
        [10 * block + next_block for block, next_block in zip(blocks, blocks[1:])], 100
    )


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    def collect_assignments(df, seed):
        return sorted(collect_rows(assign_blocks(df, 7, ["id"], seed)))

    assert collect_assignments(spark.range(500), 1) == collect_assignments(
        spark.range(500).repartition(13), 1
    )
    assert collect_assignments(spark.range(500), 1) != collect_assignments(
        spark.range(500), 2
    )


def test_materialised_duplicate_rows_get_uniform_stable_assignments(spark):
    df = assign_blocks(
        materialise(spark.range(2000).repartition(5).selectExpr("'same'")), 4
    )
    assert_uniform_distribution([row.block_no for row in df.collect()], 4)
    assert collect_rows(df) == collect_rows(df)


def test_assignment_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        assign_splits(assign_blocks(spark.range(9), 3, ["id"]), key=["id"])
    )


def test_split_proportions_match_weights_in_every_block(spark):
    df = assign_blocks(spark.range(40_000), 10, ["id"])
    split_rows = collect_rows(
        assign_splits(df, {"fit": 7, "never": 0, "check": 2, "test": 1}, ["id"])
    )

    fractions = {
        name: count / len(split_rows)
        for name, count in Counter(name for *_, name in split_rows).items()
    }
    assert fractions == pytest.approx({"fit": 0.7, "check": 0.2, "test": 0.1}, abs=0.01)
    assert_uniform_distribution(
        [block for _, block, name in split_rows if name == "test"], 10
    )


def test_splitting_twice_with_same_seed_fills_every_block(spark):
    df = assign_blocks(spark.range(16_000), 2, ["id"]).selectExpr(
        "*", "block_no AS first"
    )
    split_rows = split_blocks(split_blocks(df, 2, 4, ["id"]), 8, 4, ["id"]).collect()

    assert_uniform_distribution([row.block_no for row in split_rows], 32)
    assert all(row.block_no // 16 == row.first for row in split_rows)


def test_blocks_are_sampled_uniformly_without_replacement():
    samples = [sample_blocks(range(12), 4, seed) for seed in range(3000)]

    assert all(len(set(sample)) == 4 for sample in samples)
    assert_uniform_distribution([block for sample in samples for block in sample], 12)
    assert sample_blocks([9, 3, 3, 5], 2) == sample_blocks([3, 5, 9], 2)
    assert sorted(sample_blocks([9, 3], 4)) == [3, 9]


@pytest.mark.parametrize(
    "call",
    [
        lambda df: assign_blocks(df, 0, ["id"]),
        lambda df: assign_blocks(df, 3, "id"),
        lambda df: assign_blocks(df, 3, []),
        lambda df: merge_blocks(df, 0),
        lambda df: split_blocks(df, 3, 0, ["id"]),
        lambda df: assign_splits(df, {"a": 2, "b": -1}, ["id"]),
        lambda df: assign_splits(df, {}, ["id"]),
        lambda df: sample_blocks(range(3), 0),
    ],
)
def test_invalid_arguments_are_rejected(spark, call):
    with pytest.raises(ValueError):
        call(spark.range(3))
