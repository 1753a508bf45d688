"""Tests for randomised queries: rows must be preserved and proportions must be within sampling error."""

import math
from collections import Counter

import pytest

from sampleblocks.queries import (
    conversion,
    cutting,
    distributions,
    estimates,
    itemsets,
    maintenance,
    sampling,
)
from tests.helpers import assert_same_rows, assert_uniform_distribution, run_sql

LISTED_LINES_SQL = """
    SELECT batch_no, line FROM text_lines JOIN (
        SELECT file_path, row_number() OVER (ORDER BY file_path) - 1 AS batch_no
        FROM file_listing WHERE folder = 'text_lines' AND NOT contains(file_path, 'SUCCESS')) USING (file_path)"""
APPENDED_STORE_SQL = """
    SELECT batch_no, row_id, false AS is_new, label, features FROM collision_blocks
    UNION ALL
    SELECT dense_rank() OVER (ORDER BY file_path) + (SELECT max(batch_no) FROM collision_blocks),
           row_id, true, label, features
    FROM collision_batches"""
BACKLOG_SQL = """
    SELECT row_id, file_path, dense_rank() OVER (ORDER BY file_path) - 1 AS batch_no,
           batch_no // (count(DISTINCT file_path) OVER () // 3 + 2) AS arrival_no, label, features
    FROM collision_batches"""


def assert_rows_match_sql(rows, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert_same_rows([tuple(row[name] for name in columns) for row in rows], expected)


def test_block_assignment_without_key_is_uniform_and_preserves_rows(spark, data_dir):
    rows = cutting.table_to_blocks(spark, data_dir).collect()
    assert Counter(row[1:] for row in rows) == Counter(
        run_sql(data_dir, "SELECT * FROM lineitem")[1]
    )
    assert_uniform_distribution(
        [row.block_no for row in rows if row.l_returnflag == "R"], 100
    )


def test_append_adds_new_batches_and_preserves_existing_rows(spark, odd_dir):
    rows = maintenance.append_batches_to_blocks(spark, odd_dir).collect()
    assert_rows_match_sql(rows, odd_dir, APPENDED_STORE_SQL)
    assert_rows_match_sql(
        [row for row in rows if not row.is_new],
        odd_dir,
        "SELECT * FROM collision_blocks",
    )
    assert_uniform_distribution([row.block_no for row in rows if row.is_new], 100)


def test_split_blocks_subdivides_each_parent_block(spark, odd_dir):
    rows = maintenance.split_blocks(spark, odd_dir).collect()
    assert_rows_match_sql(
        rows, odd_dir, "SELECT * EXCLUDE (features) FROM terrain_blocks"
    )
    assert_uniform_distribution(
        [row.new_block_no - 4 * row.block_no for row in rows], 4
    )


def test_rebalance_distributes_rows_evenly_across_files(spark, odd_dir):
    rows = cutting.rebalance_files(spark, odd_dir).collect()
    rows_per_file = Counter(row.file_no for row in rows)
    assert_rows_match_sql(
        rows, odd_dir, "SELECT row_id, label, features FROM collision_batches"
    )
    assert (set(rows_per_file), set(rows_per_file.values())) == (
        set(range(100)),
        {3, 4},
    )


def test_train_test_split_holds_out_ten_percent(spark, data_dir):
    rows = sampling.train_test_split(spark, data_dir).collect()
    assert_rows_match_sql(
        rows, data_dir, "SELECT row_id, block_no, label FROM collision_blocks"
    )
    expected = {"train": 0.9 * len(rows), "test": 0.1 * len(rows)}
    assert Counter(row.split for row in rows) == pytest.approx(expected, abs=100)


def test_sampled_blocks_contain_expected_fraction_of_text_records(spark, data_dir):
    rows = distributions.text_to_distribution_reports(spark, data_dir).collect()
    totals_sql = f"""SELECT features[1] AS value, count(*) AS total_count
                 FROM ({conversion.LABEL_LAST_RECORDS_SQL}) WHERE isfinite(value) GROUP BY 1"""

    assert (
        len({(row.draw_no, row.block_no) for row in rows})
        == len({row.block_no for row in rows})
        == 4
    )
    for draw_no in range(1, 5):
        block_rows = [row for row in rows if row.draw_no == draw_no]
        assert_rows_match_sql(block_rows, data_dir, totals_sql)
        assert sum(row.block_count for row in block_rows) == pytest.approx(
            sum(r.total_count for r in block_rows) / 12, rel=0.3
        )


def test_value_count_estimates_are_within_sampling_error(spark, data_dir):
    rows = estimates.event_value_block_distribution(spark, data_dir).collect()
    assert_rows_match_sql(
        rows,
        data_dir,
        "SELECT trunc(value)::BIGINT AS data, count(*) AS total_count FROM events GROUP BY 1",
    )
    for row in rows:
        assert row.estimate == 2.5 * row.sample_count
        assert row.sample_count == pytest.approx(
            0.4 * row.total_count, abs=2.5 * math.sqrt(row.total_count)
        )


def test_grouped_total_estimates_are_within_sampling_error(spark, data_dir):
    rows = estimates.estimate_grouped_totals(spark, data_dir).collect()
    totals_sql = """SELECT l_returnflag, l_linestatus, count(*) AS total_rows, sum(l_extendedprice) AS total_price
               FROM lineitem GROUP BY ALL"""
    assert_rows_match_sql(rows, data_dir, totals_sql)
    for row in rows:
        assert (row.est_rows, row.est_price) == pytest.approx(
            (row.total_rows, row.total_price), rel=0.15
        )


def test_support_estimates_are_within_sampling_error(spark, data_dir):
    rows = itemsets.estimate_itemset_support(spark, data_dir).collect()
    exact_supports = dict(run_sql(data_dir, itemsets.ITEMSET_SUPPORT_SQL)[1])

    assert sorted(row.itemset for row in rows) == sorted(exact_supports)
    assert {row.n_sampled for row in rows} == {
        row.sample_support for row in rows if row.itemset == "{}"
    }
    for row in rows:
        support = exact_supports[row.itemset]
        assert row.estimate == 2.5 * row.sample_support
        assert row.sample_support == pytest.approx(
            0.4 * support, abs=2.5 * math.sqrt(support)
        )


def test_mining_one_block_finds_majority_of_frequent_itemsets(spark, data_dir):
    mined_itemsets = {
        tuple(row) for row in itemsets.block_mined_itemsets(spark, data_dir).collect()
    }
    frequent_itemsets = set(run_sql(data_dir, itemsets.FREQUENT_ITEMSETS_SQL)[1])
    assert mined_itemsets <= frequent_itemsets
    assert len(mined_itemsets) > len(frequent_itemsets) / 2
