"""Tests for report files and resumable pipelines."""

import pytest
from pyspark.errors import PySparkException

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.functions.lines import LabelFirst, LabelLast
from sampleblocks.operators.distribution import build_frequency_table
from sampleblocks.plans import chains, reports
from sampleblocks.sources.store import BlockStore
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    lines_in,
    collect_rows,
    write_lines,
    write_parquet,
)


def test_frequency_table_groups_before_truncating_by_default(spark):
    values = [1.2, 1.2, 1.7, -0.5, 0.0, -0.0, NAN, INF, -4e9, None]
    records_df = create_local_dataframe(
        spark,
        [([9.0, value],) for value in values] + [([],), (None,)],
        "features array<double>",
    )
    clamped_rows = [(2**31 - 1, 1), (-(2**31), 1)]

    assert_same_rows(
        build_frequency_table(records_df, 1),
        [(1, 2), (1, 1), (0, 1), (0, 2), (0, 1), *clamped_rows],
    )
    assert_same_rows(
        build_frequency_table(records_df, 1, bin_first=True),
        [(1, 3), (0, 4), *clamped_rows],
    )


def test_total_report_is_single_headerless_file(spark, tmp_path):
    write_parquet(
        tmp_path / "records.parquet", label=[0.0] * 3, features=[[2.5], [2.5], [7.0]]
    )
    args = spark, f"{tmp_path}/records.parquet", f"{tmp_path}/report"

    reports.report_total_distribution(*args)

    (file,) = (tmp_path / "report").glob("part-*")
    assert sorted(lines_in(file)) == ["2,2", "7,1"]
    with pytest.raises(FileExistsError):
        reports.report_total_distribution(*args)


def test_sampled_block_reports_are_named_by_block_number(spark, tmp_path):
    records_df = spark.range(18).selectExpr(
        "int(id % 6) AS block_no", "0D AS label", "array(id % 6 * 10D) AS features"
    )
    store = BlockStore.create(records_df, f"{tmp_path}/store", 6)

    counts = collect_rows(
        reports.report_block_distributions(store, f"{tmp_path}/report", n_drawn=2)
    )

    lines_by_file = {
        file.name: lines_in(file) for file in (tmp_path / "report").glob("block-*")
    }
    assert len(counts) == 2
    assert lines_by_file == {
        f"block-{block}.csv": [f"{block * 10},3"] for block, _, _ in counts
    }


def test_support_report_has_one_line_per_candidate(spark, tmp_path):
    write_lines(
        tmp_path / "baskets.txt", ["1,2,3", "1,2,2", "2,3", "4", "1,2,3", "1;2"]
    )
    candidates_df = create_local_dataframe(
        spark, [([1, 2],), ([3, 1],), ([1, 4],), ([],)], "item_list array<int>"
    )
    source_path = f"{tmp_path}/baskets.txt"

    reports.report_itemset_support(spark, source_path, candidates_df, f"{tmp_path}/out")

    assert sorted(lines_in(tmp_path / "out/support")) == [
        "{1,2}: 3",
        "{1,4}: 0",
        "{3,1}: 2",
        "{}: 5",
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("line"), [("1;2",)]
    )
    with pytest.raises(PySparkException, match="bad line: 1;2"):
        reports.report_itemset_support(
            spark, source_path, candidates_df, f"{tmp_path}/strict", strict=True
        )


def test_interrupted_pipeline_resumes_at_incomplete_stage(spark, tmp_path, monkeypatch):
    write_lines(tmp_path / "raw.csv", [f"1,{i}" for i in range(60)] + ["label,x"])
    args = spark, f"{tmp_path}/raw.csv", f"{tmp_path}/chain", LabelFirst(1)

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(chains, "cut_batches", raise_interrupt)
        chains.lines_to_blocks(*args, 3)
    monkeypatch.setattr(chains, "convert_lines", raise_interrupt)
    store = chains.lines_to_blocks(*args, 3)

    assert sorted(row.features[0] for row in store.read().collect()) == list(range(60))
    assert_same_rows(
        store.read().groupBy("batch_no").count(), [(0, 20), (1, 20), (2, 20)]
    )
    with pytest.raises(FileExistsError, match="was started with"):
        chains.lines_to_blocks(*args, 4)


def test_distribution_pipeline_reports_match_returned_rows(spark, tmp_path):
    write_lines(
        tmp_path / "raw.txt", [f"{i % 3}.5,1" for i in range(90)] + ["NaN,1", "7"]
    )

    result = chains.lines_to_distribution_reports(
        spark, f"{tmp_path}/raw.txt", f"{tmp_path}/chain", LabelLast(), 3, n_drawn=2
    ).collect()

    assert sorted(lines_in(tmp_path / "chain/distribution/total")) == [
        "0.5,30",
        "1.5,30",
        "2.5,30",
    ]
    assert (
        sorted((row.draw_no, row.total_count) for row in result)
        == [(1, 30)] * 3 + [(2, 30)] * 3
    )
    for row in result:
        report_lines = lines_in(
            tmp_path / f"chain/distribution/drawn/block-{row.block_no}.csv"
        )
        assert f"{row.value},{row.block_count}" in report_lines


def test_pipeline_without_valid_lines_creates_empty_store(spark, tmp_path):
    write_lines(tmp_path / "raw.csv", ["label,x"])
    store = chains.lines_to_blocks(
        spark, f"{tmp_path}/raw.csv", f"{tmp_path}/chain", LabelFirst(1), 3
    )
    assert store.read().count() == 0
