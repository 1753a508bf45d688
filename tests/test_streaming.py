"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone

import numpy as np
import pytest

from sampleblocks.functions.lines import LabelFirst
from sampleblocks.functions.records import RecordShape
from sampleblocks.operators.blocks import assign_blocks
from sampleblocks.operators.distribution import count_values_by_block, with_total_counts
from sampleblocks.plans.cut import cut_batches
from sampleblocks.plans.maintain import append_batch_folder, compact_store
from sampleblocks.sources.store import CHECKPOINT_DIR
from sampleblocks.streaming import ingest, monitors
from sampleblocks.streaming.feeds import (
    BatchFileStream,
    read_line_stream,
    read_parquet_stream,
)
from sampleblocks.streaming.totals import read_totals
from tests.helpers import (
    assert_same_rows,
    assert_uniform_distribution,
    block_files,
    make_noisy_dataset,
    collect_rows,
    read_parquet_column,
    write_lines,
    write_parquet,
)

SCHEMA = "row_id bigint, label double, features array<double>"
SHAPE = RecordShape(4)


def write_input_batch(input_dir, batch_no, n_rows=300):
    features, labels = make_noisy_dataset(n_rows, seed=batch_no)
    ids = range(1000 * batch_no, 1000 * batch_no + n_rows)
    write_parquet(
        input_dir / f"{batch_no}.parquet",
        row_id=ids,
        label=labels,
        features=features.tolist(),
    )


def delete_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = target / CHECKPOINT_DIR / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        file.unlink()


def test_streamed_store_matches_batch_block_assignment(spark, tmp_path):
    source = tmp_path / "in"
    target = tmp_path / "store"

    def run_stream():
        return ingest.grow_store(
            read_parquet_stream(spark, str(source), SCHEMA, 1),
            str(target),
            3,
            ["row_id"],
        )

    write_input_batch(source, 0)
    run_stream()
    delete_last_commit(target)
    write_input_batch(source, 1)
    store = run_stream()

    expected_df = assign_blocks(
        spark.read.parquet(str(source)), 3, ["row_id"]
    ).selectExpr("*", "row_id div 1000")
    assert_same_rows(store.read(with_arrival=True), expected_df)
    assert_same_rows(compact_store(store, f"{tmp_path}/compact").read(), expected_df)


def test_backlog_in_single_micro_batch_preserves_input_batch_order(spark, tmp_path):
    source = tmp_path / "in é"
    target = tmp_path / "store"
    for batch_no in (2, 0, 1):
        write_input_batch(source, batch_no)
    write_lines(source / "SUCCESS.flag", ["done"])
    ingest.ingest_parquet_batches(BatchFileStream(spark, str(source)), str(target), 3)
    delete_last_commit(target)
    write_input_batch(source, 3)
    (source / "3.parquet").rename(source / "3 +%20[é].parquet")

    store = ingest.ingest_parquet_batches(
        BatchFileStream(spark, str(source)), str(target), 3
    )

    actual_df = store.read(with_arrival=True)
    assert (
        actual_df.filter(
            "batch_no != row_id div 1000 OR arrival_no != batch_no div 3"
        ).count()
        == 0
    )
    expected_df = cut_batches(spark, str(source), f"{tmp_path}/at-once", 3).read()
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)
    for files in [
        *block_files(store).values(),
        *block_files(compact_store(store, f"{tmp_path}/compact")).values(),
    ]:
        assert read_parquet_column(files, "batch_no") == sorted(
            read_parquet_column(files, "batch_no")
        )


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path):
    source = tmp_path / "in"
    target = tmp_path / "store"

    def wait_for_commit(arrival_no):
        deadline = time.monotonic() + 120
        while not (target / CHECKPOINT_DIR / "commits" / str(arrival_no)).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    write_input_batch(source, 0)
    write_input_batch(tmp_path, 1)
    os.utime(tmp_path / "1.parquet", (0, 0))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ingest.grow_store,
            read_parquet_stream(spark, str(source), SCHEMA),
            str(target),
            3,
            poll_seconds=1,
        )
        try:
            wait_for_commit(0)
            (tmp_path / "1.parquet").rename(source / "1.parquet")
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()

    assert future.result().read().count() == 600


def test_stream_managed_store_allows_monitoring_but_rejects_manual_appends(
    spark, tmp_path
):
    source = tmp_path / "in"
    for batch_no in range(2):
        write_input_batch(source, batch_no)
        store = ingest.grow_store(
            read_parquet_stream(spark, str(source), SCHEMA), f"{tmp_path}/store", 3
        )
        stream_df = read_parquet_stream(
            spark, store.path, store.read(with_arrival=True).schema
        )
        counts_df = monitors.watch_distribution(stream_df, f"{tmp_path}/counts")

    assert_same_rows(counts_df, with_total_counts(count_values_by_block(store.read())))
    with pytest.raises(ValueError, match="belongs to a stream"):
        append_batch_folder(store, str(source))


def test_duplicate_lines_are_distributed_over_blocks_within_and_across_micro_batches(
    spark, tmp_path
):
    source = tmp_path / "in"
    target = tmp_path / "store"
    for name in "ab":
        write_lines(
            source / name, ["same"] * 400 + [f"line {i}" for i in range(100)] + [""]
        )
        store = ingest.ingest_text_batches(
            BatchFileStream(spark, str(source)), str(target), 4
        )
        delete_last_commit(target)

    rows = collect_rows(store.read(with_arrival=True))

    assert len(rows) == 1002
    assert_uniform_distribution(
        [2 * block + arrival_no for block, line, arrival_no in rows if line == "same"],
        8,
    )
    assert (
        len({(block, line) for block, line, _ in rows if line.startswith("line")}) > 150
    )


def test_ingest_recovers_from_failure_between_records_and_quarantine_writes(
    spark, tmp_path, monkeypatch
):
    source, target = tmp_path / "in", tmp_path / "out"
    write_lines(source / "a.csv", ["-1,2", "oops", "-1,2"])
    original_append_once = ingest.append_once

    def fail_on_quarantine(df, table_path, arrival_no):
        if table_path.endswith("quarantine"):
            raise OSError("made-up outage")
        original_append_once(df, table_path, arrival_no)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(ingest, "append_once", fail_on_quarantine)
        ingest.ingest_lines(
            read_line_stream(spark, str(source)), str(target), LabelFirst(1)
        )
    records_df, quarantine_df = ingest.ingest_lines(
        read_line_stream(spark, str(source)), str(target), LabelFirst(1)
    )

    assert_same_rows(records_df, [(0.0, [2.0], 0)] * 2)
    assert_same_rows(quarantine_df.select("line"), [("oops",)])
    with pytest.raises(FileExistsError, match="was started with"):
        ingest.ingest_lines(
            read_line_stream(spark, str(source)), str(target), LabelFirst(2)
        )


def test_daily_counts_include_late_rows_without_double_counting_replays(
    spark, tmp_path
):
    source = tmp_path / "in"
    target = tmp_path / "days"

    def write_event(filename, year, label):
        write_parquet(
            source / filename,
            recorded_at=[datetime(year, 3, 1, 23, tzinfo=timezone.utc)],
            label=[label],
        )

    def run_stream():
        stream_df = read_parquet_stream(
            spark, str(source), "recorded_at timestamp, label double", 1
        )
        return monitors.monitor_daily_labels(stream_df, str(target))

    write_event("first", 2020, 0.0)
    run_stream()
    delete_last_commit(target)
    for filename, year, label in [
        ("a", 2025, 1.0),
        ("b", 2025, 1.0),
        ("c", 2025, 5.0),
        ("late", 2020, 1.0),
    ]:
        write_event(filename, year, label)
    os.utime(source / "late", (0, 0))

    assert_same_rows(
        run_stream(), [(date(2020, 3, 1), 2, 1, 1, 0), (date(2025, 3, 1), 3, 0, 2, 1)]
    )
    micro_batch_ranges = [
        tuple(map(int, path.name.split("-")[1:]))
        for path in sorted(target.glob("increments-*"))
    ]
    assert micro_batch_ranges == [(0, 0), (0, 1), (0, 3), (2, 2), (4, 4)]


def test_block_means_match_numpy_and_preserve_existing_state_files(spark, tmp_path):
    source = tmp_path / "in"
    target = tmp_path / "means"

    def run_stream():
        return monitors.watch_block_means(
            read_parquet_stream(spark, str(source), SCHEMA, 1),
            str(target),
            4,
            3,
            ["row_id"],
        )

    write_input_batch(source, 0)
    write_input_batch(source, 1)
    run_stream()
    state_mtimes = {
        file: file.stat().st_mtime_ns for file in target.glob("increments-*/part-*")
    }
    delete_last_commit(target)
    write_input_batch(source, 2, n_rows=50)
    means_df = run_stream().select(
        "block_no", "feature_no", "n_rows", "mean", "total_rows", "total_mean"
    )

    rows = assign_blocks(spark.read.parquet(str(source)), 3, ["row_id"]).collect()
    all_features = np.array([row.features for row in rows])
    features_by_block = [
        all_features[[row.block_no == block for row in rows]] for block in range(3)
    ]
    feature_columns = [
        (block, i, features[:, i])
        for block, features in enumerate(features_by_block)
        for i in range(4)
    ]
    assert_same_rows(
        means_df,
        [
            (block, i, len(values), values.mean(), 650, all_features[:, i].mean())
            for block, i, values in feature_columns
        ],
    )
    assert_same_rows(
        read_totals(spark, str(target)).select("n_rows"), means_df.select("n_rows")
    )
    assert all(file.stat().st_mtime_ns == mtime for file, mtime in state_mtimes.items())
    assert (
        sum(
            read_parquet_column(
                set(target.glob("increments-*/part-*")) - set(state_mtimes), "n_rows"
            )
        )
        == 4 * 50
    )


def test_empty_stream_returns_empty_blocks_and_rejects_block_count_change(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    stream_df = read_parquet_stream(spark, f"{tmp_path}/in", SCHEMA)
    means_df = monitors.watch_block_means(
        stream_df, f"{tmp_path}/means", width=1, n_blocks=2
    )
    assert_same_rows(
        means_df.select("block_no", "n_rows", "mean"), [(0, 0, None), (1, 0, None)]
    )
    with pytest.raises(FileExistsError, match="was started with"):
        monitors.watch_block_means(stream_df, f"{tmp_path}/means", width=1, n_blocks=3)


def test_stream_rejects_target_containing_unrelated_data(spark, tmp_path):
    write_input_batch(tmp_path / "in", 0)
    with pytest.raises(FileExistsError):
        monitors.watch_block_means(
            read_parquet_stream(spark, f"{tmp_path}/in", SCHEMA), f"{tmp_path}/in", 4, 2
        )
