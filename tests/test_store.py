"""Tests for the block store and its underlying file operations."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from sampleblocks.bounds import (
    collect_bounded_summary,
    collect_as_array,
    create_local_dataframe,
)
from sampleblocks.cluster import cached, checkpoint_summary, get_shared_dir
from sampleblocks.operators.blocks import assign_blocks
from sampleblocks.sources import filesystem
from sampleblocks.sources.labelled import read_balanced_files, write_balanced_files
from sampleblocks.sources.reports import write_block_reports, write_report
from sampleblocks.sources.store import BlockStore
from sampleblocks.sources.text import read_lines
from tests.helpers import (
    assert_same_rows,
    block_files,
    lines_in,
    read_parquet_column,
    write_lines,
)


@pytest.fixture
def rows(spark):
    """Return rows in blocks 0, 1 and 3 out of five, skewed toward batch 2 of block 3."""
    return spark.range(3000, numPartitions=12).selectExpr(
        "id",
        "int(if(id % 20 < 2, id % 2, 3)) AS block_no",
        "int(if(id % 3 = 0, id % 7, 2)) AS batch_no",
    )


def test_create_writes_one_file_per_block_sorted_by_batch(spark, rows, tmp_path):
    BlockStore.create(rows, f"{tmp_path}/odd name [1]", 5)
    store = BlockStore.open(spark, f"{tmp_path}/odd name [1]")

    assert (store.n_blocks, store.blocks()) == (5, [0, 1, 3])
    assert_same_rows(store.read(), rows)
    for files in block_files(store).values():
        assert len(files) == 1
        assert read_parquet_column(files, "batch_no") == sorted(
            read_parquet_column(files, "batch_no")
        )


def test_files_per_block_splits_blocks_into_sorted_files(spark, rows, tmp_path):
    BlockStore.create(
        rows.filter("id < 1000"), f"{tmp_path}/store", 5, files_per_block=3
    )
    store = BlockStore.open(spark, f"{tmp_path}/store")
    store.append(rows.filter("id >= 1000"))
    files = block_files(store)[3]

    assert [len(paths) for paths in block_files(store).values()] == [6, 6, 6]
    assert max(len(read_parquet_column([file], "id")) for file in files) < 700
    assert all(
        read_parquet_column([file], "batch_no")
        == sorted(read_parquet_column([file], "batch_no"))
        for file in files
    )
    numbered_df = store.read_numbered().filter("block_no = 3").select("row_no", "id")
    assert_same_rows(numbered_df, list(enumerate(read_parquet_column(files, "id"))))
    assert_same_rows(store.read(), rows)


def test_writers_scan_input_once_regardless_of_estimated_size(spark, rows, tmp_path):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    input_df = rows.mapInArrow(count_rows, rows.schema).union(
        spark.range(10**15).selectExpr("id", "0", "0").limit(0)
    )
    store = BlockStore.create(input_df, f"{tmp_path}/store", 5)
    write_balanced_files(input_df, f"{tmp_path}/even", 2)
    write_report(input_df, f"{tmp_path}/report")

    assert n_read.value == 3 * 3000
    assert [len(files) for files in block_files(store).values()] == [1, 1, 1]
    assert [
        len(list((tmp_path / name).glob("part-*"))) for name in ("even", "report")
    ] == [2, 1]


def test_read_prunes_unselected_blocks(rows, tmp_path):
    store = BlockStore.create(rows, f"{tmp_path}/store", 5)
    block_files(store)[3][0].write_bytes(b"made-up damage")

    assert_same_rows(store.read([1, 4, 1]), rows.filter("block_no = 1"))
    assert len(store.read([0, 1]).inputFiles()) == 2
    assert store.read().filter("block_no = 0").count() == 150
    assert store.read([4]).count() == store.read([]).count() == 0
    assert sorted(store.sample(9).blocks) == [0, 1, 3]


def test_append_preserves_existing_files_and_ignores_replays(spark, rows, tmp_path):
    store = BlockStore.create(
        rows.filter("id < 100"), f"{tmp_path}/store", 5, batches={"a": 0}
    )
    original_contents = {
        file: file.read_bytes()
        for files in block_files(store).values()
        for file in files
    }

    store.append(rows.filter("id >= 100"), batches={"b": 1})
    store.append(rows, arrival_no=1)

    assert (store.arrivals(), store.batches()) == ([0, 1], {"a": 0, "b": 1})
    assert_same_rows(spark.read.parquet(store.path).select(rows.columns), rows)
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )


def test_empty_store_preserves_schema(spark, rows, tmp_path):
    BlockStore.create(rows.limit(0), f"{tmp_path}/store", 5)
    sample = BlockStore.open(spark, f"{tmp_path}/store").sample(2)
    assert (sample.blocks, sample.rows.count(), sample.rows.dtypes) == (
        [],
        0,
        rows.dtypes,
    )


def test_store_rejects_invalid_blocks_schemas_and_paths(spark, rows, tmp_path):
    with pytest.raises(ValueError, match="from 0 to 2"):
        BlockStore.create(rows, f"{tmp_path}/store", 3)
    assert not list(tmp_path.iterdir())

    store = BlockStore.open_or_start(rows, f"{tmp_path}/store", 5)
    with pytest.raises(ValueError, match="holds"):
        store.append(rows.drop("id"))
    with pytest.raises(ValueError, match="not 6"):
        BlockStore.open_or_start(rows, store.path, 6)
    with pytest.raises(FileExistsError):
        BlockStore.create(rows, store.path, 5)
    with pytest.raises(FileNotFoundError):
        BlockStore.open(spark, str(tmp_path))


def test_publishing_does_not_overwrite_concurrent_output(spark, tmp_path):
    with pytest.raises(FileExistsError), filesystem.publishing(
        spark, f"{tmp_path}/out"
    ) as staging_dir:
        filesystem.write_json(spark, f"{staging_dir}/ours.json", 1)
        filesystem.write_json(spark, f"{tmp_path}/out/theirs.json", 2)

    assert [path.name for path in tmp_path.rglob("*.json")] == ["theirs.json"]


def test_each_report_is_written_as_single_file(rows, tmp_path):
    write_report(rows.filter("id < 3").select("id", "batch_no"), f"{tmp_path}/short")
    write_block_reports(
        rows.select("block_no", "id"), f"{tmp_path}/blocks", [0, 1, 2, 3]
    )
    reports = [tmp_path / f"blocks/block-{block}.csv" for block in range(4)]

    assert sorted(lines_in(tmp_path / "short")) == ["0,0", "1,2", "2,2"]
    assert [len(lines_in(report)) for report in reports if report.is_file()] == [
        150,
        150,
        0,
        2700,
    ]


def test_balanced_files_have_equal_row_counts_and_matching_file_numbers(
    spark, rows, tmp_path
):
    write_balanced_files(rows, f"{tmp_path}/even", 2)
    ids_by_file = [
        read_parquet_column([file], "id")
        for file in sorted((tmp_path / "even").glob("part-*"))
    ]

    assert [len(ids) for ids in ids_by_file] == [1500, 1500]
    expected = [
        (file_no, row_id) for file_no, ids in enumerate(ids_by_file) for row_id in ids
    ]
    assert_same_rows(
        read_balanced_files(spark, f"{tmp_path}/even").select("file_no", "id"), expected
    )


def test_task_retries_do_not_change_store_contents(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    for name in "ab":
        write_lines(tmp_path / "lines" / name, [f"{name}{i % 50}" for i in range(500)])
    assigned_df = assign_blocks(read_lines(spark, f"{tmp_path}/lines"), 4, ["line_id"])

    store = BlockStore.create(
        assigned_df.mapInArrow(fail_first_attempt, assigned_df.schema),
        f"{tmp_path}/store",
        4,
        "text",
    )

    assert_same_rows(store.read(), assigned_df.select("block_no", "line"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": f"{tmp_path}/"}
    )
    shared_dir = get_shared_dir(session)
    assert shared_dir.startswith(f"file:{tmp_path}/")
    assert get_shared_dir(session) == shared_dir


def test_checkpoint_summary_writes_to_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    assert checkpoint_summary(spark.range(5)).count() == 5
    assert set(shared_dir.iterdir()) > existing_paths


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(123)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_bounded_collect_raises_instead_of_truncating(spark):
    df = create_local_dataframe(spark, [(3,), (1,), (2,)], "block_no int")
    assert collect_bounded_summary(df, 3) == [(1,), (2,), (3,)]
    with pytest.raises(ValueError):
        collect_bounded_summary(df, 2)
    with pytest.raises(ValueError):
        collect_as_array(df, 2)
