"""Test partitioning files into blocks and maintaining block stores."""

import shutil

import pytest
from pyspark.ml.linalg import Vectors

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.functions.lines import LabelLast
from sampleblocks.operators.batches import build_batch_inventory, union_batches
from sampleblocks.plans import chains, cut, maintain
from sampleblocks.plans.reconcile import reconcile, reconcile_store
from sampleblocks.sources import filesystem
from sampleblocks.sources.batches import read_batches
from sampleblocks.sources.labelled import read_labelled
from sampleblocks.sources.store import BlockStore
from tests.helpers import (
    NAN,
    assert_same_rows,
    assert_uniform_distribution,
    block_files,
    lines_in,
    collect_rows,
    read_parquet_column,
    write_lines,
    write_parquet,
)


def write_batch(path, first_id, n_rows=200):
    ids = list(range(first_id, first_id + n_rows))
    write_parquet(
        path,
        row_id=ids,
        label=[1.0] * n_rows,
        features=[[0.5]] * n_rows,
        note=["x"] * n_rows,
    )


@pytest.fixture
def folder(tmp_path):
    for batch_no, name in enumerate(
        ["B.parquet", "a é+%20[1].parquet", "b-10/part-0.parquet", "b-9.parquet"]
    ):
        write_batch(tmp_path / "in coming" / name, 1000 * batch_no)
    for marker in ("_SUCCESS", "SUCCESS.flag"):
        write_lines(tmp_path / "in coming" / marker, ["done"])
    return tmp_path / "in coming"


@pytest.fixture
def store(spark, folder, tmp_path):
    return cut.cut_batches(spark, str(folder), f"{tmp_path}/store", key=["row_id"])


def assert_one_ordered_file_per_block(store):
    for files in block_files(store).values():
        assert len(files) == 1
        assert read_parquet_column(files, "batch_no") == sorted(
            read_parquet_column(files, "batch_no")
        )


def test_batches_are_numbered_by_name_and_distributed_uniformly_across_blocks(store):
    rows = store.read().collect()

    assert store.schema.names == ["row_id", "batch_no", "label", "features", "block_no"]
    assert len(rows) == 800
    assert all(row.batch_no == row.row_id // 1000 for row in rows)
    assert_uniform_distribution([4 * row.batch_no + row.block_no for row in rows], 16)
    assert_one_ordered_file_per_block(store)


def test_duplicate_rows_without_key_are_partitioned_uniformly_and_deterministically(
    spark, folder, tmp_path
):
    first_store, second_store = (
        cut.cut_batches(spark, str(folder), f"{tmp_path}/{name}", 5) for name in "ab"
    )
    assert_uniform_distribution(
        [row.block_no for row in first_store.read().collect()], 5
    )
    assert_same_rows(first_store.read(), second_store.read())


def test_cut_table_preserves_rows_with_arbitrary_schema(spark, tmp_path):
    source_df = spark.range(300).selectExpr(
        "array(1, NULL) AS `a.b`", "1.50 AS price", "date'2025-03-01' AS day"
    )
    source_df.write.parquet(f"{tmp_path}/table")

    store = cut.cut_table(spark, f"{tmp_path}/table", f"{tmp_path}/store", 3)

    assert_same_rows(store.read().drop("block_no"), source_df)
    assert_uniform_distribution([row.block_no for row in store.read().collect()], 3)


def test_vector_files_are_read_by_column_position_and_imported_as_blocks(
    spark, tmp_path
):
    rows = [(1.0, Vectors.dense(1, 2)), (0.0, Vectors.sparse(2, {1: 5.0})), (1.0, None)]
    spark.createDataFrame(rows, ["y", "x"]).repartition(1).write.parquet(
        f"{tmp_path}/old"
    )
    expected = [(1.0, [1.0, 2.0]), (0.0, [0.0, 5.0]), (1.0, None)]

    assert_same_rows(read_labelled(spark, f"{tmp_path}/old"), expected)
    store = cut.import_block_files(spark, f"{tmp_path}/old", f"{tmp_path}/store")
    assert_same_rows(store.read([0]).drop("block_no"), expected)


def test_cut_text_preserves_lines_and_writes_next_to_source(spark, tmp_path):
    lines = ["same"] * 600 + ["", "  ", '"a",\\b\t', "é", "é"]
    write_lines(tmp_path / "feed.txt", lines)

    store = cut.cut_text(spark, f"{tmp_path}/feed.txt", 3)

    lines_by_block = {
        block: lines_in(file) for block, (file,) in block_files(store).items()
    }
    assert (tmp_path / "feed.txt_3_blocks").is_dir()
    assert sorted(
        line for block_lines in lines_by_block.values() for line in block_lines
    ) == sorted(lines)
    assert_uniform_distribution(
        [
            block
            for block in lines_by_block
            for line in lines_by_block[block]
            if line == "same"
        ],
        3,
    )
    with pytest.raises(FileExistsError):
        cut.cut_text(spark, f"{tmp_path}/feed.txt", 3)


def test_text_batches_preserve_batch_order_and_count_empty_files(spark, tmp_path):
    for name, lines in {
        "feed-9": ["late"] * 90,
        "feed-10": ["soon"] * 30,
        "feed-5": [],
    }.items():
        write_lines(tmp_path / "feeds" / name, lines)

    result = cut.cut_text_batches(spark, f"{tmp_path}/feeds/", 2)
    split_store = maintain.split_store(result.store, f"{tmp_path}/split", 2)

    assert (result.n_batches_read, result.n_blocks_made) == (3, 2)
    for store in (result.store, split_store):
        batched_df = store.read_in_batches()
        assert_same_rows(
            batched_df.select("batch_no", "line"),
            [(0, "soon")] * 30 + [(2, "late")] * 90,
        )
        assert_same_rows(store.read(), batched_df.select("block_no", "line"))
        for (file,) in block_files(store).values():
            assert lines_in(file) == sorted(lines_in(file), reverse=True)


def test_cut_text_preserves_leading_zero_width_no_break_space(spark, tmp_path):
    lines = [f"\ufeff{i}" for i in range(30)] + ["\ufeff", "\ufeff\ufeff", "plain"]
    write_lines(tmp_path / "a+b é" / "feed.txt", lines)

    store = cut.cut_text(spark, f"{tmp_path}/a+b é", 12)

    assert sorted(
        line for (file,) in block_files(store).values() for line in lines_in(file)
    ) == sorted(lines)
    assert sorted(row.line for row in store.read().collect()) == sorted(lines)
    assert reconcile_store(store, f"{tmp_path}/a+b é")[1:] == (0, 0)


def test_keyless_block_assignment_is_independent_of_source_location_and_split_size(
    spark, folder, tmp_path
):
    for name in "abc":
        write_lines(tmp_path / "text" / name, [f"{ord(name)},{i}" for i in range(400)])
    for source in (folder, tmp_path / "text"):
        shutil.copytree(source, tmp_path / "moved/deeper" / source.name)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")

    def partition_sources(session, base_dir):
        stores = [
            cut.cut_batches(
                session, f"{base_dir}/{folder.name}", f"{base_dir}/batches", 5
            ),
            cut.cut_table(
                session, f"{base_dir}/{folder.name}/B.parquet", f"{base_dir}/table", 5
            ),
            cut.cut_text(session, f"{base_dir}/text", 5),
            chains.lines_to_blocks(
                session, f"{base_dir}/text", f"{base_dir}/chain", LabelLast(), 2
            ),
        ]
        return [sorted(collect_rows(store.read().drop("batch_no"))) for store in stores]

    assert partition_sources(spark, tmp_path) == partition_sources(
        small_split_session, tmp_path / "moved/deeper"
    )


def test_cut_table_prefixes_reserved_columns_and_repartitions_existing_store(
    spark, tmp_path
):
    write_parquet(
        tmp_path / "table.parquet", block_no=["mine"] * 90, arrival_no=list(range(90))
    )

    first_store = cut.cut_table(
        spark, f"{tmp_path}/table.parquet", f"{tmp_path}/first", 2
    )
    repartitioned_df = cut.cut_table(
        spark, first_store.path, f"{tmp_path}/second", 3
    ).read()

    assert_same_rows(
        first_store.read().select("source_block_no", "source_arrival_no"),
        [("mine", i) for i in range(90)],
    )
    assert_same_rows(
        repartitioned_df.select(
            "source_block_no", "source_arrival_no", "source_source_block_no"
        ),
        first_store.read(),
    )
    assert_uniform_distribution([row.block_no for row in repartitioned_df.collect()], 3)


def test_reconcile_detects_missing_duplicate_and_modified_records(spark, store, folder):
    def make_df(rows):
        return create_local_dataframe(
            spark, rows, "label double, features array<double>"
        )

    common_rows = [(None, None), (NAN, [NAN, None]), (1.0, [1.0])]
    source_df = make_df(
        [*common_rows, (0.0, [-0.0]), (1.0, [1.0]), (1.0, []), (2.0, [None, 1.0])]
    )
    stored_df = make_df(
        [
            *common_rows,
            (-0.0, [0.0]),
            (None, None),
            (None, None),
            (1.0, None),
            (2.0, [1.0, None]),
        ]
    )

    diff_df, n_missing, n_surplus = reconcile(source_df, stored_df)

    missing_rows = [(1.0, [1.0], 2, 1), (1.0, [], 1, 0), (2.0, [None, 1.0], 1, 0)]
    assert_same_rows(
        diff_df,
        [
            *missing_rows,
            (None, None, 1, 3),
            (1.0, None, 0, 1),
            (2.0, [1.0, None], 0, 1),
        ],
    )
    assert (n_missing, n_surplus) == (3, 4)
    assert reconcile_store(store, f"{folder}/B.parquet")[1:] == (0, 600)


def test_empty_or_missing_batch_input_raises(spark, tmp_path):
    with pytest.raises(ValueError):
        read_batches(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_batches(spark, f"{tmp_path}/missing")
    with pytest.raises(ValueError):
        union_batches([])


def test_batch_is_appended_exactly_once_after_interruption(store, folder, monkeypatch):
    original_rows = collect_rows(store.read())
    write_batch(folder / "A-late.parquet", 4000)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(filesystem, "rename_all", raise_interrupt)
        patch.setattr(filesystem, "_remove_own", raise_interrupt)
        maintain.append_batch_folder(store, str(folder), ["row_id"])
    assert_same_rows(store.read(), original_rows)

    assert maintain.append_batch_folder(store, str(folder), ["row_id"]) == {
        "A-late.parquet": 4
    }
    assert maintain.append_batch_folder(store, str(folder), ["row_id"]) == {}
    assert_same_rows(store.read().filter("batch_no < 4"), original_rows)
    assert_same_rows(
        store.read().filter("batch_no = 4").select("row_id"),
        [(i,) for i in range(4000, 4200)],
    )


def test_concurrent_appends_commit_batch_only_once(store, folder, monkeypatch):
    write_batch(folder / "c.parquet", 4000)

    def read_after_concurrent_append(*args):
        monkeypatch.undo()
        maintain.append_batch_folder(store, str(folder))
        return read_batches(*args)

    monkeypatch.setattr(maintain, "read_batches", read_after_concurrent_append)
    with pytest.raises(FileExistsError):
        maintain.append_batch_folder(store, str(folder))
    assert store.read().count() == 1000


def test_compact_merge_and_split_preserve_rows_and_order(store, folder, tmp_path):
    write_batch(folder / "c.parquet", 4000)
    maintain.append_batch_folder(store, str(folder))

    compacted_store = maintain.compact_store(store, f"{tmp_path}/compact")
    merged_store = maintain.merge_store(store, f"{tmp_path}/merged", 2)
    split_store = maintain.split_store(store, f"{tmp_path}/split", 3)

    assert_same_rows(compacted_store.read(), store.read())
    assert_same_rows(
        merged_store.read().select("row_id", "block_no"),
        store.read().selectExpr("row_id", "block_no % 2"),
    )
    assert_same_rows(
        split_store.read().selectExpr("row_id", "block_no div 3"),
        store.read().select("row_id", "block_no"),
    )
    assert_uniform_distribution(
        [row.block_no for row in split_store.read().collect()], 12
    )
    for rewritten_store in (compacted_store, merged_store, split_store):
        assert_one_ordered_file_per_block(rewritten_store)
        assert rewritten_store.batches() == store.batches()


def test_expiry_is_idempotent_and_expired_batches_are_not_reingested(
    spark, store, folder, tmp_path
):
    counts = [
        collect_rows(maintain.expire_batches(store, f"{tmp_path}/recent", 3))
        for _ in range(2)
    ]
    retained_store = BlockStore.open(spark, f"{tmp_path}/recent")

    assert_same_rows(counts[0], counts[1])
    assert [sum(column) for column in zip(*counts[0])][1:] == [600, 200, 4]
    assert_same_rows(retained_store.read(), store.read().filter("batch_no > 0"))
    assert_one_ordered_file_per_block(retained_store)
    assert maintain.append_batch_folder(retained_store, str(folder)) == {}
    with pytest.raises(FileExistsError):
        maintain.expire_batches(store, retained_store.path, 2)


@pytest.mark.parametrize("n_files", [0, 1, 300])
def test_inventory_detects_late_arriving_files_across_filename_ranges(spark, n_files):
    arrival_times = [{200: 40, 299: 290}.get(i, i - i % 2) for i in range(n_files)]
    files = [
        (f"in/{i:03}", "in", epoch_seconds)
        for i, epoch_seconds in enumerate(arrival_times)
    ] + [("other/0", "other", 0)]
    listing_df = create_local_dataframe(
        spark, files[::-1], "file_path string, folder string, second long"
    )
    listing_df = listing_df.selectExpr("*", "timestamp_seconds(second) AS modified_at")
    records_df = create_local_dataframe(
        spark, [("in/unlisted",)] * 2, "file_path string"
    )

    expected = [
        (f"in/{i:03}", i, 0, min(arrival_times[i:]) < arrival_times[i])
        for i in range(n_files)
    ]
    assert_same_rows(
        build_batch_inventory(records_df, listing_df, "in"),
        [*expected, ("in/unlisted", None, 2, None)],
    )
