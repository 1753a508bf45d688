"""Tests for reading the standard tables and reusing or invalidating their exports."""

import os

from sampleblocks.queries.maintenance import split_blocks
from sampleblocks.queries.tables import Tables
from sampleblocks.sources.filesystem import fingerprint
from sampleblocks.sources.store import BlockStore
from tests.helpers import make_noisy_dataset, make_records_df, write_lines


def test_block_store_table_is_read_in_place(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    BlockStore.create(
        make_records_df(spark, *make_noisy_dataset(30), n_blocks=3),
        tables.path("terrain_blocks"),
        3,
    )

    (file,) = tables.store("terrain_blocks").sample(1).rows.inputFiles()

    assert str(tmp_path) in file
    assert (
        split_blocks(spark, str(tmp_path)).count()
        == tables.read("terrain_blocks").count()
    )


def test_export_is_reused_until_source_table_changes(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    records_df = make_records_df(spark, *make_noisy_dataset(30), n_blocks=3)
    records_df.write.parquet(tables.path("terrain_blocks"))
    initial_store = tables.store("terrain_blocks")
    assert tables.store("terrain_blocks") == initial_store

    records_df.write.mode("append").parquet(tables.path("terrain_blocks"))

    assert (
        tables.store("terrain_blocks").read().count()
        == 2 * initial_store.read().count()
    )


def test_fingerprint_detects_same_size_overwrite_in_subdirectory(spark, tmp_path):
    file = tmp_path / "day=1" / "part-0.txt"
    write_lines(file, ["old"])
    os.utime(file, (0, 0))
    original_fingerprint = fingerprint(spark, str(tmp_path))
    write_lines(file, ["new"])
    assert fingerprint(spark, str(tmp_path)) != original_fingerprint
