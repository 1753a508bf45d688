"""Access to the standard tables in a data folder, with exports to the file layouts that jobs read.

Each table is a Parquet file or folder at ``<data_dir>/<name>.parquet``. Jobs read text folders, batch folders and
block stores. A table that is already a block store or a streamable folder of files is read in place. Other tables
are exported the first time a Spark application requests a layout. Later queries in that application reuse the
export until the source table changes.
"""

import math
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.bounds import collect_bounded_summary
from sampleblocks.cluster import get_shared_dir
from sampleblocks.functions.draws import Key, relative_file_position
from sampleblocks.functions.records import RecordShape
from sampleblocks.operators.batches import filter_batch_files
from sampleblocks.sources import filesystem
from sampleblocks.sources.batches import (
    SUCCESS_MARKER,
    assign_batch_numbers,
    tag_batches,
    write_batches,
)
from sampleblocks.sources.layout import write_named_files
from sampleblocks.sources.store import BlockStore, is_store
from sampleblocks.sources.text import as_text
from sampleblocks.streaming.feeds import (
    BatchFileStream,
    read_line_stream,
    read_parquet_stream,
)

COLLISION_SHAPE = RecordShape(width=28, classes=(0, 1))
TERRAIN_SHAPE = RecordShape(width=54, classes=(1, 2, 3, 4, 5, 6, 7))
ROW_KEY = ("row_id",)
LINE_KEY = ("line_id",)
BLOCK_COUNTS = {"collision_blocks": 100, "terrain_blocks": 12}
BLOCK_AND_BATCH_COLUMNS = {"block": "block_no", "batch": "batch_no"}

_LINES_SCHEMA = "line_id bigint, file_path string, line string"
_BLOCKS_SCHEMA = (
    "row_id bigint, block_no int, batch_no int, label double, features array<double>"
)
SCHEMAS = {
    "collision_lines": _LINES_SCHEMA,
    "terrain_lines": _LINES_SCHEMA,
    "basket_lines": _LINES_SCHEMA,
    "text_lines": "file_path string, line string",
    "collision_batches": (
        "row_id bigint, file_path string, recorded_at timestamp, label double, features array<double>"
    ),
    "collision_blocks": _BLOCKS_SCHEMA,
    "terrain_blocks": _BLOCKS_SCHEMA,
    "candidate_itemsets": "candidate_id bigint, item_list array<int>",
    "file_listing": "file_path string, folder string, modified_at timestamp",
}

_MIN_STREAM_FILES = 16


@dataclass(frozen=True)
class Tables:
    """Reads and exports the tables in a data folder."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table, dropping the ``arrival_no`` column that a block store adds."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name)).drop("arrival_no")

    def position_key(self, name: str) -> Key:
        """Return a surrogate key based on file position, for tables without a key column."""
        return relative_file_position(self.spark, self.path(name))

    def store(self, name: str) -> BlockStore:
        """Open a block table as a block store for read-only use, exporting it if needed."""
        path = self.path(name)
        if not is_store(self.spark, path):
            path = self._export(
                name, "store", lambda target: self.copy_as_store(name, target)
            )
        return BlockStore.open(self.spark, path)

    def copy_as_store(self, name: str, path: str) -> BlockStore:
        """Copy a block table to a new block store."""
        return BlockStore.create(self.read(name), path, BLOCK_COUNTS[name])

    def text_folder(self, name: str, keyed: bool = False) -> str:
        """Export a table of lines to a folder of text files, including line IDs if ``keyed``."""
        return self._export_files(
            name,
            "keyed-text" if keyed else "text",
            as_text(self.read(name), keyed),
            "text",
        )

    def batch_folder(self, name: str, file_format: str) -> str:
        """Export a table's batches listed in ``file_listing`` to a folder with one entry per batch."""

        def write(path: str) -> None:
            batch_files_df = filter_batch_files(self.read("file_listing"), name).select(
                "file_path"
            )
            batches = assign_batch_numbers(
                row.file_path for row in collect_bounded_summary(batch_files_df)
            )
            write_batches(
                tag_batches(self.read(name), batches).drop("file_path"),
                path,
                len(batches),
                file_format,
            )

        listing_fingerprint = filesystem.fingerprint(
            self.spark, self.path("file_listing")
        )
        return self._export(name, f"{file_format}-batches-{listing_fingerprint}", write)

    def block_folder(self, name: str) -> str:
        """Export a block table to a plain folder containing only one data file per block and a success marker."""

        def write(path: str) -> None:
            df = self.read(name).drop("batch_no")
            with filesystem.publishing(self.spark, path) as staging_dir:
                write_named_files(
                    df,
                    staging_dir,
                    "block_no",
                    BLOCK_COUNTS[name],
                    "parquet",
                    "part-{:05d}.parquet",
                )
                filesystem.write_bytes(
                    self.spark, f"{staging_dir}/_{SUCCESS_MARKER}", b""
                )

        return self._export(name, "block-files", write)

    def backlog(
        self, name: str, n_micro_batches: int = 3
    ) -> tuple[BatchFileStream, dict[str, int]]:
        """Export a table as a backlog with one Parquet file per ``file_path``.

        Return a stream that reads several files per micro-batch, and a mapping from ``file_path`` to batch number.
        """
        df = self.read(name)
        batches = assign_batch_numbers(
            row.file_path
            for row in collect_bounded_summary(df.select("file_path").distinct())
        )
        tagged_df = tag_batches(df, batches).drop("file_path")
        folder = self._export(
            name, "backlog", lambda path: write_batches(tagged_df, path, len(batches))
        )
        return (
            BatchFileStream(self.spark, folder, len(batches) // n_micro_batches + 2),
            batches,
        )

    def text_feed(self, name: str, n_micro_batches: int = 2) -> BatchFileStream:
        """Return a batch file stream that delivers a table of lines as text files in a few micro-batches."""
        folder = self._text_feed_folder(name, keyed=False)
        return BatchFileStream(
            self.spark, folder, self._files_per_increment(folder, n_micro_batches)
        )

    def parquet_stream(self, name: str, n_micro_batches: int = 2) -> DataFrame:
        """Stream a table from Parquet files in a few micro-batches."""
        folder = self.path(name)
        if len(filesystem.glob(self.spark, folder, "*.parquet")) < n_micro_batches:
            folder = self._export_files(
                name, "feed", self.read(name), "parquet", _MIN_STREAM_FILES
            )
        return read_parquet_stream(
            self.spark,
            folder,
            SCHEMAS[name],
            self._files_per_increment(folder, n_micro_batches),
        )

    def line_stream(
        self, name: str, keyed: bool = False, n_micro_batches: int = 2
    ) -> DataFrame:
        """Stream a table of lines from text files in a few micro-batches."""
        folder = self._text_feed_folder(name, keyed)
        return read_line_stream(
            self.spark,
            folder,
            keyed,
            self._files_per_increment(folder, n_micro_batches),
        )

    def _text_feed_folder(self, name: str, keyed: bool) -> str:
        lines_df = as_text(self.read(name), keyed)
        return self._export_files(
            name,
            "keyed-text-feed" if keyed else "text-feed",
            lines_df,
            "text",
            _MIN_STREAM_FILES,
        )

    def _export(self, name: str, layout: str, publish: Callable[[str], object]) -> str:
        fingerprint = filesystem.fingerprint(self.spark, self.path(name))
        path = f"{get_shared_dir(self.spark)}/exports/{fingerprint}-{layout}/{name}"
        if not filesystem.exists(self.spark, path):
            # A query on another thread may finish the same export first.
            with suppress(FileExistsError):
                publish(path)
        return path

    def _export_files(
        self,
        name: str,
        layout: str,
        df: DataFrame,
        file_format: str,
        min_files: int = 1,
    ) -> str:
        def write(path: str) -> None:
            writer = df.write.format(file_format)
            if min_files > 1:
                writer = writer.option(
                    "maxRecordsPerFile", math.ceil(df.count() / min_files)
                )
            with filesystem.publishing(self.spark, path) as staging_dir:
                writer.save(staging_dir)

        return self._export(name, layout, write)

    def _files_per_increment(self, folder: str, n_micro_batches: int) -> int:
        return max(
            1,
            math.ceil(
                len(filesystem.list_visible_names(self.spark, folder)) / n_micro_batches
            ),
        )
