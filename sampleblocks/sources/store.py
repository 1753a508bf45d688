"""The block store: a folder of random sample blocks that can be read one by one and can grow.

::

    store/_store.json                                block count, files per block, file format and schema
    store/arrival_no=0/block_no=17/part-....parquet  what the first increment brought to block 17
    store/arrival_no=0/_manifest.json                the blocks that this increment has rows for
    store/arrival_no=0/_batches.json                 the batch files that it took in
    store/arrival_no=0/_index/starts                 in a text store, the line at which each batch starts in each block

It is an ordinary partitioned data set, so ``spark.read.parquet(store)`` reads it too. An increment appears
in one rename, together with all that describes it: readers and reruns see all of it or none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sampleblocks.bounds import broadcast_if_small, require_positive
from sampleblocks.functions.draws import Key
from sampleblocks.sources import filesystem
from sampleblocks.sources.blocks import Blocks
from sampleblocks.sources.layout import (
    repartition_and_sort,
    quote_columns,
    write_partitioned,
)
from sampleblocks.sources.text import find_files_with_bom, read_text_files

# Streaming checkpoint location, relative to the store or other output directory.
CHECKPOINT_DIR = "_checkpoint"

_METADATA_FILE = "_store.json"
_MANIFEST_FILE = "_manifest.json"
_BATCH_LIST_FILE = "_batches.json"
_BATCH_OFFSETS_DIR = "_index/starts"


@dataclass(frozen=True)
class BlockStore(Blocks):
    """A handle to a block store. Get one from :meth:`create`, :meth:`open` or :meth:`open_or_start`."""

    file_format: str
    schema: StructType
    files_per_block: int = 1

    @classmethod
    def create(
        cls,
        df: DataFrame,
        path: str,
        n_blocks: int,
        file_format: str = "parquet",
        batches: Mapping[str, int] | None = None,
        files_per_block: int = 1,
    ) -> BlockStore:
        """Write a DataFrame with a ``block_no`` column as a new store; fails if ``path`` exists.

        If ``df`` has ``batch_no``, each file is sorted by it. A ``text`` store holds only the ``line`` column.
        ``batches`` maps the source batch files to their batch numbers. Every increment writes one file per block
        regardless of size, unless ``files_per_block`` splits a Parquet block across several tasks.
        """
        store = cls._describe(df, path, n_blocks, file_format, files_per_block)
        with filesystem.publishing(store.spark, path) as staging_path:
            replace(store, path=staging_path)._save_description()
            store._write_increment(df, f"{staging_path}/arrival_no=0", batches)
        return store

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BlockStore:
        """Open an existing store, reading only its metadata."""
        if not is_store(spark, path):
            raise FileNotFoundError(f"{path} is not a block store")
        metadata = filesystem.read_json(spark, f"{path}/{_METADATA_FILE}")
        schema = StructType.fromJson(metadata["schema"])
        return cls(
            spark,
            path,
            metadata["n_blocks"],
            metadata["format"],
            schema,
            metadata.get("files_per_block", 1),
        )

    @classmethod
    def open_or_start(
        cls,
        template_df: DataFrame,
        path: str,
        n_blocks: int,
        file_format: str = "parquet",
    ) -> BlockStore:
        """Open the store at ``path``, or create an empty one. Its schema must match that of ``template_df``."""
        expected = cls._describe(template_df, path, n_blocks, file_format)
        if not filesystem.exists(expected.spark, path):
            with filesystem.publishing(expected.spark, path) as staging_path:
                replace(expected, path=staging_path)._save_description()
        store = cls.open(expected.spark, path)
        if store != expected:
            raise ValueError(
                f"{path} has {store.n_blocks} {store.file_format} blocks of {store.schema.simpleString()}, "
                f"not {n_blocks} {file_format} blocks of {expected.schema.simpleString()}"
            )
        return store

    def append(
        self,
        df: DataFrame,
        arrival_no: int | None = None,
        batches: Mapping[str, int] | None = None,
    ) -> bool:
        """Append a DataFrame with a ``block_no`` column as one increment, without modifying existing files.

        ``arrival_no`` defaults to the next available number. If that increment already exists, nothing is
        written and False is returned, which makes replays idempotent.
        """
        incoming_schema = self._describe(
            df, self.path, self.n_blocks, self.file_format
        ).schema
        if _column_types(incoming_schema) != _column_types(self.schema):
            raise ValueError(
                f"{self.path} holds {self.schema.simpleString()}, not {incoming_schema.simpleString()}"
            )
        increment_path = f"{self.path}/arrival_no={self.next_arrival() if arrival_no is None else arrival_no}"
        if filesystem.exists(self.spark, increment_path):
            return False
        with filesystem.publishing(self.spark, increment_path) as staging_path:
            self._write_increment(df, staging_path, batches)
        return True

    def next_arrival(self) -> int:
        """Return the ``arrival_no`` for the next increment."""
        return max(self.arrivals(), default=-1) + 1

    def arrivals(self) -> list[int]:
        """Return the ``arrival_no`` of each stored increment, in ascending order."""
        return _list_partition_numbers(self.spark, self.path, "arrival_no=*")

    def blocks(self) -> list[int]:
        """Return the sorted numbers of the non-empty blocks. Usually one increment's manifest lists them all."""
        block_numbers: set[int] = set()
        for increment_path in filesystem.glob(self.spark, self.path, "arrival_no=*"):
            block_numbers.update(self._manifest(increment_path)["blocks"])
            if len(block_numbers) == self.n_blocks:
                break
        return sorted(block_numbers)

    def batches_by_arrival(self) -> Iterator[tuple[int, dict[str, int]]]:
        """Yield ``(arrival_no, {file name: batch_no})`` for each increment that ingested batch files, latest first."""
        paths = filesystem.glob(
            self.spark, self.path, f"arrival_no=*/{_BATCH_LIST_FILE}"
        )
        for arrival_no, path in sorted(
            ((_parse_partition_number(path.split("/")[-2]), path) for path in paths),
            reverse=True,
        ):
            yield arrival_no, filesystem.read_json(self.spark, path)

    def batches(self) -> dict[str, int]:
        """Return a mapping from each ingested batch file to its batch number."""
        return {
            name: batch_no
            for _, ingested in self.batches_by_arrival()
            for name, batch_no in ingested.items()
        }

    @property
    def row_key(self) -> Key:
        """The fallback key that identifies the rows of :meth:`read_in_batches` when they have no natural key."""
        return ["line_id"] if self.file_format == "text" else super().row_key

    def read(
        self, blocks: Iterable[int] | None = None, with_arrival: bool = False
    ) -> DataFrame:
        """Read the given blocks, or all by default. Other blocks are pruned without listing their files."""
        return self._scan(blocks).select(
            quote_columns(self.schema.names + ["arrival_no"] * with_arrival)
        )

    def read_in_batches(self) -> DataFrame:
        """Read all rows with ``batch_no`` (``arrival_no`` if none was stored), plus ``line_id`` for text stores."""
        if "batch_no" in self.schema.names:
            return self.read()
        index_paths = filesystem.glob(
            self.spark, self.path, f"arrival_no=*/{_BATCH_OFFSETS_DIR}"
        )
        if not index_paths:
            return (
                self._scan()
                .withColumn("batch_no", F.expr("int(arrival_no)"))
                .drop("arrival_no")
            )
        reader = self.spark.read.schema("block_no int, batch_no int, line_no bigint")
        offsets_df = reader.parquet(*map(filesystem.escape, index_paths))
        offsets_df = offsets_df.withColumn(
            "arrival_no", _partition_number_column("_metadata.file_path", "arrival_no")
        )
        n_offsets = self.n_blocks * len(self.batches()) or offsets_df.count()
        file_window = "OVER (PARTITION BY arrival_no, block_no ORDER BY line_id ROWS UNBOUNDED PRECEDING)"
        return (
            self._scan()
            .selectExpr("*", f"count(*) {file_window} - 1 AS line_no")
            .join(
                broadcast_if_small(offsets_df, n_offsets),
                ["arrival_no", "block_no", "line_no"],
                "left",
            )
            .selectExpr(
                "line_id",
                "block_no",
                "line",
                f"max(batch_no) {file_window} AS batch_no",
            )
        )

    def read_numbered(self) -> DataFrame:
        """Read a Parquet store with ``row_no``, each row's position within its block in storage order."""
        columns = quote_columns(self.schema.names)
        n_files = len(self.arrivals()) * self.files_per_block
        df = self.read(with_arrival=True).selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index"
        )
        if n_files <= 1:
            return df.selectExpr(*columns, "row_index AS row_no")
        file_keys = ["block_no", "arrival_no", "_file"]
        offset_expr = "sum(count) OVER (PARTITION BY block_no ORDER BY arrival_no, length(_file), _file) - count"
        offsets_df = (
            df.groupBy(file_keys)
            .count()
            .selectExpr(*file_keys, f"{offset_expr} AS _start")
        )
        joined_df = df.join(
            broadcast_if_small(offsets_df, self.n_blocks * n_files), file_keys
        )
        return joined_df.selectExpr(*columns, "_start + row_index AS row_no")

    def _scan(self, blocks: Iterable[int] | None = None) -> DataFrame:
        """Read the stored rows, including the ``arrival_no`` partition column."""
        block_glob = (
            "*"
            if blocks is None
            else "{" + ",".join(f"{block:d}" for block in sorted(set(blocks))) + "}"
        )
        if self.file_format == "text":
            return self._scan_text(
                filesystem.glob(
                    self.spark, self.path, f"arrival_no=*/block_no={block_glob}/part-*"
                )
            )
        pattern = (
            "arrival_no=*" if blocks is None else f"arrival_no=*/block_no={block_glob}"
        )
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField("arrival_no", LongType())])
        )
        partition_paths = filesystem.glob(self.spark, self.path, pattern)
        return reader.option("basePath", self.path).parquet(
            *map(filesystem.escape, partition_paths)
        )

    def _scan_text(self, files: list[str]) -> DataFrame:
        increment_paths = {file.rsplit("/", 2)[0] for file in files}
        bom_files = [
            f"{folder}/{file}"
            for folder in increment_paths
            for file in self._manifest(folder).get("marked", [])
        ]
        return read_text_files(self.spark, files, bom_files).select(
            "line_id",
            _partition_number_column("file_path", "block_no")
            .cast("int")
            .alias("block_no"),
            "line",
            _partition_number_column("file_path", "arrival_no").alias("arrival_no"),
        )

    def _manifest(self, increment_path: str) -> dict:
        """Load an increment's manifest, or infer it from the partition directories if it is missing."""
        if filesystem.exists(self.spark, f"{increment_path}/{_MANIFEST_FILE}"):
            return filesystem.read_json(
                self.spark, f"{increment_path}/{_MANIFEST_FILE}"
            )
        return {
            "blocks": _list_partition_numbers(self.spark, increment_path, "block_no=*")
        }

    @classmethod
    def _describe(
        cls,
        df: DataFrame,
        path: str,
        n_blocks: int,
        file_format: str,
        files_per_block: int = 1,
    ) -> BlockStore:
        require_positive(n_blocks=n_blocks, files_per_block=files_per_block)
        if file_format not in ("parquet", "text"):
            raise ValueError(
                f"file_format must be 'parquet' or 'text', got {file_format!r}"
            )
        if file_format == "text" and files_per_block > 1:
            raise ValueError("a text block is always one file")
        output_df = df.select("block_no", "line") if file_format == "text" else df
        if (
            "block_no",
            "int",
        ) not in output_df.dtypes or "arrival_no" in output_df.columns:
            raise ValueError(
                "rows need an int column block_no and must not have a column arrival_no"
            )
        return cls(
            df.sparkSession,
            path,
            n_blocks,
            file_format,
            output_df.schema.toNullable(),
            files_per_block,
        )

    def _save_description(self) -> None:
        metadata = {
            "n_blocks": self.n_blocks,
            "files_per_block": self.files_per_block,
            "format": self.file_format,
            "schema": self.schema.jsonValue(),
        }
        filesystem.write_json(self.spark, f"{self.path}/{_METADATA_FILE}", metadata)

    def _write_increment(
        self, df: DataFrame, folder: str, batches: Mapping[str, int] | None
    ) -> None:
        sort_columns = ["batch_no"] if "batch_no" in df.columns else []
        partitioned_df = repartition_and_sort(
            df, "block_no", self.n_blocks, sort_columns, self.files_per_block
        )
        write_partitioned(
            partitioned_df.select(quote_columns(self.schema.names)),
            folder,
            "block_no",
            self.file_format,
        )
        manifest = self._manifest(folder)
        invalid_blocks = [
            block for block in manifest["blocks"] if not 0 <= block < self.n_blocks
        ]
        if invalid_blocks:
            raise ValueError(
                f"block_no must be from 0 to {self.n_blocks - 1}, got {invalid_blocks[0]}"
            )
        if self.file_format == "text":
            bom_files = find_files_with_bom(
                self.spark, filesystem.glob(self.spark, folder, "block_no=*/part-*")
            )
            manifest["marked"] = ["/".join(path.split("/")[-2:]) for path in bom_files]
            if sort_columns:
                _compute_batch_offsets(df).write.parquet(
                    f"{folder}/{_BATCH_OFFSETS_DIR}"
                )
        filesystem.write_json(self.spark, f"{folder}/{_MANIFEST_FILE}", manifest)
        if batches:
            filesystem.write_json(
                self.spark, f"{folder}/{_BATCH_LIST_FILE}", dict(batches)
            )


def is_store(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a block store."""
    return filesystem.exists(spark, f"{path}/{_METADATA_FILE}")


def _compute_batch_offsets(lines_df: DataFrame) -> DataFrame:
    offset_expr = "sum(count) OVER (PARTITION BY block_no ORDER BY batch_no) - count"
    counts_df = lines_df.groupBy("block_no", "batch_no").count()
    return counts_df.selectExpr(
        "block_no", "int(batch_no) AS batch_no", f"{offset_expr} AS line_no"
    )


def _partition_number_column(path_column: str, partition_key: str) -> Column:
    return F.expr(
        f"bigint(substring_index(substring_index({path_column}, '/{partition_key}=', -1), '/', 1))"
    )


def _parse_partition_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _list_partition_numbers(
    spark: SparkSession, folder: str, pattern: str
) -> list[int]:
    return sorted(map(_parse_partition_number, filesystem.glob(spark, folder, pattern)))


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
