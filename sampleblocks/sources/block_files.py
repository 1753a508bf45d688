"""Read externally written folders that contain one Parquet file per block."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.sources.batches import list_batches, read_batches
from sampleblocks.sources.blocks import Blocks
from sampleblocks.sources.store import BlockStore, is_store


@dataclass(frozen=True)
class BlockFiles(Blocks):
    """A folder of block files, read in place and never modified. Block ``i`` is the file ``names[i]``."""

    names: list[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BlockFiles:
        """Index a folder's files from 0 in code-point order without opening them, skipping marker files."""
        names = list_batches(spark, path)
        if not names:
            raise FileNotFoundError(f"{path} holds no block file")
        return cls(spark, path, len(names), names)

    def blocks(self) -> list[int]:
        return list(range(self.n_blocks))

    def read(self, blocks: Iterable[int] | None = None) -> DataFrame:
        requested_blocks = self.blocks() if blocks is None else blocks
        block_by_file = {
            self.names[block]: block
            for block in requested_blocks
            if 0 <= block < self.n_blocks
        }
        if not block_by_file:
            return self.read([0]).limit(0)
        return read_batches(
            self.spark, self.path, "parquet", block_by_file, number="block_no"
        )


def open_blocks(spark: SparkSession, path: str) -> Blocks:
    """Open ``path`` as a block store if it is one, otherwise as a plain folder of block files."""
    return (
        BlockStore.open(spark, path)
        if is_store(spark, path)
        else BlockFiles.open(spark, path)
    )
