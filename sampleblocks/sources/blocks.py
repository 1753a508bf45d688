"""Common interface for datasets that can be read block by block."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.functions.draws import (
    DEFAULT_SEED,
    Key,
    sample_blocks,
    relative_file_position,
)
from sampleblocks.sources.labelled import as_labelled, resolve_labelled_columns


@dataclass(frozen=True)
class BlockSample:
    """The rows and block numbers of a sample taken from a dataset's ``n_present`` blocks."""

    rows: DataFrame
    blocks: list[int]
    n_present: int

    @property
    def scale(self) -> float:
        """The scale factor for extrapolating a sample count to the full dataset."""
        return self.n_present / len(self.blocks) if self.blocks else 0.0

    @property
    def block_list(self) -> str:
        """The sampled block numbers, comma-separated in ascending order, e.g. ``3,17``."""
        return ",".join(str(block) for block in sorted(self.blocks))


@dataclass(frozen=True)
class Blocks(ABC):
    """A folder of ``n_blocks`` random sample blocks."""

    spark: SparkSession
    path: str
    n_blocks: int

    @abstractmethod
    def blocks(self) -> list[int]:
        """List the existing block numbers in ascending order without opening any blocks."""

    @abstractmethod
    def read(self, blocks: Iterable[int] | None = None) -> DataFrame:
        """Read the given blocks (all by default) with a ``block_no`` column, without opening any others.

        Duplicate block numbers are read once, and missing blocks are ignored.
        """

    @property
    def row_key(self) -> Key:
        """A surrogate key based on file position, for rows without a key column."""
        return relative_file_position(self.spark, self.path)

    def records(self, blocks: Iterable[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but convert ``label`` and ``features`` to the schema that operators expect."""
        df = self.read(blocks)
        labelled_columns = resolve_labelled_columns(
            [name for name in df.columns if name not in ("block_no", "batch_no")]
        )
        return as_labelled(
            df, [name for name in df.columns if name not in labelled_columns]
        )

    def sample(
        self, n_sampled: int = 1, seed: int = DEFAULT_SEED, labelled: bool = False
    ) -> BlockSample:
        """Sample ``n_sampled`` whole blocks uniformly, or all if fewer exist. Uses :meth:`records` if ``labelled``."""
        available = self.blocks()
        sampled = sample_blocks(available, n_sampled, seed)
        return BlockSample(
            self.records(sampled) if labelled else self.read(sampled),
            sampled,
            len(available),
        )
