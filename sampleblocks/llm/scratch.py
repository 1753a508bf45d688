"""Intermediate tables materialised in the cluster's shared directory, so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.cluster import scratch_path, get_shared_dir
from sampleblocks.sources import filesystem

# Clean up shuffle files when a query finishes, and optimise skewed joins even if that adds a shuffle.
_CONFIG_FLAGS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)

# A row may hold megabytes, so the writer must check sizes after every row to keep row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def _enable_config_flags(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _CONFIG_FLAGS}
    try:
        for name in original_conf:
            spark.conf.set(name, "true")
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@dataclass(frozen=True)
class ScratchDir:
    """A directory of intermediate tables."""

    path: str

    def keep(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Materialise ``df`` as Parquet and read it back. Shuffle files produced by the write are cleaned up."""
        spark = df.sparkSession
        path = f"{self.path}/{name or uuid.uuid4().hex}"
        with _enable_config_flags(spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(filesystem.escape(path))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a new scratch directory that is deleted when the context exits."""
    with filesystem.temporary_folder(spark, get_shared_dir(spark)) as path:
        yield ScratchDir(path)


def keep(df: DataFrame) -> DataFrame:
    """Materialise ``df`` like :meth:`ScratchDir.keep`, retaining the files because a returned DataFrame reads them."""
    return ScratchDir(scratch_path(df.sparkSession, "result")).keep(df)
