"""Support for resumable multi-stage jobs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sampleblocks.sources import filesystem

log = logging.getLogger(__name__)


class StagedOutput:
    """A job's output directory, with one published subdirectory per completed stage.

    The job's settings are persisted in the directory, so a job with different settings cannot reuse its stages.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings: object) -> None:
        self._spark, self._folder = spark, folder
        filesystem.init_output_folder(spark, folder, **settings)

    def run(self, name: str, publish_fn: Callable[[str], object]) -> str:
        """Call ``publish_fn`` to write the stage's output unless it already exists, and return the output path."""
        path = f"{self._folder}/{name}"
        if filesystem.exists(self._spark, path):
            log.info("skipping the finished stage %s", path)
        else:
            publish_fn(path)
        return path

    def table(self, name: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage that outputs a Parquet table, and read the table back."""

        def publish_table(path: str) -> None:
            with filesystem.publishing(self._spark, path) as staging_path:
                compute_fn().write.parquet(staging_path)

        return self._spark.read.parquet(
            filesystem.escape(self.run(name, publish_table))
        )
