"""File-based streaming sources and helpers for running a job on each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from sampleblocks.bounds import collect_bounded_summary
from sampleblocks.sources import filesystem
from sampleblocks.sources.batches import SUCCESS_MARKER, list_batches
from sampleblocks.sources.store import CHECKPOINT_DIR
from sampleblocks.sources.text import as_lines


def _build_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    # By default Spark would skip a file whose timestamp is a week older than the newest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if max_files_per_trigger is None
        else reader.option("maxFilesPerTrigger", max_files_per_trigger)
    )


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str | StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that land in a directory."""
    return (
        _build_stream_reader(spark, max_files_per_trigger)
        .schema(schema)
        .parquet(source_dir)
    )


def read_line_stream(
    spark: SparkSession,
    source_dir: str,
    keyed: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream lines from the text files that land in a directory."""
    return as_lines(
        _build_stream_reader(spark, max_files_per_trigger).text(source_dir), keyed
    )


@dataclass(frozen=True)
class BatchFileStream:
    """A stream of the files that land directly in a directory, where each file is one complete batch."""

    spark: SparkSession
    folder: str
    files_per_increment: int | None = None
    poll_seconds: int | None = None

    def first_file(self) -> str:
        """Return the path of the first available batch file."""
        file_names = list_batches(self.spark, self.folder)
        if not file_names:
            raise FileNotFoundError(f"{self.folder} holds no batch yet")
        return filesystem.escape(f"{self.folder}/{file_names[0]}")

    def run(self, target: str, process_files: Callable[[list[str], int], None]) -> None:
        """Like :func:`run_micro_batches`, but pass each micro-batch's file names without opening the files."""

        def process_micro_batch(files_df: DataFrame, arrival_no: int) -> None:
            file_names = (
                filesystem.base_name(file.path)
                for file in collect_bounded_summary(files_df)
            )
            process_files(
                [name for name in file_names if SUCCESS_MARKER not in name], arrival_no
            )

        reader = _build_stream_reader(self.spark, self.files_per_increment).format(
            "binaryFile"
        )
        file_reader = reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        run_micro_batches(
            file_reader.load(self.folder).select("path"),
            target,
            process_micro_batch,
            self.poll_seconds,
        )


def run_micro_batches(
    stream: DataFrame,
    target: str,
    process_micro_batch: Callable[[DataFrame, int], None],
    poll_seconds: int | None = None,
) -> None:
    """Call ``process_micro_batch(df, arrival_no)`` for every micro-batch not yet committed to ``target``.

    After a restart, the last micro-batch may be replayed with the same rows and number. ``process_micro_batch``
    must be idempotent and skip any output it has already committed.
    """
    _run_streaming_query(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_micro_batch),
        target,
        poll_seconds,
    )


def append_to_table(
    stream: DataFrame, target: str, poll_seconds: int | None = None
) -> DataFrame:
    """Append a stream to a Parquet table using Spark's built-in exactly-once file sink, and return the table."""
    spark = stream.sparkSession
    _run_streaming_query(
        spark,
        stream.writeStream.format("parquet").option("path", target),
        target,
        poll_seconds,
    )
    return spark.read.schema(stream.schema).parquet(target)


def _run_streaming_query(
    spark: SparkSession, writer: DataStreamWriter, target: str, poll_seconds: int | None
) -> None:
    checkpoint_path = f"{target}/{CHECKPOINT_DIR}"
    if not filesystem.exists(spark, checkpoint_path) and filesystem.glob(
        spark, target, filesystem.VISIBLE_GLOB
    ):
        # A new checkpoint restarts micro-batch IDs at 0, so new micro-batches would be mistaken for replays.
        raise FileExistsError(f"{target} holds data that did not come from this stream")
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
