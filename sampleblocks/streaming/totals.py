"""Tables of running totals that a stream updates with low write amplification.

A table consists of *runs*, each holding the partial aggregates of a range of micro-batches. Each micro-batch adds a
run, and runs of equal length are compacted, like carries in a binary counter. After n micro-batches there are at most
log2(n) + 1 runs, and no row has been rewritten more than log2(n) times. The runs are summed on read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.sources import filesystem
from sampleblocks.streaming.feeds import run_micro_batches
from sampleblocks.streaming.tables import no_rows_of

Transform = Callable[[DataFrame], DataFrame]

# Retain the runs of the latest few state versions so that in-flight reads can finish.
_STATE_VERSIONS_TO_RETAIN = 3


def _get_run_paths(target: str, n_micro_batches: int) -> list[str]:
    """Return the paths of the runs that cover the first ``n_micro_batches``, latest first."""
    run_paths, end = [], n_micro_batches
    while end > 0:
        start = end & (end - 1)
        run_paths.append(f"{target}/increments-{start:010d}-{end - 1:010d}")
        end = start
    return run_paths


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """Read the keys and sums stored so far by :func:`maintain_running_totals`. The stream may still be running."""
    settings = filesystem.read_job_settings(spark, target)
    run_ends = [
        int(path.rpartition("-")[2])
        for path in filesystem.glob(spark, target, "increments-*")
    ]
    run_paths = _get_run_paths(target, max(run_ends, default=-1) + 1)
    df = spark.read.schema(settings["columns"]).parquet(
        *map(filesystem.escape, run_paths)
    )
    return _sum_by_keys(df, settings["keys"]) if len(run_paths) > 1 else df


def maintain_running_totals(
    stream: DataFrame,
    target: str,
    aggregate: Transform,
    keys: Sequence[str],
    add_derived_columns: Transform = lambda df: df,
    poll_seconds: int | None = None,
    **settings: object,
) -> DataFrame:
    """Upsert each micro-batch's sums into a stored table, and return the table.

    ``aggregate`` reduces a micro-batch to ``keys`` and additive columns. ``add_derived_columns`` computes the remaining
    columns, for each run and for the final result. Runs are committed by atomic rename, so readers never see a partial
    update. The table is the only state, and there is no watermark, so late data is never dropped. A restart must use
    the same ``settings``.
    """
    spark = stream.sparkSession
    schema = aggregate(no_rows_of(stream)).schema.toNullable()
    filesystem.init_output_folder(
        spark, target, keys=list(keys), columns=schema.toDDL(), **settings
    )
    publisher = filesystem.VersionPublisher(spark)

    def upsert(micro_batch_df: DataFrame, arrival_no: int) -> None:
        run_path, *unchanged_paths = _get_run_paths(target, arrival_no + 1)
        if filesystem.exists(spark, run_path):
            return
        totals_df = aggregate(micro_batch_df)
        if paths_to_compact := [
            filesystem.escape(path)
            for path in _get_run_paths(target, arrival_no)
            if path not in unchanged_paths
        ]:
            totals_df = _sum_by_keys(
                totals_df.union(spark.read.schema(schema).parquet(*paths_to_compact)),
                keys,
            )
        with publisher.publishing(run_path) as staging_path:
            add_derived_columns(totals_df).write.parquet(staging_path)
        publisher.keep_only(
            path
            for age in range(_STATE_VERSIONS_TO_RETAIN)
            for path in _get_run_paths(target, arrival_no + 1 - age)
        )

    run_micro_batches(stream, target, upsert, poll_seconds)
    return add_derived_columns(read_totals(spark, target))
