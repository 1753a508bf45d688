"""End-to-end pipelines from raw text or batches to blocks, reports, model comparisons and predictions.

A pipeline writes one directory per stage under its target. When rerun with the same settings, it skips completed
stages and resumes from the first incomplete one.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sampleblocks.bounds import require_positive
from sampleblocks.functions.draws import DEFAULT_SEED, sample_blocks
from sampleblocks.functions.lines import LineFormat
from sampleblocks.functions.records import RecordShape
from sampleblocks.learning.classifiers import Classifier, fit
from sampleblocks.learning.experiments import block_vs_full, sample_usable_blocks
from sampleblocks.operators.distribution import (
    count_values_by_block,
    compare_block_and_total_counts,
)
from sampleblocks.plans.convert import RECORDS_DIR, convert_lines
from sampleblocks.plans.cut import cut_batches
from sampleblocks.plans.stages import StagedOutput
from sampleblocks.sources import filesystem
from sampleblocks.sources.reports import write_block_reports, write_report
from sampleblocks.sources.store import BlockStore
from sampleblocks.streaming.feeds import BatchFileStream
from sampleblocks.streaming.ingest import ingest_parquet_batches


def lines_to_blocks(
    spark: SparkSession,
    source: str,
    target: str,
    line_format: LineFormat,
    n_blocks: int,
    seed: int = DEFAULT_SEED,
    keyed: bool = False,
) -> BlockStore:
    """Convert raw lines to ``n_blocks`` evenly sized batch files, then partition them into ``n_blocks`` blocks.

    Writes ``converted/records``, ``converted/quarantine`` and the ``blocks`` store under ``target``.
    """
    require_positive(n_blocks=n_blocks)
    source = filesystem.qualify_path(spark, source)
    stages = StagedOutput(
        spark,
        target,
        source=source,
        format=repr(line_format),
        n_blocks=n_blocks,
        seed=seed,
        keyed=keyed,
    )
    converted_path = stages.run(
        "converted",
        lambda path: convert_lines(
            spark, source, path, line_format, n_blocks, keyed=keyed
        ),
    )
    blocks_path = stages.run(
        "blocks",
        lambda path: cut_batches(
            spark, f"{converted_path}/{RECORDS_DIR}", path, n_blocks, ["line_id"], seed
        ),
    )
    return BlockStore.open(spark, blocks_path)


def lines_to_distribution_reports(
    spark: SparkSession,
    source: str,
    target: str,
    line_format: LineFormat,
    n_blocks: int,
    feature_no: int = 0,
    n_drawn: int = 4,
    seed: int = DEFAULT_SEED,
    keyed: bool = False,
) -> DataFrame:
    """Run :func:`lines_to_blocks`, then count one feature's values in the full dataset and in sampled blocks.

    Writes CSV reports to ``distribution/total`` and ``distribution/drawn``. Returns both counts side by side.
    """
    sampled_blocks = sample_blocks(range(n_blocks), n_drawn, seed)
    store = lines_to_blocks(spark, source, target, line_format, n_blocks, seed, keyed)
    stages = StagedOutput(
        spark, f"{target}/distribution", feature_no=feature_no, blocks=sampled_blocks
    )
    counts = stages.table(
        "counts", lambda: count_values_by_block(store.read(), feature_no)
    )
    stages.run(
        "total",
        lambda path: write_report(counts.groupBy("value").sum("block_count"), path),
    )
    stages.run(
        "drawn",
        lambda path: write_block_reports(
            counts.filter(counts["block_no"].isin(sampled_blocks)), path, sampled_blocks
        ),
    )
    return compare_block_and_total_counts(counts, sampled_blocks)


def lines_to_model_comparison(
    spark: SparkSession,
    source: str,
    target: str,
    line_format: LineFormat,
    n_blocks: int,
    shape: RecordShape,
    estimators: Mapping[str, Estimator],
    seed: int = DEFAULT_SEED,
    keyed: bool = False,
) -> DataFrame:
    """Run :func:`lines_to_blocks`, then compare training on one block with training on 90% of the records.

    Writes the accuracies and fit times to ``comparison/results`` and returns them.
    """
    store = lines_to_blocks(spark, source, target, line_format, n_blocks, seed, keyed)
    estimator_params = {
        name: _get_explicit_params(estimator) for name, estimator in estimators.items()
    }
    stages = StagedOutput(
        spark, f"{target}/comparison", shape=repr(shape), estimators=estimator_params
    )
    return stages.table(
        "results",
        lambda: block_vs_full(store.read(), shape, estimators, ["line_id"], seed),
    )


def vector_batches_to_predictions(
    spark: SparkSession,
    source: str,
    target: str,
    n_blocks: int,
    shape: RecordShape,
    estimator: Estimator,
    key: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    as_stream: bool = False,
) -> DataFrame:
    """Partition MLlib vectors into blocks in batch or streaming mode, fit on one random block and score all rows.

    Writes the model and the ``blocks`` store, which keeps features as vectors, under ``target``. Returns the stored
    records with their ``prediction`` and the ``train_block`` that the model was fitted on.
    """
    source = filesystem.qualify_path(spark, source)
    settings = {
        "n_blocks": n_blocks,
        "shape": repr(shape),
        "key": list(key),
        "seed": seed,
        "as_stream": as_stream,
    }
    stages = StagedOutput(
        spark,
        target,
        source=source,
        estimator=_get_explicit_params(estimator),
        **settings,
    )
    if as_stream:
        store = ingest_parquet_batches(
            BatchFileStream(spark, source), f"{target}/blocks", n_blocks, key, seed
        )
    else:
        blocks_path = stages.run(
            "blocks",
            lambda path: cut_batches(
                spark, source, path, n_blocks, key, seed, vectors=True
            ),
        )
        store = BlockStore.open(spark, blocks_path)
    [(train_block, n_train)] = sample_usable_blocks(store, shape, 1, seed).items()

    def fit_and_save(path: str) -> None:
        fit(
            estimator,
            store.records([train_block]),
            shape,
            n_train,
            key or store.row_key,
        ).save(spark, path)

    classifier = Classifier.load(
        spark, stages.run(f"model-of-block-{train_block}", fit_and_save)
    )
    return classifier.predict(store.records()).withColumn(
        "train_block", F.lit(train_block)
    )


def _get_explicit_params(estimator: Estimator) -> dict[str, str]:
    return {
        param.name: str(value)
        for param, value in estimator.extractParamMap().items()
        if estimator.isSet(param)
    }
