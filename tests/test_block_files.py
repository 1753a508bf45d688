"""Test reading externally written directories of plain block files and MLlib vector batches."""

import pytest
from pyspark.ml.linalg import DenseVector, SparseVector, Vectors

from sampleblocks import open_blocks
from sampleblocks.functions.records import RecordShape
from sampleblocks.learning.classifiers import decision_tree
from sampleblocks.plans import chains, maintain, reports
from tests.helpers import assert_same_rows, make_noisy_dataset, read_parquet_column

SHAPE = RecordShape(4)


@pytest.fixture
def folder(spark, tmp_path):
    """Write three Parquet files of labels and vectors (half sparse) with default column names, plus a success marker."""
    matrix, labels = make_noisy_dataset(900)
    vectors = [
        Vectors.sparse(4, dict(enumerate(row))) if i % 2 else Vectors.dense(row)
        for i, row in enumerate(matrix)
    ]
    df = spark.createDataFrame(zip(labels.tolist(), vectors)).coalesce(1)
    df.write.option("maxRecordsPerFile", 300).parquet(f"{tmp_path}/theirs")
    return tmp_path / "theirs"


def test_plain_directory_supports_sampling_and_training_in_place(
    spark, folder, tmp_path
):
    blocks = open_blocks(spark, str(folder))
    [sampled_block], files = blocks.sample(1).blocks, sorted(folder.glob("part-*"))
    full_data_file, unused_file = (
        file for file in files if file != files[sampled_block]
    )
    unused_file.write_bytes(b"made-up damage")
    original_contents = {file: file.read_bytes() for file in folder.iterdir()}

    counts = reports.report_block_distributions(
        blocks, f"{tmp_path}/report", n_drawn=1
    ).collect()
    estimators = {"tree": decision_tree(4)}
    _, block_result = reports.report_block_vs_full(
        blocks, f"{tmp_path}/fits", SHAPE, estimators, full=str(full_data_file)
    ).collect()

    assert (
        blocks.blocks() == [0, 1, 2] and blocks.read([sampled_block, 7]).count() == 300
    )
    assert sorted(
        row.label for row in blocks.records([sampled_block]).collect()
    ) == sorted(read_parquet_column([files[sampled_block]], "_1"))
    assert ({row.block_no for row in counts}, sum(row["count"] for row in counts)) == (
        {sampled_block},
        300,
    )
    assert (
        block_result.block_no,
        block_result.n_train,
        block_result.accuracy > 0.7,
    ) == (sampled_block, 300, True)
    assert {file: file.read_bytes() for file in folder.iterdir()} == original_contents


def test_open_blocks_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_blocks(spark, str(tmp_path))


@pytest.mark.parametrize("as_stream", [False, True])
def test_vector_pipeline_produces_vector_blocks_and_predictions(
    spark, folder, tmp_path, as_stream
):
    args = spark, str(folder), f"{tmp_path}/chain", 2, SHAPE, decision_tree(4)
    scored_df = chains.vector_batches_to_predictions(*args, as_stream=as_stream)

    matrix, labels = make_noisy_dataset(900)
    assert_same_rows(
        scored_df.select("label", "features"),
        list(zip(labels.tolist(), matrix.tolist())),
    )
    held_out_rows = scored_df.filter("block_no != train_block").collect()
    assert (
        sum(row.label == row.prediction for row in held_out_rows)
        > 0.8 * len(held_out_rows)
        > 300
    )
    compacted_store = maintain.compact_store(
        open_blocks(spark, f"{tmp_path}/chain/blocks"), f"{tmp_path}/compact"
    )
    vector_types = [
        type(row[1]) for row in compacted_store.read().drop("batch_no").collect()
    ]
    assert vector_types.count(DenseVector) == vector_types.count(SparseVector) == 450
