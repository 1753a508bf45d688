"""Test the CLI end to end, covering raw text ingestion, reports, models and streaming."""

import json
import re
import shlex

import pytest
from pyspark.ml.linalg import VectorUDT

from sampleblocks.cli import build_parser, main
from sampleblocks.sources.store import BlockStore
from tests.helpers import lines_in, make_noisy_dataset, write_lines, write_parquet


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory with baskets, candidate itemsets, raw lines, converted records and a three-block store."""
    base_dir = tmp_path_factory.mktemp("cli")
    matrix, labels = make_noisy_dataset(900)
    write_lines(
        base_dir / "raw/a.csv",
        [",".join(map(str, [2 * y - 1, *x])) for x, y in zip(matrix, labels)] + ["?"],
    )
    write_lines(base_dir / "baskets/a.txt", ["1,2,3", "2,1", "3"])
    write_parquet(base_dir / "candidates.parquet", item_list=[[1, 2], [2, 3]])
    run(base_dir, "convert ~/raw ~/converted --format label-first --files 3")
    run(base_dir, "cut-batches ~/converted/records ~/store")
    return base_dir


def run(base_dir, command):
    main([arg.replace("~", str(base_dir)) for arg in shlex.split(command)])


def test_every_command_has_help(capsys):
    commands = re.findall(r"^    ([a-z-]+)", build_parser().format_help(), re.MULTILINE)

    assert {"convert", "stream-refit"} <= set(commands)
    for name in commands:
        with pytest.raises(SystemExit):
            main([name, "--help"])
        assert f"sampleblocks {name}" in capsys.readouterr().out


def test_check_and_sample_store(spark, home, capsys):
    run(home, "check summary ~/store")
    run(home, "sample ~/store --choose 0 2 --output ~/sample")
    run(home, "block-distribution ~/store ~/report --draw 2 --bin-first")

    assert "n_batches" in capsys.readouterr().out
    assert {row.block_no for row in spark.read.parquet(f"{home}/sample").collect()} == {
        0,
        2,
    }
    assert len(list((home / "report").glob("block-*.csv"))) == 2


def test_block_vs_full_reports_fit_time_and_accuracy(home):
    run(
        home,
        "block-vs-full ~/store ~/versus.json --width 4 --algorithms random_forest --trees 3 --max-depth 4",
    )

    results = json.loads((home / "versus.json").read_text())
    assert {result["trained_on"] for result in results} == {"full", "block"}
    assert all(
        result["fit_seconds"] > 0 and result["accuracy"] > 0.7 for result in results
    )


def test_fit_times_reports_speedup_relative_to_full_fit(spark, home):
    run(
        home,
        "fit-times ~/store --width 4 --algorithms logistic_regression --draw 1 9 --output ~/times",
    )

    block_result, full_result = sorted(spark.read.parquet(f"{home}/times").collect())
    assert (block_result.n_blocks, full_result.n_blocks, full_result.speedup) == (
        1,
        3,
        1.0,
    )
    assert block_result.speedup == full_result.fit_seconds / block_result.fit_seconds


def test_train_and_predict_with_saved_model(spark, home):
    run(home, "train ~/store ~/model --width 4 --draw 1 --max-depth 4")
    run(home, "predict ~/model ~/converted/records --keep line_id --output ~/predicted")
    assert (
        spark.read.parquet(f"{home}/predicted").filter("label = prediction").count()
        > 720
    )


def test_model_pipeline_reuses_results_on_rerun(home, capsys):
    command = "lines-to-models ~/raw ~/chain --format label-first --width 4 --blocks 2 --algorithms logistic_regression"
    run(home, command)
    first_output = capsys.readouterr().out
    run(home, command)
    assert "fit_seconds" in first_output
    assert capsys.readouterr().out == first_output


def test_append_skips_already_ingested_batches(spark, home):
    run(home, "append ~/store ~/converted/records")
    assert BlockStore.open(spark, f"{home}/store").arrivals() == [0]


def test_stream_blocks_ingests_from_path(spark, home):
    run(
        home,
        "stream-blocks ~/converted/records ~/grown --blocks 2 --files-per-increment 2",
    )
    store = BlockStore.open(spark, f"{home}/grown")
    assert (store.arrivals(), store.read().count()) == ([0, 1], 900)


def test_vector_features_work_end_to_end_in_batch_and_streaming(spark, home):
    run(
        home,
        "convert ~/raw ~/vectors --format label-first --width 4 --files 2 --vectors",
    )
    run(
        home,
        "cut-batches ~/vectors/records ~/vector-store --vectors --files-per-block 2",
    )
    run(
        home,
        "stream-blocks ~/vectors/records ~/vector-stream --blocks 2 --schema 'label double, features vector'",
    )
    run(
        home,
        "watch-block-means ~/vectors/records ~/means --width 4 --blocks 1 --schema 'features vector'",
    )
    run(home, "totals ~/means --output ~/sums")

    assert [row.n_rows for row in spark.read.parquet(f"{home}/sums").collect()] == [
        900
    ] * 4
    for name in ("vector-store", "vector-stream"):
        run(home, f"train ~/{name} ~/{name}-model --width 4 --draw 1 --max-depth 4")
        run(home, f"predict ~/{name}-model ~/{name} --output ~/{name}-predicted")
        assert (
            spark.read.parquet(f"{home}/{name}").schema["features"].dataType
            == VectorUDT()
        )
        assert (
            spark.read.parquet(f"{home}/{name}-predicted")
            .filter("label = prediction")
            .count()
            > 720
        )


def test_itemset_support_accepts_candidate_table(home):
    run(home, "itemset-support ~/baskets ~/candidates.parquet ~/support")
    assert sorted(lines_in(home / "support/support")) == ["{1,2}: 2", "{2,3}: 1"]


EXPECTED_ROW_COUNTS = {
    "rebalance ~/converted/records @ --files 2 --vectors": 900,
    "cut-table ~/converted/records @ --blocks 2 --key line_id": 900,
    "adopt ~/converted/records @": 900,
    "compact ~/store @": 900,
    "merge ~/store @ --blocks 1": 900,
    "split ~/store @ --factor 2": 900,
    "expire ~/store @ --keep 1": 300,
    "reconcile ~/converted/records ~/store --output @": 0,
    "bad-lines ~/raw --width 4 --output @": 1,
    "audit ~/converted/records --width 4 --output @": 3,
    "compare cdf-gaps ~/store --width 4 --output @": 12,
    "estimate correlations ~/store --width 4 --draw 2 --output @": 6,
    "estimate-classes ~/store --band 1000 --output @": 2,
    "refine-means ~/store --width 4 --output @": 4,
    "error-curve ~/store --output @": 3,
    "support-by-file ~/baskets ~/candidates.parquet --output @": 2,
    "estimate-support ~/baskets ~/candidates.parquet --blocks 5 --output @": 2,
    "mine ~/baskets --min-share 0.5 --min-confidence 1 --output @": 2,
    "confusion ~/store --width 4 --max-depth 2 --output @": 8,
    "learning-curve ~/store ~/converted/records --width 4 --max-depth 2 --output @": 3,
    "cross-validate ~/store --width 4 --max-depth 2 --folds 2 --output @": 2,
    "tune ~/store ~/converted/records --width 4 --max-depths 1 2 --min-leaves 5 --output @": 2,
    "odds-ratios ~/store --width 4 --per-block --output @": 12,
    "block-vs-batch ~/store ~/converted/records --width 4 --output @": 6,
    "vote ~/store ~/converted/records --width 4 --output @": 900,
    "grow-ensemble ~/store ~/converted/records --width 4 --output @": 1,
}


@pytest.mark.parametrize("line", EXPECTED_ROW_COUNTS, ids=lambda line: line.split()[0])
def test_command_writes_expected_row_count(spark, home, tmp_path, line):
    run(home, line.replace("@", f"{tmp_path}/out"))
    assert spark.read.parquet(f"{tmp_path}/out").count() == EXPECTED_ROW_COUNTS[line]


FIRST_RUN_DIR = "increments-0000000000-0000000000"
EXPECTED_OUTPUT_DIRS = {
    "cut-text ~/raw --blocks 2 --parent @": "raw_2_blocks",
    "cut-text-batches ~/raw --blocks 2 --parent @": "raw_2_ordered_blocks",
    "lines-to-blocks ~/raw @ --format label-last --blocks 2": "blocks",
    "lines-to-distributions ~/raw @ --format label-last --blocks 2": "distribution/total",
    "total-distribution ~/store @": "_SUCCESS",
    "stream-convert ~/baskets @ --format baskets": "records/arrival_no=0",
    "stream-text-blocks ~/raw @ --blocks 2": "arrival_no=0/block_no=1",
    "watch-distribution ~/store @ --schema 'block_no int, features array<double>'": FIRST_RUN_DIR,
    "watch-block-means ~/converted/records @ --width 4 --blocks 2": FIRST_RUN_DIR,
    "watch-drift ~/converted/records @ ~/store --width 4": FIRST_RUN_DIR,
    "watch-itemsets ~/baskets @ ~/candidates.parquet": FIRST_RUN_DIR,
    "stream-score ~/converted/records @ ~/store --width 4 --max-depth 2": "scored/_spark_metadata/0",
    "stream-refit ~/converted/records @ --width 4 --max-depth 2 --blocks 2": "models/after-0000000000",
}


@pytest.mark.parametrize("line", EXPECTED_OUTPUT_DIRS, ids=lambda line: line.split()[0])
def test_command_creates_expected_output_path(home, tmp_path, line):
    run(home, line.replace("@", f"{tmp_path}/out"))
    assert (tmp_path / "out" / EXPECTED_OUTPUT_DIRS[line]).exists()
