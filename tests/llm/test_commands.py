"""Tests for the corpus CLI commands, including saving and loading models. All texts are synthetic."""

import os
import shlex

import pytest

from sampleblocks.llm.__main__ import main
from sampleblocks.llm.queries import VOCABULARY_FILE
from tests.helpers import write_parquet
from tests.llm.corpora import generate_text

TEXTS = [
    *(generate_text(i, 80) for i in range(4)),
    generate_text(0, 80),
    "BUY!! " * 80 + "at shop@example.com",
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command on small test tables and returns its sorted output rows, if any.

    In a command, ``~~`` expands to the corpus directory, ``~`` to a glob matching it, and ``@`` to the output path.
    """
    corpus_dir = tmp_path_factory.mktemp("corpus") / "odd [name] é"
    write_parquet(
        corpus_dir / "docs/0.parquet",
        doc_id=range(6),
        text=TEXTS,
        source=list("aaaabb"),
    )
    write_parquet(
        corpus_dir / "labels/0.parquet", doc_id=range(6), quality=[1, 1, 1, 1, 1, 0]
    )
    write_parquet(
        corpus_dir / "chats/0.parquet",
        conv_id=[1],
        turn=[0],
        role=["user"],
        text=["hi"],
    )

    def run_command(command):
        output_path = tmp_path_factory.mktemp("output") / "table"
        placeholders = {
            "~~": str(corpus_dir),
            "~": f"{corpus_dir.parent}/*",
            "@": str(output_path),
        }
        arg_parts = [arg.partition("/") for arg in shlex.split(command)]
        main(
            [
                placeholders.get(prefix, prefix) + sep + suffix
                for prefix, sep, suffix in arg_parts
            ]
        )
        return (
            sorted(spark.read.parquet(str(output_path)).collect())
            if output_path.exists()
            else None
        )

    return run_command


def test_saved_classifier_filters_low_quality_documents(run):
    run("train-classifier ~/docs ~/labels ~~/classifier.json")
    assert [
        row.doc_id for row in run("classify ~/docs ~~/classifier.json --output @")
    ] == [0, 1, 2, 3, 4]


def test_saved_language_model_scores_duplicated_training_text_higher(run):
    run("train-lm ~/docs ~~/model --order 2")
    scores = [row.score for row in run("score-lm ~/docs ~~/model --output @")]
    assert scores[0] == scores[4] > max(scores[1:4])


def test_commands_without_trained_model(run):
    vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    run(f"encode ~/docs {vocab_path} --output ~~/tokens")

    assert [
        row.decoded.decode() for row in run(f"decode ~/tokens {vocab_path} --output @")
    ] == TEXTS
    assert [row.doc_id for row in run("dedup ~/docs --keep largest --output @")] == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert [row.component_id for row in run("dedup-near ~/docs --mark --output @")] == [
        0,
        1,
        2,
        3,
        0,
        5,
    ]
    assert run("dedup-passages ~/docs --output @")[4].kept_bytes == b""
    assert [row.kept for row in run("outliers ~/docs --by source --output @")] == [
        True
    ] * 5 + [False]
    assert run("mask ~/docs --output @")[5].text.endswith("at <EMAIL>")
    assert {
        row.source
        for row in run("""mix ~/docs --weights '{"b": 1}' --epochs 5 --output @""")
    } == {"b"}
    assert (
        run("format-chats ~/chats --output @")[0].formatted
        == "<turn>user<says>hi</turn>\n"
    )
