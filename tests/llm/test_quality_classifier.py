"""Tests for the attention-based quality classifier: gradients, held-out accuracy and attention weights."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.llm.attention import AttentionNetwork
from sampleblocks.llm.passages import PASSAGE_WORDS, Bags, extract_passage_features
from sampleblocks.llm.quality_classifier import QualityClassifier
from sampleblocks.llm.queries import quality_scores, read_table
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_text_with_spam(seed, n_passages, spam_at=None):
    """Generate text, turning the passage at index ``spam_at``, if given, into synthetic spam."""
    passages = [generate_text(100 * seed + i, PASSAGE_WORDS) for i in range(n_passages)]
    if spam_at is not None:
        passages[spam_at] = "!! ".join(passages[spam_at].upper().split())
    return " ".join(passages)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (i, generate_text_with_spam(i, 6, None if i % 2 else i % 5)) for i in range(120)
    ]
    labels = [(i, i % 2) for i in range(120)] + [
        (0, 0),
        (None, 1),
        (9001, None),
        (9004, 1),
        (9005, 7),
        (777, 0),
    ]
    return add_conflicting_columns(
        documents(spark, rows + EDGE_CASE_TEXTS), "label", "passages"
    ), create_local_dataframe(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def classifier(training):
    return QualityClassifier.fit(*training)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.random((9, 5)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])
    network = AttentionNetwork(5, seed=0)
    network.weights["output"] += rng.normal(size=len(network.weights["output"]))

    def compute_perturbed_loss(name, delta):
        network.weights[name] += delta
        scores = network.forward(bags).scores
        network.weights[name] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(bags, labels).items():
        step = 1e-5 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_attention_peaks_on_spam_passage_in_long_document(spark, classifier):
    rows = [
        (0, generate_text_with_spam(500, 40)),
        (1, generate_text_with_spam(500, 40, spam_at=39)),
    ]
    clean_row, spam_row = sorted(classifier.score(documents(spark, rows)).collect())

    assert spam_row.score < 0.3 < 0.7 < clean_row.score
    assert np.argmax(spam_row.attention) == 39 and sum(
        spam_row.attention
    ) == pytest.approx(1)


def test_passage_features_are_independent_of_batching():
    texts = [b"", b"ab cd", b"cd cd ab", b" \n", generate_text(1, 130).encode(), b""]
    batched = extract_passage_features(pa.array(texts))
    per_text_features = [
        extract_passage_features(pa.array([text])).features for text in texts
    ]
    assert batched.offsets.tolist() == [0, 1, 2, 3, 4, 7, 8]
    assert np.array_equal(batched.features, np.vstack(per_text_features))


def test_edge_case_rows_are_scored_and_filtered(spark, classifier):
    docs_df = add_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, (1, " ".join([generate_text(1, 3000)] * 200))]
        ),
        "score",
    )
    scored_rows = classifier.score(docs_df).collect()
    filtered_df = classifier.filter(docs_df, 0.5)

    assert len(scored_rows) == len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == sum(
        row.score >= 0.5 for row in scored_rows
    )


def test_fit_respects_document_and_passage_limits(training, monkeypatch):
    train_calls = []
    monkeypatch.setattr(
        AttentionNetwork,
        "train",
        lambda _, bags, labels, *args: train_calls.append((len(labels), bags)),
    )
    QualityClassifier.fit(*training, max_documents=30)
    QualityClassifier.fit(*training, max_passages=62)
    assert train_calls[0][0] == 30 and 60 <= len(train_calls[1][1].features) <= 62


def test_untrained_classifier_returns_neutral_scores(spark):
    untrained = QualityClassifier.fit(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert {
        row.score
        for row in untrained.score(documents(spark, EDGE_CASE_TEXTS)).collect()
    } == {0.5}
    assert untrained.score(documents(spark, [])).collect() == []


def test_report_is_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = read_table(spark, data_dir, "labels")
    report_by_id = {
        row.doc_id: row for row in quality_scores(spark, data_dir).collect()
    }
    held_out_labels = [
        row for row in labels_df.collect() if report_by_id[row.doc_id].held_out
    ]

    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in report_by_id.items()
    )
    assert (
        np.mean(
            [
                report_by_id[row.doc_id].predicted == row.quality
                for row in held_out_labels
            ]
        )
        > 0.97
    )

    flipped_labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir).select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(quality_scores(spark, str(tmp_path)), list(report_by_id.values()))
