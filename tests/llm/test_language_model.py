"""Tests for the sharded n-gram model against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from sampleblocks.llm.bundles import TaskSizing
from sampleblocks.llm.elias_fano import EliasFano
from sampleblocks.llm.language_model import NgramModel
from sampleblocks.llm.ngram_trie import PROBABILITIES, ZERO_CODE, NgramTrie, quantise
from sampleblocks.llm.queries import language_model_scores, read_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    FINE_GRAIN,
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    add_conflicting_columns,
    tokenize_words,
)

END = b""


class ReferenceNgramModel:
    def __init__(self, texts, order, discount):
        self.order, self.discount = order, discount
        self.counts = Counter(
            ngram[offset:]
            for text in texts
            for ngram in self.grams(text)
            for offset in range(order)
        )
        self.totals, self.kinds = Counter(), Counter(
            ngram[:-1] for ngram in self.counts
        )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def grams(self, text):
        tokens = [END] * (self.order - 1) + tokenize_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def chance(self, ngram):
        total = self.totals[ngram[:-1]]
        n_distinct = self.kinds[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (total + 0.5 * (n_distinct + 1))
        if total == 0:
            return self.chance(ngram[1:])
        discounted_prob = max(self.counts[ngram] - self.discount, 0) / total
        backoff = self.discount * n_distinct / total
        return quantize_probability(discounted_prob) + quantize_probability(
            backoff
        ) * self.chance(ngram[1:])

    def scores(self, text):
        ngrams = self.grams(text)
        base_score, score = (
            sum(math.log10(self.chance(ngram[-n:])) for ngram in ngrams)
            for n in (1, self.order)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            base_score,
            score,
        )


def quantize_probability(probability):
    return 10 ** (round(math.log10(probability) * 256) / 256) if probability else 0.0


@pytest.mark.parametrize(
    "order, discount, grain",
    [(3, 1.0, FINE_GRAIN), (4, 0.7, FINE_GRAIN), (2, 0.5, TaskSizing())],
)
def test_scores_match_reference_model(spark, order, discount, grain):
    train_rows = (
        [(i, f"of the {generate_text(i, 60, n_kinds=50)} Of The") for i in range(60)]
        + EDGE_CASE_TEXTS
        + [(70, "a " * 3000)]
    )
    rows = train_rows + [
        (80, generate_text(80, 300)),
        (81, make_near_duplicate(train_rows[0][1], 0, 3)),
        (82, "unseen unseen of the"),
    ]
    model = NgramModel.fit(
        add_conflicting_columns(documents(spark, train_rows)),
        order,
        discount,
        grain=grain,
    )
    reference = ReferenceNgramModel([text for _, text in train_rows], order, discount)
    scores_df = model.score(add_conflicting_columns(documents(spark, rows), "score"))
    assert_same_rows(
        scores_df, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )
    unigrams = [ngram for ngram in reference.counts if len(ngram) == 1] + [(b"unseen",)]
    assert sum(
        reference.chance((END, b"of", b"the", *unigram)[-order:])
        for unigram in unigrams
    ) == pytest.approx(1, abs=0.01)


def test_single_shard_model_scores_large_corpus_in_bounded_batches(spark, monkeypatch):
    def bounded_lookup(trie, ngrams, original_lookup=NgramTrie.lookup):
        assert len(ngrams[0]) < 3000
        return original_lookup(trie, ngrams)

    monkeypatch.setattr(NgramTrie, "lookup", bounded_lookup)
    rows = [(i, generate_text(i, 100)) for i in range(150)]
    model = NgramModel.fit(documents(spark, rows[:3]), order=2, grain=FINE_GRAIN)
    reference = ReferenceNgramModel([text for _, text in rows[:3]], 2, 1.0)

    assert model.layout.n_shards == 1
    assert_same_rows(
        model.score(documents(spark, rows)),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_report_matches_reference_and_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    rows = collect_rows(read_table(spark, data_dir).select("doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3, 1.0
    )
    report_df = language_model_scores(spark, data_dir)
    assert_same_rows(
        report_df.select(
            "doc_id",
            "held_out",
            "train_tokens",
            "n_tokens",
            "n_known",
            "base_score",
            "score",
        ),
        [
            (
                doc_id,
                doc_id in held_out_ids,
                reference.totals[()],
                *reference.scores(text),
            )
            for doc_id, text in rows
        ],
    )
    assert (
        sum(
            row.score - row.base_score for row in report_df.filter("held_out").collect()
        )
        > 0
    )


def test_empty_tables(spark):
    model = NgramModel.fit(documents(spark, []))
    assert collect_rows(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "n_values, largest", [(0, 1), (1, 1), (500, 20), (500, 10**4), (500, 2**60)]
)
def test_elias_fano_access_search_and_size(n_values, largest):
    rng = np.random.default_rng(0)
    values = np.sort(rng.integers(0, largest, n_values))
    encoded = EliasFano.encode(values)
    sequence = EliasFano(memoryview(encoded))
    targets = np.sort(
        np.concatenate([values[::9], values[::7] + 1, rng.integers(0, 2 * largest, 50)])
    )
    (indexes, successors), expected = sequence.successors(targets), np.searchsorted(
        values, targets
    )
    assert sequence[np.arange(n_values)].tolist() == values.tolist()
    assert (indexes.tolist(), successors.tolist()) == (
        expected.tolist(),
        np.append(values, -1)[expected].tolist(),
    )
    assert (
        len(encoded)
        <= 64 + n_values * (3 + math.log2(max(1, largest / max(1, n_values)))) / 8
    )


def test_trie_lookup_after_save_and_open(tmp_path):
    ngrams = np.array([(1, 2, 3), (1, 2, 0), (1, 9, 3), (2**33, 2, 5)]).T
    encoded = NgramTrie.encode(
        list(ngrams), np.array([10, 20, 30, 40]), np.array([7, 7, 8, 9])
    )
    trie = NgramTrie.open(f"{tmp_path}/{NgramTrie.save(encoded, str(tmp_path))}", 3)
    queries = np.array(
        [
            (1, 2, 0),
            (2**33, 2, 5),
            (1, 2, 4),
            (1, 2, 7),
            (1, 3, 3),
            (0, 0, 0),
            (2**34, 2, 5),
        ]
    ).T
    probabilities, backoffs = trie.lookup(list(queries))
    assert probabilities.tolist() == [20, 40, *[ZERO_CODE] * 5]
    assert backoffs.tolist() == [7, 9, 7, 7, 0, 0, 0]


def test_quantization_error_is_within_half_a_percent():
    probabilities = np.append(np.geomspace(1e-15, 1, 1000), 0)
    assert np.allclose(
        PROBABILITIES[quantise(probabilities)], probabilities, rtol=0.005, atol=0
    )
