"""Tests for word hashing, message serialization, and the exchange between bundles and shards."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sampleblocks.llm.arrays import flatten_bytes
from sampleblocks.llm.bundles import (
    Exchange,
    TaskSizing,
    bundle_documents,
    pack,
    unpack,
    map_with_frequencies,
)
from sampleblocks.llm.scratch import temporary_tables
from sampleblocks.llm.words import split_words
from tests.llm.corpora import documents, generate_text, tokenize_words


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAzZ[@É \t\r\x0e\x08\0", "abcdefgh"])).map("".join)
    )
)
def test_word_hashes_match_only_for_equal_words(texts):
    actual = split_words(*flatten_bytes(pa.array(texts, pa.string())))
    words = [word for text in texts for word in tokenize_words(text)]

    assert np.diff(actual.offsets).tolist() == [
        len(tokenize_words(text)) for text in texts
    ]
    assert (
        len(set(words))
        == len(set(actual.hashes))
        == len(set(zip(words, actual.hashes)))
    )


def test_pack_unpack_round_trip():
    columns = [
        np.array([0, 255, 256]),
        np.array([-1, 2**62]),
        np.zeros(2, np.uint32),
        np.array([True]),
        np.arange(0),
    ]
    assert [column.tolist() for column in unpack(pack(*columns))] == [
        column.tolist() for column in columns
    ]


@pytest.mark.parametrize(
    "n_shards, spans",
    [(1, [1]), (512, [1]), (513, [23, 1]), (30_000_000, [96_721, 311, 1])],
)
def test_hop_count_grows_with_shard_count(n_shards, spans):
    assert TaskSizing().spans(n_shards) == spans


@pytest.fixture(scope="module")
def bundles(spark):
    docs_df = documents(
        spark, [(i, generate_text(i, 50)) for i in range(100)]
    ).selectExpr("doc_id", "binary(text) AS text")
    with temporary_tables(spark) as temp_tables:
        yield bundle_documents(docs_df, temp_tables, TaskSizing(bundle_bytes=1))[0]


def test_frequencies_are_correct_with_two_relay_levels(bundles):
    def extract_word_keys(batch):
        return SimpleNamespace(keys=split_words(*flatten_bytes(batch["text"])).hashes)

    def build_frequency_table(batch, _, frequencies):
        return pa.table({"doc_id": batch["doc_id"], "frequencies": [frequencies]})

    sizing = TaskSizing(shard_keys=100, fan_out=4)
    schema = "doc_id long, frequencies array<long>"
    actual = dict(
        map_with_frequencies(
            bundles, sizing, 5000, extract_word_keys, build_frequency_table, schema
        ).collect()
    )

    counts = Counter(
        word for i in range(100) for word in tokenize_words(generate_text(i, 50))
    )
    assert actual == {
        i: [counts[word] for word in tokenize_words(generate_text(i, 50))]
        for i in range(100)
    }


def test_hot_key_is_preaggregated_before_reaching_its_shard(bundles):
    exchange = Exchange(
        bundles, lambda _: np.array([[17], [-5], [1]]), 27, TaskSizing(fan_out=3)
    )
    shard_messages = exchange.at_shards.applyInArrow(
        lambda messages: messages.select(["body"]), "body binary"
    ).collect()
    keys, counts = np.hstack([unpack(row.body) for row in shard_messages])
    assert (keys.tolist(), counts.sum()) == ([-5] * 3, 100)
