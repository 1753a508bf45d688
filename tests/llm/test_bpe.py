"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sampleblocks.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_tokens,
    encode_texts,
)
from sampleblocks.llm.queries import VOCABULARY_FILE, read_table, token_round_trip
from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def expected():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cn", "Cs"]))
        | st.text(" \n'stle1é\x1c\x85"),
        max_size=5,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, expected, texts):
    token_ids = codec.encode(texts)
    assert token_ids.to_pylist() == [expected(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_varied_lengths_and_tied_ranks_match_tiktoken(codec, expected):
    rng = random.Random(0)
    lengths = [*range(1, 40), 63, 64, 65, 255, 256, 257, 20_000]
    alphabets = "a", "ab", "ther", " ", "!.", "éß中"
    texts = [
        "".join(rng.choices(alphabet, k=n)) for n in lengths for alphabet in alphabets
    ]
    assert codec.encode(texts).to_pylist() == [expected(text) for text in texts]


def test_supports_ranks_out_of_merge_order():
    rng = random.Random(1)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 6))).encode() for _ in range(150)
    )
    ranks = SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = [token.decode() for token in tokens] + [
        "".join(rng.choices("abc", k=n)) for n in range(300)
    ]
    assert BytePairCodec(ranks).encode(texts).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_rejects_incomplete_vocabulary_and_unknown_token_ids():
    with pytest.raises(ValueError, match="256 single bytes"):
        BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        BytePairCodec(SINGLE_BYTE_RANKS | {b"ab": 300}).decode(pa.array([[299]]))


def test_edge_case_rows_round_trip(spark, codec, expected):
    rows = [*EDGE_CASE_TEXTS, (1, generate_text(1, 3000) * 250), (2, "<|endoftext|>")]
    encoded_df = encode_texts(
        add_conflicting_columns(documents(spark, rows), "token_ids"), codec
    )
    actual = (
        decode_tokens(encoded_df, codec)
        .select("doc_id", "token_ids", "decoded", "computed")
        .collect()
    )
    assert Counter(
        (doc_id, tuple(ids), bytes(decoded), computed)
        for doc_id, ids, decoded, computed in actual
    ) == Counter(
        (doc_id, tuple(expected(text or "")), (text or "").encode(), "mine")
        for doc_id, text in rows
    )
    assert (
        decode_tokens(spark.sql("SELECT cast(NULL AS array<int>) AS token_ids"), codec)
        .first()
        .decoded
        == b""
    )
    assert encode_texts(documents(spark, []), codec).collect() == []


def test_report_matches_tiktoken(spark, data_dir, expected):
    def build_expected_row(doc_id, text):
        token_ids = expected(text)
        hash_inputs = ",".join(map(str, token_ids)), text
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = read_table(spark, data_dir).select("doc_id", "text").collect()
    assert sorted(collect_rows(token_round_trip(spark, data_dir))) == sorted(
        build_expected_row(*row) for row in rows
    )
