"""Tests for exact deduplication against dictionary-based and SQL reference implementations."""

import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sampleblocks.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_duplicate_groups,
)
from sampleblocks.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates, read_table
from sampleblocks.llm.radix_trie import RadixTrie
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

KEY_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"x" * 70]), max_size=5
).map(b"".join)
LONG_TEXT = generate_text(1, 2000) * 200
ROWS = [
    (i, "hot" if i % 3 == 0 else f"text {i % 40}") for i in range(200)
] + EDGE_CASE_TEXTS
ROWS += [
    (300, LONG_TEXT),
    (301, LONG_TEXT),
    (302, LONG_TEXT[:-1]),
    (303, "Hot"),
    (304, "hot "),
    (305, "é"),
    (306, "e\u0301"),
]


def group_ids_by_text():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    return groups


def select_canonical_id(doc_ids, agg_func):
    return agg_func((doc_id for doc_id in doc_ids if doc_id is not None), default=None)


@settings(deadline=None, database=None)
@given(st.lists(KEY_STRATEGY), st.integers(0, 9999))
def test_trie_preserves_entries_across_spills(keys, max_bytes):
    trie, spilled_entries = RadixTrie(), []
    for doc_id, key in enumerate(keys):
        trie.insert(key, -doc_id)
        spilled_entries += sum(trie.spill(max_bytes), [])
        assert trie.n_bytes <= max_bytes
    for entry in spilled_entries:
        trie.insert(*entry)
    expected = {key: -doc_id for doc_id, key in enumerate(keys)}
    assert sorted(sum(trie.spill(), [])) == sorted(
        (key, doc_id, keys.count(key)) for key, doc_id in expected.items()
    )


@pytest.mark.parametrize(
    "keep, choose, trie_bytes", [("smallest", min, 0), ("largest", max, 3000)]
)
def test_canonical_ids_are_independent_of_memory_budget(
    spark, keep, choose, trie_bytes
):
    groups_df = find_duplicate_groups(
        documents(spark, ROWS), keep, trie_bytes=trie_bytes
    )
    assert Counter(collect_rows(groups_df)) == Counter(
        (
            select_canonical_id(doc_ids, choose),
            len(doc_ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, doc_ids in group_ids_by_text().items()
    )


@pytest.mark.parametrize("n_commonest", [3, 1000])
def test_keeps_exactly_one_row_per_text(spark, monkeypatch, n_commonest):
    monkeypatch.setattr("sampleblocks.llm.exact_dedup._N_COMMONEST", n_commonest)
    conflicting_columns = (
        "kept",
        "keep_id",
        "text_sha256",
        "digest",
        "common",
        "task",
        "is_pick",
    )
    docs_df = add_conflicting_columns(documents(spark, ROWS), *conflicting_columns)
    groups = group_ids_by_text()
    expected = Counter(
        (select_canonical_id(doc_ids, min), text) for text, doc_ids in groups.items()
    )
    marked_rows = mark_exact_duplicates(docs_df).collect()
    deduped_df = drop_exact_duplicates(docs_df)

    assert Counter(row[:2] for row in marked_rows) == Counter(ROWS)
    assert all(
        row.group_size == len(groups[row.text or ""]) and row.group == "mine"
        for row in marked_rows
    )
    assert (
        Counter((row.doc_id, row.text or "") for row in marked_rows if row.kept)
        == expected
    )
    assert deduped_df.dtypes == docs_df.dtypes
    assert (
        Counter((row.doc_id, row.text or "") for row in deduped_df.collect())
        == expected
    )


@pytest.mark.parametrize("hot_id", ["-1", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, hot_id):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    columns = (
        f"if(id < 10, id, {hot_id}) AS doc_id",
        "if(id < 10, string(id div 2), 'hot') AS text",
    )
    marked_df = mark_exact_duplicates(
        session.range(24_010, numPartitions=12).selectExpr(*columns)
    )
    rows = marked_df.selectExpr(
        "doc_id", "text", "kept", "spark_partition_id() AS task"
    ).collect()

    assert len(rows) == 24_010
    assert sorted(row.text for row in rows if row.kept) == [
        "0",
        "1",
        "2",
        "3",
        "4",
        "hot",
    ]
    assert max(Counter(row.task for row in rows).values()) < 9_000


def test_report_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        exact_duplicates(spark, data_dir), run_sql(data_dir, EXACT_DUPLICATES_SQL)[1]
    )


def test_shuffle_exchange_is_reused_across_branches(spark, data_dir):
    marked_df = mark_exact_duplicates(read_table(spark, data_dir))
    marked_df.collect()
    assert (
        get_physical_plan(marked_df)
        .split("== Initial Plan ==")[0]
        .count("ReusedExchange")
        == 2
    )


def test_empty_table(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
