"""Test exact substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from sampleblocks.llm.anchors import find_anchor_runs
from sampleblocks.llm.arrays import lengths_to_offsets, concat_ranges
from sampleblocks.llm.bundles import TaskSizing
from sampleblocks.llm.difference_cover import (
    COVER,
    PERIOD,
    SHIFTS,
    SuffixSorter,
    first_occurrences,
)
from sampleblocks.llm.queries import read_table, repeated_passages
from sampleblocks.llm.suffix_dedup import remove_repeated_passages
from tests.helpers import collect_rows
from tests.llm.corpora import (
    FINE_GRAIN,
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    add_conflicting_columns,
)


def brute_force_suffix_dedup(rows, length):
    """Return the document ID, original bytes, removed spans and retained bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0])
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id, text] = (
            doc_id,
            data,
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return [results[row] for row in rows]


def make_repetitive_corpus(length):
    passage = generate_text(1, 60)
    rng = random.Random(0)
    letters = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=2 * length))
    texts = [
        f"{generate_text(10 + i, i)} {passage} {generate_text(100 + i, 20)}"
        for i in range(40)
    ] + [passage] * 10
    texts += [make_near_duplicate(generate_text(2, 200), i, 3) for i in range(5)] + [
        "a" * 3000,
        "ab é" * 500,
        "a" * length,
        "\0" * 300,
    ]
    texts += [
        letters,
        f"1{letters[:length]}2",
        f"3{letters[-length + 1 :]}4",
        letters[:5],
        letters[5:length],
    ]
    texts += [
        generate_text(3, 4000) + generate_text(3, 1500),
        "".join(rng.choices("01", k=3000)),
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "length, max_group, grain",
    [(100, 4096, TaskSizing()), (100, 3, FINE_GRAIN), (13, 20, FINE_GRAIN)],
)
def test_dedup_matches_brute_force(spark, length, max_group, grain):
    rows = make_repetitive_corpus(length) + EDGE_CASE_TEXTS
    docs_df = add_conflicting_columns(documents(spark, rows), "n_bytes")
    deduped_rows = remove_repeated_passages(
        docs_df, length, max_group=max_group, grain=grain
    ).collect()
    assert all(row.identity == row.edges == "mine" for row in deduped_rows)
    assert Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in deduped_rows
    ) == Counter(
        (doc_id, len(data), len(data) - len(kept_bytes), tuple(spans), kept_bytes)
        for doc_id, data, spans, kept_bytes in brute_force_suffix_dedup(rows, length)
    )


def test_report_matches_brute_force(spark, data_dir):
    rows = collect_rows(read_table(spark, data_dir).select("doc_id", "text"))
    assert Counter(collect_rows(repeated_passages(spark, data_dir))) == Counter(
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in brute_force_suffix_dedup(rows, 100)
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 100))]])
def test_removes_nothing_without_duplicates(spark, rows):
    assert collect_rows(
        remove_repeated_passages(documents(spark, rows)).select("n_removed")
    ) == [(0,)] * len(rows)


def test_shift_maps_every_position_pair_into_difference_cover():
    for a in range(PERIOD):
        for b in range(PERIOD):
            assert {(a + SHIFTS[a, b]) % PERIOD, (b + SHIFTS[a, b]) % PERIOD} <= set(
                COVER
            )


@pytest.mark.parametrize("depth", [1, 7, 31, 100, 5000])
def test_concatenated_buckets_form_suffix_array(depth):
    rng = random.Random(depth)
    chunks = [bytes(rng.choices(b"ab\xff", k=n)) for n in (1, 40, 90, 150)]
    data = b"".join(rng.choices(chunks, k=50))
    text = np.frombuffer(data, np.uint8)
    positions = np.arange(len(data))
    buckets = list(SuffixSorter(text, depth).sorted_buckets(positions, size=256))
    suffixes = np.concatenate(buckets).tolist()
    assert len(buckets) > 1 and sorted(suffixes) == positions.tolist()
    assert [data[i : i + depth] for i in suffixes] == sorted(
        data[i : i + depth] for i in suffixes
    )
    window_starts = positions[: max(0, len(data) - depth + 1)]
    assert first_occurrences(text, window_starts, depth).tolist() == [
        i for i in window_starts if data.find(data[i : i + depth]) == i
    ]


@pytest.mark.parametrize("window", [1, 5, 50, 100])
def test_identical_windows_share_anchor_key_and_offset(window):
    texts = [
        generate_text(1, 7000).encode(),
        b"",
        b"x" * 200,
        b"y",
        generate_text(1, 7000).encode()[3:],
    ]
    data = b"".join(texts)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    runs = find_anchor_runs(np.frombuffer(data, np.uint8), offsets, window)
    starts = concat_ranges(runs.starts, runs.n_windows)
    assert starts.tolist() == [
        i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - window + 1)
    ]
    seen = {}
    for start, key, anchor in zip(
        starts, runs.keys.repeat(runs.n_windows), runs.anchors.repeat(runs.n_windows)
    ):
        assert seen.setdefault(data[start : start + window], (key, anchor - start)) == (
            key,
            anchor - start,
        )
