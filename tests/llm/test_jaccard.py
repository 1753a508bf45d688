"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.llm import tiles
from sampleblocks.llm.arrays import lengths_to_offsets
from sampleblocks.llm.bundles import TaskSizing
from sampleblocks.llm.components import connected_components
from sampleblocks.llm.divide_skip import InvertedIndex
from sampleblocks.llm.jaccard import drop_near_duplicates, near_duplicate_classes
from sampleblocks.llm.queries import near_duplicates, read_table
from sampleblocks.llm.scratch import temporary_tables
from sampleblocks.llm.shingles import Similarity
from tests.helpers import collect_rows
from tests.llm.corpora import (
    FINE_GRAIN,
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    add_conflicting_columns,
    tokenize_words,
)


def brute_force_jaccard_clusters(rows, width, threshold):
    tokenized_docs = [tokenize_words(text) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(bool(words), len(words) - width + 1))
        }
        for words in tokenized_docs
    ]
    clusters = [{i} for i in range(len(rows))]
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = (
            len(shingles[a] & shingles[b])
            if 0.4 * len(shingles[a]) < len(shingles[b]) < 2.5 * len(shingles[a])
            else 0
        )
        if overlap and Fraction(
            overlap, len(shingles[a]) + len(shingles[b]) - overlap
        ) >= Fraction(str(threshold)):
            n_links.update([a, b])
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    component_ids = [
        min((rows[i][0] for i in cluster if rows[i][0] is not None), default=None)
        for cluster in clusters
    ]
    return Counter(
        (rows[i][0], len(shingles[i]), component_ids[i], n_links[i])
        for i in range(len(rows))
    )


def make_near_duplicate_corpus():
    """Build rows with a large near-duplicate cluster, a chain of edits, pairs near the similarity threshold,
    exact duplicates and a passage shared by many documents.
    """
    original = generate_text(1, 120)
    passage = generate_text(2, 60)
    chain = [generate_text(3, 150)]
    for step in range(25):
        chain.append(make_near_duplicate(chain[-1], step, 2))
    texts = (
        [make_near_duplicate(original, seed, seed % 4) for seed in range(50)]
        + chain
        + [original.upper(), f" {original}\n"]
    )
    texts += [f"{passage} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [
        " ".join(f"w{i}" for i in range(n_words))
        for n_words in (1, 2, 3, 4, 5, 19, 20, 23, 24, 25)
    ]
    texts += [
        "a " * 50,
        "a " * 9,
        generate_text(4, 30_000),
        make_near_duplicate(generate_text(4, 30_000), 0, 100),
    ]
    doc_ids = random.Random(0).sample(range(1000), len(texts))
    return [*zip(doc_ids, texts), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "width, threshold, grain", [(4, 0.85, FINE_GRAIN), (5, 0.8, TaskSizing())]
)
def test_clusters_and_link_counts_match_brute_force(spark, width, threshold, grain):
    rows = make_near_duplicate_corpus()
    docs_df = add_conflicting_columns(documents(spark, rows), "n_links")
    clusters_df = near_duplicate_classes(
        docs_df, Similarity(width, threshold), grain=grain
    )
    assert Counter(collect_rows(clusters_df)) == brute_force_jaccard_clusters(
        rows, width, threshold
    )


def test_tiled_row_count_is_linear_in_cluster_size(spark, monkeypatch):
    n_tiled = spark.sparkContext.accumulator(0)
    search_tile = tiles._search_tile
    monkeypatch.setattr(
        tiles,
        "_search_tile",
        lambda tile, similarity: n_tiled.add(len(tile))
        or search_tile(tile, similarity),
    )
    text = " ".join(f"w{i}" for i in range(120))
    rows = [(i, make_near_duplicate(text, i, 1)) for i in range(5000)] + [
        (5000, text + " a b c d e f g h i j k l m n o p q r")
    ]

    cluster_rows = near_duplicate_classes(documents(spark, rows)).collect()

    assert {row.component_id for row in cluster_rows} == {0}
    assert {row.n_links for row in cluster_rows if row.doc_id < 5000} <= {4999, 5000}
    assert 5000 <= n_tiled.value < 3 * 5000


def test_report_matches_brute_force(spark, data_dir):
    rows = collect_rows(read_table(spark, data_dir).select("doc_id", "text"))
    assert Counter(
        collect_rows(near_duplicates(spark, data_dir))
    ) == brute_force_jaccard_clusters(rows, 4, 0.85)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    expected = [
        (3, make_near_duplicate(text, 1, 1)),
        (4, generate_text(2, 200)),
        (5, ""),
        (6, None),
        (None, "no id"),
    ]
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                *expected,
                *expected[:2],
                (7, text),
                (None, make_near_duplicate(text, 2, 1)),
            ],
        ),
        "first",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in collect_rows(deduped_df)) == Counter(expected)


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0


@pytest.mark.parametrize("width, threshold", [(0, 0.8), (5, 0.0), (5, 1.1)])
def test_rejects_invalid_similarity_parameters(width, threshold):
    with pytest.raises(ValueError):
        Similarity(width, threshold)


@pytest.mark.parametrize("density", [0.1, 0.5, 0.95])
def test_index_search_returns_exactly_the_sets_meeting_min_overlap(density):
    rng = np.random.default_rng(0)
    membership = rng.random((60, 40)) < density
    index = InvertedIndex(
        np.nonzero(membership)[1], lengths_to_offsets(membership.sum(axis=1))
    )
    for query in range(60):
        for min_overlap in (1, 2, 9, 35):
            required_overlaps = min_overlap + rng.integers(0, 3, query)
            expected = np.flatnonzero(
                (membership[:query] & membership[query]).sum(axis=1)
                >= required_overlaps
            )
            assert (
                index.search(query, min_overlap, required_overlaps).tolist()
                == expected.tolist()
            )


def test_connected_components_handles_long_paths(spark):
    nodes = random.Random(0).sample(range(120), 120)
    paths = nodes[:100], nodes[100:]
    edges_df = create_local_dataframe(
        spark,
        [edge for path in paths for edge in zip(path, path[1:])],
        "node long, parent long",
    )
    with temporary_tables(spark) as temp_tables:
        actual = sorted(collect_rows(connected_components(edges_df, temp_tables)))
    assert actual == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )
