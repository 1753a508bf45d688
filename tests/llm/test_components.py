"""Tests for connected components on graphs with known components."""

import random
from itertools import pairwise

import pytest

from sampleblocks import bounds
from sampleblocks.llm.components import connected_components
from sampleblocks.llm.scratch import temporary_tables
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_finds_path_and_star_components_with_shuffle_or_broadcast_join(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_ROWS", broadcast_rows)
    path_edges = list(pairwise(random.Random(0).sample(range(40), 40)))
    star_edges = [(500, node) for node in range(100, 1000)]
    edges_df = bounds.create_local_dataframe(
        spark,
        path_edges + star_edges + star_edges[:9] + [(-1, -1)],
        "node long, parent long",
    )

    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 1000)
    ]
    with temporary_tables(spark) as temp_tables:
        assert_same_rows(connected_components(edges_df, temp_tables), expected)
