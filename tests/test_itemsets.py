"""Tests for itemset containment and mining, checked against brute-force counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from sampleblocks.bounds import create_local_dataframe
from sampleblocks.operators import mining
from sampleblocks.operators.itemsets import CandidateItemsets
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows

BASKET_SCHEMA = "line_id int, item_set array<int>"


@pytest.fixture(scope="module")
def item_sets():
    """Return 700 baskets, of which a third are identical and exactly 1% contain the items -5 and 99."""
    rng = random.Random(5)
    baskets = [
        list(
            {min(rng.randrange(25), rng.randrange(25)) for _ in range(rng.randrange(7))}
        )
        for _ in range(460)
    ]
    return baskets + [[6, 5, 4, 3, 2, 1]] * 233 + [[99, -5]] * 7


@pytest.fixture(scope="module")
def supports(item_sets):
    return Counter(
        subset
        for items in item_sets
        for size in range(1, 8)
        for subset in combinations(sorted(items), size)
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_containment_matches_brute_force_for_both_join_strategies(
    spark, item_sets, limit, join
):
    rng = random.Random(6)
    item_lists = [rng.choices(range(9), k=rng.randrange(6)) for _ in range(60)]
    candidates_df = create_local_dataframe(
        spark,
        enumerate([*item_lists, None, [1, None]]),
        "candidate_id int, item_list array<int>",
    )

    matches_df = CandidateItemsets.of(candidates_df).match(
        create_local_dataframe(spark, enumerate(item_sets), BASKET_SCHEMA), limit
    )

    assert join in get_physical_plan(matches_df)
    assert_same_rows(
        matches_df.select("line_id", "candidate_id"),
        [
            (b, c)
            for b, basket in enumerate(item_sets)
            for c, items in enumerate(item_lists)
            if set(items) <= set(basket)
        ],
    )


def test_candidates_have_zero_support_without_baskets(spark):
    candidates = CandidateItemsets.of(
        create_local_dataframe(spark, [([2, 1],), ([],)], "item_list array<int>")
    )
    support_df = candidates.support(create_local_dataframe(spark, [], BASKET_SCHEMA))
    assert_same_rows(
        support_df.select("itemset", "support", "n_baskets"),
        [("{2,1}", 0, 0), ("{}", 0, 0)],
    )


@pytest.mark.parametrize("max_lookahead", [10**4, 0])
def test_frequent_itemsets_match_brute_force(spark, item_sets, supports, max_lookahead):
    frequent_df = mining.mine_frequent_itemsets(
        create_local_dataframe(spark, enumerate(item_sets), BASKET_SCHEMA),
        0.01,
        max_lookahead,
    )

    assert supports[-5, 99] == 7
    assert_same_rows(
        frequent_df,
        [(list(items), count, 700) for items, count in supports.items() if count >= 7],
    )


def test_block_mining_returns_exact_supports_and_all_high_support_itemsets(
    spark, item_sets, supports
):
    baskets_df = create_local_dataframe(spark, enumerate(item_sets), BASKET_SCHEMA)
    rows = collect_rows(
        mining.mine_itemsets_from_block(
            baskets_df, ["line_id"], min_share=0.05, n_blocks=2
        )
    )
    mined_supports = {tuple(items): support for items, support, _ in rows}

    assert len(mined_supports) == len(rows)
    assert all(
        support == supports[items] >= 35 for items, support in mined_supports.items()
    )
    assert {items for items, count in supports.items() if count >= 50} <= set(
        mined_supports
    )


def test_empty_input_yields_no_association_rules(spark):
    assert not collect_rows(
        mining.generate_association_rules(
            mining.mine_frequent_itemsets(
                create_local_dataframe(spark, [], BASKET_SCHEMA)
            )
        )
    )
