"""Frequent itemset and association rule mining, for use when no candidate list is available.

An itemset DataFrame has the columns ``item_list`` (sorted ascending), ``support`` and ``n_baskets``.

Mining is iterative. Each pass matches a set of *prefixes* against every basket and counts each prefix extended
with every larger item in that basket; the frequent extensions become the prefixes of the next pass. Counts are
aggregated map-side before the shuffle, and per-task state does not grow with the number of baskets.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import combinations, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import collect_bounded_summary, create_local_dataframe
from sampleblocks.cluster import cached, checkpoint_summary
from sampleblocks.functions.draws import DEFAULT_SEED, Key
from sampleblocks.functions.lines import render_itemset
from sampleblocks.operators.blocks import mark_sampled_blocks
from sampleblocks.operators.itemsets import CandidateItemsets

# When at most this many prefixes remain, a pass also processes the candidate prefixes of later passes.
MAX_LOOKAHEAD_PREFIXES = 5_000

_LOOKAHEAD_GROWTH = 4

# A block exceeds its expected size by this many standard deviations with probability below 1e-12.
_SIZE_DEVIATIONS = 8

Itemset = tuple[int, ...]


def _min_support_count(share: float, n_baskets: int) -> int:
    """Convert relative support to a minimum count, using exact decimal arithmetic so that 0.01 of 700 is 7."""
    return max(1, math.ceil(Fraction(str(share)) * n_baskets))


def _validate_min_share(min_share: float) -> None:
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, got {min_share}")


def _find_frequent_items(baskets: DataFrame, min_support: int) -> list[int]:
    """Return the items that occur in at least ``min_support`` baskets, in ascending order of frequency.

    The result size is bounded by the mean basket size divided by the relative minimum support.
    """
    counts = baskets.selectExpr("explode(item_set) AS item").groupBy("item").count()
    frequent = collect_bounded_summary(counts.filter(f"count >= {min_support}"))
    return [item for item, _ in sorted(frequent, key=lambda row: row["count"])]


def _generate_candidates(itemsets: list[Itemset]) -> Iterator[Itemset]:
    """Given k-itemsets, yield the Apriori candidates of size k + 1 whose k-subsets are all in ``itemsets``."""
    known = set(itemsets)
    suffixes_by_prefix = defaultdict(list)
    for itemset in sorted(itemsets):
        suffixes_by_prefix[itemset[:-1]].append(itemset[-1])
    for itemset in itemsets:
        for item in suffixes_by_prefix.get(itemset[1:], ()):
            superset = (*itemset, item)
            if known.issuperset(combinations(superset, len(itemset))):
                yield superset


def _expand_prefixes(prefixes: list[Itemset]) -> list[Itemset]:
    """Extend same-size frequent itemsets with successive candidate levels until one exceeds the growth limit."""
    limit = _LOOKAHEAD_GROWTH * len(prefixes)
    level = prefixes
    expanded = list(prefixes)
    while (
        0 < len(level := list(islice(_generate_candidates(level), limit + 1))) <= limit
    ):
        expanded += level
    return expanded


def _compress_baskets(baskets: DataFrame, items: list[int]) -> DataFrame:
    """Filter each basket to ``items``, sort it, and collapse duplicate baskets into one row with a ``count``."""
    items_sql = ", ".join(map(str, items)) or "NULL"
    filtered_items = F.expr(
        f"sort_array(filter(item_set, item -> item IN ({items_sql}))) AS item_set"
    )
    return checkpoint_summary(
        baskets.select(filtered_items).groupBy("item_set").count()
    )


def _find_frequent_extensions(
    baskets: DataFrame, prefixes: CandidateItemsets, min_support: int
) -> DataFrame:
    suffix_sql = "slice(item_set, coalesce(int(array_position(item_set, array_max(item_list))), 0) + 1, size(item_set))"
    extensions = prefixes.match(baskets).selectExpr(
        "count", "item_list", f"explode({suffix_sql}) AS item"
    )
    counts = extensions.groupBy("item_list", "item").agg(
        F.expr("sum(count) AS support")
    )
    return counts.filter(f"support >= {min_support}").selectExpr(
        "array_append(item_list, item) AS item_list", "support"
    )


def _mine_itemsets(
    compressed_df: DataFrame, items: list[int], min_support: int, max_lookahead: int
) -> DataFrame:
    """Mine the compressed baskets for itemsets over ``items`` with a support of at least ``min_support``."""
    spark = compressed_df.sparkSession

    def build_candidates(itemsets: list[Itemset]) -> CandidateItemsets:
        itemsets_df = create_local_dataframe(
            spark, [[itemset] for itemset in itemsets], "item_list array<int>"
        )
        return CandidateItemsets(itemsets_df, sum(map(len, itemsets)) + 1, items)

    frequent_dfs = []
    prefixes = build_candidates([(), *((item,) for item in items)])
    size = 1
    while True:
        frequent_dfs.append(
            checkpoint_summary(
                _find_frequent_extensions(compressed_df, prefixes, min_support)
            )
        )
        size += 1
        frontier = (
            frequent_dfs[-1].filter(f"size(item_list) = {size}").select("item_list")
        )
        frontier_head = [
            tuple(row.item_list) for row in frontier.take(max_lookahead + 1)
        ]
        if not frontier_head:
            return reduce(DataFrame.union, frequent_dfs)
        if len(frontier_head) > max_lookahead:
            prefixes = CandidateItemsets(frontier, frontier.count() * size, items)
        else:
            lookahead = _expand_prefixes(frontier_head)
            prefixes = build_candidates(lookahead)
            size = len(lookahead[-1])


def _count_and_mine(
    baskets: DataFrame, min_support_fn: Callable[[int], int], max_lookahead: int
) -> DataFrame:
    """Count the baskets, then mine itemsets with a minimum support of ``min_support_fn(n_baskets)``."""
    with cached(baskets.select("item_set")) as cached_df:
        n_baskets = cached_df.count()
        items = _find_frequent_items(cached_df, min_support_fn(n_baskets))
        compressed_df = _compress_baskets(cached_df, items)
    frequent_df = _mine_itemsets(
        compressed_df, items, min_support_fn(n_baskets), max_lookahead
    )
    return frequent_df.selectExpr("*", f"{n_baskets}L AS n_baskets")


def mine_frequent_itemsets(
    baskets: DataFrame,
    min_share: float = 0.01,
    max_lookahead: int = MAX_LOOKAHEAD_PREFIXES,
) -> DataFrame:
    """Return all non-empty itemsets, of any size, with a relative support of at least ``min_share``."""
    _validate_min_share(min_share)
    return _count_and_mine(
        baskets, partial(_min_support_count, min_share), max_lookahead
    )


def mine_itemsets_from_block(
    baskets: DataFrame,
    key: Key,
    min_share: float = 0.01,
    n_blocks: int = 10,
    min_block_support: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mine frequent itemsets on one random block, then count their exact support over all baskets.

    The block is mined at half the proportional support threshold, with a floor of ``min_block_support``.
    Frequent itemsets are therefore rarely missed, and all returned supports are exact. Only the block is
    cached and shuffled; all other baskets are matched against its candidates in one pass.
    """
    _validate_min_share(min_share)

    def get_block_threshold(n_baskets: int) -> int:
        return max(
            min_block_support,
            math.ceil(_min_support_count(min_share, n_baskets) / (2 * n_blocks)),
        )

    def estimate_block_threshold(n_sampled: int) -> int:
        """Use a lower bound on the total basket count, which is not known until after the last pass."""
        return get_block_threshold(
            n_blocks * math.floor(n_sampled - _SIZE_DEVIATIONS * math.sqrt(n_sampled))
        )

    block_df = mark_sampled_blocks(baskets, n_blocks, 1, key, seed).filter("is_drawn")
    mined_df = _count_and_mine(
        block_df, estimate_block_threshold, MAX_LOOKAHEAD_PREFIXES
    ).selectExpr("item_list", "support AS in_block")
    # The empty itemset matches every basket, so the same pass also yields the total basket count.
    empty_set_df = create_local_dataframe(
        baskets.sparkSession, [([], 0)], "item_list array<int>, in_block bigint"
    )
    counts = checkpoint_summary(
        CandidateItemsets.of(mined_df.union(empty_set_df))
        .match(baskets)
        .groupBy("item_list", "in_block")
        .count()
    )
    n_baskets = counts.agg(F.max("count")).first()[0] or 0
    frequent_df = counts.filter(
        f"count >= {_min_support_count(min_share, n_baskets)} AND in_block >= {get_block_threshold(n_baskets)}"
    )
    return frequent_df.selectExpr(
        "item_list", "count AS support", f"{n_baskets}L AS n_baskets"
    )


def format_itemsets(itemsets: DataFrame) -> DataFrame:
    """Format itemsets for display, with columns ``itemset`` (e.g. ``{2,10}``), ``n_items`` and ``support``."""
    return itemsets.select(
        render_itemset("item_list").alias("itemset"),
        F.expr("size(item_list) AS n_items"),
        "support",
    )


def generate_association_rules(
    itemsets: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Generate association rules with single-item consequents from ``itemsets``, with confidence and lift."""
    antecedents = itemsets.selectExpr("item_list AS given", "support AS given_support")
    consequents = itemsets.filter("size(item_list) = 1").selectExpr(
        "item_list[0] AS consequent", "support / n_baskets AS consequent_share"
    )
    return (
        itemsets.filter("size(item_list) > 1")
        .selectExpr("item_list", "support", "explode(item_list) AS consequent")
        .withColumn("given", F.expr("array_remove(item_list, consequent)"))
        .join(antecedents, "given")
        .withColumn("confidence", F.expr("support / given_support"))
        .filter(F.col("confidence") >= min_confidence)
        .join(consequents, "consequent")
        .withColumn("antecedent", render_itemset("given"))
        .selectExpr(
            "antecedent",
            "consequent",
            "support",
            "confidence",
            "confidence / consequent_share AS lift",
        )
    )
