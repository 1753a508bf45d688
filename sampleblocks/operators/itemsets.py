"""Matching of candidate itemsets against baskets, and support counting.

Baskets have ``item_set``, an array of distinct items. Candidates have ``item_list``, which may be unordered and
contain duplicates. Containment is tested with an equi-join: each candidate uses one of its rarer items as its
join key (``anchor``), so a basket is compared only with the few candidates it is likely to contain, once each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import collect_as_array, create_local_dataframe
from sampleblocks.cluster import checkpoint_summary
from sampleblocks.functions.draws import DEFAULT_SEED, Key
from sampleblocks.functions.lines import render_itemset
from sampleblocks.operators.blocks import mark_sampled_blocks

MAX_BROADCAST_ITEMS = 2_000_000

# Join key for the empty itemset: a value outside the 32-bit item range that is appended to every basket.
_EMPTY_ITEMSET_SENTINEL = 2**32
_N_COMMON_ITEMS = 200
_N_SALTS = 32


@dataclass(frozen=True)
class CandidateItemsets:
    """A DataFrame with ``item_list``, prepared once for matching against any number of basket DataFrames.

    ``n_items`` is the total number of items in all lists, counting an empty list as one. ``common_items`` are
    the items to avoid as join keys where possible, in ascending order of frequency.
    """

    rows: DataFrame
    n_items: int
    common_items: Sequence[int] = ()

    @classmethod
    def of(cls, candidates: DataFrame) -> CandidateItemsets:
        """Build an instance and its item statistics, skipping null lists and lists that contain a null.

        Item frequency among the candidates is a proxy for frequency among the baskets, which avoids a basket scan.
        """
        valid_candidates = candidates.filter(
            "forall(item_list, item -> item IS NOT NULL)"
        )
        counts = (
            valid_candidates.selectExpr("explode_outer(item_list) AS item")
            .rollup("item")
            .count()
        )
        top_counts = counts.orderBy(F.desc("count"), "item").take(_N_COMMON_ITEMS)
        n_items = max((count for _, count in top_counts), default=0)
        return cls(
            valid_candidates,
            n_items,
            [item for item, _ in reversed(top_counts) if item is not None],
        )

    def match(
        self, baskets: DataFrame, max_broadcast_items: int = MAX_BROADCAST_ITEMS
    ) -> DataFrame:
        """Join each basket to every candidate it fully contains, keeping the columns of both.

        Small candidate sets are broadcast to avoid shuffling the baskets. Larger ones use a sort-merge join,
        salted to spread each item's baskets over several tasks.
        """
        anchors = (
            f"array_append(cast(item_set AS array<bigint>), {_EMPTY_ITEMSET_SENTINEL})"
        )
        keyed_baskets = baskets.selectExpr("*", f"explode({anchors}) AS anchor")
        keyed_candidates = self._by_anchor()
        if self.n_items <= max_broadcast_items:
            pairs = keyed_baskets.join(F.broadcast(keyed_candidates), "anchor")
        else:
            keyed_baskets = keyed_baskets.withColumn(
                "salt", F.pmod(F.spark_partition_id(), F.lit(_N_SALTS))
            )
            keyed_candidates = keyed_candidates.selectExpr(
                "*", f"explode(sequence(0, {_N_SALTS - 1})) AS salt"
            )
            pairs = keyed_baskets.join(
                keyed_candidates.hint("merge"), ["anchor", "salt"]
            )
        # A cheap check on the second item short-circuits the set difference for most pairs.
        contains_all_items = """CASE WHEN second IS NULL THEN true
                            WHEN NOT array_contains(item_set, second) THEN false
                            ELSE size(rest) = 0 OR size(array_except(rest, item_set)) = 0 END"""
        return pairs.filter(contains_all_items).drop("anchor", "salt", "second", "rest")

    def support(self, baskets: DataFrame) -> DataFrame:
        """Return ``support`` (including 0) and ``n_baskets`` for each distinct list, rendered as ``itemset``."""
        hits = self._named_matches(baskets, []).selectExpr("itemset", "1 AS hit")
        zero_counts = self._itemsets().selectExpr("itemset", "0 AS hit")
        counts = checkpoint_summary(
            hits.union(zero_counts)
            .groupBy("itemset")
            .agg(F.expr("sum(hit) AS support"))
        )
        n_baskets = counts.filter("itemset IS NULL").select("support").scalar()
        return counts.filter("itemset IS NOT NULL").withColumn(
            "n_baskets", F.coalesce(n_baskets, F.lit(0))
        )

    def support_by(self, baskets: DataFrame, batch_column: str) -> DataFrame:
        """Compute :meth:`support` per value of ``batch_column``, which identifies a file or batch."""
        counts = checkpoint_summary(
            self._named_matches(baskets, [batch_column])
            .groupBy(batch_column, "itemset")
            .count()
        )
        batch_sizes = collect_as_array(
            counts.filter("itemset IS NULL").selectExpr(
                batch_column, "count AS n_baskets"
            )
        )
        return (
            self._itemsets()
            .select("itemset", F.inline(batch_sizes))
            .join(counts, [batch_column, "itemset"], "left")
            .selectExpr(
                batch_column, "itemset", "coalesce(count, 0) AS support", "n_baskets"
            )
        )

    def _by_anchor(self) -> DataFrame:
        common_items_sql = "array({})".format(
            ", ".join(map(str, self.common_items[-_N_COMMON_ITEMS:]))
        )
        rarest_first = f"concat(array_except(item_list, {common_items_sql}), array_intersect({common_items_sql}, item_list))"
        return self.rows.selectExpr("*", f"{rarest_first} AS items").selectExpr(
            "* EXCEPT (items)",
            f"coalesce(get(items, 0), {_EMPTY_ITEMSET_SENTINEL}) AS anchor",
            "get(items, 1) AS second",
            "slice(items, 3, size(items)) AS rest",
        )

    def _itemsets(self) -> DataFrame:
        return (
            self.rows.select("item_list")
            .distinct()
            .withColumn("itemset", render_itemset("item_list"))
        )

    def _named_matches(
        self, baskets: DataFrame, keep_columns: Sequence[str]
    ) -> DataFrame:
        """Return matches by ``itemset``. Every basket also matches a null itemset, so the same pass counts baskets."""
        null_itemset = create_local_dataframe(
            self.rows.sparkSession, [([], None)], "item_list array<int>, itemset string"
        )
        return replace(self, rows=self._itemsets().union(null_itemset)).match(
            baskets.select(*keep_columns, "item_set")
        )


def running_support(
    baskets: DataFrame, candidates: DataFrame, batch_column: str = "file_path"
) -> DataFrame:
    """Compute each candidate's per-batch and cumulative support."""
    running_total = f"sum(support) OVER (PARTITION BY itemset ORDER BY {batch_column}) AS running_support"
    counts = CandidateItemsets.of(candidates).support_by(baskets, batch_column)
    return counts.selectExpr(
        batch_column, "itemset", "n_baskets", "support", running_total
    )


def estimated_support(
    baskets: DataFrame,
    candidates: DataFrame,
    key: Key,
    n_blocks: int = 10,
    n_drawn: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each candidate's support in the full dataset by matching only the baskets in sampled blocks."""
    sample = mark_sampled_blocks(baskets, n_blocks, n_drawn, key, seed).filter(
        "is_drawn"
    )
    return (
        CandidateItemsets.of(candidates)
        .support(sample)
        .selectExpr("itemset", "n_baskets AS n_sampled", "support AS sample_support")
        .withColumn("estimate", F.col("sample_support") * (n_blocks / n_drawn))
    )
