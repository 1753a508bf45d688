"""Similarity self-join that finds all edges between shingle sets sharing a probe, in tasks of bounded size.

A probe's *leader* is the smallest node id that has that probe. Each node belongs to one group per leader, and
near-duplicates have only a few leaders. Each candidate pair is compared only in the group of its first common leader.

Groups are partitioned into blocks, and a pair of blocks is a *tile*. A huge group of near-duplicates would need a
quadratic number of tiles. To avoid this, members of a large group whose mutual edges are already known are marked as
*settled* and compared only with unsettled members. Settled members are either the *core* members, which are so close
to the group's centre that they all match, or members that share an earlier leader and are compared in its group.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import broadcast_if_small
from sampleblocks.llm.arrays import flatten_bytes
from sampleblocks.llm.bundles import TaskSizing
from sampleblocks.llm.columns import with_arrow_columns
from sampleblocks.llm.divide_skip import InvertedIndex
from sampleblocks.llm.scratch import ScratchDir
from sampleblocks.llm.shingles import Similarity

_MIN_BLOCK_NODES = 64
_MAX_SMALL_GROUP_BLOCKS = 3


def find_similarity_edges(
    nodes: DataFrame, similarity: Similarity, scratch: ScratchDir, grain: TaskSizing
) -> DataFrame:
    """Return ``node``-to-``parent`` edges spanning the similarity graph, with partial match counts in ``n_links``.

    ``nodes`` must have the columns ``node``, ``probes``, ``shingles`` (packed), ``n_shingles``, ``n_shared`` (number of
    shingles shared with any other text) and ``n_rows`` (number of rows with this shingle set).
    """
    shingle_sets = nodes.select("node", "n_rows", "shingles")
    members = scratch.keep(_build_group_memberships(nodes, similarity, grain))
    candidates = scratch.keep(
        members.join(_find_large_groups(members), ["leader", "home"]).drop("earlier")
    )
    n_candidates = candidates.count()
    if n_candidates == 0:
        return scratch.keep(
            _search_tiles(
                members.withColumn("is_settled", F.lit(False)), shingle_sets, similarity
            )
        )
    home_members = shingle_sets.join(
        broadcast_if_small(candidates.filter("home = leader"), n_candidates), "node"
    )
    core_members = scratch.keep(_find_core_members(home_members, similarity))
    settled_members = core_members.select("node", "leader").union(
        candidates.filter("home != leader").select("node", "leader")
    )
    members = members.join(
        settled_members.withColumn("is_settled", F.lit(True)),
        ["node", "leader"],
        "left",
    )
    return scratch.keep(
        _search_tiles(
            members.fillna(False, "is_settled"), shingle_sets, similarity
        ).union(_link_core_members(core_members))
    )


def _build_group_memberships(
    nodes: DataFrame, similarity: Similarity, grain: TaskSizing
) -> DataFrame:
    """Return one row per ``node`` and ``leader``.

    ``earlier`` lists the node's preceding leaders, ``home`` is its first leader, and ``load`` is the fraction of a
    block it uses. A node is pruned from a group if it shares too few shingles to match even the group's smallest set.
    """
    probes = nodes.select(
        "node", "n_shingles", "n_shared", F.explode("probes").alias("probe")
    )
    probe_stats = probes.groupBy("probe").agg(
        F.min("node").alias("leader"), F.count("*").alias("length")
    )
    members = (
        probes.join(probe_stats.filter(F.col("length") > 1), "probe")
        .groupBy("node", "n_shingles", "n_shared")
        .agg(F.sort_array(F.collect_set("leader")).alias("leaders"))
        .selectExpr("*", "posexplode(leaders) AS (place, leader)")
    )
    return (
        members.join(
            members.groupBy("leader").agg(F.min("n_shingles").alias("smallest")),
            "leader",
        )
        .filter(
            similarity.is_enough(
                F.col("n_shared"), F.col("n_shingles") + F.col("smallest")
            )
        )
        .withColumn("load", F.least(F.col("n_shingles") / grain.shard_keys, F.lit(0.5)))
        .selectExpr(
            "node",
            "load",
            "leader",
            "slice(leaders, 1, place) AS earlier",
            "leaders[0] AS home",
        )
    )


def _n_blocks(condition: Column) -> Column:
    """Compute the number of blocks for the members matching ``condition``.

    Block size grows with the block count to balance data replication against work per task.
    """
    n_nodes = F.count_if(condition)
    load = F.sum(F.when(condition, F.col("load")))
    return F.ceil(
        F.greatest(F.least(n_nodes / _MIN_BLOCK_NODES, F.sqrt(n_nodes) / 2), load)
    )


def _find_large_groups(members: DataFrame) -> DataFrame:
    """Return groups whose most common ``home`` needs many blocks, along with that ``home`` and its ``n_blocks``."""
    block_counts = members.groupBy("leader", "home").agg(
        _n_blocks(F.lit(True)).alias("n_blocks")
    )
    large_groups = block_counts.filter(F.col("n_blocks") > _MAX_SMALL_GROUP_BLOCKS)
    return (
        large_groups.groupBy("leader")
        .agg(F.max(F.struct("n_blocks", "home")).alias("top"))
        .select("leader", "top.*")
    )


def _hash_to_block(n_blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks))


def _find_core_members(home_members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members close enough to the centre of their large ``home`` group that they all match each other."""

    def find_centre(sample: pa.Table) -> pa.Table:
        """Build a centre from the shingles in a majority of one block's members. This is a heuristic; any set is valid."""
        shingles, counts = np.unique(
            flatten_bytes(sample["shingles"])[0].view(np.int64), return_counts=True
        )
        return pa.table(
            {
                "leader": sample["leader"][:1],
                "centre": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    def is_central(*columns: pa.Array) -> list[pa.Array]:
        pairs = zip(
            *(
                [np.frombuffer(packed, np.int64) for packed in column.to_pylist()]
                for column in columns
            )
        )
        sizes = [
            (
                len(shingles),
                len(np.intersect1d(shingles, centre, assume_unique=True)),
                len(centre),
            )
            for shingles, centre in pairs
        ]
        return [pa.array(similarity.is_central(*np.transpose(sizes)))]

    sample = home_members.filter(_hash_to_block("n_blocks") == 0).select(
        "leader", "shingles"
    )
    members_with_centre = home_members.join(
        sample.groupBy("leader").applyInArrow(
            find_centre, "leader long, centre binary"
        ),
        "leader",
    )
    flagged_members = with_arrow_columns(
        members_with_centre,
        "is_central boolean",
        is_central,
        F.col("shingles"),
        F.col("centre"),
    )
    return flagged_members.filter("is_central").select("node", "leader", "n_rows")


def _link_core_members(core_members: DataFrame) -> DataFrame:
    core_stats = core_members.groupBy("leader").agg(
        F.min("node").alias("parent"), F.sum("n_rows").alias("core_rows")
    )
    return core_members.join(core_stats, "leader").selectExpr(
        "node", "parent", "core_rows - n_rows AS n_links"
    )


def _search_tiles(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Search every tile that contains a block of unsettled members. Unsettled blocks are numbered first."""
    is_settled = F.col("is_settled")
    n_open = F.col("n_open")
    other_block = F.col("other_block")
    block_counts = _n_blocks(~is_settled).alias("n_open"), _n_blocks(is_settled).alias(
        "n_settled"
    )
    groups = members.groupBy("leader").agg(
        *block_counts, F.count("*").alias("n_members")
    )
    block = F.when(is_settled, n_open + _hash_to_block("n_settled")).otherwise(
        _hash_to_block("n_open")
    )
    n_paired_blocks = F.when(is_settled, n_open).otherwise(n_open + F.col("n_settled"))
    return (
        members.join(groups.filter("n_open > 0 AND n_members > 1"), "leader")
        .join(shingle_sets.hint("merge"), "node")
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {
                "block": block,
                "low_block": F.least(block, other_block),
                "high_block": F.greatest(block, other_block),
            }
        )
        .select(
            "leader",
            "low_block",
            "high_block",
            "block",
            "node",
            "n_rows",
            "earlier",
            "shingles",
        )
        .groupBy("leader", "low_block", "high_block")
        .applyInArrow(
            lambda tile: _search_tile(tile, similarity),
            "node long, parent long, n_links long",
        )
    )


def _search_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Match the nodes in a tile's high block against its low block, or against each other in a single-block tile.

    Pairs that share an earlier leader are handled in that leader's group, so that each match is found only once.
    """
    tile = tile.append_column("n_earlier", pc.list_value_length(tile["earlier"]))
    tile = tile.sort_by([("block", "ascending"), ("n_earlier", "ascending")])
    data, byte_offsets = flatten_bytes(tile["shingles"])
    index = InvertedIndex(data.view(np.int64), byte_offsets // 8)
    sizes = np.diff(byte_offsets) // 8
    nodes, n_rows, blocks = (
        tile[name].to_numpy() for name in ("node", "n_rows", "block")
    )
    n_low = np.count_nonzero(blocks == tile["low_block"][0].as_py())

    earlier_leaders, members_by_leader = tile["earlier"].to_pylist(), {}
    for member, leaders in enumerate(earlier_leaders):
        for leader in leaders:
            members_by_leader.setdefault(leader, []).append(member)
    members_by_leader = {
        leader: np.array(members) for leader, members in members_by_leader.items()
    }

    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for query in np.flatnonzero(blocks == tile["high_block"][0].as_py()).tolist():
        query_size = int(sizes[query])
        required_overlap = similarity.required_overlap(sizes + query_size)
        eligible = required_overlap <= np.minimum(sizes, query_size)
        for leader in earlier_leaders[query]:
            eligible[members_by_leader[leader]] = False
        candidates = np.flatnonzero(eligible[: min(query, n_low)])
        if len(candidates):
            required_overlap[~eligible] = query_size + 1
            matches = index.search(
                query,
                similarity.least_overlap(query_size),
                required_overlap[: candidates[-1] + 1],
            )
            n_links[matches] += n_rows[query]
            n_links[query] += n_rows[matches].sum()
            is_matched_root = np.zeros(len(nodes), bool)
            is_matched_root[roots[matches]] = True
            roots[is_matched_root[roots]] = query
    return pa.table({"node": nodes, "parent": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )
