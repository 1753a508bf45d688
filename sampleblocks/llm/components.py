"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import broadcast_if_small
from sampleblocks.llm.scratch import ScratchDir


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Given ``(node, parent)`` edges, set each node's ``parent`` to the smallest node in its component.

    These root nodes are omitted from the output. The iteration count is logarithmic in component size, and each
    iteration is checkpointed. Neighbours are reduced by a partial aggregate and a join, never collected in one task.
    Small edge sets use a broadcast join; large ones use a sort-merge join, where AQE splits skewed high-degree nodes.
    """
    edges = scratch.keep(_orient_edges(edges).distinct())
    while not _is_star_forest(edges):
        # Neither step adds edges, so this count is an upper bound for both joins.
        n_edges = edges.count()
        edges = scratch.keep(
            _small_star(_large_star(edges, n_edges), n_edges).distinct()
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    nodes = F.col("node"), F.col("parent")
    return edges.filter(nodes[0] != nodes[1]).select(
        F.greatest(*nodes).alias("node"), F.least(*nodes).alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return node_stats.filter((F.col("side") == 0) & (F.col("degree") > 1)).count() == 0


def _min_parents(edges: DataFrame, n_edges: int, join_key: str) -> DataFrame:
    return broadcast_if_small(
        edges.groupBy(F.col("node").alias(join_key)).agg(
            F.min("parent").alias("lowest")
        ),
        n_edges,
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = edges.join(_min_parents(edges, n_edges, "parent"), "parent", "left")
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Reattach each node and its other parents to its smallest parent."""
    joined = edges.join(_min_parents(edges, n_edges, "node"), "node")
    reparented = joined.select(
        F.explode(F.array("node", "parent")).alias("node"),
        F.col("lowest").alias("parent"),
    )
    return _orient_edges(reparented)
