"""An exact similarity self-join on word shingles, using T-occurrence search.

1. Compute the corpus frequency of every shingle and apply a prefix filter: similar documents must share one of their
   rarest few shingles, their *probes*. Most documents have no probe that occurs twice and are pruned here.
2. Deduplicate documents with identical shingle sets into one *node*.
3. Group nodes that share probes into *tiles* of bounded size. A tile is an inverted index in which DivideSkip finds the
   node pairs with the required overlap. It emits only a spanning forest and edge counts, never all pairs.
4. Merge the forests into connected components.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.llm.arrays import (
    binary_column,
    list_column,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
)
from sampleblocks.llm.bundles import TaskSizing, bundle_documents, map_with_frequencies
from sampleblocks.llm.columns import text_as_bytes, document_key, unique_column_name
from sampleblocks.llm.components import connected_components
from sampleblocks.llm.scratch import ScratchDir, keep, temporary_tables
from sampleblocks.llm.shingles import Shingles, Similarity
from sampleblocks.llm.tiles import find_similarity_edges
from sampleblocks.llm.words import BYTES_PER_WORD

_SHINGLE_SET_SCHEMA = (
    "doc_id long, identity struct<rank: long, variant: long>, n_shingles long, n_shared long, "
    "digest binary, probes array<long>, shingles binary"
)


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    grain: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Cluster near-duplicates and return each input row's id, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id in the row's connected component, including its own; it is null only if all
    those ids are. ``n_links`` is the number of other rows it matches, including duplicate rows and exact copies.
    """
    clusters = _classify(docs, similarity, id_col, text_col, grain)
    return clusters.select(
        F.col("doc_id").alias(id_col), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    grain: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Keep one row of each component, that with the smallest id, and one of any repeated row. Columns are unchanged."""
    key_col = unique_column_name(docs, "identity")
    clusters = _classify(docs, similarity, id_col, text_col, grain)
    keep_keys = clusters.filter(F.col("identity") == F.col("first")).select(
        F.col("identity").alias(key_col)
    )
    canonical_docs = docs.withColumn(key_col, document_key(id_col, text_col)).join(
        keep_keys.hint("merge"), key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def _classify(
    docs: DataFrame,
    similarity: Similarity,
    id_col: str,
    text_col: str,
    grain: TaskSizing,
) -> DataFrame:
    keyed_docs = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        document_key(id_col, text_col).alias("identity"),
        text_as_bytes(text_col).alias("text"),
    )

    def build_sets(
        batch: pa.RecordBatch, shingles: Shingles, frequencies: np.ndarray
    ) -> pa.Table:
        return _build_shingle_sets(batch, shingles, frequencies, similarity)

    with temporary_tables(docs.sparkSession) as scratch:
        with temporary_tables(docs.sparkSession) as text_scratch:
            bundles, n_bytes = bundle_documents(keyed_docs, text_scratch, grain)
            n_shingles = n_bytes / BYTES_PER_WORD
            shingle_sets = scratch.keep(
                map_with_frequencies(
                    bundles,
                    grain,
                    n_shingles,
                    similarity.shingles,
                    build_sets,
                    _SHINGLE_SET_SCHEMA,
                )
            )
        nodes = scratch.keep(_distinct_sets(shingle_sets))
        assignments = _summarise_components(
            nodes, find_similarity_edges(nodes, similarity, scratch, grain), scratch
        )
        return keep(
            shingle_sets.join(assignments, "digest", "left").select(
                "doc_id",
                "identity",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.coalesce("first", "identity").alias("first"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
            )
        )


def _build_shingle_sets(
    batch: pa.RecordBatch,
    shingles: Shingles,
    frequencies: np.ndarray,
    similarity: Similarity,
) -> pa.Table:
    """Build each document's shingle set, rarest first. Serialise it only if one of its probes occurs more than once."""
    tokens, inverse = np.unique(shingles.keys, return_inverse=True)
    freq_buckets = np.empty(len(tokens), np.uint8)
    # Log-scale frequency buckets (four per doubling) order the shingles well enough, and can be sorted in linear time.
    freq_buckets[inverse] = 4 * np.log2(frequencies + 0.1)
    order = np.argsort(freq_buckets, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    members = np.sort(lengths_to_run_ids(shingles.counts) << 32 | ranks[inverse])
    members = members[run_start_mask(members)]
    sizes = np.bincount(members >> 32, minlength=len(batch))
    members = order[members & 0xFFFFFFFF]
    offsets = lengths_to_offsets(sizes)

    prefix_lengths = np.minimum(sizes, sizes - similarity.least_overlap(sizes) + 1)
    prefixes = members[concat_ranges(offsets[:-1], prefix_lengths)]
    is_shared = freq_buckets[prefixes] > 0
    probe_offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(prefix_lengths)]
    n_serialised = np.where(np.diff(probe_offsets) > 0, sizes, 0)
    serialised = binary_column(
        tokens[members[concat_ranges(offsets[:-1], n_serialised)]].view(np.uint8),
        8 * lengths_to_offsets(n_serialised),
    )
    # To avoid join skew, documents without probes get evenly distributed placeholder digests that match no set.
    variants = batch["identity"].field("variant").view(pa.binary(8)).to_pylist()
    digests = [
        hashlib.sha256(payload).digest() if payload else variant
        for payload, variant in zip(serialised.to_pylist(), variants)
    ]
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "identity": batch["identity"].cast(
                pa.struct({"rank": pa.int64(), "variant": pa.int64()})
            ),
            "n_shingles": sizes,
            "n_shared": np.diff(lengths_to_offsets(freq_buckets[members] > 0)[offsets]),
            "digest": pa.array(digests, pa.binary()),
            "probes": list_column(
                tokens[prefixes[is_shared]].view(np.int64), probe_offsets
            ),
            "shingles": serialised,
        }
    )


def _distinct_sets(shingle_sets: DataFrame) -> DataFrame:
    return (
        shingle_sets.filter(F.size("probes") > 0)
        .groupBy("digest")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("doc_id").alias("component_id"),
            F.min("identity").alias("first"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "n_shared", "probes", "shingles")
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _summarise_components(
    nodes: DataFrame, forests: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """For each node's digest, the smallest id and the first document of its component, and its number of links."""
    labelled_nodes = scratch.keep(
        nodes.join(
            connected_components(forests.select("node", "parent"), scratch),
            "node",
            "left",
        )
        .join(
            forests.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .select(
            "digest",
            "component_id",
            "first",
            F.coalesce("parent", "node").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"),
        )
    )
    components = labelled_nodes.groupBy("root").agg(
        F.min("component_id").alias("component_id"), F.min("first").alias("first")
    )
    return labelled_nodes.select("digest", "root", "n_links").join(components, "root")
