"""Exact substring deduplication using blockwise suffix arrays.

A *window* is a ``min_length``-byte substring of a document. Every occurrence after the first is a duplicate.

1. Equal windows share an anchor, so a window whose anchor occurs once in the corpus must be unique. All others are
   *candidates*. Adjacent candidates with the same anchor are stored as a single substring, called a *piece*.
2. Pieces are shuffled by anchor. To handle skew, the pieces of a very frequent anchor are first deduplicated and
   rekeyed on progressively longer substrings until no group is oversized.
3. Each task concatenates a few thousand pieces and sorts their windows one suffix bucket at a time using a difference
   cover. Sorting makes equal windows adjacent, which identifies the first occurrence of each.
4. Bytes covered by candidates that are not first occurrences are removed from each document.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sampleblocks.bounds import broadcast_if_small, require_positive
from sampleblocks.llm.anchors import (
    MAX_WINDOW,
    AnchorRuns,
    anchor_length,
    find_anchor_runs,
)
from sampleblocks.llm.arrays import (
    binary_column,
    bounded_slices,
    flatten_bytes,
    list_column,
    merge_ranges,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    rebatch_by_key,
)
from sampleblocks.llm.bundles import TaskSizing, bundle_documents, map_with_frequencies
from sampleblocks.llm.columns import (
    text_as_bytes,
    document_key,
    unique_column_name,
    with_arrow_columns,
)
from sampleblocks.llm.difference_cover import first_occurrences
from sampleblocks.llm.scratch import ScratchDir, keep, temporary_tables

_RANGE_SCHEMA = "rank long, variant long, start long, n_windows long"
_PIECE_SCHEMA = f"{_RANGE_SCHEMA}, key long, lead long, body binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
_BLOCK_BYTES = 1 << 20
_GATHER_BYTES = 1 << 20
_SPLIT_FACTOR = 8


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_group: int = 1024,
    grain: TaskSizing = TaskSizing(),
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Substrings never cross document boundaries, may
    overlap, and are matched against the original input. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows are treated as one document and all get the same result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges, end exclusive) and ``kept_bytes``, which
    is binary because a span boundary may fall within a character. Groups of more than ``max_group`` pieces are split,
    which does not change the result.
    """
    require_positive(max_group=max_group)
    if not 2 <= min_length <= MAX_WINDOW:
        raise ValueError(f"min_length must be from 2 to {MAX_WINDOW}")

    def find_runs(segments: pa.RecordBatch) -> AnchorRuns:
        return find_anchor_runs(*flatten_bytes(segments["text"]), min_length)

    with temporary_tables(docs.sparkSession) as scratch:
        with temporary_tables(docs.sparkSession) as bundle_scratch:
            bundles, n_bytes = bundle_documents(
                _split_into_segments(docs, min_length, id_col, text_col, grain),
                bundle_scratch,
                grain,
            )
            n_anchors = 3 * n_bytes / min_length
            extract_pieces = partial(_extract_pieces, window=min_length)
            candidates = scratch.keep(
                map_with_frequencies(
                    bundles, grain, n_anchors, find_runs, extract_pieces, _PIECE_SCHEMA
                )
            )
        first_ranges = (
            _split_large_groups(
                candidates.filter(F.col("key").isNotNull()),
                min_length,
                max_group,
                scratch,
            )
            .drop("lead", "n_windows")
            .repartition("key")
            .sortWithinPartitions("key")
            .mapInArrow(
                partial(_find_first_occurrences, window=min_length), _RANGE_SCHEMA
            )
        )
        edges = (
            _range_boundaries(candidates.filter(F.col("key").isNull()))
            .distinct()
            .union(_range_boundaries(first_ranges))
        )
        edges_by_doc = keep(
            edges.groupBy("identity").agg(
                F.flatten(F.collect_list("edges")).alias("edges")
            )
        )

    key_col = unique_column_name(docs, "identity")
    edges_col = unique_column_name(docs, "edges")
    docs_with_edges = docs.join(
        edges_by_doc.toDF(key_col, edges_col).hint("merge"),
        document_key(id_col, text_col) == F.col(key_col),
        "left",
    )
    inputs = text_as_bytes(text_col), F.coalesce(
        edges_col, F.array().cast("array<long>")
    )
    return with_arrow_columns(
        docs_with_edges,
        _RESULT_SCHEMA,
        partial(_remove_duplicate_spans, window=min_length),
        *inputs,
    ).drop(key_col, edges_col)


def _split_into_segments(
    docs: DataFrame, window: int, id_col: str, text_col: str, grain: TaskSizing
) -> DataFrame:
    """Split very long texts into overlapping segments so that each window falls in exactly one segment."""
    step = max(window, grain.bundle_bytes // 4)
    texts = docs.select(
        document_key(id_col, text_col).alias("identity"),
        text_as_bytes(text_col).alias("text"),
    )
    last_start = F.length("text") - window
    offsets = F.explode(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(step)))
    ).alias("offset")
    segment = F.substring("text", F.col("offset") + 1, F.lit(step + window - 1)).alias(
        "text"
    )
    return texts.select("*", offsets).select("identity.*", "offset", segment)


def _extract_pieces(
    segments: pa.RecordBatch, runs: AnchorRuns, frequencies: np.ndarray, window: int
) -> pa.Table:
    """Return a bundle's candidate ranges (rows with a null key) and its pieces, locally deduplicated per document."""
    data, offsets = flatten_bytes(segments["text"])
    runs = AnchorRuns(*(column[frequencies > 1] for column in runs))
    shifts = segments["offset"].to_numpy() - offsets[:-1]
    tables = [
        _to_document_ranges(
            segments,
            offsets,
            shifts,
            *merge_ranges(runs.starts, runs.starts + runs.n_windows),
        )
    ]
    for run_slice in bounded_slices(runs.n_windows + window, _GATHER_BYTES):
        keys, segment_ids, starts, n_windows, anchors = (
            column[run_slice] for column in runs
        )
        bodies = binary_column(
            data[concat_ranges(starts, n_windows + window - 1)],
            lengths_to_offsets(n_windows + window - 1),
        )
        pieces = _to_document_ranges(
            segments, offsets, shifts, starts, starts + n_windows
        )
        for name, column in {
            "key": keys.view(np.int64),
            "lead": anchors - starts,
            "body": bodies,
        }.items():
            pieces = pieces.append_column(name, [column])
        _, unique_indices = np.unique(
            segment_ids << 32 | bodies.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )
        tables.append(pieces.take(np.sort(unique_indices)))
    empty_table = pa.schema(
        {"key": pa.int64(), "lead": pa.int64(), "body": pa.binary()}
    ).empty_table()
    return pa.concat_tables([*tables, empty_table], promote_options="default")


def _to_document_ranges(
    sources: pa.RecordBatch | pa.Table,
    offsets: np.ndarray,
    shifts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Convert window ranges in a concatenated text buffer to document-relative ranges."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    doc_keys = {name: sources[name].to_numpy()[rows] for name in ("rank", "variant")}
    return pa.table(
        {**doc_keys, "start": starts + shifts[rows], "n_windows": ends - starts}
    )


def _split_large_groups(
    pieces: DataFrame, window: int, max_group: int, scratch: ScratchDir
) -> DataFrame:
    """Rekey skewed groups so that each key has at most ``max_group`` pieces and equal windows still share a key."""
    n_offsets = window - anchor_length(window) + 1
    small_groups, bucket_width = [], n_offsets
    while True:
        skewed_keys = scratch.keep(
            pieces.groupBy("key")
            .count()
            .filter(F.col("count") > max_group)
            .select("key")
        )
        n_skewed_keys = skewed_keys.count()
        if n_skewed_keys == 0:
            break
        skewed_keys = broadcast_if_small(skewed_keys, n_skewed_keys)
        small_groups.append(pieces.join(skewed_keys, "key", "left_anti"))
        pieces = (
            pieces.join(skewed_keys, "key", "left_semi")
            .groupBy("key", "lead", "n_windows", "body")
            .agg(F.min(F.struct("rank", "variant", "start")).alias("first"))
            .select("first.*", "n_windows", "key", "lead", "body")
        )
        if bucket_width == 1:
            break
        bucket_width = -(-bucket_width // _SPLIT_FACTOR)
        pieces = scratch.keep(_split_by_offset(pieces, window, n_offsets, bucket_width))
    return reduce(DataFrame.unionByName, small_groups, pieces)


def _split_by_offset(
    pieces: DataFrame, window: int, n_offsets: int, bucket_width: int
) -> DataFrame:
    """Split each piece by bucketing its windows on their anchor offset, with ``bucket_width`` offsets per bucket.

    ``lead`` is the anchor offset in a piece's first window. The new key hashes all the bytes around the anchor that
    are common to every window in the bucket; with a bucket width of 1, that is the whole window.
    """
    lead = F.col("lead")
    min_offset = F.col("lead") - F.col("n_windows") + 1
    low = F.col("low")
    high = F.least(low + bucket_width - 1, F.lit(n_offsets - 1))
    n_skipped = F.greatest(lead - high, F.lit(0))
    n_windows = lead - n_skipped - F.greatest(min_offset, low) + 1
    shared_bytes = F.substring(
        "body", (lead - low + 1).cast("int"), (window - high + low).cast("int")
    )
    bucket_starts = F.explode(
        F.sequence(
            min_offset - min_offset % bucket_width,
            lead,
            F.lit(bucket_width).cast("long"),
        )
    )
    return pieces.withColumn("low", bucket_starts).select(
        "rank",
        "variant",
        (F.col("start") + n_skipped).alias("start"),
        n_windows.alias("n_windows"),
        F.xxhash64(shared_bytes, low, F.lit(bucket_width)).alias("key"),
        (lead - n_skipped).alias("lead"),
        F.substring(
            "body", (n_skipped + 1).cast("int"), (n_windows + window - 1).cast("int")
        ).alias("body"),
    )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows that are first occurrences. Input pieces must be sorted by key."""
    for block in rebatch_by_key(batches, "key", max(1, _BLOCK_BYTES // window)):
        # Sort in corpus order so that the first occurrence in the block is also the first in the corpus.
        block = block.sort_by(
            [(name, "ascending") for name in ("rank", "variant", "start")]
        )
        _, unique_indices = np.unique(
            block["body"].combine_chunks().dictionary_encode().indices,
            return_index=True,
        )
        block = block.take(unique_indices)
        text, offsets = flatten_bytes(block["body"])
        first_positions = first_occurrences(
            text, concat_ranges(offsets[:-1], np.diff(offsets) - window + 1), window
        )
        starts, ends = merge_ranges(first_positions, first_positions + 1)
        yield from _to_document_ranges(
            block, offsets, block["start"].to_numpy() - offsets[:-1], starts, ends
        ).to_batches()


def _range_boundaries(ranges: DataFrame) -> DataFrame:
    edges = F.array("start", F.col("start") + F.col("n_windows"))
    return ranges.select(
        F.struct("rank", "variant").alias("identity"), edges.alias("edges")
    )


def _remove_duplicate_spans(
    texts: pa.Array, edges: pa.Array, window: int
) -> list[pa.Array]:
    """Remove duplicate spans from texts, given the unordered boundaries of candidate and first-occurrence ranges.

    First occurrences lie within candidate ranges, so duplicates are the windows after an odd number of boundaries.
    """
    data, offsets = flatten_bytes(texts)
    # Pad by one position between texts so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    boundaries = np.sort(
        edges.flatten().to_numpy()
        + padded_offsets[lengths_to_run_ids(pc.list_value_length(edges).to_numpy())]
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    starts, ends = merge_ranges(starts[ends > starts], ends[ends > starts] + window - 1)
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    span_offsets = np.searchsorted(starts, padded_offsets)

    cut_points = np.column_stack([starts - rows, ends - rows]).ravel()
    keep_mask = np.repeat(
        np.arange(len(cut_points) + 1) % 2 == 0,
        np.diff(cut_points, prepend=0, append=len(data)),
    )
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    return [
        pa.array(np.diff(offsets)),
        pa.array(np.diff(cumulative_removed)),
        list_column(spans, span_offsets),
        binary_column(data[keep_mask], offsets - cumulative_removed),
    ]
