"""Range-partition feature values and compute empirical CDF differences within each range.

The difference at x is a unit's CDF minus the overall CDF. ``step`` is its net change over a range, and
``highest`` and ``lowest`` are its extrema relative to its value at the start of the range.

Even range numbers are the intervals between cut points. Odd ones hold values equal to a cut point, which may be
any fraction of the rows. These ties form a single CDF step, so they only need counting and can be salted across tasks.

``units`` holds two rows for each kind of unit: the unit numbers in ascending order, and the unit sizes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext

from sampleblocks.kernels.arrays import as_matrix, pack, unpack

PIECE_SCHEMA = "feature_no int, range_no int, salt int, values binary, members binary"
CDF_DELTA_SCHEMA = (
    "feature_no int, range_no int, unit int, step double, highest double, lowest double"
)

_SEGMENT_SIZE = 128


def _membership_dtype(units: list[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(len(unit_nos) for unit_nos, _ in units))


def cut_into_ranges(
    cut_points: Broadcast, units: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``features`` and unit numbers into one chunk per batch, feature and range.

    ``cut_points`` holds each feature's distinct cut points and the number of salt buckets for each one.
    """
    for batch_no, batch in enumerate(batches, TaskContext.get().partitionId()):
        columns = as_matrix(batch["features"], len(cut_points.value)).T.copy()
        indices = [
            np.searchsorted(unit_nos, col)
            for (unit_nos, _), col in zip(units.value, batch.columns[1:])
        ]
        membership = np.column_stack(indices).astype(_membership_dtype(units.value))
        for feature_no, ((cuts, n_salts), values) in enumerate(
            zip(cut_points.value, columns)
        ):
            order = np.argsort(values)
            values = values[order]
            range_nos = np.searchsorted(cuts, values, "left") + np.searchsorted(
                cuts, values, "right"
            )
            starts = np.flatnonzero(np.diff(range_nos, prepend=-1))
            distinct_ranges = range_nos[starts].astype(np.int32)
            salts = np.zeros_like(distinct_ranges)
            is_cut_point = distinct_ranges % 2 == 1
            salts[is_cut_point] = batch_no % n_salts[distinct_ranges[is_cut_point] // 2]
            yield pa.record_batch(
                {
                    "feature_no": np.full_like(distinct_ranges, feature_no),
                    "range_no": distinct_ranges,
                    "salt": salts,
                    "values": pack(values, starts),
                    "members": pack(membership.take(order, axis=0), starts),
                }
            )


def compute_range_deltas(units: Broadcast, chunks: pa.Table) -> pa.Table:
    """Compute every unit's CDF deltas over one range, ordered by unit kind."""
    feature_no = chunks["feature_no"][0].as_py()
    range_no = chunks["range_no"][0].as_py()
    values = unpack(chunks["values"], np.float64)
    order = np.argsort(values, kind="stable")
    values = values[order]
    membership = (
        unpack(chunks["members"], _membership_dtype(units.value))
        .reshape(len(order), -1)
        .take(order, axis=0)
    )
    is_new_value = np.append(True, values[1:] != values[:-1])
    ranks = np.cumsum(is_new_value) - 1
    n_below = np.append(np.flatnonzero(is_new_value), len(values))
    deltas = []
    for (_, sizes), unit_indices in zip(units.value, membership.T):
        ends = np.cumsum(np.bincount(unit_indices, minlength=len(sizes)))
        unit_ranks = np.split(ranks[np.argsort(unit_indices, kind="stable")], ends[:-1])
        deltas.extend(_compute_unit_deltas(unit_ranks, sizes, n_below / sizes.sum()))
    is_between_cuts = range_no % 2 == 0
    return _deltas_to_table(
        feature_no, range_no, np.array(deltas) * [1, is_between_cuts, is_between_cuts]
    )


def _deltas_to_table(feature_no: int, range_no: int, deltas: np.ndarray) -> pa.Table:
    step, highest, lowest = deltas.T.astype(float)
    return pa.table(
        {
            "feature_no": np.full(len(step), feature_no, np.int32),
            "range_no": np.full(len(step), range_no, np.int32),
            "unit": np.arange(len(step), dtype=np.int32),
            "step": step,
            "highest": highest,
            "lowest": lowest,
        }
    )


def _compute_unit_deltas(
    unit_ranks: list[np.ndarray], sizes: np.ndarray, overall_cdf: np.ndarray
) -> Iterator[tuple]:
    """Yield each unit's CDF deltas from the sorted ranks of its values.

    ``overall_cdf[r]`` is the fraction of all rows that lie in this range below rank r. The difference reaches its
    maximum at one of the unit's values and its minimum just before one, so no other values need to be evaluated.
    """
    for ranks, size in zip(unit_ranks, sizes):
        unit_cdf = np.arange(len(ranks) + 1) / size
        yield (
            unit_cdf[-1] - overall_cdf[-1],
            np.max(unit_cdf[1:] - overall_cdf[ranks + 1], initial=0),
            np.min(unit_cdf[:-1] - overall_cdf[ranks], initial=0),
        )


def compute_pool_deltas(
    blocks: np.ndarray, pool_sizes: np.ndarray, histogram: pa.Table
) -> pa.Table:
    """Compute CDF deltas over one range for each cumulative pool of blocks, from per-value counts.

    Rows in the pool increase the difference and all others decrease it, so a segment's counts bound the difference
    within it. Only segments that could contain a new extremum are scanned value by value.
    """
    histogram = histogram.sort_by("block_no")
    _, ranks = np.unique(histogram["value"].to_numpy(), return_inverse=True)
    counts = histogram["count"].to_numpy()
    ends = np.searchsorted(histogram["block_no"].to_numpy(), blocks, "right")
    overall, pooled = np.zeros(
        (2, ranks.max() // _SEGMENT_SIZE + 1, _SEGMENT_SIZE), np.int64
    )
    np.add.at(overall.ravel(), ranks, counts)
    overall_sums = overall.sum(axis=1)
    pooled_sums = np.zeros(len(overall), np.int64)
    deltas = []
    for block_slice, size in zip(map(slice, [0, *ends], ends), pool_sizes):
        pooled.ravel()[ranks[block_slice]] += counts[block_slice]
        np.add.at(pooled_sums, ranks[block_slice] // _SEGMENT_SIZE, counts[block_slice])
        inc = 1 / size - 1 / pool_sizes[-1]
        dec = 1 / pool_sizes[-1]
        increases = inc * pooled_sums
        decreases = dec * (overall_sums - pooled_sums)
        edges = np.append(0, np.cumsum(increases - decreases))
        to_scan = np.flatnonzero(
            (edges[:-1] + increases > edges.max())
            | (edges[:-1] - decreases < edges.min())
        )
        diffs = edges[to_scan, None] + np.cumsum(
            inc * pooled[to_scan] - dec * (overall[to_scan] - pooled[to_scan]), axis=1
        )
        deltas.append(
            (edges[-1], diffs.max(initial=edges.max()), diffs.min(initial=edges.min()))
        )
    return _deltas_to_table(0, histogram["range_no"][0].as_py(), np.array(deltas))
