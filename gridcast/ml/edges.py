"""Compute exact bin edges, which are the candidate split thresholds for tree models.

Each task counts the distinct values of every feature and range-partitions them into slices. The
partial counts are shuffled by slice as whole arrays, and only a few values per slice are collected.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.ml.arrays import feature_matrix
from gridcast.ml.kinds import BINS
from gridcast.settings import SEED
from gridcast.workspace import materialise, scratch_scope

# Approximate number of rows per slice of a feature's range, excluding repeats of a single value.
SLICE_ROWS = 1_000_000

_SAMPLED_ROWS_PER_SLICE = 30
_VALUES_PER_CHUNK = 4_000_000

_VALUE_COUNTS_SCHEMA = (
    "input bigint, slice bigint, size bigint, values binary, copies binary"
)
_CUT_CANDIDATES_SCHEMA = (
    "input bigint, near array<double>, ranks array<bigint>, ranked array<double>"
)


def _sample_slice_bounds(
    features: DataFrame, count: int, num_features: int
) -> np.ndarray:
    """Estimate slice bounds per feature from a sample. They affect load balance, not bin edges."""
    if (num_slices := math.ceil(count / SLICE_ROWS)) < 2:
        return np.empty((num_features, 0))
    fraction = min(1.0, num_slices * _SAMPLED_ROWS_PER_SLICE / count)
    sample = np.sort(feature_matrix(features.sample(fraction, SEED).toArrow()), axis=0)
    return sample[_SAMPLED_ROWS_PER_SLICE::_SAMPLED_ROWS_PER_SLICE].T


def _stack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Concatenate record batches into larger chunks of shape (features, rows)."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(feature_matrix(batch).T.copy())
        if sum(matrix.size for matrix in buffer) >= _VALUES_PER_CHUNK:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def _count_values_by_slice(
    borders: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _stack_batches(batches):
        records = []
        for feature_idx, feature_values in enumerate(chunk):
            values, value_counts = np.unique(
                feature_values[~np.isnan(feature_values)], return_counts=True
            )
            slice_ends = values.searchsorted(borders[feature_idx])
            records += [
                (
                    feature_idx,
                    slice_idx,
                    int(counts.sum()),
                    distinct.tobytes(),
                    counts.tobytes(),
                )
                for slice_idx, (distinct, counts) in enumerate(
                    zip(
                        np.split(values, slice_ends),
                        np.split(value_counts.astype(np.int32), slice_ends),
                    )
                )
                if len(distinct)
            ]
        if records:
            names = ["input", "slice", "size", "values", "copies"]
            yield pa.record_batch(list(map(pa.array, zip(*records))), names)


def _quantile_ranks(count: int) -> np.ndarray:
    return (count - 1) * np.arange(1, BINS) / BINS


def _find_cut_candidates(
    offsets: dict, feature_counts: dict, partial_counts: pa.Table
) -> pa.Table:
    """Return a slice's values at the quantile ranks, and all values that may be next to a cut.

    The candidates are the two values on either side of each quantile and slice boundary, plus
    enough of the smallest values to tell whether every distinct value can have its own bin.
    """
    feature_idx, slice_idx = (
        partial_counts[name][0].as_py() for name in ("input", "slice")
    )
    values = np.frombuffer(b"".join(partial_counts["values"].to_pylist()))
    value_counts = np.frombuffer(
        b"".join(partial_counts["copies"].to_pylist()), np.int32
    )
    order = values.argsort(kind="stable")
    values = values[order]
    offset = offsets[feature_idx, slice_idx]
    is_run_end = np.append(values[1:] != values[:-1], True)
    values = values[is_run_end]
    cum_counts = offset + value_counts[order].cumsum(dtype=np.int64)[is_run_end]

    target_ranks = _quantile_ranks(feature_counts[feature_idx])
    ranks = np.union1d(np.floor(target_ranks), np.ceil(target_ranks)).astype(np.int64)
    ranks = ranks[(ranks >= offset) & (ranks < cum_counts[-1])]
    indices = cum_counts.searchsorted(ranks, "right")
    neighbors = np.append(indices, [0, len(values) - 1])[:, None] + np.arange(-2, 3)
    candidates = np.append(neighbors, np.arange(BINS + 1))
    candidates = values[np.unique(candidates.clip(0, len(values) - 1))]
    rank_values = values[indices]
    return pa.table(
        {
            "input": [feature_idx],
            "near": [candidates],
            "ranks": [ranks],
            "ranked": [rank_values],
        }
    )


def _select_cuts(
    values: Sequence[float], ranked: dict[int, float], count: int
) -> list[float]:
    distinct = np.unique(values)
    cuts = (distinct[1:] + distinct[:-1]) / 2
    if len(cuts) >= BINS:
        ranks = _quantile_ranks(count)
        lower = np.array([ranked[math.floor(rank)] for rank in ranks])
        upper = np.array([ranked[math.ceil(rank)] for rank in ranks])
        indices = np.searchsorted(cuts, lower + (upper - lower) * (ranks % 1))
        cuts = cuts[np.unique(np.minimum(indices, len(cuts) - 1))]
    return cuts.tolist()


def compute_bin_edges(rows: DataFrame, count: int) -> list[list[float]]:
    """Return each feature's bin edges: all midpoints of distinct values, or those at the quantiles.

    The edges are exact, computed from all `count` materialised rows.
    """
    features = rows.select("features")
    num_features = features.select(F.size("features")).first()[0]
    offsets, feature_counts = {}, defaultdict(int)
    with scratch_scope():
        count_values = partial(
            _count_values_by_slice, _sample_slice_bounds(features, count, num_features)
        )
        slices = materialise(
            features.mapInArrow(count_values, _VALUE_COUNTS_SCHEMA)
        ).groupBy("input", "slice")
        for feature_idx, slice_idx, size in sorted(slices.agg(F.sum("size")).collect()):
            offsets[feature_idx, slice_idx] = feature_counts[feature_idx]
            feature_counts[feature_idx] += size
        candidate_rows = slices.applyInArrow(
            lambda group: _find_cut_candidates(offsets, feature_counts, group),
            _CUT_CANDIDATES_SCHEMA,
        ).collect()
    candidates = defaultdict(list)
    values_by_rank = defaultdict(dict)
    for row in candidate_rows:
        candidates[row.input] += row.near
        values_by_rank[row.input].update(zip(row.ranks, row.ranked))
    return [
        _select_cuts(candidates[i], values_by_rank[i], feature_counts[i])
        for i in range(num_features)
    ]
