"""Split a corpus into fragments so that identical substrings share a partition key.

Every *window* (a substring of the match length) selects its half-length substring with the minimum
hash as its *anchor*, or minimizer. Identical windows select identical anchors, so a window can
only recur in another document if its anchor does. One document containing a shared anchor becomes
its *owner*, and adjacent windows with the same owner form a fragment. Sharding by owner therefore
preserves every match, while text is shuffled once rather than once per window. A hash collision
only adds a redundant fragment.

Documents are hash-partitioned into blocks, and each block deduplicates its anchors. A passage
therefore costs one record per block, however frequent it is.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import ByteStrings, release_memory
from gridcast.llm.segments import (
    bounds_from_sizes,
    concat_ranges,
    segment_starts,
    find_segments,
)

MAX_TASKS = 100_000

FRAGMENT_SCHEMA = "doc_id bigint, digest bigint, start bigint, end bigint, owner bigint, content binary"

# Average number of anchors between content-defined fragment boundaries. These boundaries make
# near-duplicate documents yield mostly identical fragments.
_ANCHORS_PER_FRAGMENT = 32

# Approximate cap on windows per fragment, which bounds single-symbol runs for the suffix sorter.
_WINDOWS_PER_FRAGMENT = 1024

_HASH_CHUNK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class _AnchoredWindows(NamedTuple):
    """Runs of windows: those starting in [`first`, `end`) of a `row` share the anchor `key`."""

    key: np.ndarray
    row: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _find_anchored_windows(texts: ByteStrings, length: int) -> _AnchoredWindows:
    size = len(texts.data)
    anchor_width = (length + 1) // 2
    padded = np.pad(texts.data, (0, length + 8))
    words = np.ndarray(size + length, "<u8", padded, strides=(1,))
    words = words << np.uint64(8 * max(0, 8 - anchor_width))
    minimizers = words * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    num_candidates = 1
    while step := min(num_candidates, length - anchor_width + 1 - num_candidates):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        num_candidates = num_candidates + step

    window_ends = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
    is_boundary = np.append(True, minimizers[1 : size + 1] != minimizers[:size])
    is_boundary[texts.bounds] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    row = np.repeat(
        np.arange(len(window_ends)), np.diff(np.searchsorted(boundaries, texts.bounds))
    )
    valid_runs = np.flatnonzero(boundaries[:-1] < window_ends[row])
    row = row[valid_runs]
    first = boundaries[valid_runs]
    end = boundaries[valid_runs + 1]

    anchor_start = (minimizers[first] & _LOW_32_BITS_MASK).astype(np.int64)
    key = np.uint64(0)
    for offset in (*range(0, anchor_width - 8, 8), max(0, anchor_width - 8)):
        key = (key ^ words[anchor_start + offset]) * _HASH_MULTIPLIER
        key ^= key >> np.uint64(29)
    return _AnchoredWindows(
        key, row, first - texts.bounds[row], end - texts.bounds[row]
    )


def _compute_bucketed_anchors(
    block: pa.Table, length: int, buckets: int
) -> _AnchoredWindows:
    """Compute a block's anchors, keyed by bucket (high 32 bits) and hash (low 32 bits)."""
    parts, row_offset = [], 0
    for texts in ByteStrings.of(block["content"].combine_chunks()).runs(
        _HASH_CHUNK_BYTES
    ):
        key, row, first, end = _find_anchored_windows(texts, length)
        key = (key >> np.uint64(32)) % np.uint64(buckets) << np.uint64(
            32
        ) | key & _LOW_32_BITS_MASK
        parts.append((key.view(np.int64), *np.int32([row_offset + row, first, end])))
        row_offset += len(texts.bounds) - 1
    return _AnchoredWindows(*map(np.concatenate, zip(*parts)))


def _summarise_anchors(block: pa.Table, length: int, buckets: int) -> pa.Table:
    """Pack one record per distinct anchor: its hash, candidate owner and a multiple-rows flag."""
    key, row, _, _ = _compute_bucketed_anchors(block, length, buckets)
    order = np.argsort(key)
    key, row = key[order], row[order]
    starts = segment_starts(key)
    in_multiple_rows = np.minimum.reduceat(row, starts) != np.maximum.reduceat(
        row, starts
    )
    owner = np.minimum.reduceat(block["tag"].to_numpy()[row], starts)
    records = key[starts] << 32 | owner << 1 | in_multiple_rows
    bucket = key[starts] >> 32
    bucket_starts = segment_starts(bucket)
    packed = ByteStrings.packing(
        records, np.append(bucket_starts, len(records))
    ).to_arrow()
    return pa.table(
        {
            "bucket": bucket[bucket_starts].astype(np.int32),
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "records": packed.cast(pa.binary()),
        }
    )


def _filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Keep anchors that occur in multiple rows, assigning each its smallest candidate owner."""
    records, bounds = ByteStrings.of(bucket["records"].combine_chunks()).unpacked(
        np.int64
    )
    order = np.argsort(records)
    starts, sizes = find_segments(records[order] >> 32)
    resolved = np.empty_like(records)
    resolved[order] = np.repeat(records[order[starts]] | (sizes > 1), sizes)
    shared_indices = np.flatnonzero(resolved & 1)
    packed = ByteStrings.packing(
        resolved[shared_indices], np.searchsorted(shared_indices, bounds)
    )
    result = bucket.drop_columns("records")
    result = result.append_column("records", packed.to_arrow().cast(pa.binary()))
    return result.filter(np.diff(packed.bounds) > 0)


def flag_duplicate_fragments(content: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of fragments that duplicate one from a document with a smaller ID."""
    encoded = content.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), 2**63 - 1)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _extract_fragments(
    block: pa.Table, answers: pa.Table, length: int, buckets: int
) -> pa.Table:
    answers = answers.sort_by("bucket")
    records, bounds = ByteStrings.of(answers["records"].combine_chunks()).unpacked(
        np.int64
    )
    bucket = np.repeat(answers["bucket"].to_numpy().astype(np.int64), np.diff(bounds))
    shared_keys = np.append(bucket << 32 | records >> 32 & 2**32 - 1, 2**63 - 1)
    anchors = _compute_bucketed_anchors(block, length, buckets)
    record_indices = np.searchsorted(shared_keys, anchors.key)
    matched = np.flatnonzero(shared_keys[record_indices] == anchors.key)
    key, row, first, end = (column[matched].astype(np.int64) for column in anchors)
    owner = records[record_indices[matched]] >> 1 & 2**31 - 1

    is_start = (
        (first != np.roll(end, 1))
        | (row != np.roll(row, 1))
        | (owner != np.roll(owner, 1))
    )
    is_start |= (key % _ANCHORS_PER_FRAGMENT == 0) & (key != np.roll(key, 1))
    is_start[
        segment_starts(
            (first - first[is_start][np.cumsum(is_start) - 1]) // _WINDOWS_PER_FRAGMENT
        )
    ] = 1
    row, start, end = (
        row[is_start],
        first[is_start],
        end[np.roll(is_start, -1)] + length - 1,
    )

    texts = ByteStrings.of(block["content"].combine_chunks())
    data = texts.data[concat_ranges(texts.bounds[row] + start, end - start)]
    content = (
        ByteStrings(data, bounds_from_sizes(end - start)).to_arrow().cast(pa.binary())
    )
    doc_id, digest = (block[name].to_numpy()[row] for name in ("doc_id", "digest"))
    content = pc.if_else(flag_duplicate_fragments(content, doc_id), None, content)
    columns = [doc_id, digest, start, end, owner[is_start], content]
    return pa.table(
        columns, [column.split()[0] for column in FRAGMENT_SCHEMA.split(", ")]
    )


def find_shared_fragments(
    texts_df: DataFrame, length: int, num_blocks: int
) -> DataFrame:
    """Extract shared fragments from distinct rows of `doc_id`, `digest` and binary `content`.

    The result follows `FRAGMENT_SCHEMA`. If a substring of `length` bytes appears in two rows, all
    of its occurrences lie in fragments with the same `owner`. `content` is null for a fragment
    that duplicates one from an earlier document in the same block.
    """
    num_partitions = min(num_blocks, MAX_TASKS)
    anchor_kwargs = {"length": length, "buckets": num_blocks}
    summarise = partial(_summarise_anchors, **anchor_kwargs)
    extract = partial(_extract_fragments, **anchor_kwargs)

    def release_memory_and_return(result: pa.Table) -> pa.Table:
        release_memory()
        return result

    partitioned_df = texts_df.select(
        "*",
        F.pmod(F.xxhash64("doc_id"), F.lit(2**31)).alias("tag"),
        F.pmod(F.xxhash64("doc_id", "digest"), F.lit(num_blocks))
        .cast("int")
        .alias("block"),
    ).repartitionById(num_partitions, "block")
    anchor_schema = "bucket int, block int, records binary"
    shared_anchors_df = (
        partitioned_df.groupBy("block")
        .applyInArrow(
            lambda block: release_memory_and_return(summarise(block)), anchor_schema
        )
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_shared_anchors, anchor_schema)
        .repartitionById(num_partitions, "block")
    )
    cogrouped = partitioned_df.groupBy("block").cogroup(
        shared_anchors_df.groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda block, shared_anchors: release_memory_and_return(
            extract(block, shared_anchors)
        ),
        FRAGMENT_SCHEMA,
    )
