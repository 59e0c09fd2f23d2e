"""Exact substring deduplication across documents using suffix arrays.

Follows Lee et al., "Deduplicating training data makes language models better" (2022), but keeps
each passage in the first document that contains it. The `fragments` module shards the corpus
without losing matches. Each task sorts the suffixes of its shard in external memory, which makes
equal substrings adjacent, and finds duplicates from their longest common prefix (LCP) lengths.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.batches import ByteStrings, map_batches
from gridcast.llm.columns import let, get_unused_column_names
from gridcast.llm.fragments import (
    MAX_TASKS,
    flag_duplicate_fragments,
    find_shared_fragments,
)
from gridcast.llm.induced_sort import Suffixes, iter_sorted_suffixes
from gridcast.llm.segments import bounds_from_sizes, concat_ranges, find_segments
from gridcast.llm.spill import BATCH_TUPLES, Spill, SpillQueue
from gridcast.operators.joins import lookup
from gridcast.sources.filesystem import qualify_path
from gridcast.workspace import materialise, new_scratch_folder, tidy

MIN_BYTES = 50

# Appended to each fragment in a shard so that runs of the same byte cannot span fragments.
_FRAGMENT_SEPARATOR = b"\xff"

_TEXT_KEY_COLUMNS = ["doc_id", "digest"]
_SPAN_COLUMNS = [*_TEXT_KEY_COLUMNS, "start", "end"]


@dataclass(frozen=True)
class PartitionSettings:
    """Partitioning and batching settings. These never affect the result.

    Anchors are computed in blocks of about `block_bytes`. Shards target `shard_bytes` and grow
    larger once their count reaches `MAX_TASKS`. The sorter buffers only a few batches of
    `batch_tuples`, regardless of shard size. An `owner` (shard key) with more than `hot_bytes` is
    treated as skewed and spread across all shards.
    """

    block_bytes: int = 1 << 23
    shard_bytes: int = 1 << 23
    hot_bytes: int = 1 << 26
    batch_tuples: int = BATCH_TUPLES


def _find_repeat_starts(
    suffixes: Iterable[Suffixes], bounds: np.ndarray, doc_ids: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the positions of suffixes whose first `length` bytes occur in an earlier document.

    Matches must lie within a fragment. When a group of equal substrings crosses a batch boundary,
    only the entries of its earliest document are carried over.
    """
    carryover = np.zeros((3, 0), np.int64)
    for positions, _, lcp in suffixes:
        fragment_ids = np.searchsorted(bounds, positions, "right") - 1
        group_ids = np.cumsum(lcp < length)
        in_bounds = positions + length <= bounds[fragment_ids + 1] - len(
            _FRAGMENT_SEPARATOR
        )
        entries = np.hstack(
            [
                carryover,
                np.array([group_ids, positions, doc_ids[fragment_ids]])[:, in_bounds],
            ]
        )
        starts, sizes = find_segments(entries[0])
        is_repeat = entries[2] > np.repeat(
            np.minimum.reduceat(entries[2], starts), sizes
        )
        yield entries[1, is_repeat]
        carryover = entries[:, (entries[0] == group_ids[-1]) & ~is_repeat]
        carryover[0] = 0


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], length: int, folder: str, batch_tuples: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in a shard whose fragments are sorted by content.

    Identical fragments are suffix-sorted only once.
    """
    duplicates, originals, count_chunks = [], [], []

    def iter_distinct_contents() -> Iterator[np.ndarray]:
        for batch in batches:
            is_duplicate = flag_duplicate_fragments(
                batch["content"], batch["doc_id"].to_numpy()
            )
            duplicates.append(batch.select(_SPAN_COLUMNS).filter(is_duplicate))
            originals.append(batch.select(_SPAN_COLUMNS).filter(~is_duplicate))
            encoded = batch["content"].filter(~is_duplicate).dictionary_encode()
            count_chunks.append(np.bincount(encoded.indices.to_numpy()))
            yield ByteStrings.of(
                pc.binary_join_element_wise(
                    encoded.dictionary, b"", _FRAGMENT_SEPARATOR
                )
            ).data

    with Spill(folder, batch_tuples) as spill:
        data = spill.array(iter_distinct_contents(), np.uint8)
        if not len(data):
            return
        yield from duplicates
        doc_id, digest, start, end = map(
            np.asarray, pa.concat_batches(originals).columns
        )
        row_counts = np.concatenate(count_chunks)
        first_rows = bounds_from_sizes(row_counts)[:-1]
        bounds = bounds_from_sizes((end - start)[first_rows] + len(_FRAGMENT_SEPARATOR))
        repeat_queue = SpillQueue(spill)
        suffixes = iter_sorted_suffixes(data, spill, length)
        for positions in _find_repeat_starts(
            suffixes, bounds, doc_id[first_rows], length
        ):
            repeat_queue.push_each(positions // batch_tuples, (positions,))
        for (positions,) in repeat_queue.drain():
            positions.sort()
            run_starts, run_lengths = find_segments(
                positions - np.arange(len(positions))
            )
            fragment_ids = np.searchsorted(bounds, positions[run_starts], "right") - 1
            rows = concat_ranges(first_rows[fragment_ids], row_counts[fragment_ids])
            span_start = start[rows] + (
                positions[run_starts] - bounds[fragment_ids]
            ).repeat(row_counts[fragment_ids])
            span_size = run_lengths.repeat(row_counts[fragment_ids]) + length - 1
            yield pa.record_batch(
                [doc_id[rows], digest[rows], span_start, span_start + span_size],
                _SPAN_COLUMNS,
            )


def _split_hot_owners(
    fragments: DataFrame, length: int, hot_bytes: int
) -> tuple[DataFrame, int]:
    """Split the fragments of skewed `owner` keys into sliding windows, each keyed by its hash.

    Return the resulting fragments and their estimated total size in bytes.
    """
    size = F.col("end") - F.col("start")
    owner_sizes = materialise(fragments.groupBy("owner").agg(F.sum(size).alias("load")))
    is_hot = F.col("load") > hot_bytes
    total_size, hot_size = owner_sizes.agg(
        F.sum("load"), F.sum(F.when(is_hot, F.col("load")))
    ).first()
    if not hot_size:
        return fragments, total_size or 0
    offset = F.explode(F.sequence(F.lit(0), F.when(is_hot, size - length).otherwise(0)))
    window = F.substring("content", F.col("offset") + 1, F.lit(length))
    start = F.col("start") + F.col("offset")
    exploded = lookup(fragments, owner_sizes.filter(is_hot), ["owner"]).withColumn(
        "offset", offset
    )
    rekeyed = exploded.select(
        *_TEXT_KEY_COLUMNS,
        start.alias("start"),
        F.when(is_hot, start + length).otherwise(F.col("end")).alias("end"),
        F.when(is_hot, F.xxhash64(window)).otherwise(F.col("owner")).alias("owner"),
        F.when(is_hot, window).otherwise(F.col("content")).alias("content"),
    )
    return rekeyed, total_size + hot_size * (length - 1)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per text."""
    text_window = Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("number", F.count_if("opens").over(text_window))
        .groupBy(*_TEXT_KEY_COLUMNS, "number")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


@tidy
def repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    layout: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Materialise the `spans` that `remove_repeats` removes, keyed by `doc_id` and xxhash64 `digest`."""
    if min_bytes < 2:
        raise ValueError("A repeat has at least two bytes")
    spark = docs.sparkSession
    content = F.col("text").cast("binary")
    texts = docs.filter(
        F.isnotnull("doc_id") & (F.octet_length("text") >= min_bytes)
    ).select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("digest"),
        content.alias("content"),
    )
    per_id_aggs = F.count("*").alias("rows"), F.sum(F.length("content")).alias("size")
    stats = texts.groupBy("doc_id").agg(*per_id_aggs).agg(F.max("rows"), F.sum("size"))
    max_rows_per_id, total_bytes = stats.fillna(0).first()
    if max_rows_per_id > 1:
        texts = materialise(texts.distinct())

    def get_num_partitions(num_bytes: int, partition_bytes: int) -> int:
        return max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_bytes / partition_bytes),
        )

    fragments = materialise(
        find_shared_fragments(
            texts, min_bytes, get_num_partitions(total_bytes, layout.block_bytes)
        )
    )
    is_known_duplicate = F.isnull("content")
    candidates, total_bytes = _split_hot_owners(
        fragments.filter(~is_known_duplicate), min_bytes, layout.hot_bytes
    )
    shards = candidates.repartition(
        min(MAX_TASKS, get_num_partitions(total_bytes, layout.shard_bytes)), "owner"
    )
    search_shard = partial(
        _find_repeats_in_shard,
        length=min_bytes,
        folder=qualify_path(spark, new_scratch_folder(spark)),
        batch_tuples=layout.batch_tuples,
    )
    known_spans = fragments.filter(is_known_duplicate).select(*_SPAN_COLUMNS)
    matched_spans = map_batches(
        search_shard, shards.sortWithinPartitions("content"), known_spans.schema.toDDL()
    )
    return materialise(_merge_spans(matched_spans.union(known_spans)))


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(content).cast("bigint"))
    slices = F.zip_with(
        starts, ends, lambda start, end: F.substring(content, start + 1, end - start)
    )
    # array_join only accepts string arrays. These casts leave the underlying bytes unchanged.
    return F.array_join(slices.cast("array<string>"), "").cast("binary")


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    layout: PartitionSettings = PartitionSettings(),
) -> DataFrame:
    """Deduplicate substrings of `text`, adding `removed` (spans) and `kept` (remaining bytes).

    A byte is removed if it is part of a substring of `min_bytes` bytes that also occurs in a
    document with a smaller `doc_id`. Matches are computed on the original input and never cross
    document boundaries. `removed` holds the `start` and `end` of each maximal span as UTF-8 byte
    offsets. A span may split a multibyte character, so `kept` is binary.

    Null text is treated as empty, and text shorter than `min_bytes` is kept in full. Long texts
    are not truncated. Repeats within one text, or between rows with the same `doc_id`, are ignored,
    so duplicate rows are preserved and get identical results. Rows with a null id are excluded from
    matching. Existing `removed` and `kept` columns are overwritten, all other columns pass through,
    and empty input gives empty output.
    """
    doc_id_col, digest_col, spans_col = get_unused_column_names(
        docs, "doc_id", "digest", "spans"
    )
    spans_df = repeated_spans(docs, min_bytes, layout).toDF(
        doc_id_col, digest_col, spans_col
    )
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.xxhash64("text") == F.col(digest_col)
    )
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return (
        docs.join(spans_df, join_condition, "left")
        .withColumn("removed", F.coalesce(spans_col, F.array()))
        .withColumn(
            "kept",
            let(
                content, lambda text_bytes: _remove_spans(text_bytes, F.col("removed"))
            ),
        )
        .drop(doc_id_col, digest_col, spans_col)
    )
