"""Token alignment between two tokenizers, A and B, applied to the same text.

Both tokenizers first encode the full text. An *anchor* is a token boundary shared by both where the
next token starts with a space; no alignment crosses it. Anchors split the ids into short windows.
Most windows repeat, so each is aligned once and cached, keyed by its ids.

A *link* is an A token and a B token whose bytes overlap. A *group* is the tokens between two
consecutive shared boundaries. Links are stored in text order as one *step* each: `NEXT_A` if the
link advances to the next A token, `NEXT_B` if it advances to the next B token, and both if it
starts a group.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.batches import (
    ByteStrings,
    apply_arrow_udf,
    map_batches,
    broadcast_object,
)
from gridcast.llm.columns import get_unused_column_names, with_struct_fields
from gridcast.llm.segments import bounds_from_sizes, concat_ranges, find_segments
from gridcast.llm.tokenizing import ID_TYPE
from gridcast.llm.vocabularies import Vocabulary
from gridcast.workspace import materialise

NEXT_A, NEXT_B = 1, 2
NEW_GROUP = NEXT_A | NEXT_B

# A pair of token ids and the number of links between them in one document.
PAIR_TYPE = np.dtype([("a", ID_TYPE), ("b", ID_TYPE), ("links", "<u4")])

# Per-worker alignment cache limits: number of windows, and key length (packed ids) in bytes.
WINDOW_CACHE_SIZE = 100_000
_MAX_CACHE_KEY_LENGTH = 256

MAX_BROADCAST_PAIRS = 1_000_000

# A task flushes its partial counts once they exceed this many pairs.
_MAX_BUFFERED_PAIRS = 1_000_000

# Alignments use ten times the memory of their texts, so they are computed in small chunks.
_CHUNK_BYTES = 1 << 20

# Prefix of each id in the `groups` string: within a side, at the start of side A, and of side B.
_SEPARATORS = ",;|"

_ALIGNMENT_SCHEMA = (
    "ids_a binary, ids_b binary, steps binary, groups string, pairs binary, "
    "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
)
_SUPPORT_SCHEMA = (
    "n_best bigint, count_sum bigint, rare array<struct<pair: bigint, links: bigint>>"
)


class _Tokens(NamedTuple):
    """A flat array of token ids, with byte offsets and segment (text or window) bounds."""

    ids: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    def parts(self, segment_indices: np.ndarray) -> "_Tokens":
        sizes = np.diff(self.bounds)[segment_indices]
        token_indices = concat_ranges(self.bounds[segment_indices], sizes)
        offsets = bounds_from_sizes(
            self.offsets[token_indices + 1] - self.offsets[token_indices]
        )
        return _Tokens(self.ids[token_indices], offsets, bounds_from_sizes(sizes))

    def packed(self) -> pa.Array:
        return ByteStrings.packing(self.ids, self.bounds).to_arrow()


def _encode(texts: ByteStrings, vocabulary: Vocabulary) -> tuple[_Tokens, pa.Array]:
    """Tokenize the texts and return the tokens with a mask of the texts that round-trip exactly."""
    ids, bounds = vocabulary.encoder.encode_run(texts).unpacked(ID_TYPE)
    data, offsets = ByteStrings.of(vocabulary.tokens.take(ids))
    decoded = ByteStrings(data, offsets[bounds]).to_arrow()
    return _Tokens(ids, offsets, bounds), pc.equal(decoded, texts.to_arrow())


def _find_token_boundaries(a: _Tokens, b: _Tokens) -> np.ndarray:
    """Return a bitmask per byte offset marking which tokenizers have a token boundary there."""
    boundaries = np.zeros(a.offsets[-1] + 1, np.uint8)
    boundaries[a.offsets] = NEXT_A
    boundaries[b.offsets] |= NEXT_B
    return boundaries


def _split_into_windows(
    texts: ByteStrings, a: _Tokens, b: _Tokens
) -> tuple[_Tokens, _Tokens, np.ndarray]:
    """Split both token arrays into windows at the anchors; also return each text's window bounds."""
    is_anchor = (_find_token_boundaries(a, b) == NEW_GROUP) & np.append(
        texts.data == ord(" "), True
    )
    a_windows, b_windows = (np.flatnonzero(is_anchor[side.offsets]) for side in (a, b))
    text_bounds = np.searchsorted(a_windows, a.bounds)
    return a._replace(bounds=a_windows), b._replace(bounds=b_windows), text_bounds


def get_linked_token_indices(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the A token index and the B token index of each link."""
    return tuple(np.cumsum(steps & side > 0) - 1 for side in (NEXT_A, NEXT_B))


class Aligner:
    """Aligns batches of texts, caching the most frequently used windows."""

    def __init__(
        self, a: Vocabulary, b: Vocabulary, remembered: int = WINDOW_CACHE_SIZE
    ):
        self._vocabularies = (a, b)
        self._remembered = remembered
        ids = range(max(len(a.tokens), len(b.tokens)))
        labels = [
            f"{separator}{token_id}" for token_id in ids for separator in _SEPARATORS
        ]
        self._labels = pa.array(labels, pa.large_binary())
        self._id_bits = len(ids).bit_length()
        empty = pa.array([], pa.large_binary())
        self.memo = pa.record_batch({"ids": empty, "steps": empty, "groups": empty})
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks = ByteStrings.of(texts).runs(_CHUNK_BYTES)
        return pa.concat_arrays([self._align(chunk) for chunk in chunks])

    def _align(self, texts: ByteStrings) -> pa.Array:
        (a, a_lossless), (b, b_lossless) = (
            _encode(texts, vocab) for vocab in self._vocabularies
        )
        is_lossless = pc.and_(a_lossless, b_lossless)
        if is_lossless.false_count:
            return self._align(
                ByteStrings.of(pc.if_else(is_lossless, texts.to_arrow(), None))
            )

        a_windows, b_windows, text_bounds = _split_into_windows(texts, a, b)
        alignments = self._recall(a_windows, b_windows)
        steps, groups = (
            ByteStrings.of(column).joined(text_bounds) for column in alignments.columns
        )
        binary_fields = {
            "ids_a": a.packed(),
            "ids_b": b.packed(),
            "steps": steps.to_arrow(),
            "groups": pc.binary_replace_slice(groups.to_arrow(), 0, 1, b""),
            "pairs": self._pairs(a, b, steps),
        }
        binary_fields = {
            name: value.cast(pa.binary()) for name, value in binary_fields.items()
        }
        count_fields = {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": np.diff(a.bounds + b.bounds - steps.bounds),
            "n_links": np.diff(steps.bounds),
        }
        string_fields = {"groups": binary_fields["groups"].view(pa.string())}
        return pa.record_batch(
            binary_fields | string_fields | count_fields
        ).to_struct_array()

    def _recall(self, a: _Tokens, b: _Tokens) -> pa.RecordBatch:
        """Return the steps and groups of each window, computing them only on a cache miss."""
        separator = pa.scalar(b"\xff" * ID_TYPE.itemsize, pa.large_binary())
        keys = pc.binary_join_element_wise(a.packed(), b.packed(), separator)
        n_cached = len(self.memo)
        encoded = pa.concat_arrays([self.memo["ids"], keys]).dictionary_encode()
        entry_indices = encoded.indices.to_numpy()[n_cached:]
        entry_to_window = np.empty(len(encoded.dictionary), np.int64)
        entry_to_window[entry_indices] = np.arange(len(entry_indices))
        computed = self._work_out(
            a.parts(entry_to_window[n_cached:]), b.parts(entry_to_window[n_cached:])
        )
        cache = pa.concat_batches(
            [
                self.memo,
                pa.record_batch(
                    [encoded.dictionary[n_cached:], *computed], self.memo.schema
                ),
            ]
        )

        use_counts = np.bincount(entry_indices, minlength=len(cache))
        use_counts[:n_cached] += self._uses
        cacheable = np.flatnonzero(
            pc.binary_length(cache["ids"]).to_numpy() <= _MAX_CACHE_KEY_LENGTH
        )
        retained = np.sort(
            cacheable[np.argsort(-use_counts[cacheable])[: self._remembered]]
        )
        self.memo, self._uses = cache.take(retained), use_counts[retained]
        return cache.drop_columns("ids").take(entry_indices)

    def _work_out(self, a: _Tokens, b: _Tokens) -> tuple[pa.Array, pa.Array]:
        boundaries = _find_token_boundaries(a, b)
        link_offsets = np.flatnonzero(boundaries)
        steps = ByteStrings(
            boundaries[link_offsets], np.searchsorted(link_offsets, a.offsets[a.bounds])
        )

        a_starts_group, b_starts_group = (
            boundaries[side.offsets] == NEW_GROUP for side in (a, b)
        )
        a_groups = np.flatnonzero(a_starts_group)
        b_groups = np.flatnonzero(b_starts_group)
        label_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
        a_positions = concat_ranges(a_groups[:-1] + b_groups[:-1], np.diff(a_groups))
        b_positions = concat_ranges(a_groups[1:] + b_groups[:-1], np.diff(b_groups))
        label_indices[a_positions] = (
            a.ids * len(_SEPARATORS) + a_starts_group[:-1] * NEXT_A
        )
        label_indices[b_positions] = (
            b.ids * len(_SEPARATORS) + b_starts_group[:-1] * NEXT_B
        )
        groups = ByteStrings.of(self._labels.take(label_indices)).joined(
            a.bounds + b.bounds
        )
        return steps.to_arrow(), groups.to_arrow()

    def _pairs(self, a: _Tokens, b: _Tokens, steps: ByteStrings) -> pa.Array:
        bits = self._id_bits
        text_indices = np.arange(len(steps.bounds))
        a_indices, b_indices = get_linked_token_indices(steps.data)
        link_text_indices = np.repeat(text_indices[:-1], np.diff(steps.bounds))
        keys = np.sort(
            (link_text_indices << bits | a.ids[a_indices]) << bits | b.ids[b_indices]
        )
        starts, link_counts = find_segments(keys)
        keys, mask = keys[starts], (1 << bits) - 1
        pairs = np.rec.fromarrays(
            [keys >> bits & mask, keys & mask, link_counts], PAIR_TYPE
        )
        return ByteStrings.packing(
            pairs, np.searchsorted(keys, text_indices << 2 * bits)
        ).to_arrow()


def align_tokens(docs: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Add both tokenizations of each `text`, prefixed with a space, and their alignment.

    - `ids_a` and `ids_b` are packed ids.
    - `steps` has one byte per link; see `get_linked_token_indices`.
    - `groups` lists the groups as a string, such as `a1,a2|b1;a3|b2,b3`.
    - `pairs` holds one packed `PAIR_TYPE` record per linked pair of ids.
    - `n_a`, `n_b`, `n_groups` and `n_links` are the token, group and link counts.

    A text that is null or empty, or that does not round-trip byte for byte through both tokenizers,
    gets empty values and zero counts. Special tokens in a text are treated as ordinary text. Very
    long texts are aligned whole, so memory use grows with text length. Duplicate rows are preserved
    and get identical results. The new columns overwrite any of the same name, all others pass
    through (including nulls), and empty input produces empty output. No shuffle is needed.
    """
    aligner = broadcast_object(docs.sparkSession, Aligner(a, b))
    prefixed_text = F.concat(F.lit(" "), F.nullif("text", F.lit("")))
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            lambda texts: aligner.value(texts), prefixed_text, _ALIGNMENT_SCHEMA
        ),
    )


def _encode_pair_keys(pairs: np.ndarray) -> np.ndarray:
    return pairs["a"].astype(np.int64) << 32 | pairs["b"]


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = empty = pa.schema({"pair": pa.int64(), "links": pa.int64()}).empty_table()
    for batch in batches:
        pairs, _ = ByteStrings.of(batch["pairs"]).unpacked(PAIR_TYPE)
        batch_counts = pa.table(
            [_encode_pair_keys(pairs), pairs["links"].astype(np.int64)], empty.schema
        )
        by_pair = pa.concat_tables([totals, batch_counts]).group_by(
            "pair", use_threads=False
        )
        totals = by_pair.aggregate([("links", "sum")]).rename_columns(
            {"links_sum": "links"}
        )
        if len(totals) > _MAX_BUFFERED_PAIRS:
            yield from totals.to_batches()
            totals = empty
    yield from totals.to_batches()


def count_links(aligned: DataFrame) -> DataFrame:
    """Materialise the translation table: the total link `count` for each `id_a` and `id_b` pair.

    `is_best` flags the highest count per B id, including ties. Duplicate rows are all counted.
    """
    partial_counts = map_batches(
        _compute_partial_counts, aligned.select("pairs"), "pair bigint, links bigint"
    )
    counts = partial_counts.groupBy(
        F.shiftright("pair", 32).alias("id_a"),
        F.col("pair").bitwiseAND(2**32 - 1).alias("id_b"),
    ).agg(F.sum("links").alias("count"))
    # Each window partition is bounded by the size of vocabulary A.
    max_count = F.max("count").over(Window.partitionBy("id_b"))
    return materialise(counts.withColumn("is_best", F.col("count") == max_count))


def _compute_common_pair_support(common_pairs: pa.Table, spark: SparkSession) -> Column:
    """Return a struct of each row's support from `common_pairs` and its unmatched (rare) pairs."""
    lookup_table = broadcast_object(
        spark, [common_pairs[name].to_numpy() for name in ("pair", "count", "is_best")]
    )

    def compute_support(packed_pairs: pa.Array) -> pa.Array:
        common_keys, counts, is_best = lookup_table.value
        pairs, bounds = ByteStrings.of(packed_pairs).unpacked(PAIR_TYPE)
        keys = _encode_pair_keys(pairs)
        link_counts = pairs["links"].astype(np.int64)
        indices = np.searchsorted(common_keys, keys)
        is_rare = common_keys[indices] != keys
        weights = link_counts * ~is_rare
        sums = [
            np.diff(bounds_from_sizes(weights * values[indices])[bounds])
            for values in (is_best, counts)
        ]
        rare_pairs = pa.StructArray.from_arrays(
            [keys[is_rare], link_counts[is_rare]], ["pair", "links"]
        )
        rare_by_row = pa.ListArray.from_arrays(
            bounds_from_sizes(is_rare)[bounds], rare_pairs
        )
        return pa.StructArray.from_arrays(
            [*sums, rare_by_row], ["n_best", "count_sum", "rare"]
        )

    return apply_arrow_udf(compute_support, F.col("pairs"), _SUPPORT_SCHEMA)


def with_link_support(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Score each row's links against a translation table from `count_links`.

    `count_sum` is the sum of the links' counts, and `n_best` is the number of links flagged
    `is_best`. Links missing from the table contribute nothing, and rows without links get zeros.
    Both columns overwrite any of the same name.

    The `max_broadcast_pairs` most frequent pairs are broadcast and the rest are joined. The joined
    pairs are the least frequent, so none is a hot key. The limit does not affect the result.
    """
    pair_key = F.shiftleft("id_a", 32).bitwiseOR(F.col("id_b")).alias("pair")
    counts = counts.select(pair_key, "count", "is_best")
    common_pairs = (
        counts.orderBy(F.desc("count"), "pair").limit(max_broadcast_pairs).toArrow()
    )
    sentinel = pa.table([[2**63 - 1], [0], [False]], common_pairs.schema)
    sorted_pairs = pa.concat_tables([common_pairs.sort_by("pair"), sentinel])

    support_col, row_id_col, rare_col = get_unused_column_names(
        aligned, "support", "row", "rest"
    )
    df = aligned.withColumn(
        support_col, _compute_common_pair_support(sorted_pairs, aligned.sparkSession)
    )
    totals = {name: F.col(support_col)[name] for name in ("n_best", "count_sum")}
    if len(common_pairs) == max_broadcast_pairs:
        df = materialise(df.withColumn(row_id_col, F.monotonically_increasing_id()))
        rare_sums = F.struct(
            F.sum(F.col("links") * F.col("is_best").cast("int")).alias("n_best"),
            F.sum(F.col("links") * F.col("count")).alias("count_sum"),
        )
        rare_pairs = df.select(row_id_col, F.inline(F.col(support_col)["rare"])).join(
            counts, "pair"
        )
        df = df.join(
            rare_pairs.groupBy(row_id_col).agg(rare_sums.alias(rare_col)),
            row_id_col,
            "left",
        )
        totals = {
            name: subtotal + F.zeroifnull(F.col(rare_col)[name])
            for name, subtotal in totals.items()
        }
    return df.withColumns(totals).drop(support_col, row_id_col, rare_col)
