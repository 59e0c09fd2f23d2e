"""Near-duplicate detection with SimHash (Charikar, 2002) and exact tile-by-tile comparison.

Distinct fingerprints are sorted by popcount and split into tiles. The Hamming distance between two
fingerprints is at least the difference of their popcounts, so tile pairs whose popcount ranges are
further apart than the radius are pruned. The remaining pairs are compared with XOR and popcount.

This is still quadratic, so a corpus with more than `max_shelf` fingerprints is first hashed into
buckets (the `shelf` column), using enough bit masks that any two fingerprints within the radius
share a bucket. Tiles are then compared only within a bucket. Bucketing does not change the result.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridcast.llm.batches import apply_arrow_udf
from gridcast.llm.columns import get_unused_column_names
from gridcast.llm.components import (
    PARENT_POINTER_SCHEMA,
    connected_components,
    contract_edges,
    build_duplicate_id_edges,
)
from gridcast.llm.skew import skew_aware_lookup
from gridcast.operators.ordering import number_rows
from gridcast.workspace import materialise, tidy

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
HAMMING_RADIUS = 4

TILE_SIZE = 4096
MAX_BUCKET_SIZE = 1_000_000
_TILES_PER_BUCKET = 8

# Chunk sizes that bound the bit matrix of a long text and keep each comparison in the CPU cache.
_SHINGLES_PER_CHUNK = 65_535
_ROWS_PER_CHUNK = 16


def _simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def compute_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text: the bits set in more than half of its word shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null text, or text with no words, hashes to 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return apply_arrow_udf(simhash_batch, text.cast("binary"), "long")


def build_bucket_masks(num_fingerprints: int, radius: int, max_shelf: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` match under at least one.

    If the bits are split into `radius + n` blocks, at least `n` blocks must match. Use the smallest
    `n` for which bucketing by `n` blocks gives an expected bucket size of at most `max_shelf`.
    """
    if num_fingerprints <= max_shelf or radius >= FINGERPRINT_BITS:
        return [0]
    key_blocks = 1
    while (
        radius + key_blocks < FINGERPRINT_BITS
        and num_fingerprints >> FINGERPRINT_BITS * key_blocks // (radius + key_blocks)
        > max_shelf
    ):
        key_blocks += 1
    bits = np.left_shift(np.int64(1), np.arange(FINGERPRINT_BITS))
    block_masks = [
        int(block.sum()) for block in np.array_split(bits, radius + key_blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, key_blocks)]


def _build_tiles(
    fingerprints: DataFrame, radius: int, tile_size: int, max_shelf: int
) -> DataFrame:
    """Group fingerprints into tiles with `bits`, `nodes` and popcount bounds `low` and `high`."""
    num_fingerprints = fingerprints.count()
    masks = build_bucket_masks(num_fingerprints, radius, max_shelf)
    num_buckets = max(1, num_fingerprints // (_TILES_PER_BUCKET * tile_size))
    bucket_ids = [
        mask_index * num_buckets
        + F.pmod(F.xxhash64(F.col("bits").bitwiseAND(mask)), F.lit(num_buckets))
        for mask_index, mask in enumerate(masks)
    ]
    bucketed = fingerprints.select(
        "bits",
        "node",
        F.bit_count("bits").alias("ones"),
        F.explode(F.array(bucket_ids)).alias("shelf"),
    )
    numbered = number_rows(bucketed, ["shelf", "ones", "bits"], "number").rows
    return materialise(
        numbered.groupBy("shelf", F.expr(f"number div {tile_size}").alias("tile"))
        .agg(
            F.min("ones").alias("low"),
            F.max("ones").alias("high"),
            F.collect_list(F.struct("bits", "node")).alias("members"),
        )
        .selectExpr(
            "shelf",
            "tile",
            "low",
            "high",
            "members.bits AS bits",
            "members.node AS nodes",
        )
    )


def find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return (`shelf`, `tile`, `other`) for tile pairs with popcount ranges within `radius`."""
    candidate_popcount = F.explode(F.sequence("low", F.col("high") + radius)).alias(
        "low"
    )
    return (
        tiles.select("shelf", "tile", candidate_popcount)
        .join(
            tiles.select("shelf", "low", F.col("tile").alias("other")), ["shelf", "low"]
        )
        .filter("tile <= other")
        .drop("low")
    )


def _find_close_node_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for tile_pair in zip(*batch.columns):
            bits, nodes, other_bits, other_nodes = (
                field.values.to_numpy() for field in tile_pair
            )
            bits = bits.view(np.uint64)
            other_bits = other_bits.view(np.uint64)
            for start in range(0, len(bits), _ROWS_PER_CHUNK):
                distance = np.bitwise_count(
                    bits[start : start + _ROWS_PER_CHUNK, None] ^ other_bits
                )
                if distance.min() <= radius:
                    rows, columns = np.divmod(
                        np.flatnonzero(distance <= radius), len(other_bits)
                    )
                    yield nodes[start + rows], other_nodes[columns]


def _build_edges(tiles: DataFrame, radius: int) -> DataFrame:
    """Build edges that connect all pairs within `radius`, contracted to at most one per node per task."""
    other_tiles = tiles.selectExpr(
        "shelf", "tile AS other", "bits AS other_bits", "nodes AS other_nodes"
    )
    return (
        find_candidate_tile_pairs(tiles, radius)
        .join(tiles, ["shelf", "tile"])
        .repartition("shelf", "other")
        .join(other_tiles, ["shelf", "other"])
        .select("bits", "nodes", "other_bits", "other_nodes")
        .mapInArrow(
            lambda batches: contract_edges(_find_close_node_pairs(batches, radius)),
            PARENT_POINTER_SCHEMA,
        )
    )


@tidy
def group_fingerprints(
    signed: DataFrame,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
    max_shelf: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add `component_id` to a materialised DataFrame of `doc_id` and `fingerprint`.

    Fingerprints are counted and deduplicated first, so exact duplicates add no comparisons.
    """
    fingerprints = materialise(
        signed.groupBy(F.col("fingerprint").alias("bits")).agg(
            F.min("doc_id").alias("node"), F.count("*").alias("weight")
        )
    )
    tiles = _build_tiles(
        fingerprints.filter(F.isnotnull("node")), radius, tile_size, max_shelf
    )
    edges = _build_edges(tiles, radius).union(
        build_duplicate_id_edges(
            signed.select("doc_id", "fingerprint"), fingerprints.select("bits", "node")
        )
    )
    components = materialise(
        fingerprints.join(connected_components(edges), "node", "left").select(
            F.col("bits").alias("key"),
            "weight",
            F.coalesce("root", "node").alias("value"),
        )
    )
    return skew_aware_lookup(
        signed, F.col("fingerprint"), components, "component_id", F.col("doc_id")
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning only `doc_id`, `fingerprint` and `component_id` per row.

    Documents are connected if the Hamming distance between their fingerprints is at most `radius`.
    `component_id` is the smallest id in the connected component. Null and empty texts match each
    other. Rows with the same id are treated as one document. A row with a null id adds no edges;
    it gets the component of a document with an identical fingerprint, or null if there is none.
    """
    fingerprinted = docs.select(
        F.col(doc_id).cast("long"), compute_fingerprint(F.col(text), shingle_words)
    )
    return group_fingerprints(
        materialise(fingerprinted.toDF("doc_id", "fingerprint")), radius
    )


@tidy
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each component from `find_near_duplicates`.

    If several rows share that id, keep the one whose text sorts first. Rows with a null id are
    always kept.

    Only ids with rows to drop are joined back to the texts, and only duplicate ids are sorted.
    """
    join_id_col, rank_col = get_unused_column_names(docs, "other", "place")
    affected_ids = materialise(
        find_near_duplicates(docs, shingle_words, radius, doc_id, text)
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("leads"))
        .count()
        .filter("count > 1 OR NOT leads")
    )
    long_id = F.col(doc_id).cast("long")
    # Adding the hash to the join key forces a dedicated shuffle, where Spark can split a skewed id.
    join_condition = (long_id == F.col(join_id_col)) & (
        F.hash(long_id) == F.hash(join_id_col)
    )
    unaffected_docs = docs.join(
        affected_ids.select("doc_id").toDF(join_id_col), join_condition, "left_anti"
    )
    duplicate_ids = affected_ids.filter("leads").select("doc_id").toDF(join_id_col)
    if duplicate_ids.isEmpty():
        return unaffected_docs
    dedup_window = Window.partitionBy(doc_id).orderBy(F.asc_nulls_last(text))
    return unaffected_docs.union(
        docs.join(duplicate_ids, join_condition, "left_semi")
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
