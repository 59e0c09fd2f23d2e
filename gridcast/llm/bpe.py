"""Byte-level byte-pair encoding (BPE) and decoding using a merge ranks file.

A pre-token that is already in the vocabulary is resolved with one minimal perfect hash lookup.
Other pre-tokens are merged using a linked list of their bytes and a heap of candidate pairs, so
even very long ones take only `O(n log n)` time.
"""

from base64 import b64decode
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import ByteStrings, apply_arrow_udf, broadcast_object
from gridcast.llm.perfect_hash import PerfectHashMap
from gridcast.llm.tokenizing import ID_TYPE, TextEncoder, packed

# Pre-tokenization regex of the public byte-level vocabularies. No match spans multiple words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 65_536

Ranks = Mapping[bytes, int]


def load_ranks(path: str) -> Ranks:
    """Load a file with one base64-encoded token and its rank per line. The rank is the token id."""
    with open(path, "rb") as lines:
        fields = filter(None, map(bytes.split, lines))
        return {b64decode(token): int(rank) for token, rank in fields}


def merge_bytes(piece: bytes, get_rank: Callable[[bytes], int | None]) -> list[int]:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the token ids."""
    size = len(piece)
    # Parts are indexed by start offset. `next_start` is a part's end, or -1 once it is merged away.
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, end, next_start[end]))
    return [
        get_rank(piece[start:end]) for start, end in enumerate(next_start) if end > 0
    ]


def build_text_encoder(ranks: Ranks, pattern: str = SPLIT_PATTERN) -> TextEncoder:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes"
        )
    get_rank = PerfectHashMap(ranks).get
    splitter = regex.compile(pattern)

    def encode_strings(strings: list[str]) -> Iterator[bytes]:
        # Out-of-vocabulary pre-tokens repeatedly look up the same few thousand pairs.
        get_pair_rank = lru_cache(_PAIR_CACHE_SIZE)(get_rank)
        for string in strings:
            ids = []
            for match in splitter.finditer(string):
                piece = match[0].encode()
                token_id = get_rank(piece)
                ids += (
                    merge_bytes(piece, get_pair_rank)
                    if token_id is None
                    else [token_id]
                )
            yield packed(ids)

    return TextEncoder(
        encode_strings, max(ranks.values()) + 1, by_word=pattern == SPLIT_PATTERN
    )


def encode(
    docs: DataFrame,
    ranks: Ranks,
    text_col: str = "text",
    output_col: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add the packed token ids of each full text, without special tokens and without a shuffle.

    Null or empty text produces no ids. Each row is encoded independently, including duplicates.
    """
    encoder = broadcast_object(docs.sparkSession, build_text_encoder(ranks, pattern))
    ids = apply_arrow_udf(
        lambda texts: encoder.value(texts), F.col(text_col).cast("binary"), "binary"
    )
    return docs.withColumn(output_col, ids)


def decode(
    docs: DataFrame, ranks: Ranks, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode packed token ids into a binary column, which may contain incomplete characters.

    Null ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    vocabulary = broadcast_object(
        docs.sparkSession, pa.array(tokens, pa.large_binary())
    )

    def decode_chunk(chunk: ByteStrings) -> pa.Array:
        pieces = vocabulary.value.take(chunk.data.view(ID_TYPE))
        if pieces.null_count:
            raise IndexError("A token id is not in the vocabulary")
        data, bounds = ByteStrings.of(pieces)
        return ByteStrings(data, bounds[chunk.bounds // ID_TYPE.itemsize]).to_arrow()

    def decode_batch(batch: pa.Array) -> pa.Array:
        chunks = [decode_chunk(chunk) for chunk in ByteStrings.of(batch).runs()]
        return (
            pa.chunked_array(chunks, pa.large_binary())
            .combine_chunks()
            .cast(pa.binary())
        )

    return docs.withColumn(
        output_col, apply_arrow_udf(decode_batch, F.col(ids_col), "binary")
    )
