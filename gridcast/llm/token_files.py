"""Store a tokenized corpus as flat files of token ids that a training job can memory-map.

Each shard in the output folder consists of three headerless little-endian files:

    <shard>.tokens   concatenated token ids of its documents, as uint16 or uint32
    <shard>.offsets  uint64: the start offset of each document, followed by the total token count
    <shard>.doc_ids  int64: the id of each document

`manifest.json` lists the shards in order, each with its `base`: the total token count of all
preceding shards. It is written last and lists only files from successful task attempts, so
orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import ByteStrings, broadcast_object
from gridcast.llm.files import resolve_filesystem, resolve_empty_folder
from gridcast.llm.tokenizing import ID_TYPE, TextEncoder
from gridcast.sources import filesystem

OFFSET_TYPE, DOC_ID_TYPE = "<u8", "<i8"

SHARD_TOKENS = 1 << 27

_SHARD_SCHEMA = "name string, documents long, without_id long, tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# A chunk of consecutive documents, as (document ids, packed token ids).
_EncodedChunk = tuple[pa.Array, ByteStrings]


def _encode_chunks(
    encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[_EncodedChunk]:
    for batch in batches:
        start_row = 0
        for token_ids in map(encoder.encode_run, ByteStrings.of(batch["text"]).runs()):
            num_docs = len(token_ids.bounds) - 1
            yield batch["doc_id"].slice(start_row, num_docs), token_ids
            start_row += num_docs


def _write_shard(
    folder: str, token_type: str, shard_tokens: int, chunks: Iterator[_EncodedChunk]
) -> dict:
    """Write chunks until the shard is full and return its `_SHARD_SCHEMA` row.

    Any remaining chunks are left in the iterator for the next shard.
    """
    name = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
    shard = {"name": name, "documents": 0, "without_id": 0, "tokens": 0}
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    with (
        fs.open_output_stream(f"{path}/{name}.tokens") as tokens_file,
        fs.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        fs.open_output_stream(f"{path}/{name}.doc_ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, OFFSET_TYPE))
        for doc_ids, token_ids in chunks:
            end_offsets = shard["tokens"] + token_ids.bounds[1:] // ID_TYPE.itemsize
            doc_ids_file.write(doc_ids.fill_null(0).to_numpy().astype(DOC_ID_TYPE))
            tokens_file.write(token_ids.data.view(ID_TYPE).astype(token_type))
            offsets_file.write(end_offsets.astype(OFFSET_TYPE))
            shard["documents"] += len(doc_ids)
            shard["without_id"] += doc_ids.null_count
            shard["tokens"] = int(end_offsets[-1])
            if shard["tokens"] >= shard_tokens:
                break
    return shard


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> dict:
    """Tokenize documents into an empty folder, in ascending id order, and return the manifest.

    Sorting takes a single range shuffle. Each task streams its documents to storage and rolls over
    to a new shard soon after reaching `shard_tokens`, so a reader's memory use does not depend on
    the partitioning. Only per-shard totals are collected to the driver, to compute prefix sums.

    Null text is treated as empty, and a document never spans shards. Rows with duplicate ids are
    all written, ordered by a hash of their text. Rows with a null id sort first and are counted in
    each shard's `without_id`. An empty DataFrame produces a manifest with no shards.
    """
    spark = docs.sparkSession
    folder = resolve_empty_folder(spark, folder)
    token_type = "<u2" if encoder.id_count <= 1 << 16 else "<u4"
    encoder_bc = broadcast_object(spark, encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _encode_chunks(encoder_bc.value, batches)
        for first_chunk in chunks:
            shard = _write_shard(
                folder, token_type, shard_tokens, chain([first_chunk], chunks)
            )
            yield pa.RecordBatch.from_pylist([shard])

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    shards = (
        docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
        .toDF("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _SHARD_SCHEMA)
        .collect()
    )
    base_offsets = list(accumulate((shard.tokens for shard in shards), initial=0))
    manifest = {
        "token_type": token_type,
        "tokens": base_offsets[-1],
        "shards": [
            {**shard.asDict(), "base": base}
            for shard, base in zip(shards, base_offsets)
        ],
    }
    filesystem.write_json(spark, f"{folder}/manifest.json", manifest)
    return manifest


def map_array(location: str, dtype: str) -> np.ndarray:
    """Load a file as an array: memory-mapped if local or mounted, otherwise read into memory."""
    fs, path = resolve_filesystem(location)
    opener = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with opener(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _read_shard(folder: str, token_type: str, shard: dict) -> Iterator[pa.RecordBatch]:
    stem = f"{folder}/{shard['name']}"
    tokens = map_array(f"{stem}.tokens", token_type)
    offsets = map_array(f"{stem}.offsets", OFFSET_TYPE).astype(np.int64)
    doc_ids = map_array(f"{stem}.doc_ids", DOC_ID_TYPE)
    start_row = 0
    for chunk in ByteStrings(tokens.view(np.uint8), offsets * tokens.itemsize).runs():
        bounds = chunk.bounds // tokens.itemsize
        row_indices = np.arange(start_row, start_row + len(bounds) - 1)
        packed_ids = chunk.data.view(token_type).astype(ID_TYPE).view(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_ids[row_indices], mask=row_indices < shard["without_id"]
                ),
                "start": shard["base"] + offsets[row_indices],
                "n_tokens": np.diff(bounds),
                "ids": ByteStrings(packed_ids, bounds * ID_TYPE.itemsize)
                .to_arrow()
                .cast(pa.binary()),
            }
        )
        start_row += len(row_indices)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, corpus offset `start`, `n_tokens` and packed `ids`."""
    folder = filesystem.qualify_path(spark, folder)
    manifest = filesystem.read_json(spark, f"{folder}/manifest.json")
    shards_bc = broadcast_object(spark, manifest["shards"])
    num_shards = len(manifest["shards"])
    read_shard = partial(_read_shard, folder, manifest["token_type"])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_index in batch["id"].to_pylist():
                yield from read_shard(shards_bc.value[shard_index])

    return spark.range(0, num_shards, numPartitions=max(1, num_shards)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )
