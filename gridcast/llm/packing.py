"""Pack documents into training sequences by concatenating their tokens and splitting the result.

The first pass encodes each partition and records every document's offset within it. Prefix sums of
the per-partition token counts convert these to global offsets, and the second pass splits at every
multiple of the sequence length. No tokens are shuffled, and only the last sequence can be short.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.batches import ByteStrings, map_batches, broadcast_object
from gridcast.llm.tokenizing import ID_TYPE, TextEncoder, packed
from gridcast.workspace import materialise

SEQUENCE_LENGTH = 2048

_ENCODED_SCHEMA = "doc_id long, part long, position long, doc_tokens long, ids binary"


def _encode_partition(
    encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for chunk in map(encoder.encode_run, ByteStrings.of(batch["text"]).runs()):
            bounds = token_offset + chunk.bounds // ID_TYPE.itemsize
            num_rows = len(chunk.bounds) - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, num_rows),
                    "part": np.full(num_rows, partition_id),
                    "position": bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "ids": chunk.to_arrow().cast(pa.binary()),
                }
            )
            row_offset = row_offset + num_rows
            token_offset = bounds[-1]


def _compute_partition_offsets(encoded_df: DataFrame) -> DataFrame:
    """Return one row per partition with the total token count of all preceding partitions."""
    totals = (
        encoded_df.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).toArrow()
    )
    totals = totals.sort_by("part")
    offsets = list(accumulate(totals["tokens"].to_pylist(), initial=0))[:-1]
    table = pa.table({"part": totals["part"], "base": pa.array(offsets, pa.int64())})
    return encoded_df.sparkSession.createDataFrame(table)


def pack(
    docs: DataFrame,
    encoder: TextEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Split documents at sequence boundaries and return one record per document span.

    A span holds `length` packed token `ids`, beginning at token `start` of document `doc_id`, which
    has `doc_tokens` tokens in total. It is placed at `offset` in the zero-based `sequence_id`.

    Documents are packed in input order; sort or shuffle `docs` first to control it. Every row is
    packed, including duplicates and rows with a null id. A null text is treated as empty and yields
    only the encoder's end token, or no span if the encoder has none. Other columns are dropped.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder_bc = broadcast_object(docs.sparkSession, encoder)
    cast_df = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    texts_df = cast_df.toDF("doc_id", "text")
    encoded_df = materialise(
        map_batches(
            lambda batches: _encode_partition(encoder_bc.value, batches),
            texts_df,
            _ENCODED_SCHEMA,
        )
    )
    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("doc_tokens")
    sequence_ids = F.expr(
        f"sequence(first div {sequence_length}, (first + doc_tokens - 1) div {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    span_start = F.greatest(doc_start, sequence_start)
    start = span_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - span_start
    bytes_per_token = ID_TYPE.itemsize
    return (
        encoded_df.filter(F.col("doc_tokens") > 0)
        .join(F.broadcast(_compute_partition_offsets(encoded_df)), "part")
        .withColumn("first", F.col("base") + F.col("position"))
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (span_start - sequence_start).alias("offset"),
            F.substring(
                "ids", start * bytes_per_token + 1, length * bytes_per_token
            ).alias("ids"),
        )
    )


def assemble_sequences(
    spans: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, padded `ids` and sorted `boundaries`.

    Sequences whose length is a power of two are already suitable for training and are not padded.
    """
    boundary_fields = ("offset", "length", "doc_id", "start")
    n_tokens = F.col("n_tokens")
    is_power_of_two = F.bit_count(n_tokens) == 1
    padded_length = F.when(is_power_of_two, n_tokens).otherwise(sequence_length)
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, span_ids: F.concat(acc, span_ids)
    )
    boundaries = F.transform("pieces", lambda span: span.dropFields("ids"))
    return (
        spans.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct(*boundary_fields, "ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                ids, padded_length * ID_TYPE.itemsize, F.lit(packed([pad_id]))
            ).alias("ids"),
            boundaries.alias("boundaries"),
        )
    )
