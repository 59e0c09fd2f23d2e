"""Utilities for moving data between Spark columns, Arrow batches and numpy arrays."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate bytes of text that numpy processes per chunk, regardless of Spark's batch size.
RUN_BYTES = 1 << 21

BATCH_BYTES = 2 * RUN_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class ByteStrings(NamedTuple):
    """Byte strings in one contiguous buffer: string `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "ByteStrings":
        """Create a view of a string or binary array, treating nulls as empty strings."""
        values = values.cast(pa.large_binary())
        if values.null_count:
            values = values.fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def packing(cls, values: np.ndarray, bounds: np.ndarray) -> "ByteStrings":
        """Pack the values between consecutive bounds into one byte string each."""
        return cls(np.asarray(values).view(np.uint8), bounds * values.itemsize)

    def unpacked(self, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Return the typed values and their bounds; the inverse of `packing`."""
        return self.data.view(dtype), self.bounds // np.dtype(dtype).itemsize

    def joined(self, bounds: np.ndarray) -> "ByteStrings":
        """Concatenate the strings between consecutive bounds."""
        return ByteStrings(self.data, self.bounds[bounds])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def runs(self, size: int | None = None) -> Iterator["ByteStrings"]:
        """Yield consecutive chunks of whole strings, each about `size` bytes (default `RUN_BYTES`)."""
        chunk_starts = np.unique(
            self.bounds[:-1] // (size or RUN_BYTES), return_index=True
        )[1]
        for start, end in pairwise([*chunk_starts, len(self.bounds) - 1]):
            bounds = self.bounds[start : end + 1]
            yield ByteStrings(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])


def release_memory() -> None:
    """Release freed memory to the OS; the Arrow and C allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Set the Arrow batch size to `BATCH_BYTES` unless the session already configures one.

    Each running task holds several off-heap copies of its batch, in the JVM and in Python.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` to one column as an Arrow UDF; no other column leaves the JVM."""

    def apply(batch: pa.Array) -> pa.Array:
        result = func(batch)
        pa.default_memory_pool().release_unused()
        return result

    _set_default_batch_bytes(SparkSession.active())
    # Mark as nondeterministic so Spark does not inline the UDF into a later filter and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def map_batches(
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    rows: DataFrame,
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, then release the worker's unused memory."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    _set_default_batch_bytes(rows.sparkSession)
    return rows.mapInArrow(apply, schema)


class _PickleByValue:
    """Wrapper that serializes an object with cloudpickle and unpickles as the object itself.

    Broadcasts use plain pickle, which serializes classes only by reference.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker reuses its copy across tasks."""
    release_memory()
    broadcast = spark.sparkContext.broadcast(_PickleByValue(value))
    release_memory()
    return broadcast
