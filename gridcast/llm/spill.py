"""Task-local arrays and priority queues that spill to storage so they can exceed memory."""

import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow import fs

from gridcast.llm.files import resolve_filesystem
from gridcast.llm.segments import find_segments, stable_argsort

# Number of tuples processed per batch. Each takes about 200 bytes of memory.
BATCH_TUPLES = 1 << 17

_BUFFERED_BATCHES = 8

Columns = tuple[np.ndarray, ...]


class Spill:
    """A temporary spill directory under `parent` for one task attempt, deleted on exit."""

    def __init__(self, parent: str, batch_tuples: int = BATCH_TUPLES):
        self.batch_tuples = batch_tuples
        self.system, path = resolve_filesystem(parent)
        self._folder = f"{path}/{uuid.uuid4().hex}"
        self._numbers = count()

    def __enter__(self) -> "Spill":
        self.system.create_dir(self._folder)
        return self

    def __exit__(self, *_) -> None:
        self.system.delete_dir(self._folder)

    def new_file(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def array(self, chunks: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
        """Spill the chunks and return one array, memory-mapped if local and otherwise read back."""
        path = self.new_file()
        with self.system.open_output_stream(path) as stream:
            for chunk in chunks:
                stream.write(chunk.astype(dtype, copy=False).tobytes())
        is_local = isinstance(self.system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else self.system.open_input_file(path)
        ) as stream:
            return np.frombuffer(stream.read_buffer(), dtype)


class SpillQueue:
    """A bucket queue of tuples in columnar form, with FIFO order within each priority.

    A few batches are buffered in memory. When the buffer overflows, all buckets are spilled to one
    new file, with one record batch per bucket.
    """

    def __init__(self, spill: Spill):
        self._spill = spill
        self._buffered: dict[int, list[Columns]] = defaultdict(list)
        self._buffered_tuples = 0
        self._stored: dict[int, deque[tuple[str, int]]] = defaultdict(deque)
        self._unread: Counter[str] = Counter()

    def push(self, priority: int, tuples: Columns) -> None:
        if len(tuples[0]):
            self._buffered[priority].append(tuples)
            self._buffered_tuples += len(tuples[0])
            if self._buffered_tuples > _BUFFERED_BATCHES * self._spill.batch_tuples:
                self._store()

    def push_each(self, priorities: np.ndarray, tuples: Columns) -> None:
        order = stable_argsort(priorities)
        for start, size in zip(*find_segments(priorities[order])):
            indices = order[start : start + size]
            self.push(
                int(priorities[indices[0]]), tuple(column[indices] for column in tuples)
            )

    def pop(self, priority: int, backwards: bool = False) -> Iterator[Columns]:
        """Yield batches of tuples with this priority, including any pushed during iteration."""
        spilled = self._stored[priority]
        batch_size = self._spill.batch_tuples
        while spilled or priority in self._buffered:
            if spilled and not (backwards and priority in self._buffered):
                tuples = self._read(
                    *(spilled.pop() if backwards else spilled.popleft())
                )
            else:
                tuples = self._unbuffer(priority)
            if backwards:
                tuples = tuple(column[::-1] for column in tuples)
            for start in range(0, len(tuples[0]), batch_size):
                yield tuple(column[start : start + batch_size] for column in tuples)

    def drain(self) -> Iterator[Columns]:
        """Yield whole buckets in ascending priority order. Only suitable for small buckets."""
        for priority in sorted({*self._buffered, *self._stored}):
            yield tuple(map(np.concatenate, zip(*self.pop(priority))))

    def _unbuffer(self, priority: int) -> Columns:
        tuples = tuple(map(np.concatenate, zip(*self._buffered.pop(priority))))
        self._buffered_tuples -= len(tuples[0])
        return tuples

    def _store(self) -> None:
        path, batches = self._spill.new_file(), []
        for priority in sorted(self._buffered):
            self._stored[priority].append((path, len(batches)))
            columns = enumerate(self._unbuffer(priority))
            batches.append(
                pa.record_batch({str(index): column for index, column in columns})
            )
        with self._spill.system.open_output_stream(path) as stream:
            with pa.ipc.new_file(stream, batches[0].schema) as writer:
                for batch in batches:
                    writer.write(batch)
        self._unread[path] = len(batches)

    def _read(self, path: str, batch_index: int) -> Columns:
        with self._spill.system.open_input_file(path) as stream:
            batch = pa.ipc.open_file(stream).get_batch(batch_index)
        self._unread[path] -= 1
        if not self._unread[path]:
            del self._unread[path]
            self._spill.system.delete_file(path)
        return tuple(column.to_numpy() for column in batch.columns)
