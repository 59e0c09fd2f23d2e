"""Distributed tree growth over blocks of rows, with one Spark aggregation (pass) per tree level.

A task holds one block's `Progress` for each run in a group. This is NumPy state carried between
passes, hence the RDD API. It is cached and periodically checkpointed to the shared folder, so
losing an executor only costs the levels since the last checkpoint. If the shared folder is
mounted, tasks memory-map the block's rows from it instead of keeping them in the state.

Boosting needs thousands of sequential passes, so small passes are kept cheap. Their tasks replay
the last few levels on the cached state instead of rewriting it, and their histograms are returned
in the same stage, without a shuffle. The next pass then uses histogram subtraction: it computes
only the smaller child of each split and derives the sibling from the parent. None of these
optimisations changes the resulting trees.
"""

import gc
import io
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

from gridcast.ml.blocks import BLOCK_STATE_CLASSES, Block, MappedBlock, Progress, Run
from gridcast.ml.histograms import (
    Histogram,
    PackedSplits,
    Splits,
    find_best_splits,
    split_count,
)
from gridcast.ml.kinds import BINS, Trees
from gridcast.sources.filesystem import ScratchFolder
from gridcast.workspace import new_shared_path

# Checkpoint the state to the shared folder after it has been cached this many times.
CACHES_PER_CHECKPOINT = 25

# Re-cache the state once replaying pending levels would cost a task this many row updates.
MAX_REPLAYED_ROWS = 600_000

# Aggregate a level with a shuffle if its histograms could exceed this many cells across all tasks.
MAX_UNSHUFFLED_CELLS = 1_000_000

# When blocks far outnumber cores, they are coalesced into tasks of up to this many blocks.
MAX_BLOCKS_PER_TASK = 64

_MAX_REPLAYED_LEVELS = 32
_TARGET_ROWS_PER_TASK = 250_000
_MAX_TREES_PER_TASK = 128
_MAX_TRACKED_OBJECTS = 40_000

# A task's portion of the state, keyed by run index.
RunStates = dict[int, Progress]

# The splits chosen in one pass, keyed by run index and then tree number.
LevelSplits = dict[int, dict[int, PackedSplits]]


def _build_initial_state(
    blocks: DataFrame, runs: Sequence[Run], groups: int
) -> RDD[RunStates]:
    """Build the initial state. Each group of runs reads the stored blocks without a shuffle."""
    indexed_runs = list(enumerate(runs))

    def init_states(run_group: list[tuple[int, Run]], block_row: Row) -> RunStates:
        if block_row.path:
            block = MappedBlock(block_row.number, block_row.path, block_row.rows)
        else:
            block = Block(block_row.number, *pickle.loads(block_row.arrays))
        return {run_index: Progress(run, block) for run_index, run in run_group}

    initialisers = (
        partial(init_states, indexed_runs[offset::groups]) for offset in range(groups)
    )
    return blocks.sparkSession.sparkContext.union(
        list(map(blocks.rdd.map, initialisers))
    )


class _StatePickler(pickle.Pickler):
    """Pickles state classes by name. Spark would otherwise serialise their code with every block,
    and loading it takes longer than computing the block's histograms."""

    def persistent_id(self, value) -> str | None:
        is_state_class = (
            isinstance(value, type) and value.__name__ in BLOCK_STATE_CLASSES
        )
        return value.__name__ if is_state_class else None


class _StateUnpickler(pickle.Unpickler):
    def persistent_load(self, name: str) -> type:
        return BLOCK_STATE_CLASSES[name]


def _packed(own: RunStates) -> bytes:
    buffer = io.BytesIO()
    _StatePickler(buffer, pickle.HIGHEST_PROTOCOL).dump(own)
    return buffer.getvalue()


def _freeze_imports() -> None:
    """Exclude a worker's imported modules from the garbage collection that runs after each task.

    Traversing them takes longer than most passes. Frozen objects no longer count towards the
    threshold checked here.
    """
    if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def _advanced(packed: bytes, levels: Iterable[LevelSplits]) -> RunStates:
    _freeze_imports()
    run_states = _StateUnpickler(io.BytesIO(packed)).load()
    for level in levels:
        for run_index in run_states.keys() & level.keys():
            run_states[run_index].advance(level[run_index])
    return run_states


def _histograms(
    levels: Sequence[LevelSplits], halved: set[int], packed: bytes
) -> Iterator[tuple]:
    """Yield histograms as plain tuples to avoid serialising their class with every batch."""
    for run_index, block_state in _advanced(packed, levels).items():
        for tree_number, histogram in block_state.histograms(run_index in halved):
            yield (run_index, tree_number), tuple(histogram)


def _added(first: tuple, second: tuple) -> tuple:
    return tuple(Histogram(*first).plus(Histogram(*second)))


def _chosen(settings: Sequence[Trees], inputs: int, total: tuple) -> tuple:
    (run_index, tree_number), histogram = total
    return (
        run_index,
        tree_number,
        find_best_splits(Histogram(*histogram), inputs, settings[run_index]).packed(),
    )


def _chosen_in_task(choose: Callable, totals: Iterable[tuple]) -> Iterator[tuple]:
    _freeze_imports()
    return map(choose, totals)


class _PickledOnce:
    """A function pickled once for reuse in every pass. Tasks unpickle the unwrapped function."""

    def __init__(self, func: Callable):
        self._function = func
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args):
        return self._function(*args)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


class _Growth:
    """The cached state of a set of runs, plus the levels chosen since it was cached.

    `halvable` holds the runs that support histogram subtraction: every node uses all `inputs`
    features, so sibling histograms sum to their parent's.
    """

    def __init__(
        self,
        spark: SparkSession,
        state: RDD[RunStates],
        lineage: ExitStack,
        inputs: int,
        halvable: set[int],
    ):
        self._spark, self._lineage = spark, lineage
        self._inputs, self._halvable = inputs, halvable
        self._parents: dict[tuple[int, int], tuple[Histogram, PackedSplits]] = {}
        self._superseded: RDD[bytes] | None = None
        self._caches = 0
        self._advance, self._count, self._add = map(
            _PickledOnce, (_advanced, _histograms, _added)
        )
        self._pack = _PickledOnce(_packed)
        self._cache(state.map(self._pack))

    def _cache(self, state: RDD[bytes]) -> None:
        self._state = state.persist(StorageLevel.MEMORY_AND_DISK)
        self._lineage.callback(state.unpersist)
        self._caches += 1
        self.levels: list[LevelSplits] = []

    def current(self) -> RDD[RunStates]:
        levels_bc = self._spark.sparkContext.broadcast(self.levels)
        advance = self._advance
        self._lineage.callback(levels_bc.destroy)
        return self._state.map(lambda packed: advance(packed, levels_bc.value))

    def catch_up(self) -> None:
        """Cache the current state, periodically checkpointing it and releasing its lineage."""
        state, self._superseded = self.current().map(self._pack), self._state
        if self._caches % CACHES_PER_CHECKPOINT == 0:
            checkpoint_dir = ScratchFolder(
                self._spark, new_shared_path(self._spark, "trees")
            )
            state.saveAsPickleFile(f"{checkpoint_dir.location}/state", 1)
            self._lineage.close()
            self._lineage.callback(checkpoint_dir.release)
            state = state.context.pickleFile(f"{checkpoint_dir.location}/state", 1)
        self._cache(state)

    def _whole(self, tree_key: tuple[int, int], histogram: tuple) -> Histogram:
        if tree_key not in self._parents:
            return Histogram(*histogram)
        parents, splits = self._parents[tree_key]
        return Histogram(*histogram).with_siblings(
            parents, Splits.unpacked(splits), self._inputs
        )

    def next_level(self, choose: Callable, use_shuffle: bool) -> LevelSplits:
        """Run one pass: aggregate histograms across blocks and choose each active tree's splits."""
        subtraction_runs = (
            set() if use_shuffle else {run_index for run_index, _ in self._parents}
        )
        histograms = self._state.flatMap(
            partial(self._count, tuple(self.levels), subtraction_runs)
        )
        if use_shuffle:
            num_partitions = min(
                histograms.getNumPartitions(), histograms.context.defaultParallelism
            )
            totals = histograms.reduceByKey(self._add, num_partitions)
            splits_rdd = totals.mapPartitions(partial(_chosen_in_task, choose))
            best_splits = splits_rdd.collect()
            splits_rdd.cleanShuffleDependencies()
            self._parents = {}
        else:
            merged = histograms.reduceByKeyLocally(self._add)
            totals = {
                tree_key: self._whole(tree_key, sums)
                for tree_key, sums in merged.items()
            }
            best_splits = list(map(choose, totals.items()))
            self._parents = {
                (run_index, tree_number): (
                    totals[run_index, tree_number],
                    packed_splits,
                )
                for run_index, tree_number, packed_splits in best_splits
                if run_index in self._halvable
            }
        level = defaultdict(dict)
        for run_index, tree_number, packed_splits in sorted(best_splits):
            level[run_index][tree_number] = packed_splits
        if self._superseded:
            self._superseded.unpersist()
        self._superseded = None
        self.levels.append(dict(level))
        return level


def _max_histogram_cells(level: LevelSplits, runs: Sequence[Run], inputs: int) -> int:
    """Return an upper bound on a task's cells in the next pass, for child nodes and new roots."""

    def count_run_cells(run: Run, tree_splits: dict[int, PackedSplits]) -> int:
        num_nodes = run.side_by_side + 2 * sum(map(split_count, tree_splits.values()))
        return num_nodes * run.setting.inputs_per_node(inputs) * BINS

    return sum(
        count_run_cells(runs[run_index], tree_splits)
        for run_index, tree_splits in level.items()
    )


@contextmanager
def grown(
    blocks: DataFrame, block_count: int, rows: int, inputs: int, runs: Sequence[Run]
) -> Iterator[RDD[Progress]]:
    """Train the runs to completion and yield the final `Progress` of each run on each block.

    The RDD is only valid inside the context.
    """
    spark = blocks.sparkSession
    num_trees = sum(run.side_by_side for run in runs)
    groups_by_cores = spark.sparkContext.defaultParallelism // block_count
    groups_by_workload = math.ceil(
        num_trees * rows / block_count / _TARGET_ROWS_PER_TASK
    )
    num_groups = min(
        len(runs),
        max(
            min(groups_by_cores, groups_by_workload),
            math.ceil(num_trees / _MAX_TREES_PER_TASK),
        ),
    )
    choose_splits = _PickledOnce(
        partial(_chosen, [run.setting for run in runs], inputs)
    )
    max_cells = _max_histogram_cells(
        {run_index: {} for run_index in range(len(runs))}, runs, inputs
    )
    subtraction_runs = {
        i for i, run in enumerate(runs) if run.setting.inputs_per_node(inputs) == inputs
    }
    # Histograms are combined map-side, so fewer tasks means less data to transfer.
    num_cores = spark.sparkContext.defaultParallelism
    blocks = blocks.coalesce(
        num_cores * max(2, math.ceil(block_count / MAX_BLOCKS_PER_TASK / num_cores))
    )
    num_map_tasks = min(block_count, blocks.rdd.getNumPartitions())
    with ExitStack() as lineage:
        growth = _Growth(
            spark,
            _build_initial_state(blocks, runs, num_groups),
            lineage,
            inputs,
            subtraction_runs,
        )
        while level := growth.next_level(
            choose_splits, max_cells * num_map_tasks > MAX_UNSHUFFLED_CELLS
        ):
            max_cells = _max_histogram_cells(level, runs, inputs)
            replay_steps = sum(
                len(trees) for pending in growth.levels for trees in pending.values()
            )
            replayed_rows = replay_steps * rows / block_count / num_groups
            if (
                replayed_rows >= MAX_REPLAYED_ROWS
                or len(growth.levels) >= _MAX_REPLAYED_LEVELS
            ):
                growth.catch_up()
        yield growth.current().flatMap(dict.values)
