"""Per-block state for training tree ensembles across blocks of training rows.

Every random draw is a hash of a row key or a node path. Blocks therefore stay consistent without
communicating, and the fitted ensemble does not depend on how the rows are partitioned.
"""

import mmap
import uuid
from collections.abc import Iterator
from itertools import accumulate
from math import e, factorial, prod
from typing import NamedTuple

import numpy as np

from gridcast.ml.arrays import take_unchecked
from gridcast.ml.histograms import (
    Histogram,
    PackedSplits,
    Splits,
    Tree,
    compute_node_values,
)
from gridcast.ml.kinds import BINS, Boosting, Forest, Trees

# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = list(accumulate(1 / (e * factorial(k)) for k in range(12)))

# With feature subsampling, each node uses one of this many precomputed random feature subsets.
_NUM_FEATURE_SUBSETS = 1021

# Limits on a joint histogram of several features: minimum rows per cell, and maximum cell count.
_ROWS_PER_COMBINATION = 2
_MOST_COMBINATIONS = 16_384

# For up to this many nodes, one vectorized comparison per node is faster than a per-row lookup.
_SMALL_NODE_COUNT = 16

# Sentinel held-out fold for a run that trains on all rows.
NO_FOLD = -1


class Block(NamedTuple):
    """A block of training rows: binned features (feature-major), labels, folds and row keys."""

    number: int
    binned: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    keys: np.ndarray


class MappedBlock:
    """A `Block` memory-mapped from a file that all executors can access, pickled by path.

    The rows are immutable, so each pass reads them in place instead of receiving a copy from Spark.
    """

    def __init__(self, number: int, path: str, rows: int):
        self.number, self.path = number, path
        with open(path, "rb") as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.labels = np.frombuffer(buffer, np.float64, rows)
        self.keys = np.frombuffer(buffer, np.uint64, rows, 8 * rows)
        self.folds = np.frombuffer(buffer, np.int8, rows, 16 * rows)
        self.binned = np.frombuffer(buffer, np.uint8, offset=17 * rows).reshape(
            -1, rows
        )

    def __reduce__(self):
        return type(self), (self.number, self.path, len(self.labels))

    @staticmethod
    def write(block: Block, folder: str) -> str:
        """Write the block to a path unique to this task attempt, so partial files are never read."""
        path = f"{folder}/block-{block.number}-{uuid.uuid4().hex}"
        with open(path, "xb") as file:
            file.writelines(
                (block.labels.astype(float), block.keys, block.folds, block.binned)
            )
        return path


class Run(NamedTuple):
    """A training run for the trees of one ensemble indexed by `numbers`, with one fold held out.

    `base` is the initial prediction. `scored` maps search indices to the settings that are
    evaluated by truncating these trees. Targets are quantized to multiples of `step`, so their
    sums do not depend on summation order.
    """

    setting: Trees
    without_fold: int
    numbers: range
    base: float
    step: float
    scored: dict[int, Trees]

    @property
    def side_by_side(self) -> int:
        """The number of trees grown concurrently: all of them for a forest, one for boosting."""
        return 1 if isinstance(self.setting, Boosting) else len(self.numbers)


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash keys with the SplitMix64 mixing function."""
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys = (keys ^ keys >> 27) * 0x94D049BB133111EB
    return keys ^ keys >> 31


# Use a plain dict because an `lru_cache`-wrapped function cannot be pickled by value for tasks.
_feature_subset_cache: dict[tuple[int, int, int], np.ndarray] = {}


def _get_feature_subsets(seed: int, num_features: int, subset_size: int) -> np.ndarray:
    all_features = np.broadcast_to(
        np.arange(num_features), (_NUM_FEATURE_SUBSETS, num_features)
    )
    if subset_size == num_features:
        return all_features
    if (key := (seed, num_features, subset_size)) not in _feature_subset_cache:
        shuffled = np.random.default_rng(seed).permuted(all_features.copy(), axis=1)
        _feature_subset_cache[key] = np.sort(shuffled[:, :subset_size])
    return _feature_subset_cache[key]


def _group_features(bin_counts: list[int], max_cells: int) -> list[list[int]]:
    """Group features so that no multi-feature group has more than `max_cells` bin combinations."""
    groups, num_cells = [], max_cells
    for feature in sorted(range(len(bin_counts)), key=bin_counts.__getitem__):
        num_cells *= max(2, bin_counts[feature])
        if num_cells > max_cells or not groups:
            groups.append([])
            num_cells = max(2, bin_counts[feature])
        groups[-1].append(feature)
    return groups


def _build_histogram(
    bins: np.ndarray, nodes: np.ndarray, num_nodes: int, row_stats: np.ndarray
) -> np.ndarray:
    """Sum `row_stats` into a histogram indexed by feature, node and bin.

    Each pass over the rows builds a joint histogram of several features, as long as it has few
    cells relative to the row count. The per-feature histograms are its marginals. Real-valued
    `row_stats` yield plain sums in half the time of complex ones.
    """
    histogram = np.zeros((len(bins), num_nodes, BINS), row_stats.dtype)
    max_cells = (
        min(len(nodes) // _ROWS_PER_COMBINATION, _MOST_COMBINATIONS) // num_nodes
    )
    bin_counts = (bins.max(axis=1) + 1).tolist()
    nodes = nodes.astype(np.min_scalar_type(max(num_nodes * BINS, _MOST_COMBINATIONS)))
    for group in _group_features(bin_counts, max_cells):
        cells = nodes.copy()
        for feature in group:
            cells *= bin_counts[feature]
            cells += bins[feature]
        num_cells = num_nodes * prod(bin_counts[feature] for feature in group)
        if np.iscomplexobj(row_stats):
            joint_histogram = np.zeros(num_cells, complex)
            np.add.at(joint_histogram, cells.astype(np.intp), row_stats)
        else:
            joint_histogram = np.bincount(cells, row_stats, num_cells)
        for feature in group:
            joint_histogram = joint_histogram.reshape(
                num_nodes, bin_counts[feature], -1
            )
            histogram[feature, :, : bin_counts[feature]] = joint_histogram.sum(axis=2)
            joint_histogram = joint_histogram.sum(axis=1)
    return histogram


def _root_histogram_sums(binned: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum per-row values into a flattened histogram for the root node."""
    return _build_histogram(binned, np.zeros(len(values), np.uint8), 1, values).ravel()


def _quantize_residuals(residuals: np.ndarray, step: float) -> np.ndarray:
    """Round residuals to the nearest multiple of `step`.

    `step` is a power of two, so multiplying by its reciprocal is as exact as dividing.
    """
    targets = residuals * (1 / step)
    np.rint(targets, out=targets)
    targets *= step
    return targets


class _Sapling:
    """A tree in training, with each row's current node (`leaves`) and sample weight (`copies`).

    Rows that are excluded from training but still need predictions are routed with zero weight.
    """

    def __init__(self, run: Run, number: int, block: Block):
        self.paths = _splitmix64(
            np.array([(run.setting.seed + 1 << 32) + number], np.uint64)
        )
        weights = block.folds != run.without_fold
        if not isinstance(run.setting, Boosting):
            weights = weights * np.searchsorted(_POISSON_CDF, self._draws(block))
        elif run.setting.subsample < 1:
            weights &= self._draws(block) < run.setting.subsample
        self.copies = weights.astype(np.uint8)
        self.leaves = np.zeros(len(weights), np.uint8)
        self.levels: list[PackedSplits] = []
        self._nodes_above = 0

    def _draws(self, block: Block) -> np.ndarray:
        return _splitmix64(block.keys + self.paths).view(np.int64) / 2.0**64 + 0.5

    def root_histogram(
        self,
        binned: np.ndarray,
        residuals: np.ndarray,
        step: float,
        cell_counts: np.ndarray,
    ) -> Histogram:
        """Build the root histogram over all features, reusing precomputed `cell_counts`."""
        targets = _quantize_residuals(residuals, step)
        if not self.copies.all():
            targets *= self.copies
        nonempty = cell_counts.nonzero()[0]
        return Histogram(
            nonempty,
            take_unchecked(_root_histogram_sums(binned, targets), nonempty)
            + 1j * cell_counts[nonempty],
        )

    def _reached(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the rows assigned to the given nodes of the deepest level."""
        if len(nodes) > _SMALL_NODE_COUNT:
            node_mask = np.zeros(self._nodes_above + len(self.paths), bool)
            node_mask[self._nodes_above + nodes] = True
            return take_unchecked(node_mask, self.leaves)
        row_mask = np.zeros(len(self.leaves), bool)
        for node in nodes.tolist():
            row_mask |= self.leaves == self._nodes_above + node
        return row_mask

    def histogram(
        self,
        binned: np.ndarray,
        residuals: np.ndarray,
        step: float,
        feature_subsets: np.ndarray,
        halved: bool,
    ) -> Histogram:
        if halved := halved and bool(self.levels):
            selected_nodes = Splits.unpacked(self.levels[-1]).smaller_sides
            row_mask = self._reached(selected_nodes)
        else:
            selected_nodes = np.arange(len(self.paths))
            row_mask = self.leaves >= self._nodes_above
        rows = (row_mask & (self.copies > 0)).nonzero()[0]
        # Map each row to its index in `selected_nodes`, which has one node per sibling pair if halved.
        nodes = take_unchecked(self.leaves, rows) - np.intp(self._nodes_above) >> halved
        row_stats = np.empty(len(rows), complex)
        row_stats.imag = take_unchecked(self.copies, rows)
        row_stats.real = (
            _quantize_residuals(take_unchecked(residuals, rows), step) * row_stats.imag
        )
        num_features, num_rows = binned.shape
        node_features = feature_subsets[
            self.paths[selected_nodes] % _NUM_FEATURE_SUBSETS
        ]
        if node_features.shape[1] == num_features:
            bins = (
                binned
                if len(rows) == num_rows
                else take_unchecked(binned, rows, axis=1)
            )
        else:
            bins = take_unchecked(
                binned, take_unchecked(node_features.T * num_rows, nodes, axis=1) + rows
            )
        cell_offsets = (selected_nodes[:, None] * num_features + node_features) * BINS
        if len(node_features) * BINS > len(rows):
            cells = take_unchecked(cell_offsets.T, nodes, axis=1) + bins
            return Histogram.of(cells.ravel(), np.tile(row_stats, len(bins)))
        # When most cells will be non-empty, a dense histogram is faster than sorting.
        dense_histogram = (
            _build_histogram(bins, nodes, len(node_features), row_stats)
            .swapaxes(0, 1)
            .ravel()
        )
        nonempty = (dense_histogram.imag > 0).nonzero()[0]
        cells = cell_offsets.reshape(-1, 1) + np.arange(BINS)
        return Histogram(
            take_unchecked(cells, nonempty), take_unchecked(dense_histogram, nonempty)
        )

    def descend(self, binned: np.ndarray, level: PackedSplits) -> None:
        splits = Splits.unpacked(level)
        num_nodes = self._nodes_above + len(self.paths)
        stump = Tree.stump(num_nodes, self._nodes_above, splits)
        node_dtype = np.min_scalar_type(num_nodes + len(splits.sides))
        self.leaves = self.leaves.astype(node_dtype)
        if not stump.sweep(self.leaves, binned):
            self.leaves = stump.below(self.leaves.astype(np.intp), binned).astype(
                node_dtype
            )
        self._nodes_above = num_nodes
        self.paths = _splitmix64(
            self.paths[splits.nodes, None] + np.array([1, 2], np.uint64)
        ).ravel()
        self.levels.append(level)


class Progress:
    """One block's training state for a run, using about 12 bytes per row per growing tree.

    `held_out` accumulates each scored setting's predictions for the held-out fold. If no settings
    are scored, the first block collects the finished `trees` instead: their per-feature gains and
    tree arrays, serialized as bytes.
    """

    def __init__(self, run: Run, block: Block | MappedBlock):
        self.run, self.block = run, block
        self.trees: dict[int, tuple[bytes, ...]] = {}
        self.held_out = {index: np.zeros(len(self.left_out)) for index in run.scored}
        self._residuals = block.labels - run.base
        self._waiting = run.numbers
        self._saplings: dict[int, _Sapling] = {}
        self._plant()
        # Without row or feature subsampling, all boosted trees share the same root cell counts.
        self._root_sizes = None
        setting = run.setting
        num_features = len(block.binned)
        uses_all_rows = isinstance(setting, Boosting) and setting.subsample >= 1
        if uses_all_rows and setting.inputs_per_node(num_features) == num_features:
            train_weights = (block.folds != run.without_fold).astype(float)
            self._root_sizes = _root_histogram_sums(block.binned, train_weights).astype(
                np.int32
            )

    @property
    def left_out(self) -> np.ndarray:
        return np.flatnonzero(self.block.folds == self.run.without_fold)

    def histograms(self, halved: bool = False) -> Iterator[tuple[int, Histogram]]:
        """Yield each growing tree's number and this block's partial histogram of its deepest level.

        If `halved`, levels below the root include only the smaller child of each split.
        """
        if not self._saplings:
            return
        binned = self.block.binned
        setting = self.run.setting
        step = self.run.step
        feature_subsets = _get_feature_subsets(
            setting.seed, len(binned), setting.inputs_per_node(len(binned))
        )
        for number, tree in self._saplings.items():
            if tree.levels or self._root_sizes is None:
                yield number, tree.histogram(
                    binned, self._residuals, step, feature_subsets, halved
                )
            else:
                yield number, tree.root_histogram(
                    binned, self._residuals, step, self._root_sizes
                )

    def advance(self, splits_by_tree: dict[int, PackedSplits]) -> None:
        """Grow each tree by one level, using the splits selected across all blocks."""
        for number, level in splits_by_tree.items():
            tree = self._saplings[number]
            tree.descend(self.block.binned, level)
            if not len(tree.paths) or len(tree.levels) == self.run.setting.depth:
                self._harvest(number, self._saplings.pop(number))
        if not self._saplings:
            self._plant()

    def _plant(self) -> None:
        num_trees = self.run.side_by_side
        for number in self._waiting[:num_trees]:
            self._saplings[number] = _Sapling(self.run, number, self.block)
        self._waiting = self._waiting[num_trees:]
        if not self._saplings:
            self._residuals = None

    def _harvest(self, number: int, tree: _Sapling) -> None:
        levels = list(map(Splits.unpacked, tree.levels))
        run_setting = self.run.setting
        if self.block.number == 0 and not self.run.scored:
            gains = np.zeros(len(self.block.binned))
            for level in levels:
                np.add.at(gains, level.inputs, level.gains)
            self.trees[number] = tuple(
                array.tobytes() for array in (gains, *Tree.of(levels, run_setting))
            )
        scored = {
            index: setting
            for index, setting in self.run.scored.items()
            if number < setting.trees
        }
        held_out_rows = self.left_out
        if isinstance(run_setting, Boosting):
            predictions = take_unchecked(
                compute_node_values(levels, run_setting), tree.leaves
            )
            self._residuals = self._residuals - predictions
            for index in scored:
                self.held_out[index] += take_unchecked(predictions, held_out_rows)
        else:
            leaves = take_unchecked(tree.leaves, held_out_rows)
            for index, setting in scored.items():
                self.held_out[index] += take_unchecked(
                    compute_node_values(levels, setting), leaves
                )


# The classes that make up a `Progress`, keyed by class name.
BLOCK_STATE_CLASSES = {
    cls.__name__: cls
    for cls in (Progress, _Sapling, Block, MappedBlock, Run, Boosting, Forest)
}
