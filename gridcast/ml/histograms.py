"""Histograms of training rows by tree node, feature and bin, and split finding based on them.

Histograms are additive, so a split chosen from the merged histogram accounts for every row.
A *tally* packs two statistics into a complex number so that one addition updates both: the real
part is the sum of the targets, and the imaginary part is the row count.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gridcast.ml.arrays import take_unchecked
from gridcast.ml.kinds import BINS, Trees

# Sentinel threshold above every bin: a leaf routes all rows to its left child, which is itself.
_NO_SPLIT = 255

# Applying each split to all rows in turn is faster than a per-row split lookup when there are at
# most this many splits, and at least this many rows per split.
_FEW_SPLITS, _ROWS_PER_SPLIT = 32, 500

# The dtypes of the four `Tree` arrays.
NODE_TYPES = (np.int16, np.uint8, np.int32, np.float64)

_PACKED_SPLIT = np.dtype(
    [
        ("nodes", "i4"),
        ("inputs", "i2"),
        ("bins", "u1"),
        ("gains", "f8"),
        ("sides", "c16", 2),
    ]
)


def _run_starts(keys: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_run_start[1:])
    return is_run_start.nonzero()[0]


class Histogram(NamedTuple):
    """A sparse histogram, sorted by cell index: `(node * num_features + feature) * BINS + bin`."""

    cells: np.ndarray
    tallies: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, tallies: np.ndarray) -> "Histogram":
        """Build a histogram by summing the tallies per cell."""
        index_bits = len(cells).bit_length()
        sorted_keys = np.sort(cells << index_bits | np.arange(len(cells)))
        cells = sorted_keys >> index_bits
        order = sorted_keys & (1 << index_bits) - 1
        return cls._of_ascending(cells, take_unchecked(tallies, order))

    @classmethod
    def _of_ascending(cls, cells: np.ndarray, tallies: np.ndarray) -> "Histogram":
        is_run_end = np.ones(len(cells), bool)
        np.not_equal(cells[1:], cells[:-1], out=is_run_end[:-1])
        run_ends = is_run_end.nonzero()[0]
        sums = take_unchecked(tallies.cumsum(), run_ends)
        sums[1:] = sums[1:] - sums[:-1]
        return cls(take_unchecked(cells, run_ends), sums)

    def plus(self, other: "Histogram") -> "Histogram":
        cells, tallies = map(np.concatenate, zip(self, other))
        # A stable sort merges two sorted runs in a single pass.
        order = cells.argsort(kind="stable")
        return Histogram._of_ascending(
            take_unchecked(cells, order), take_unchecked(tallies, order)
        )

    def with_siblings(
        self, parents: "Histogram", splits: "Splits", num_features: int
    ) -> "Histogram":
        """Complete a level by histogram subtraction: larger child = parent - smaller child."""
        cells_per_node = num_features * BINS
        nodes, offsets = np.divmod(parents.cells, cells_per_node)
        is_split = np.isin(nodes, splits.nodes)
        larger_children = (
            splits.smaller_sides[splits.nodes.searchsorted(nodes[is_split])] ^ 1
        )
        parent_hist = Histogram(
            larger_children * cells_per_node + offsets[is_split],
            parents.tallies[is_split],
        )
        nodes, offsets = np.divmod(self.cells, cells_per_node)
        cells, tallies = parent_hist.plus(
            Histogram((nodes ^ 1) * cells_per_node + offsets, -self.tallies)
        )
        non_empty = tallies.imag > 0
        return self.plus(Histogram(cells[non_empty], tallies[non_empty]))


class Splits(NamedTuple):
    """The splits of one tree level: the node, feature, threshold bin and gain of each.

    `sides` holds the left and right tallies of each split, and `first` the tally of the level's
    first node.
    """

    nodes: np.ndarray
    inputs: np.ndarray
    bins: np.ndarray
    gains: np.ndarray
    sides: np.ndarray
    first: complex

    @property
    def smaller_sides(self) -> np.ndarray:
        """The next-level index of the child with fewer rows, for each split."""
        counts = self.sides.imag
        return np.arange(0, len(counts), 2) + (counts[1::2] < counts[::2])

    def packed(self) -> "PackedSplits":
        """Serialise the splits to a compact form that is many times faster to pickle."""
        records = np.empty(len(self.nodes), _PACKED_SPLIT)
        for name, values in zip(_PACKED_SPLIT.names, self):
            records[name] = values.reshape(records[name].shape)
        return records.tobytes(), complex(self.first)

    @classmethod
    def unpacked(cls, packed: "PackedSplits") -> "Splits":
        records = np.frombuffer(packed[0], _PACKED_SPLIT)
        return cls(
            *(records[name].flatten() for name in _PACKED_SPLIT.names), packed[1]
        )


PackedSplits = tuple[bytes, complex]


def split_count(packed: PackedSplits) -> int:
    return len(packed[0]) // _PACKED_SPLIT.itemsize


def _regularized_means(tallies: np.ndarray, setting: Trees) -> np.ndarray:
    """Return the L2-regularised mean target of each tally, or 0 where there are no rows."""
    return tallies.real / (tallies.imag + (setting.leaf_penalty or 1e-300))


def find_best_splits(histogram: Histogram, num_features: int, setting: Trees) -> Splits:
    """Find the split that most reduces each node's squared error, if `setting` allows one."""
    cells, tallies = histogram
    feature_starts = _run_starts(cells // BINS)
    totals = np.add.reduceat(tallies, feature_starts)
    left = tallies.copy()
    left[feature_starts[1:]] -= totals[:-1]
    left.cumsum(out=left)
    first_features = _run_starts(cells[feature_starts] // (BINS * num_features))
    node_starts = feature_starts[first_features]
    totals = totals[first_features]
    lengths = np.append(node_starts[1:], len(cells)) - node_starts
    right = totals.repeat(lengths) - left

    def leaf_score(node_tallies: np.ndarray) -> np.ndarray:
        return node_tallies.real * _regularized_means(node_tallies, setting)

    scores = leaf_score(left) + leaf_score(right)
    scores *= (left.imag >= setting.min_leaf) & (right.imag >= setting.min_leaf)
    max_indices = (
        scores == np.maximum.reduceat(scores, node_starts).repeat(lengths)
    ).nonzero()[0]
    best = max_indices[max_indices.searchsorted(node_starts)]
    gains = scores[best] - leaf_score(totals)
    # The tolerance prevents rounding errors from splitting a node whose targets are all equal.
    exceeds_min_gain = gains > setting.min_gain * totals.imag + 1e-12 * scores[best]
    can_split = exceeds_min_gain & (totals.imag >= setting.min_split)
    best = best[can_split]
    midpoints = (cells[best] + cells[best + 1] - 1) // 2
    child_tallies = np.array([left[best], right[best]]).T.ravel()
    return Splits(
        *np.divmod(midpoints // BINS, num_features),
        midpoints % BINS,
        gains[can_split],
        child_tallies,
        totals[:1].sum()
    )


def compute_node_values(levels: Sequence[Splits], setting: Trees) -> np.ndarray:
    """Return each node's value after pruning the tree to the limits in `setting`."""
    tallies = [np.array([levels[0].first])]
    is_active = np.array([True])
    for depth, level in enumerate(levels):
        parents = tallies[-1][level.nodes]
        can_split = (parents.imag >= setting.min_split) & (depth < setting.depth)
        is_active = (is_active[level.nodes] & can_split).repeat(2)
        tallies.append(np.where(is_active, level.sides, parents.repeat(2)))
    return setting.tree_weight * _regularized_means(np.concatenate(tallies), setting)


class Tree(NamedTuple):
    """Per-node arrays: rows with a bin up to `bins` go to `children`, others to `children + 1`."""

    inputs: np.ndarray
    bins: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def _of_leaves(cls, values: np.ndarray) -> "Tree":
        num_nodes = len(values)
        arrays = (
            np.zeros(num_nodes),
            np.full(num_nodes, _NO_SPLIT),
            np.arange(num_nodes),
            values,
        )
        return cls(*map(np.asarray, arrays, NODE_TYPES))

    def _divide(self, start: int, end: int, level: Splits) -> None:
        """Apply the splits of the level that spans nodes `start` to `end` (exclusive)."""
        nodes = start + level.nodes
        self.inputs[nodes], self.bins[nodes] = level.inputs, level.bins
        self.children[nodes] = np.arange(end, end + len(level.sides), 2)

    @classmethod
    def of(cls, levels: Sequence[Splits], setting: Trees) -> "Tree":
        tree = cls._of_leaves(compute_node_values(levels, setting))
        start = 0
        end = 1
        for level in levels:
            tree._divide(start, end, level)
            start, end = end, end + len(level.sides)
        return tree

    @classmethod
    def stump(cls, num_nodes: int, start: int, level: Splits) -> "Tree":
        """Build a tree of `num_nodes` nodes with splits only in the last level, from `start` on."""
        tree = cls._of_leaves(np.zeros(num_nodes))
        tree._divide(start, num_nodes, level)
        return tree

    def below(self, nodes: np.ndarray, binned: np.ndarray) -> np.ndarray:
        """Return each row's next node, given its current node and a (features, rows) bin matrix."""
        indices = take_unchecked(self.inputs, nodes) * np.intp(len(nodes)) + np.arange(
            len(nodes)
        )
        return take_unchecked(self.children, nodes) + (
            take_unchecked(binned, indices) > take_unchecked(self.bins, nodes)
        )

    def sweep(self, nodes: np.ndarray, binned: np.ndarray) -> bool:
        """Advance `nodes` to the leaves in place, or return False if `below` would be faster."""
        split_nodes = (self.bins != _NO_SPLIT).nonzero()[0]
        if len(split_nodes) > min(_FEW_SPLITS, len(nodes) // _ROWS_PER_SPLIT):
            return False
        for node in split_nodes.tolist():
            left_offset = nodes.dtype.type(self.children[node] - node)
            nodes += (nodes == node) * (
                left_offset + (binned[self.inputs[node]] > self.bins[node])
            )
        return True

    def predict(self, binned: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(binned.shape[1], np.min_scalar_type(len(self.values)))
        if self.sweep(nodes, binned):
            return take_unchecked(self.values, nodes)
        nodes = np.zeros(binned.shape[1], np.intp)
        previous = None
        while not np.array_equal(nodes, previous):
            nodes, previous = self.below(nodes, binned).astype(np.intp), nodes
        return take_unchecked(self.values, nodes)
