"""A forest of random-projection trees with spill (Dasgupta and Freund, 2008; Liu et al., 2004).

Each node projects unit vectors onto a random direction and splits them in two. Vectors within a
margin of the split point spill into both children, so near neighbours are rarely separated. Splits
are fitted on a sample, after which any vector can be routed independently on any partition.

A node is identified by its *path*: a leading 1 bit followed by one bit per branch from the root.
"""

from dataclasses import dataclass
from itertools import count
from math import ceil, log, sqrt

import numpy as np

_LEAF = -1

# Nodes share a pool of directions, so that tree size is independent of the vector dimension.
_NUM_DIRECTIONS = 512

# Samples are not subdivided below about this size; the same points fit all descendant splits.
_MIN_SAMPLE_SIZE = 32

# A split may retain at most this fraction of a node's pairs, so tight clusters are never split.
_MAX_PAIR_SHARE = 0.9
_TRIES_PER_NODE = 3

_NUM_PROBES = 2048

# Because of spill, each split shrinks a node by about this factor rather than by 2.
_SHRINK_FACTOR = 1.85


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for a `ProjectionForest`.

    `spill` is the margin as a fraction of the distance between two vectors exactly at the
    similarity threshold. At least `min_trees` trees are built, and more are added until a `recall`
    fraction of such pairs share a leaf. Closer pairs have higher recall. Splits are fitted on about
    `sample_size` vectors.
    """

    leaf_size: int = 256
    spill: float = 0.25
    min_trees: int = 8
    recall: float = 0.995
    sample_size: int = 8192
    seed: int = 42


def estimate_tree_depth(node_size: int, num_vectors: int) -> int:
    """Estimate the depth (at least 2) at which nodes hold about `node_size` vectors."""
    return max(2, ceil(log(max(1, num_vectors / node_size), _SHRINK_FACTOR)))


def _find_best_split(projections: np.ndarray, margin: float) -> tuple[float, float]:
    """Return the split point that minimises same-side pairs, and their fraction of all pairs."""
    sorted_values = np.sort(projections)
    split_points = (sorted_values[1:] + sorted_values[:-1]) / 2
    left_counts = np.searchsorted(sorted_values, split_points + margin, side="right")
    right_counts = len(sorted_values) - np.searchsorted(
        sorted_values, split_points - margin
    )
    pair_fractions = (left_counts**2 + right_counts**2) / len(sorted_values) ** 2
    return split_points[pair_fractions.argmin()], pair_fractions.min()


@dataclass(frozen=True)
class Tree:
    """A tree stored as per-node arrays of direction index, split point (`cut`) and two children."""

    root: int
    direction: np.ndarray
    cut: np.ndarray
    children: np.ndarray


class ProjectionForest:
    def __init__(
        self,
        sample: np.ndarray,
        num_vectors: int,
        threshold: float,
        settings: ForestSettings,
    ):
        """Fit trees on a `sample` of a dataset of `num_vectors` unit vectors.

        `threshold` is the minimum cosine similarity at which two vectors match.
        """
        rng = np.random.default_rng(settings.seed)
        self.directions = rng.standard_normal((_NUM_DIRECTIONS, sample.shape[1]))
        self.margin = settings.spill * sqrt(2 - 2 * threshold)
        self.trees: list[Tree] = []

        probes = sample[rng.integers(len(sample), size=_NUM_PROBES)]
        orthogonal = rng.standard_normal(probes.shape)
        orthogonal -= probes * np.vecdot(orthogonal, probes)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        neighbours = threshold * probes + sqrt(1 - threshold**2) * orthogonal
        while (
            len(self.trees) < settings.min_trees
            or len(probes) > (1 - settings.recall) * _NUM_PROBES
        ):
            tree = self._grow(sample, num_vectors / settings.leaf_size, rng)
            self.trees.append(tree)
            collisions = set(zip(*self.route(tree, probes))) & set(
                zip(*self.route(tree, neighbours))
            )
            missed = ~np.isin(np.arange(len(probes)), [row for row, _ in collisions])
            probes = probes[missed]
            neighbours = neighbours[missed]

    def _grow(
        self, sample: np.ndarray, target_leaves: float, rng: np.random.Generator
    ) -> Tree:
        nodes: list[tuple[int, float, int, int]] = []

        def build_subtree(points: np.ndarray, num_leaves: float) -> int:
            if num_leaves <= 1 or len(points) < 2:
                return _LEAF
            for direction in rng.integers(_NUM_DIRECTIONS, size=_TRIES_PER_NODE):
                projections = points @ self.directions[direction]
                split_point, pair_fraction = _find_best_split(projections, self.margin)
                if pair_fraction <= _MAX_PAIR_SHARE:
                    break
            else:
                return _LEAF
            if len(points) < 2 * _MIN_SAMPLE_SIZE:
                children = [
                    build_subtree(points, num_leaves * sqrt(pair_fraction / 2))
                ] * 2
            else:
                child_masks = (
                    projections <= split_point + self.margin,
                    projections >= split_point - self.margin,
                )
                children = [
                    build_subtree(points[mask], num_leaves * mask.mean())
                    for mask in child_masks
                ]
            nodes.append((direction, split_point, *children))
            return len(nodes) - 1

        root = build_subtree(sample, target_leaves)
        table = np.array(nodes).reshape(-1, 4)
        return Tree(
            root,
            table[:, 0].astype(np.int32),
            table[:, 1],
            table[:, 2:].astype(np.int32),
        )

    def route(
        self,
        tree: Tree,
        vectors: np.ndarray,
        start_path: int = 1,
        levels: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route vectors from the node at `start_path`; return parallel row and leaf path arrays.

        If `levels` is set, rows stop after that many splits even if they have not reached a leaf.
        """
        node = tree.root
        for bit in f"{start_path:b}"[1:]:
            node = tree.children[node, int(bit)]
        rows = np.arange(len(vectors))
        paths = np.full(len(vectors), start_path, np.int64)
        nodes, results = np.full(len(vectors), node), []
        for level in count():
            is_active = (nodes != _LEAF) & (level != levels)
            results.append((rows[~is_active], paths[~is_active]))
            if not is_active.any():
                return tuple(map(np.concatenate, zip(*results)))
            rows = rows[is_active]
            paths = paths[is_active]
            nodes = nodes[is_active]
            signed_distance = np.vecdot(
                vectors[rows], self.directions[tree.direction[nodes]]
            )
            signed_distance -= tree.cut[nodes]
            branch, indices = np.nonzero(
                [signed_distance <= self.margin, signed_distance >= -self.margin]
            )
            rows = rows[indices]
            paths = 2 * paths[indices] + branch
            nodes = tree.children[nodes[indices], branch]

    def leaves(
        self, vectors: np.ndarray, trees: range | None = None, levels: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the unit vectors' leaf ids, and each vector's offsets into it.

        A leaf id is `path * len(self.trees) + tree`. `trees` selects the trees to use (all by
        default), and `levels` limits their depth.
        """
        trees, num_trees = trees or range(len(self.trees)), len(self.trees)
        routes = [
            self.route(self.trees[tree], vectors, levels=levels) for tree in trees
        ]
        rows = np.concatenate([rows for rows, _ in routes])
        leaf_ids = np.concatenate(
            [paths * num_trees + tree for tree, (_, paths) in zip(trees, routes)]
        )
        order = np.argsort(rows)
        return leaf_ids[order], np.searchsorted(
            rows[order], np.arange(len(vectors) + 1)
        )
