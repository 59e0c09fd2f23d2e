"""Near-duplicate detection for embeddings.

Candidate pairs come from the leaves of a projection forest, are verified by cosine similarity, and
are merged into connected components.

The upper levels of a tree assign each vector to a *branch*, which is used as the shuffle key. The
task for that branch evaluates the lower levels. Trees are processed in batches (*waves*) to limit
how many copies of the vectors exist at once.

The full list of pairs is never materialised. A pair is counted only in the first leaf that both
vectors share, which a task determines by routing its matched vectors through the earlier trees.
Each task can therefore reduce its comparisons to one count and one parent pointer per vector, and
the counts sum exactly across tasks.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.batches import apply_arrow_udf, broadcast_object
from gridcast.llm.components import (
    connected_components,
    contract_edges,
    build_duplicate_id_edges,
)
from gridcast.llm.projection_forest import (
    ProjectionForest,
    ForestSettings,
    estimate_tree_depth,
)
from gridcast.llm.skew import skew_aware_lookup
from gridcast.operators.joins import union_all
from gridcast.workspace import materialise, tidy

SIMILARITY_THRESHOLD = 0.95
BLOCK_SIZE = 8192

# Target average number of shuffled copies of a vector per wave. A wave has at least one tree.
COPIES_PER_WAVE = 3

# A leaf's similarity matrix is computed in tiles of at most this many vectors per side.
TILE_SIZE = 512

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LINK_RESULT_SCHEMA = "slot long, links long, node long, parent long"


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _normalise_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return a float64 matrix of L2-normalised rows, zero-padding vectors shorter than `dim`."""
    matrix = np.zeros((len(vectors), dim))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONFIG_KEY)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def _assign_branches(
    distinct_vectors: DataFrame, forest: Broadcast, trees: range, levels: int
) -> DataFrame:
    """Explode each vector into one row per `branch` that it reaches in the given trees."""

    def route_vectors(vectors: pa.Array) -> pa.Array:
        unit_vectors = _normalise_vectors(vectors, forest.value.directions.shape[1])
        branches, offsets = forest.value.leaves(unit_vectors, trees, levels)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), branches)

    routed = distinct_vectors.withColumn(
        "branch", apply_arrow_udf(route_vectors, F.col("vector"), "array<long>")
    )
    return routed.withColumn("branch", F.explode("branch"))


def _assign_block_pairs(members: DataFrame, skewed_branches: DataFrame) -> DataFrame:
    """Replicate each vector once per branch and block pair (`low`, `high`) in which it is compared.

    Most branches are a single block. No tree can split a dense cluster, so its branch is hashed
    into several blocks and each pair of blocks is compared in a separate task.
    """
    n_blocks = F.coalesce("blocks", F.lit(1))
    return (
        skew_aware_lookup(
            members, F.col("branch"), skewed_branches, "blocks", F.col("slot")
        )
        .withColumn("block", F.pmod(F.xxhash64("slot"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _iter_tiles(
    rows: np.ndarray, leaves: np.ndarray, is_low: np.ndarray | None
) -> Iterator[tuple]:
    """Yield `(leaf, left, right)` tiles of row indices to compare.

    Tiles cover all pairs in a leaf, or only cross-block pairs if `is_low` is given.
    """

    def split_into_chunks(members: np.ndarray) -> list[np.ndarray]:
        return [
            members[start : start + TILE_SIZE]
            for start in range(0, len(members), TILE_SIZE)
        ]

    order = np.argsort(leaves)
    leaf_ids, starts = np.unique(leaves[order], return_index=True)
    for leaf, members in zip(leaf_ids, np.split(rows[order], starts[1:])):
        if is_low is None:
            tiles = combinations_with_replacement(split_into_chunks(members), 2)
        else:
            tiles = product(
                split_into_chunks(members[is_low[members]]),
                split_into_chunks(members[~is_low[members]]),
            )
        yield from ((leaf, left, right) for left, right in tiles)


def _shares_earlier_leaf(
    routes: pa.Array, tile_indices: tuple, leaf: int, trees: int
) -> np.ndarray:
    """Given two arrays of indices into `routes`, mask the pairs that share a leaf before `leaf`."""
    leaf_lists = routes.take(np.concatenate(tile_indices))
    leaves = pc.list_flatten(leaf_lists).to_numpy()
    row_indices = pc.list_parent_indices(leaf_lists).to_numpy()
    is_earlier = (leaves % trees < leaf % trees) | (leaves < leaf)
    leaf_ids, col_indices = np.unique(leaves[is_earlier], return_inverse=True)
    membership = np.zeros((len(leaf_lists), len(leaf_ids)), np.float32)
    membership[row_indices[is_earlier], col_indices] = 1
    return membership[: len(tile_indices[0])] @ membership[len(tile_indices[0]) :].T > 0


def _find_new_links(
    rows: pa.Table, forest: ProjectionForest, threshold: float
) -> Iterator[tuple]:
    """Yield, per tile, the similar row pairs of one block pair that share no earlier leaf."""
    vectors = _normalise_vectors(rows["vector"], forest.directions.shape[1])
    n_trees = len(forest.trees)
    branch, low, high = (rows[name][0].as_py() for name in ("branch", "low", "high"))
    path, tree = divmod(branch, n_trees)
    is_low = None if low == high else rows["block"].to_numpy() == low

    # Buffer matches as one bit per pair so that their vectors are routed once, in a single batch.
    pending_tiles = []
    has_match = np.zeros(len(vectors), bool)
    for leaf, left, right in _iter_tiles(
        *forest.route(forest.trees[tree], vectors, path), is_low
    ):
        matches = vectors[left] @ vectors[right].T >= threshold
        matches = np.triu(matches, 1) if left is right else matches
        if matches.any():
            row_mask = matches.any(axis=1)
            col_mask = matches.any(axis=0)
            left, right = left[row_mask], right[col_mask]
            has_match[left] = has_match[right] = True
            pending_tiles.append(
                (leaf, left, right, np.packbits(matches[row_mask][:, col_mask], axis=1))
            )
    if not pending_tiles:
        return
    leaves, offsets = forest.leaves(vectors[has_match], range(tree + 1))
    routes = pa.LargeListArray.from_arrays(offsets, leaves)
    route_index = has_match.cumsum() - 1
    for leaf, left, right, match_bits in pending_tiles:
        seen = _shares_earlier_leaf(
            routes,
            (route_index[left], route_index[right]),
            leaf * n_trees + tree,
            n_trees,
        )
        left_indices, right_indices = np.nonzero(
            np.unpackbits(match_bits, axis=1, count=len(right)) > seen
        )
        yield left[left_indices], right[right_indices]


def _compare_block_pair(
    rows: pa.Table, forest: ProjectionForest, threshold: float
) -> pa.Table:
    """Compare one block pair and return a `_LINK_RESULT_SCHEMA` row per vector with new links."""
    slot, node, weight = (rows[name].to_numpy() for name in ("slot", "node", "weight"))
    link_counts = np.zeros(rows.num_rows, np.int64)
    parent = node.copy()

    def update_link_counts(
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        np.add.at(
            link_counts, np.concatenate(pairs), weight[np.concatenate(pairs[::-1])]
        )
        return pairs

    for pointers in contract_edges(
        map(update_link_counts, _find_new_links(rows, forest, threshold))
    ):
        parent[pointers["node"].to_numpy()] = node[pointers["parent"].to_numpy()]
    link_results = pa.table(
        {"slot": slot, "links": link_counts, "node": node, "parent": parent}
    )
    return link_results.filter(link_counts > 0)


def _compute_link_results(
    distinct_vectors: DataFrame,
    threshold: float,
    settings: ForestSettings,
    block_size: int,
) -> DataFrame:
    """Fit a forest and materialise the `_LINK_RESULT_SCHEMA` rows of all its block pairs.

    `distinct_vectors` should already be materialised.
    """
    n_vectors, dim = distinct_vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample_interval = max(1, -(-n_vectors // settings.sample_size))
    sample = (
        distinct_vectors.filter(F.col("key.first") % sample_interval == 0)
        .select("vector")
        .toArrow()["vector"]
    )
    points = _normalise_vectors(sample, dim) if len(sample) else np.eye(1, dim or 1)
    forest = ProjectionForest(points, n_vectors, threshold, settings)
    levels = estimate_tree_depth(block_size, n_vectors)
    forest_bc = broadcast_object(distinct_vectors.sparkSession, forest)
    trees = range(len(forest.trees))
    copies_per_tree = (
        len(forest.leaves(points, trees, levels)[0]) / len(points) / len(trees)
    )
    trees_per_wave = max(1, int(COPIES_PER_WAVE / copies_per_tree))
    skewed_branches = materialise(
        _assign_branches(distinct_vectors, forest_bc, trees, levels)
        .groupBy(F.col("branch").alias("key"))
        .agg(F.count("*").alias("weight"))
        .filter(F.col("weight") > 2 * block_size)
        .withColumn("value", F.ceil(F.col("weight") / block_size))
    )

    def run_wave(start: int) -> DataFrame:
        wave_trees = trees[start : start + trees_per_wave]
        return materialise(
            _assign_block_pairs(
                _assign_branches(
                    distinct_vectors.drop("key"), forest_bc, wave_trees, levels
                ),
                skewed_branches,
            )
            .groupBy("branch", "low", "high", F.size("vector"))
            .applyInArrow(
                lambda group: _compare_block_pair(group, forest_bc.value, threshold),
                _LINK_RESULT_SCHEMA,
            )
        )

    with _enable_shuffle_cleanup(distinct_vectors.sparkSession):
        return union_all([run_wave(start) for start in trees[::trees_per_wave]])


@tidy
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    settings: ForestSettings = ForestSettings(),
    block_size: int = BLOCK_SIZE,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning only `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if their cosine similarity, in double precision, is at least `threshold`.
    There are no false positives; `settings.recall` bounds the false negatives. `component_id` is
    the smallest id in the connected component, and the row with that id is marked `kept`. A task
    compares up to about twice `block_size` vectors at a time; this does not affect the result.

    Identical vectors, including duplicate rows, are compared once and always linked. Rows with the
    same id belong to the same component. Vectors of different dimensions are never linked. A row
    has no links if its id is null, or if its vector is null, empty, all zeros, or contains a null
    or non-finite element.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vector_hash = F.struct(
        F.xxhash64("vector").alias("first"),
        F.xxhash64(F.size("vector"), "vector").alias("second"),
    )
    keyed_df = (
        embeddings.select(F.col(vec_id).cast("long"), vector)
        .toDF("vec_id", "vector")
        .withColumn(
            "key",
            F.when(
                F.isnotnull("vec_id") & _is_valid_vector(F.col("vector")), vector_hash
            ),
        )
    )
    distinct_vectors = materialise(
        keyed_df.filter(F.isnotnull("key"))
        .groupBy("key", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
        .withColumn("slot", F.monotonically_increasing_id())
    )
    link_results = _compute_link_results(
        distinct_vectors, threshold, settings, block_size
    )
    edges = link_results.select("node", "parent").union(
        build_duplicate_id_edges(
            keyed_df.select("vec_id", "key"), distinct_vectors.select("key", "node")
        )
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("weight") - 1
    result_struct = F.struct(
        n_links.alias("n_links"), F.coalesce("root", "node").alias("component_id")
    )
    results_by_key = materialise(
        distinct_vectors.join(
            link_results.groupBy("slot").agg(F.sum("links").alias("links")),
            "slot",
            "left",
        )
        .join(connected_components(edges), "node", "left")
        .select("key", "weight", result_struct.alias("value"))
    )
    return (
        skew_aware_lookup(
            keyed_df.drop("vector"),
            F.col("key"),
            results_by_key,
            "outcome",
            F.col("vec_id"),
        )
        .select(
            "vec_id",
            F.coalesce("outcome.n_links", F.lit(0)).alias("n_links"),
            F.coalesce("outcome.component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
