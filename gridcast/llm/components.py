"""Distributed connected components for graphs too large for one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.workspace import materialise, tidy

PARENT_POINTER_SCHEMA = "node long, parent long"

_EDGES_BETWEEN_CONTRACTIONS = 500_000
_NODES_PER_BUCKET = 250_000
_MIN_BUCKETS = 32


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
    return nodes, nodes[root]


def contract_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges to at most one parent pointer per node, preserving connectivity.

    The output follows `PARENT_POINTER_SCHEMA`.
    """
    buffer = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    n_new_edges = 0
    for src, dst in edges:
        buffer.append((src, dst))
        n_new_edges += len(src)
        if n_new_edges > max(_EDGES_BETWEEN_CONTRACTIONS, len(buffer[0][0])):
            buffer = [find_local_roots(*map(np.concatenate, zip(*buffer)))]
            n_new_edges = 0
    nodes, roots = find_local_roots(*map(np.concatenate, zip(*buffer)))
    yield pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )

    return materialise(
        edges.select("node", "parent").mapInArrow(
            contract_partition, PARENT_POINTER_SCHEMA
        )
    )


def build_duplicate_id_edges(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Build edges from each duplicated id to the nodes that represent its rows.

    `members` holds each row's id and equivalence class, and `classes` maps each class to its node.
    The graph represents a class by only one of its ids, so without these edges classes that share
    an id would stay disconnected.
    """
    members = members.toDF("node", "class")
    duplicate_ids = materialise(
        members.groupBy("node").count().filter("count > 1").drop("count")
    )
    return (
        members.join(duplicate_ids, "node", "left_semi")
        .distinct()
        .join(classes.toDF("class", "parent"), "class")
        .select("node", "parent")
    )


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has two columns of integer ids; edges with a null endpoint are ignored.

    Every node keeps pointers to smaller nodes. Each iteration hash-buckets the pointers by node,
    looks up the grandparent once per bucket and parent, and contracts each partition. This halves
    every path and merges parents that share a child. A high-degree node is looked up only once per
    bucket, so a component of any size stays distributed across all tasks.
    """
    pointers = _contract_partitions(
        edges.toDF("node", "parent")
        .selectExpr("bigint(node)", "bigint(parent)")
        .dropna()
    )
    n_buckets = max(_MIN_BUCKETS, pointers.count() // _NODES_PER_BUCKET)
    while True:
        bucketed = pointers.withColumn(
            "bucket", F.pmod(F.xxhash64("node"), F.lit(n_buckets))
        )
        candidate_roots = pointers.groupBy("node").agg(
            F.min("parent").alias("root"), F.max("parent").alias("rival")
        )
        grandparent_pointers = materialise(
            bucketed.select("bucket", F.col("parent").alias("node"))
            .distinct()
            .join(candidate_roots, "node")
            .select("node", F.col("root").alias("parent"), "bucket")
        )
        if (
            grandparent_pointers.isEmpty()
            and candidate_roots.filter("root != rival").isEmpty()
        ):
            return candidate_roots.drop("rival")
        pointers = _contract_partitions(
            bucketed.unionByName(grandparent_pointers).repartition("bucket")
        )
