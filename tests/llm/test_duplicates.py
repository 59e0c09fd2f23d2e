"""Test connected components and SimHash and embedding deduplication against all-pairs comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from gridcast.llm import embedding_dedup, jobs, simhash
from gridcast.llm.components import connected_components
from gridcast.llm.embedding_dedup import near_duplicate_vectors
from gridcast.llm.projection_forest import ProjectionForest, ForestSettings
from gridcast.llm.skew import skew_aware_lookup
from gridcast.workspace import materialise
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    reference_connected_components,
    make_edge_case_rows,
    generate_text,
    collect_rows,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import configured, make_df


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = np.random.default_rng(1)
    path = (rng.permutation(200) - 100).tolist()
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (5000, 5000),
    ]
    edges += map(tuple, rng.integers(1000, 1400, (200, 2)).tolist())
    src, dst = zip(*edges, (None, 3))
    actual = dict(
        connected_components(make_df(spark, a=src, b=dst).repartition(6)).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_skew_aware_lookup_spreads_hot_and_null_keys_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(3000).withColumn("key", key)
    counts_df = df.dropna().groupBy("key").count()
    lookup_df = counts_df.selectExpr("key", "count AS weight", "key AS value")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew_aware_lookup(
            df, F.col("key"), materialise(lookup_df), "found", F.col("id")
        )
        result = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert result.num_rows == 3000 and result["found"] == result["key"]
    partition_sizes = np.bincount(result["task"])
    assert (
        len(partition_sizes) == 8
        and partition_sizes.max() < 1.3 * partition_sizes.mean()
    )


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints, 2)
        if (x ^ y).bit_count() <= 4
    ]


def generate_random_walk_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by random walks that flip up to five bits per step. The first walk starts at zero."""
    rng, fingerprints = np.random.default_rng(2), [0]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(6), replace=False)
        )
        fingerprints.append(
            fingerprints[-1] ^ flip_mask
            if rng.random() < 0.85
            else int.from_bytes(rng.bytes(8))
        )
    return fingerprints


@pytest.mark.parametrize(
    "max_shelf", [simhash.MAX_BUCKET_SIZE, 50], ids=["one shelf", "shelves"]
)
def test_tiled_comparison_finds_all_near_duplicate_pairs(spark, max_shelf):
    fingerprints = generate_random_walk_fingerprints(600)
    ids = np.random.default_rng(3).permutation(len(fingerprints)).tolist()
    fingerprints_df = make_df(
        spark, doc_id=ids, fingerprint=np.array(fingerprints, np.uint64).view(np.int64)
    )
    groups_df = simhash.group_fingerprints(
        fingerprints_df, tile_size=20, max_shelf=max_shelf
    )
    actual = {row["doc_id"]: row["component_id"] for row in collect_rows(groups_df)}
    assert actual == reference_connected_components(
        ids, find_near_duplicate_pairs(list(zip(ids, fingerprints)))
    )


def test_id_with_two_fingerprints_merges_their_components(spark):
    fingerprints_df = make_df(
        spark, doc_id=[1, 5, 5, 3, 8], fingerprint=[0, 0, -1, -1, 0xFFFF]
    )
    groups_df = simhash.group_fingerprints(fingerprints_df).select(
        "doc_id", "component_id"
    )
    assert sorted(groups_df.collect()) == [(1, 1), (3, 1), (5, 1), (5, 1), (8, 8)]


def test_tile_pairs_with_distant_popcounts_are_pruned(spark):
    tiles_df = make_df(
        spark, shelf=[0] * 4, tile=range(4), low=[0, 24, 29, 34], high=[20, 29, 29, 64]
    )
    pairs = {
        (row.tile, row.other)
        for row in simhash.find_candidate_tile_pairs(tiles_df, radius=4).collect()
    }
    assert pairs == {(0, 0), (1, 1), (2, 2), (3, 3), (0, 1), (1, 2)}


@pytest.mark.parametrize("count, ways", [(10**6, 1), (10**9, 5), (10**11, 15)])
def test_near_duplicate_fingerprints_always_share_a_bucket(count, ways):
    masks = simhash.build_bucket_masks(count, 4, simhash.MAX_BUCKET_SIZE)
    rng = np.random.default_rng(4)
    assert len(masks) == ways
    for _ in range(500):
        flip_mask = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(flip_mask & mask == 0 for mask in masks)


@pytest.fixture(scope="module")
def copies():
    original = generate_text(3000, seed=7)
    texts = [
        original,
        original.upper(),
        original + " one more word",
        generate_text(3000, seed=8),
    ]
    return [
        *({"doc_id": 9 - i, "text": text} for i, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]


def test_find_near_duplicates_groups_edge_case_rows(spark, copies):
    rows = collect_rows(simhash.find_near_duplicates(make_documents_df(spark, copies)))
    fingerprints = [(row["doc_id"], reference_simhash(row["text"])) for row in copies]
    actual = [(row["doc_id"], row["fingerprint"] % 2**64) for row in rows]
    assert sorted(actual, key=str) == sorted(fingerprints, key=str)
    fingerprints_with_id = [entry for entry in fingerprints if entry[0] is not None]
    expected = reference_connected_components(
        dict(fingerprints_with_id), find_near_duplicate_pairs(fingerprints_with_id)
    )
    assert expected[9] == 7 and expected[1002] == 1000
    for row in rows:
        null_id_component = None if row["fingerprint"] else 1000
        assert row["component_id"] == expected.get(row["doc_id"], null_id_component)


def test_drop_near_duplicates_keeps_one_document_per_group(spark, copies):
    rows = collect_rows(simhash.drop_near_duplicates(make_documents_df(spark, copies)))
    assert_conflicting_columns_preserved(rows)
    kept_ids = sorted(row["doc_id"] or 0 for row in rows)
    assert kept_ids == [0, 0, 6, 7, 1000, *range(1003, 1010), 1050]


def test_near_duplicate_job_matches_brute_force(spark, small_tables):
    docs = read_stored_rows(small_tables, "documents")
    fingerprints = [(doc["doc_id"], reference_simhash(doc["text"])) for doc in docs]
    roots = reference_connected_components(
        dict(fingerprints), find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in fingerprints
    ]
    assert sorted(jobs.group_near_duplicates(spark, small_tables).collect()) == sorted(
        expected
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, ids: list, vectors: list):
    ids = pa.array(ids, pa.int64())
    vectors = pa.array(vectors, pa.list_(pa.float64()))
    return with_conflicting_columns(
        make_df(spark, vec_id=ids, embedding=vectors).repartition(3)
    )


def test_vector_links_approximate_brute_force(spark):
    rng = np.random.default_rng(5)
    base_vectors = l2_normalise(rng.normal(size=(500, 32)) + 0.5)
    near_threshold = base_vectors[:300] + rng.normal(0, 0.055, (300, 32))
    dense_cluster = base_vectors[400] + rng.normal(0, 0.01, (400, 32))
    vectors = np.vstack(
        [
            base_vectors,
            near_threshold,
            dense_cluster,
            base_vectors[[450] * 30],
            3 * base_vectors[460:470],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    settings = ForestSettings(leaf_size=64, sample_size=400)
    embeddings_df = make_embeddings_df(spark, ids, list(vectors))
    result_df = near_duplicate_vectors(embeddings_df, 0.95, settings, block_size=100)
    rows = result_df.toPandas().set_index("vec_id").loc[ids]

    is_similar = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95
    expected_links = is_similar.sum(axis=1) - 1
    assert (rows.n_links <= expected_links).all() and (rows.n_links == expected_links)[
        800:
    ].all()
    assert 100 < expected_links[500:800].sum() < 280
    assert rows.n_links[500:800].sum() >= 0.97 * expected_links[500:800].sum()
    roots = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(is_similar)))
    )
    assert (rows.component_id == rows.index.map(roots))[
        rows.n_links == expected_links
    ].all()
    assert (rows.kept == (rows.index == rows.component_id)).all()


@pytest.mark.parametrize("population", [10**4, 10**8])
def test_forest_maintains_recall_and_small_leaves_at_scale(population):
    rng = np.random.default_rng(6)
    sample, points, orthogonal = l2_normalise(rng.normal(size=(3000, 64))).reshape(
        3, 1000, 64
    )
    orthogonal = l2_normalise(
        orthogonal - points * np.vecdot(orthogonal, points)[:, None]
    )
    forest = ProjectionForest(sample, population, 0.95, ForestSettings())
    point_leaves, neighbour_leaves = (
        np.split(leaves, starts[1:-1])
        for leaves, starts in map(
            forest.leaves, (points, 0.95 * points + np.sqrt(0.0975) * orthogonal)
        )
    )
    assert (
        np.mean(
            [
                np.isin(left, right).any()
                for left, right in zip(point_leaves, neighbour_leaves)
            ]
        )
        >= 0.98
    )
    leaf_sizes = np.unique(np.concatenate(point_leaves), return_counts=True)[1]
    candidates_per_point = (
        (leaf_sizes * (leaf_sizes - 1)).sum() / len(points) ** 2 * population
    )
    assert candidates_per_point / len(forest.trees) < 40 * ForestSettings().leaf_size


@pytest.mark.parametrize("levels, tile_size", [(0, 512), (2, 7), (9, 50)])
def test_similar_pairs_sharing_a_leaf_are_counted_once_across_branches(
    monkeypatch, levels, tile_size
):
    monkeypatch.setattr(embedding_dedup, "TILE_SIZE", tile_size)
    rng = np.random.default_rng(8)
    vectors = l2_normalise(
        l2_normalise(rng.normal(size=(30, 16))).repeat(12, 0)
        + rng.normal(0, 0.06, (360, 16))
    )
    forest = ProjectionForest(
        vectors, 360, 0.95, ForestSettings(leaf_size=16, min_trees=3, recall=0.5)
    )
    branches, starts = forest.leaves(vectors, levels=levels)
    vector_indices = np.arange(360).repeat(np.diff(starts))
    link_counts = np.zeros(360, np.int64)
    for branch in np.unique(branches):
        members = vector_indices[branches == branch]
        constants = {"weight": 1, "branch": branch, "block": 0, "low": 0, "high": 0}
        columns = {
            name: np.full(len(members), value) for name, value in constants.items()
        }
        block_pair = pa.table(
            columns
            | {"slot": members, "node": members, "vector": list(vectors[members])}
        )
        result = embedding_dedup._compare_block_pair(block_pair, forest, 0.95)
        link_counts[result["slot"].to_numpy()] += result["links"].to_numpy()
    leaves, starts = forest.leaves(vectors)
    leaf_sets = list(map(set, np.split(leaves, starts[1:-1])))
    shares_leaf = np.array(
        [[bool(left & right) for right in leaf_sets] for left in leaf_sets]
    )
    assert link_counts.sum() > 500
    assert (
        link_counts == (shares_leaf & (vectors @ vectors.T >= 0.95)).sum(axis=1) - 1
    ).all()


def test_near_duplicate_vectors_handles_edge_cases(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [infinity, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0],
        [-1.0, -1.0],
        [1.0, 1.0],
    ]
    ids = [*range(12), 21, 20, 22, 23, 23, None]
    rows = near_duplicate_vectors(
        make_embeddings_df(spark, ids, invalid_vectors + valid_vectors)
    ).collect()
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, None)]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_id_with_two_vectors_merges_their_components(spark):
    unit_x, unit_y = [1.0, 0.0], [0.0, 1.0]
    groups_df = near_duplicate_vectors(
        make_embeddings_df(spark, [1, 5, 5, 3], [unit_x, unit_x, unit_y, unit_y])
    )
    assert {(row.n_links, row.component_id) for row in groups_df.collect()} == {(1, 1)}


def test_embedding_job_matches_brute_force(spark, small_tables, tmp_path):
    base_vectors = l2_normalise(
        np.array(
            [row["embedding"] for row in read_stored_rows(small_tables, "embeddings")]
        )
    )
    vectors = np.vstack([base_vectors, base_vectors[:20] + 0.1 * base_vectors[20:40]])
    embeddings_df = make_embeddings_df(spark, range(len(vectors)), list(vectors))
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    is_similar = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(is_similar))
    )
    expected = [
        (vec_id, matches.sum() - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, matches in enumerate(is_similar)
    ]
    assert (
        sorted(jobs.link_similar_embeddings(spark, str(tmp_path)).collect()) == expected
    )


def test_near_duplicate_vectors_handles_empty_input(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [], [])).count() == 0
