from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pytest

from keyflow.llm.cover_tree import CoverTree, DualTraversal, build_ancestors
from keyflow.llm.jobs import embedding_groups
from keyflow.llm.vector_dedup import _traverse, vector_duplicates
from tests.llm.corpora import components, create_df, min_ids_by_label, write
from tests.support import assert_rows_equal

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 3,
    [1.0, None, 0.0],
    [np.nan, 1.0, 1.0],
    [np.inf, 1.0, 1.0],
]
INVALID_VECTORS += [[1e38] * 3, [1e-40] * 3, [2.0]]


def reference_vector_dedup(rows, threshold):
    def normalize(vector, label):
        values = np.array(vector or [0], float)
        is_valid = label is not None and np.isfinite(values).all() and values.any()
        return values / np.linalg.norm(values) if is_valid else None

    valid_vectors = [
        (i, row[2], u)
        for i, row in enumerate(rows)
        if (u := normalize(*row[1:])) is not None
    ]
    edges = [
        (i, j)
        for (i, left_label, u), (j, right_label, v) in combinations(valid_vectors, 2)
        if (left_label, len(u)) == (right_label, len(v)) and u @ v >= threshold
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.ravel(edges).astype(int), minlength=len(rows))
    min_ids = min_ids_by_label(ids, components(len(rows), edges))
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees.tolist(), min_ids)
    ]


def generate_embeddings(seed):
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(size=24) + rng.normal(size=(50, 24)) * noise
        for noise in (0, 0.01, 0.1, 0.15, 0.2, 9)
    ]
    vectors = [
        row.astype(np.float32).tolist()
        for block in (*clusters, rng.normal(size=(200, 3)))
        for row in block
    ]
    ids = rng.permutation(10_000).tolist()
    rows = [
        (ids.pop(), vector, [1, 1, 1, 2, None][rng.integers(5)]) for vector in vectors
    ]
    return [
        *rows,
        *rows[60:63],
        (None, *rows[70][1:]),
        *[(ids.pop(), vector, 1) for vector in INVALID_VECTORS * 2],
    ]


def test_groups_match_brute_force(spark, tmp_path):
    rows = generate_embeddings(1)
    assert_rows_equal(
        embedding_groups(spark, write(tmp_path, "embeddings", rows, EMBEDDING_SCHEMA)),
        reference_vector_dedup(rows, 0.98),
    )


def test_cross_cell_edges_are_counted_once(spark, as_if_large):
    rows = generate_embeddings(2)
    vectors_df = create_df(
        spark, [(*row, "extra") for row in rows], f"{EMBEDDING_SCHEMA}, node string"
    )
    assert_rows_equal(
        vector_duplicates(vectors_df, 0.97, cell_size=40),
        reference_vector_dedup(rows, 0.97),
    )


def test_clusters_are_not_replicated_to_distant_cells(spark, monkeypatch):
    rng = np.random.default_rng(3)
    traversal_counts = []
    vectors = (
        np.repeat(rng.normal(size=(60, 64)), 15, axis=0)
        + rng.normal(size=(900, 64)) * 0.14
    )
    rows = [
        (vec_id, vector.astype(np.float32).tolist(), 1)
        for vec_id, vector in enumerate(vectors)
    ]

    def traverse_spy(assignments_df, threshold):
        traversal_counts.append(
            (assignments_df.count(), assignments_df.select("node").distinct().count())
        )
        return _traverse(assignments_df, threshold)

    monkeypatch.setattr("keyflow.llm.vector_dedup._traverse", traverse_spy)
    assert_rows_equal(
        vector_duplicates(create_df(spark, rows, EMBEDDING_SCHEMA), cell_size=130),
        reference_vector_dedup(rows, 0.98),
    )
    ((num_assignments, num_cells),) = traversal_counts
    assert num_cells > 10 and num_assignments < 3 * len(rows)


def test_pair_at_exact_threshold_matches_across_cells(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0], 1),
        (2, [1.0, 1.0, 1.0, 1.0], 1),
        (3, [-1.0, 0.0, 0.0, 0.0], 1),
    ]
    groups_df = vector_duplicates(
        create_df(spark, rows, EMBEDDING_SCHEMA), 0.5, cell_size=1
    )
    assert_rows_equal(groups_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_empty_table(spark):
    assert_rows_equal(vector_duplicates(create_df(spark, [], EMBEDDING_SCHEMA)), [])


def generate_unit_vectors(seed, count):
    vectors = np.random.default_rng(seed).normal(size=(count, 3))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_cover_tree(vectors, threshold):
    return CoverTree(
        vectors, np.ones(len(vectors), np.int64), build_ancestors(vectors, threshold)
    )


def test_levels_are_nested_and_their_radii_halve():
    levels = build_cover_tree(generate_unit_vectors(1, 2000), 0.98).levels
    assert all(
        set(upper.centre) <= set(lower.centre) for upper, lower in pairwise(levels)
    )
    assert all(
        level.radius.max() <= 2 / 2**depth + 1e-9 for depth, level in enumerate(levels)
    )


@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.98, 0.9999])
def test_traversal_is_exact_and_prunes_most_pairs(threshold):
    left = generate_unit_vectors(1, 2000)
    right = generate_unit_vectors(2, 1500)
    traversal = DualTraversal(
        build_cover_tree(left, threshold), build_cover_tree(right, threshold), threshold
    )
    adjacency = left @ right.T >= threshold
    assert traversal.links.tolist() == [*adjacency.sum(axis=1), *adjacency.sum(axis=0)]
    assert traversal.distances_computed < adjacency.size / (1 if threshold < 0 else 5)
