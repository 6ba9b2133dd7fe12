from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.llm import queries
from starloom.llm.corpus import read_table
from starloom.llm.embedding_dedup import hadamard_transform, find_near_duplicate_vectors
from starloom.llm.neighbours import find_nearest_neighbours
from starloom.llm.vectors import lowest_cost_buckets
from tests.llm.support import min_id_per_component, table_rows, write_corpus
from tests.support import for_each_folder, collect_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("inf"), 1.0],
]
EDGE_CASE_VECTORS = [
    *((200 + 20 * n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)),
    *[
        (0, [1.0, 0.0], 1),
        (3, [2.0, 0.0], 1),
        (4, [2.0, 0.0], 1),
        (5, [2.0], 1),
        (20, [-1.0, 0.1, 0.5], 1),
    ],
    *[
        (6, [1.0, 0.0], 2),
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
    ],
    *[(40, [0.0, 1e30], 1), (40, [0.0, 1e30], 1), (-20, [1e-30, -1e-30], 1)],
]


def to_valid_vector(row: tuple) -> np.ndarray | None:
    vector = np.array(row[1] or [], float)
    is_valid = row[0] is not None and np.isfinite(vector).all() and vector.any()
    return np.pad(vector, (0, 64 - len(vector))) if is_valid else None


def validate_and_compute_recall(results: list, folder: str, k: int) -> float:
    """Validate each query's result count, order and scores, then return recall@k against exact search."""
    vectors = {
        row[0]: vector
        for row in table_rows(folder, "embeddings")
        if (vector := to_valid_vector(row)) is not None
    }
    rows_by_query, hits = defaultdict(list), []
    for row in sorted(results):
        rows_by_query[row.query_id].append(row)
    assert set(rows_by_query) == {vec_id for vec_id in vectors if vec_id % 20 == 0}
    for query, rows in rows_by_query.items():
        exact = {
            other: -(vectors[query] * vector).cumsum()[-1]
            for other, vector in vectors.items()
            if other != query
        }
        assert [row.rank for row in rows] == list(range(1, min(k, len(exact)) + 1))
        assert [(-row.score, row.vec_id) for row in rows] == sorted(
            {(exact[r.vec_id], r.vec_id) for r in rows}
        )
        top_k = sorted(exact, key=lambda other: (exact[other], other))[:k]
        hits += [row.vec_id in top_k for row in rows]
    return np.mean(hits or [1])


def brute_force_clusters(folder: str) -> list[tuple]:
    rows = table_rows(folder, "embeddings")
    ids = [row[0] for row in rows]
    matrix = np.zeros((len(rows), 64))
    for index, row in enumerate(rows):
        if (vector := to_valid_vector(row)) is not None and row[2] is not None:
            matrix[index] = vector / np.linalg.norm(vector)
    similar_pairs = np.argwhere(matrix @ matrix.T >= 0.93).tolist()
    edges = [(a, b) for a, b in similar_pairs if a != b and rows[a][2] == rows[b][2]]
    degrees = np.bincount([a for a, _ in edges], minlength=len(ids))
    min_ids = min_id_per_component(len(ids), edges, ids)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, degrees.tolist(), min_ids)
    ]


def test_fast_hadamard_transform_matches_matrix_product():
    values = np.random.default_rng(0).normal(size=(32, 3, 5))
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 5)
    assert hadamard_transform(values) == pytest.approx(np.tensordot(matrix, values, 1))


def test_buckets_are_probed_in_ascending_cost_order():
    costs = np.random.default_rng(0).random((5, 3))
    codes = np.arange(3) * 3 ** np.arange(5)[::-1, None]
    assert (
        lowest_cost_buckets(costs, codes, 20).tolist()
        == np.argsort(reduce(np.add.outer, costs).ravel())[:20].tolist()
    )


def test_knn_recall_on_sample_edge_case_and_empty_inputs(
    spark, sample_dir, empty_corpus, tmp_path
):
    def check(session, folder):
        recall = validate_and_compute_recall(
            queries.nearest_embeddings(session, folder).collect(), folder, 20
        )
        assert recall >= (0.9 if folder == sample_dir else 1)

    for_each_folder(
        spark,
        [
            sample_dir,
            empty_corpus,
            write_corpus(tmp_path, embeddings=EDGE_CASE_VECTORS),
        ],
        check,
    )


def test_knn_recall_across_shards_with_varying_norms_and_duplicates(
    spark, tmp_path, spread_out
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 24))[rng.integers(0, 30, 2400)] + 0.4 * rng.normal(
        size=(2400, 24)
    )
    vectors *= rng.uniform(0.5, 2, (2400, 1))
    vectors[::3] = 3 * vectors[0]
    folder = write_corpus(
        tmp_path,
        embeddings=[(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
    )
    embeddings = read_table(spark, folder, "embeddings")
    neighbours = find_nearest_neighbours(
        embeddings, col("vec_id") % 20 == 0, 10, shard_values=2**14
    )
    assert validate_and_compute_recall(neighbours.collect(), folder, 10) >= 0.9


def test_clusters_match_brute_force_on_sample_edge_case_and_empty_inputs(
    spark, sample_dir, empty_corpus, tmp_path
):
    def check(session, folder):
        assert collect_rows(queries.embedding_classes(session, folder)) == collect_rows(
            brute_force_clusters(folder)
        )

    for_each_folder(
        spark,
        [
            sample_dir,
            empty_corpus,
            write_corpus(tmp_path, embeddings=EDGE_CASE_VECTORS),
        ],
        check,
    )


def test_each_edge_is_counted_once_in_skewed_buckets_and_near_the_threshold(
    spark, tmp_path, spread_out
):
    rng = np.random.default_rng(2)
    dense_cluster = rng.normal(size=50) + 0.1 * rng.normal(size=(150, 50))
    borderline = rng.normal(size=(200, 50)).repeat(2, axis=0) + 0.27 * rng.normal(
        size=(400, 50)
    )
    vectors = np.concatenate([dense_cluster, dense_cluster[:20], borderline]).tolist()
    folder = write_corpus(
        tmp_path,
        embeddings=[(n, vector, n // 2 % 2) for n, vector in enumerate(vectors)],
    )
    actual = find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), 0.93, "label", tile_side=12
    )
    expected = brute_force_clusters(folder)
    assert (
        collect_rows(actual) == collect_rows(expected)
        and 100 < sum(row[1] == 1 for row in expected) < 300
    )
