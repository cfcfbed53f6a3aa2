"""Tests for nearest neighbour search against a brute-force baseline."""

from collections import defaultdict

import numpy as np
import pytest

from ebbwatch.llm.kd_tree import KdTree
from ebbwatch.llm.neighbours import IndexSettings, NeighbourIndex, chi_square_quantile
from ebbwatch.llm.queries import nearest_neighbours, read_table
from ebbwatch.runtime import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate the ranks, ordering and scores of the results, then return recall@k."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in results:
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-12)
        assert rank == len(neighbours_by_query[query_id]) + 1
        neighbours_by_query[query_id].append((-score, vec_id))
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == k
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        true_top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :k
        ]
        hits += len(set(true_top_k) & {vec_id for _, vec_id in neighbours})
    return hits / (k * len(query_ids))


def test_recall_on_corpus(spark, large_dir):
    rows = collect_sorted_rows(
        read_table(spark, large_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([embedding for _, embedding in rows])
    results = collect_sorted_rows(nearest_neighbours(spark, large_dir))
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.97


def test_recall_across_many_cells_with_clusters_duplicates_and_unequal_norms(
    spark, like_a_cluster
):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16)) * rng.uniform(0.8, 1.2, (30, 1))
    vectors = centroids[rng.integers(30, size=3000)] + rng.normal(0, 0.05, (3000, 16))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = NeighbourIndex.build(
        vectors_df, IndexSettings(part_numbers=16 * 150, block_numbers=16 * 20)
    )
    assert index.points.count() == 3000
    assert (
        index.points.groupBy("cell", "part").count().agg({"count": "max"}).first()[0]
        < 200
    )
    results = collect_sorted_rows(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 10)
    )
    assert compute_recall(results, vectors, range(0, 3000, 50), 10) >= 0.97


def test_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (4, [2, 1]),
        (3, [2, -1]),
        (2, [-1]),
        (5, [1e30, 0]),
    ]
    invalid_rows = [
        (6, None),
        (7, []),
        (8, [0, 0]),
        (9, [1, None]),
        (10, [nan, 1]),
        (11, [inf, 1]),
    ]
    vectors_df = create_literal_df(
        spark, [*valid_rows, *invalid_rows, (None, [9, 9])], VECTOR_SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df)
    result_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1 OR vec_id > 5"), 20
    )
    max_score = float(np.float32(1e30))
    assert collect_sorted_rows(result_df) == [
        (1, 1, 5, max_score),
        (1, 2, 3, 2.0),
        (1, 3, 4, 2.0),
        (1, 4, 2, -1.0),
    ]


def test_handles_empty_index(spark):
    empty_df = create_literal_df(spark, [], VECTOR_SCHEMA)
    query_df = create_literal_df(spark, [(1, [1, 2])], VECTOR_SCHEMA)
    assert NeighbourIndex.build(empty_df).search(query_df, 3).isEmpty()


def test_radius_search_prunes_leaves_without_missing_points():
    points = np.random.default_rng(1).normal(size=(4000, 4))
    tree = KdTree.grow(points, depth=7)
    _, leaves, _ = tree.leaves_within(points[:1], np.array([0.3]))
    within_radius = np.square(points - points[0]).sum(axis=1) <= 0.3
    assert set(tree.leaf_of(points[within_radius])) <= set(leaves)
    assert 1 < len(leaves) < 32


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.99, 8) == pytest.approx(20.090, abs=0.002)
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=0.002)
