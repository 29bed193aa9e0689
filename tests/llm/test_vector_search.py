from __future__ import annotations

import math

import numpy as np
import pytest

from auditloom.llm import jobs
from auditloom.llm.ball_tree import (
    BranchAndBound,
    build_tree,
    exact_top_k,
    plan_search_rounds,
)
from auditloom.llm.graph_index import build_index, search_index
from auditloom.llm.pruned_graph import map_to_unit_sphere, robust_prune
from tests.llm import brute_force
from tests.llm.samples import table
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (10, None),
    (11, [1.0, None]),
    (12, [math.nan, 1.0]),
    (13, [-math.inf, 1.0]),
]
EDGE_CASE_VECTORS = [
    (0, [1.0, 0.5]),
    (0, [1.0, 0.5]),
    (1, [2.0]),
    (1, [3.0, 3.0]),
    (2, [2.0, 0.0]),
    (3, [0.0, 0.0]),
    (4, []),
]


def make_vector_df(spark, matrix: np.ndarray):
    return table(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)


def generate_skewed_vectors(count: int, dim: int) -> np.ndarray:
    """Generate clustered vectors with widely varying norms, where a third of the rows are identical."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(8, dim))[rng.integers(8, size=count)] + rng.normal(
        size=(count, dim)
    )
    matrix *= rng.lognormal(sigma=0.4, size=(count, 1))
    matrix[::3] = matrix[0]
    return matrix


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_ball_trees_match_brute_force_across_shards_and_blocks(strained):
    matrix = generate_skewed_vectors(3000, 4) / 20
    corpus_df = make_vector_df(strained, matrix)
    result_df = exact_top_k(
        corpus_df,
        corpus_df.filter("vec_id % 20 = 0"),
        vectors_per_shard=800,
        queries_per_block=60,
    )
    quantized_vectors = dict(enumerate(np.floor(64 * matrix).astype(int)))
    assert collect_sorted_rows(result_df) == brute_force.top_k(
        quantized_vectors, range(0, 3000, 20), 20
    )


@pytest.mark.parametrize(
    ("shards", "count"), [(1, 1), (2, 2), (8, 2), (9, 3), (100_000, 7)]
)
def test_search_plan_covers_each_shard_once_in_few_rounds(shards, count):
    assert len(list(plan_search_rounds(shards))) == count
    assert [
        shard for search_round in plan_search_rounds(shards) for shard in search_round
    ] == list(range(shards))


def test_later_rounds_preserve_ties_at_pruning_threshold(spark):
    # The first shard has fewer than 20 vectors, so it gives later rounds no pruning threshold.
    matrix = np.random.default_rng(0).integers(-2, 3, size=(800, 2)).astype(float)
    corpus_df = make_vector_df(spark, matrix)
    result_df = exact_top_k(
        corpus_df, corpus_df.filter("vec_id % 20 = 0"), vectors_per_shard=10
    )
    assert collect_sorted_rows(result_df) == brute_force.top_k(
        dict(enumerate(64 * matrix.astype(int))), range(0, 800, 20), 20
    )


def test_bounds_and_score_threshold_prune_most_dot_products():
    points = np.floor(np.random.default_rng(0).normal(size=(20_000, 3)) * 1000)
    tree = build_tree(points, np.arange(len(points)))
    query_ids = np.arange(50)

    def run_search(min_scores: np.ndarray) -> BranchAndBound:
        search = BranchAndBound(points, points[query_ids], query_ids, min_scores, 5)
        search.visit(tree, query_ids)
        return search

    baseline = run_search(np.full(50, -(2**63)))
    assert (
        run_search(2 * baseline.scores[:, 0]).products
        < baseline.products
        < 0.4 * 50 * len(points)
    )


def test_exact_search_handles_edge_case_vectors(spark):
    corpus_df = table(
        spark,
        [*EDGE_CASE_VECTORS, *INVALID_VECTORS, (5, [-0.001, 0.0]), (6, [1e30, 0.0])],
        VECTORS_SCHEMA,
    )
    result_df = exact_top_k(
        corpus_df, corpus_df.filter("vec_id = 0 OR vec_id >= 10"), vectors_per_shard=2
    )
    expected_hits = [(6, 2**63 - 1), (1, 8192), (2, 8192), (3, 0), (4, 0), (5, -64)]
    assert collect_sorted_rows(result_df) == [
        (0, rank, *hit) for rank, hit in enumerate(expected_hits, 1)
    ]


def test_graph_search_handles_edge_case_vectors(spark):
    corpus_df = table(
        spark,
        [*EDGE_CASE_VECTORS, *INVALID_VECTORS, (5, [-1e-30, 0.0]), (6, [1e30, 0.0])],
        VECTORS_SCHEMA,
    )
    result_df = search_index(
        build_index(corpus_df, vectors_per_shard=2),
        corpus_df.filter("vec_id IN (0, 3, 4, 11)"),
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 6, 1e30),
        (0, 2, 1, 2.0),
        (0, 3, 2, 2.0),
        (0, 4, 5, -1e-30),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_corpus_returns_no_neighbours(spark, rows):
    corpus_df = table(spark, rows, VECTORS_SCHEMA)
    assert exact_top_k(corpus_df, corpus_df).count() == 0
    assert search_index(build_index(corpus_df), corpus_df).count() == 0


def test_robust_prune_prefers_diverse_directions_and_keeps_more_when_relaxed():
    angles = np.radians([0, 10, 12, 40, -50])
    points = map_to_unit_sphere(np.column_stack((np.cos(angles), np.sin(angles))))
    node = np.array([0])
    candidates = np.array([[0, 1, 2, 3, 4, 4]])
    sentinel = 5
    assert robust_prune(points, node, candidates, 4, 1.0).tolist() == [
        [1, 4, sentinel, sentinel]
    ]
    assert robust_prune(points, node, candidates, 4, 1.5).tolist() == [
        [1, 4, 3, sentinel]
    ]


def test_graph_index_contains_all_vectors_and_has_high_recall(strained):
    matrix = generate_skewed_vectors(9000, 32)
    corpus_df = make_vector_df(strained, matrix)
    index_df = build_index(corpus_df, vectors_per_shard=4500)
    assert sorted(
        vec_id for row in index_df.select("vec_ids").collect() for vec_id in row[0]
    ) == list(range(9000))
    actual = collect_sorted_rows(
        search_index(
            index_df, corpus_df.filter("vec_id % 50 = 0"), queries_per_block=100
        )
    )
    expected = brute_force.top_k(dict(enumerate(matrix)), range(0, 9000, 50), 20)
    assert len(actual) == len(expected)
    assert recall(actual, expected) > 0.95
    assert_same_rows(
        actual,
        [
            (query, rank, hit, matrix[query] @ matrix[hit])
            for query, rank, hit, _ in actual
        ],
    )


def test_exact_job_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(
        jobs.exact_neighbours(spark, sample_dir), "exact_neighbours", sample_dir
    )


def test_approximate_job_has_high_recall(spark, sample_dir, sample_rows):
    vectors = {
        vec_id: np.array(vector)
        for vec_id, vector in sample_rows("embeddings", "vec_id", "embedding")
    }
    expected = brute_force.top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(jobs.approximate_neighbours(spark, sample_dir).collect(), expected)
        > 0.95
    )
