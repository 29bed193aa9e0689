"""Exact top-k maximum inner product search, using one ball tree per shard.

The bound is from Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012): a point's score
is at most its node's centre score plus the radius times the query norm. Each query visits the
child with the higher bound first and prunes nodes whose bound is below its current k-th best score.

This threshold is shared across shards. Shards are searched in rounds of increasing size, and each query
carries its k-th best score into the next round. Later shards prune from the start and return only
possible top-k candidates, so hits per query grow with the number of rounds rather than shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, transform

from auditloom.llm.steps import compute_num_partitions, store, stored_step
from auditloom.llm.vectors import (
    get_top_k_hits,
    hash_partition_id,
    explode_partition_ids,
    to_padded_matrices,
    deduplicate_by_id,
    search_shards,
    select_valid_vectors,
)

LEAF_SIZE = 256
# Each round multiplies the cumulative number of searched shards by this factor.
ROUND_GROWTH_FACTOR = 8

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Relative tolerance that widens bounds to allow for floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


@stored_step
def exact_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: float = 64.0,
    vectors_per_shard: int = 16_384,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return the ``k`` vectors in ``corpus`` with the highest integer inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``. Components are quantised to ``floor(scale * x)``. The
    output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id and
    self-matches are excluded. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, a null vector or a non-finite component are dropped. Rows are deduplicated
    by id, keeping the vector that sorts first. Shorter vectors are zero-padded. Components and
    scores are clamped to the int64 range. Other columns are ignored.
    """
    corpus, queries = (
        deduplicate_by_id(_quantise_vectors(df, scale)) for df in (corpus, queries)
    )
    num_shards = compute_num_partitions(corpus.count(), vectors_per_shard)
    num_blocks = compute_num_partitions(queries.count(), queries_per_block)
    sharded_df = corpus.withColumn("shard", hash_partition_id(num_shards, "shard"))

    def search_round(shard_ids: range, queries_df: DataFrame) -> DataFrame:
        round_corpus_df = sharded_df.filter(
            col("shard").between(shard_ids[0], shard_ids[-1])
        )
        replicated_queries_df = queries_df.withColumn(
            "shard", explode_partition_ids(shard_ids)
        )
        return search_shards(
            round_corpus_df,
            replicated_queries_df,
            num_blocks,
            partial(_search_shard, k),
            "int64",
        )

    first_round, *later_rounds = plan_search_rounds(num_shards)
    top_k_df = get_top_k_hits(
        search_round(
            first_round, queries.withColumn("floor", lit(None).cast("bigint"))
        ),
        k,
    )
    for shard_ids in later_rounds:
        top_k_df = store(top_k_df)
        thresholds_df = top_k_df.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        top_k_df = get_top_k_hits(
            top_k_df.drop("rank").union(
                search_round(shard_ids, queries.join(thresholds_df, "vec_id", "left"))
            ),
            k,
        )
    return top_k_df


def plan_search_rounds(num_shards: int) -> Iterator[range]:
    """Yield the shard ids for each round. Shards are random partitions of the corpus, so order does not matter."""
    start, stop = 0, 1
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start, stop = stop, stop * ROUND_GROWTH_FACTOR


def _quantise_vectors(df: DataFrame, scale: float) -> DataFrame:
    quantised = transform("embedding", lambda x: floor(x * scale).cast("double"))
    return select_valid_vectors(df).withColumn("embedding", quantised)


@dataclass(frozen=True)
class BallTreeNode:
    """A node whose points, indexed by ``members``, lie within ``radius`` of ``centre``.

    ``halves`` holds the child nodes and is empty for a leaf.
    """

    centre: np.ndarray
    radius: float
    members: np.ndarray
    halves: tuple[BallTreeNode, ...]


def build_tree(points: np.ndarray, point_indices: np.ndarray) -> BallTreeNode:
    """Build a ball tree by splitting at the median along the axis between two distant points.

    The median split keeps the tree balanced even when points are identical.
    """
    node_points = points[point_indices]
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    children = ()
    if len(point_indices) > LEAF_SIZE:
        left_pivot = node_points[distances.argmax()]
        right_pivot = node_points[
            np.linalg.norm(node_points - left_pivot, axis=1).argmax()
        ]
        sorted_indices = point_indices[
            np.argsort(node_points @ (right_pivot - left_pivot), kind="stable")
        ]
        children = tuple(
            build_tree(points, child_indices)
            for child_indices in np.array_split(sorted_indices, 2)
        )
    return BallTreeNode(centre, distances.max(), point_indices, children)


class BranchAndBound:
    """Batched ball tree search. Queries that reach a leaf together are scored in one matrix multiplication."""

    def __init__(
        self,
        points: np.ndarray,
        queries: np.ndarray,
        self_indices: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ):
        self._points = points
        self._queries = queries
        self._own = self_indices
        self._floors = thresholds
        self._lengths = np.linalg.norm(queries, axis=1)
        self._fits_doubles = (
            self._lengths.max() * np.linalg.norm(points, axis=1).max() < 2**52
        )
        self.scores = np.full((len(queries), k), _LOWEST)
        self.found = np.full((len(queries), k), len(points))
        self.products = 0

    def visit(self, node: BallTreeNode, query_indices: np.ndarray) -> None:
        query_indices = query_indices[
            self._bound(node, query_indices) >= self._to_beat(query_indices)
        ]
        if len(query_indices) and not node.halves:
            self._scan(node.members, query_indices)
        elif len(query_indices):
            left, right = node.halves
            left_first = self._bound(left, query_indices) >= self._bound(
                right, query_indices
            )
            self.visit(left, query_indices[left_first])
            self.visit(right, query_indices)
            self.visit(left, query_indices[~left_first])

    def _to_beat(self, query_indices: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[query_indices, -1], self._floors[query_indices])

    def _bound(self, node: BallTreeNode, query_indices: np.ndarray) -> np.ndarray:
        padded_radius = node.radius + _ROUNDING_TOLERANCE * (
            node.radius + np.linalg.norm(node.centre)
        )
        return (
            self._queries[query_indices] @ node.centre
            + padded_radius * self._lengths[query_indices]
        )

    def _products(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        self.products += len(queries) * len(points)
        if self._fits_doubles:
            return (queries @ points.T).astype(np.int64)
        to_python_int = np.frompyfunc(lambda x: min(int(x), _HIGHEST), 1, 1)
        return np.clip(
            to_python_int(queries) @ to_python_int(points).T, _LOWEST, _HIGHEST
        ).astype(np.int64)

    def _scan(self, point_indices: np.ndarray, query_indices: np.ndarray) -> None:
        scores = self._products(
            self._queries[query_indices], self._points[point_indices]
        )
        rows, cols = np.nonzero(
            (scores >= self._to_beat(query_indices)[:, None])
            & (point_indices != self._own[query_indices, None])
        )
        updated_queries = np.unique(query_indices[rows])
        k = self.scores.shape[1]
        candidate_queries = np.concatenate(
            (np.repeat(updated_queries, k), query_indices[rows])
        )
        candidate_scores = np.concatenate(
            (self.scores[updated_queries].ravel(), scores[rows, cols])
        )
        candidate_points = np.concatenate(
            (self.found[updated_queries].ravel(), point_indices[cols])
        )
        order = np.lexsort((candidate_points, ~candidate_scores, candidate_queries))
        top_k = order[
            np.searchsorted(candidate_queries[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.found[updated_queries] = (
            candidate_scores[top_k],
            candidate_points[top_k],
        )


def _search_shard(
    k: int, shard: pa.Table, block: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Sort by id so that breaking ties by point index is equivalent to breaking them by id.
    shard = shard.sort_by("vec_id")
    points, queries = to_padded_matrices(shard, block)
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    self_indices = np.where(
        np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
    )
    search = BranchAndBound(
        points, queries, self_indices, block["floor"].fill_null(_LOWEST).to_numpy(), k
    )
    search.visit(build_tree(points, np.arange(len(points))), np.arange(len(queries)))
    query_indices, ranks = np.nonzero(search.found < len(points))
    return (
        query_ids[query_indices],
        ids[search.found[query_indices, ranks]],
        search.scores[query_indices, ranks],
    )
