"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

The index is a regular table with one row per node, so it can be written once and searched many
times. Each shard builds its own graph (:mod:`auditloom.llm.pruned_graph`). Every query runs a beam
search on every shard, and the candidates are then rescored exactly and merged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists

from auditloom.llm import arrays
from auditloom.llm.pruned_graph import build_graph, map_to_unit_sphere, search_graph
from auditloom.llm.steps import group_round_robin, compute_num_partitions, stored_step
from auditloom.llm.vectors import (
    get_top_k_hits,
    hash_partition_id,
    explode_partition_ids,
    to_padded_matrices,
    deduplicate_by_id,
    search_shards,
    select_valid_vectors,
)

_INDEX_SCHEMA = "shard bigint, node bigint, vec_ids array<bigint>, embedding array<double>, neighbours array<int>"
_QUERY_BATCH_SIZE = 128


@stored_step
def build_index(
    corpus: DataFrame,
    degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
    vectors_per_shard: int = 8192,
) -> DataFrame:
    """Build a graph index of ``embedding`` keyed by ``vec_id``. Identical vectors in a shard share one node.

    Rows with a null id, a null or zero vector, or a non-finite component are dropped. For duplicate
    ids, the smallest vector is kept. Shorter vectors are zero-padded, and other columns are ignored.
    The index is deterministic regardless of input partitioning.
    """
    corpus = _get_nonzero_vectors(corpus)
    shard = hash_partition_id(
        compute_num_partitions(corpus.count(), vectors_per_shard), "shard"
    )

    def build_shard_index(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        vectors, inverse_indices = np.unique(
            to_padded_matrices(table)[0], axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(vectors))
        vectors = vectors[permutation]
        node_ids = np.argsort(permutation)[inverse_indices.ravel()]
        graph = build_graph(map_to_unit_sphere(vectors), degree, beam, alpha)[:-1]
        edge_mask = graph < len(vectors)
        vec_ids = table["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
        return pa.table(
            {
                "shard": np.full(len(vectors), table["shard"][0].as_py()),
                "node": np.arange(len(vectors)),
                "vec_ids": arrays.to_list_array(vec_ids, np.bincount(node_ids)),
                "embedding": arrays.to_list_array(
                    vectors.ravel(), np.full(len(vectors), vectors.shape[1])
                ),
                "neighbours": arrays.to_list_array(
                    graph[edge_mask], edge_mask.sum(axis=1)
                ),
            }
        )

    return group_round_robin(corpus.withColumn("shard", shard), "shard").applyInArrow(
        build_shard_index, _INDEX_SCHEMA
    )


@stored_step
def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 96,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, using beam search.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties go to the smaller id, and a query's own id is excluded. If there are fewer than ``k`` other
    vectors, all are returned. Queries are filtered and deduplicated as in :func:`build_index`.
    """
    queries = _get_nonzero_vectors(queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    shard_queries = queries.withColumn(
        "shard", explode_partition_ids(range(num_shards))
    )
    num_blocks = compute_num_partitions(queries.count(), queries_per_block)
    hits = search_shards(
        index,
        shard_queries,
        num_blocks,
        partial(_search_shard, k, max(beam, k + 1)),
        "double",
    )
    return get_top_k_hits(hits, k)


def _get_nonzero_vectors(df: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        select_valid_vectors(df).filter(exists("embedding", lambda x: x != 0))
    )


def _search_shard(
    k: int, beam: int, shard: pa.Table, block: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shard = shard.sort_by("node")
    vectors, queries = to_padded_matrices(shard, block)
    source, target = arrays.flatten_lists(shard["neighbours"])
    degrees = np.bincount(source, minlength=len(vectors) + 1)
    graph = np.full((len(vectors) + 1, max(degrees.max(), 1)), len(vectors), np.int32)
    graph[source, arrays.concat_ranges(0, degrees)] = target
    candidates = search_graph(map_to_unit_sphere(vectors), graph, queries, beam)

    node_ids, vec_ids = arrays.flatten_lists(shard["vec_ids"])
    id_offsets = arrays.lengths_to_offsets(np.bincount(node_ids))
    query_ids = block["vec_id"].to_numpy()
    hits = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        nodes = candidates[batch].ravel()
        # Sum left to right so that identical vectors get identical scores in every shard.
        scores = np.cumsum(vectors[candidates[batch]] * queries[batch, None], axis=2)[
            :, :, -1
        ].ravel()
        # Only a node's k smallest ids can reach the top k. Take one extra in case the query's own id is among them.
        id_counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
        hit_query_ids = np.repeat(
            np.repeat(query_ids[batch], candidates.shape[1]), id_counts
        )
        hit_ids = vec_ids[arrays.concat_ranges(id_offsets[nodes], id_counts)]
        hit_scores = np.repeat(scores, id_counts)
        order = np.lexsort((hit_ids, -hit_scores, hit_query_ids))
        order = order[hit_ids[order] != hit_query_ids[order]]
        top_k = order[
            np.arange(len(order))
            - np.searchsorted(hit_query_ids[order], hit_query_ids[order])
            < k
        ]
        hits.append((hit_query_ids[top_k], hit_ids[top_k], hit_scores[top_k]))
    return tuple(map(np.concatenate, zip(*hits)))
