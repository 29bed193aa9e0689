"""Shared helpers for both vector searches: validation, sharding, query blocks and top-k ranking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from auditloom.llm import arrays
from auditloom.llm.steps import store
from auditloom.operators.ordering import top_n_per_group
from auditloom.session import shuffle_partitions

SearchFunction = Callable[
    [pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
]


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles), dropping rows with null, NaN or infinite values."""
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    return typed_df.filter(isnotnull("vec_id") & is_finite)


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest embedding for each id and materialize the result."""
    return store(vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def hash_partition_id(num_partitions: int, salt: str) -> Column:
    """Assign a partition by a salted hash of the id alone, so duplicate vectors do not cause skew."""
    return pmod(xxhash64(lit(salt), "vec_id"), lit(num_partitions))


def explode_partition_ids(partition_ids: range) -> Column:
    return explode(
        sequence(lit(partition_ids[0]).cast("bigint"), lit(partition_ids[-1]))
    )


def search_shards(
    shards: DataFrame,
    queries: DataFrame,
    num_blocks: int,
    search_fn: SearchFunction,
    score_type: str,
) -> DataFrame:
    """Run each block of queries against its target ``shard`` and return all hits.

    A task holds one shard and one block at a time, and neither side is broadcast. ``search_fn`` takes
    both and returns the ``query_id``, ``vec_id`` and ``score`` of its hits.
    """
    types = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.type_for_alias(score_type),
    }

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.schema(types).empty_table()
        return pa.table(
            list(search_fn(shard, block.sort_by("vec_id"))), schema=pa.schema(types)
        )

    # Use a fixed partition count, since even a small input can be compute-heavy.
    num_tasks = shuffle_partitions(shards.sparkSession)
    left = shards.withColumn(
        "block", explode_partition_ids(range(num_blocks))
    ).repartition(num_tasks, "shard", "block")
    right = queries.withColumn(
        "block", hash_partition_id(num_blocks, "block")
    ).repartition(num_tasks, "shard", "block")
    schema = f"query_id bigint, vec_id bigint, score {'bigint' if score_type == 'int64' else score_type}"
    return (
        left.groupBy("shard", "block")
        .cogroup(right.groupBy("shard", "block"))
        .applyInArrow(search_block, schema)
    )


def get_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` highest-scoring hits with their ``rank``, breaking ties by smaller id."""
    ranked_df = top_n_per_group(
        hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's embeddings to a matrix, zero-padding all rows to a common width."""
    flattened = [arrays.flatten_lists(table["embedding"]) for table in tables]
    lengths = [
        np.bincount(row_ids, minlength=table.num_rows)
        for (row_ids, _), table in zip(flattened, tables)
    ]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = [np.zeros((table.num_rows, width)) for table in tables]
    for matrix, (_, values), row_lengths in zip(matrices, flattened, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = values
    return matrices
