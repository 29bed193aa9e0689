"""Shared Spark helpers for the corpus operators: input columns, folds and intermediate tables."""

from __future__ import annotations

import math
from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from auditloom.functions.columns import null_as_false
from auditloom.session import default_settings, shuffle_partitions
from auditloom.sources.folders import stage, staging_scope

_STEP_SETTINGS = {
    # Every step materializes its result, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches only waste off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def valid_utf8_text(name: str = "text") -> Column:
    """Like :func:`text_or_empty`, but safe to decode: invalid UTF-8 bytes are replaced with U+FFFD."""
    return make_valid_utf8(text_or_empty(name)).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes empty."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty())


def document_key() -> Column:
    """Return a key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    return struct(doc_id.alias("id"), xxhash64(text_or_empty()).alias("text_hash"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def compute_num_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed for ``total_size``, at least one."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def group_round_robin(rows: DataFrame, group_col: str) -> GroupedData:
    """Group by a zero-based id, partitioning the groups round-robin. Hashing few keys causes skew."""
    typed_df = rows.withColumn(group_col, col(group_col).cast("int"))
    return typed_df.repartitionById(
        shuffle_partitions(rows.sparkSession), group_col
    ).groupBy(group_col)


def store(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared staging directory and clean up their shuffle files."""
    with default_settings(rows.sparkSession, _STEP_SETTINGS):
        return stage(rows)


def store_split(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Materialize matching and non-matching rows in one pass, partitioned so each side is read separately."""
    # Spark sorts by the partition column unless it allows more concurrent writers than partition values.
    writer_settings = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    with default_settings(rows.sparkSession, _STEP_SETTINGS | writer_settings):
        staged_df = stage(
            rows.withColumn("meets", null_as_false(condition).cast("int")), ["meets"]
        )
    return staged_df.filter("meets = 1").drop("meets"), staged_df.filter(
        "meets = 0"
    ).drop("meets")


def with_shuffle_hash_hint(keys_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table that grows with the corpus.

    Each task builds a hash table from its partition, so the table is never broadcast and the texts
    or other wide rows it is joined with need no sort.
    """
    return keys_df.hint("shuffle_hash")


def store_with_unique_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Add a unique id to each row and materialize the result, so task retries cannot change the ids."""
    return store(rows.withColumn(id_col, monotonically_increasing_id()))


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up its intermediate tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with staging_scope(rows.sparkSession):
            return outer_context.run(store, step(rows, *args, **kwargs))

    return wrapper
