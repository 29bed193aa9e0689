"""Equi-joins that handle data skew by salting hot keys.

All joins are null-safe: a null key matches another null key.

Adaptive query execution cannot split a hot key when the other side comes directly from an
aggregation, and it detects skew by input size, which says little about a many-to-many join. Hot
keys are therefore identified up front and salted across several tasks. At most ``MAX_BUSY_KEYS``
key hashes are tracked, which bounds the broadcast size. The remaining, smaller keys are joined
without salting, so no rows are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from auditloom.functions.columns import ColumnOrName, all_of, as_column
from auditloom.operators.frames import union_all, union_with_source
from auditloom.session import shuffle_partitions
from auditloom.sources.folders import stage

MAX_BUSY_KEYS = 4096
ROWS_PER_SALT = 20_000
ROWS_PER_TILE_SIDE = 1_000

_SALTS_PER_PARTITION = 4


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark's planner compares with the broadcast threshold."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _parts(row_count: Column, rows_per_part: int, most: int) -> Column:
    return least(greatest(ceil(row_count / rows_per_part), lit(1)), lit(most)).cast(
        "int"
    )


def _deterministic_salt(spread_by: Sequence[ColumnOrName], parts: str) -> Column:
    """Derive a salt from the row's values alone, so it is stable across task retries."""
    row_hash = xxhash64(*map(as_column, spread_by))
    return pmod(row_hash, coalesce(parts, lit(1))).cast("int")


def _explode_salts(parts: str) -> Column:
    return explode(sequence(lit(0), coalesce(parts, lit(1)) - 1))


def _with_salt_counts(
    df: DataFrame, key: Sequence[ColumnOrName], hot_keys_df: DataFrame
) -> DataFrame:
    hashed_df = df.withColumn("_key_hash", xxhash64(*map(as_column, key)))
    return hashed_df.join(broadcast(hot_keys_df), "_key_hash", "left").drop("_key_hash")


def _top_hot_keys(keys_df: DataFrame, parts: Column) -> DataFrame:
    return (
        keys_df.filter(parts > 1)
        .orderBy(parts.desc(), "_key_hash")
        .limit(MAX_BUSY_KEYS)
    )


def split_hot_keys(
    df: DataFrame, key: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys and rows whose keys each fit in a single task."""
    hashed_df = df.withColumn("_key_hash", xxhash64(*map(as_column, key)))
    key_counts_df = hashed_df.groupBy("_key_hash").count()
    hot_keys_df = broadcast(
        _top_hot_keys(key_counts_df, col("count") / ROWS_PER_SALT).select("_key_hash")
    )
    hot_df, non_hot_df = (
        hashed_df.join(hot_keys_df, "_key_hash", how).drop("_key_hash")
        for how in ("left_semi", "left_anti")
    )
    return hot_df, non_hot_df


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality. Use only for keys that cannot be skewed."""
    aliases = {name: f"_right_{i}" for i, name in enumerate(on)}
    condition = all_of(
        as_column(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[ColumnOrName] = ("row_id",),
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per key, salting hot keys as needed.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The ``spread_by`` columns are
    hashed into the salt and should vary within a key. If ``lookup_df`` already has a column with
    each key's row count, pass its name as ``counted_in`` to avoid an extra scan of ``df``.

    A lookup table small enough to broadcast needs no salting, since ``df`` is then not shuffled.
    Spark estimates an aggregate to be as large as its input, so a lookup table that appears too
    large is staged first to get its actual size.
    """
    broadcast_threshold = _get_broadcast_threshold(df.sparkSession)
    if (
        counted_in or broadcast_threshold >= 0
    ) and broadcast_threshold < _estimate_size_bytes(lookup_df):
        lookup_df = stage(lookup_df)
    if _estimate_size_bytes(lookup_df) <= broadcast_threshold:
        return null_safe_join(df, lookup_df, on, how)
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    count_source_df, row_count = df, count("*")
    if counted_in:
        count_source_df = lookup_df.filter(col(counted_in) > ROWS_PER_SALT)
        row_count = F.sum(counted_in)
    salt_counts_df = count_source_df.groupBy(
        xxhash64(*map(as_column, on)).alias("_key_hash")
    ).agg(_parts(row_count, ROWS_PER_SALT, max_salts).alias("_salts"))
    hot_keys_df = _top_hot_keys(salt_counts_df, col("_salts"))
    salted_df = _with_salt_counts(df, on, hot_keys_df).withColumn(
        "_salt", _deterministic_salt(spread_by, "_salts")
    )
    replicated_df = _with_salt_counts(lookup_df, on, hot_keys_df).withColumn(
        "_salt", _explode_salts("_salts")
    )
    joined_df = null_safe_join(
        salted_df.drop("_salts"), replicated_df.drop("_salts"), [*on, "_salt"], how
    )
    return joined_df.drop("_salt")


def count_rows_per_key(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Return ``left_rows`` and ``right_rows`` counts for each ``key`` on either side, including null."""
    keys_by_side = {
        "left": left.select(as_column(left_on).alias("key")),
        "right": right.select(as_column(right_on).alias("key")),
    }
    counts = [
        count_if(col("side") == side).alias(f"{side}_rows") for side in keys_by_side
    ]
    return union_with_source(keys_by_side, "side").groupBy("key").agg(*counts)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str],
    ids: tuple[str, str],
    key_counts_df: DataFrame | None = None,
    left_extras: DataFrame | None = None,
) -> DataFrame:
    """Perform a many-to-many left join, salting hot keys on both sides.

    ``on`` names the join key and ``ids`` the row id on each side; the inputs must not share column
    names. A hot key's row pairs are split into a grid of tiles, salted by left id on one axis and
    right id on the other, so the output is balanced whichever side is large. Pass the result of
    :func:`count_rows_per_key` as ``key_counts_df`` if it is already available.

    ``left_extras`` holds the left key and id plus additional columns for the left rows. These are
    merged within each tile, which avoids shuffling wide rows for a separate join.
    """
    (left_on, right_on), (left_id, right_id) = on, ids
    num_partitions = shuffle_partitions(left.sparkSession)
    max_salts = _SALTS_PER_PARTITION * num_partitions
    key_counts_df = (
        count_rows_per_key(left, right, *on) if key_counts_df is None else key_counts_df
    )
    key_type = key_counts_df.schema["key"].dataType
    # Null struct fields compare equal, which makes the join null-safe. Using identical types on
    # both sides avoids an implicit cast, so Spark preserves the partitioning set below.
    tile_type = (
        StructType().add("key", key_type).add("row", "integer").add("column", "integer")
    )
    large_keys_df = key_counts_df.filter(
        greatest("left_rows", "right_rows") > ROWS_PER_TILE_SIDE
    )
    grid_sizes_df = large_keys_df.groupBy(xxhash64("key").alias("_key_hash")).agg(
        _parts(F.sum("left_rows"), ROWS_PER_TILE_SIDE, max_salts).alias("_rows"),
        _parts(F.sum("right_rows"), ROWS_PER_TILE_SIDE, max_salts).alias("_columns"),
    )
    hot_keys_df = _top_hot_keys(
        grid_sizes_df, col("_rows").cast("bigint") * col("_columns")
    )

    def assign_tiles(
        df: DataFrame, key_name: str, row_salt: Column, column_salt: Column
    ) -> DataFrame:
        key = as_column(key_name).cast(key_type)
        salted_df = _with_salt_counts(df, [key], hot_keys_df).withColumns(
            {"_row": row_salt, "_column": column_salt}
        )
        tile = struct(key, "_row", "_column").cast(tile_type)
        return salted_df.withColumn("_tile", tile).drop("_row", "_column", "_rows")

    if left_extras is not None:
        extra_columns = [
            name for name in left_extras.columns if name not in left.columns
        ]
        left = union_all([left.withColumn("_is_row", lit(True)), left_extras])
    left_tiles_df = assign_tiles(
        left,
        left_on,
        _deterministic_salt([left_id], "_rows"),
        _explode_salts("_columns"),
    )
    right_tiles_df = assign_tiles(
        right,
        right_on,
        _explode_salts("_rows"),
        _deterministic_salt([right_id], "_columns"),
    )
    # Use a fixed partition count, since a small input can still produce a very large output.
    left_tiles_df = left_tiles_df.repartition(num_partitions, "_tile")
    if left_extras is not None:
        row_window = Window.partitionBy("_tile", as_column(left_id))
        merged_df = left_tiles_df.withColumns(
            {name: F.max(name).over(row_window) for name in extra_columns}
        )
        left_tiles_df = merged_df.filter("_is_row").drop("_is_row")
    joined_df = left_tiles_df.join(
        right_tiles_df.drop("_columns").withColumn("_matched", lit(True)),
        "_tile",
        "left",
    )
    # A key split across grid columns always has matches, so drop unmatched rows from empty tiles.
    should_keep = col("_matched") | (coalesce("_columns", lit(1)) == 1)
    return joined_df.filter(should_keep).drop("_tile", "_columns", "_matched")
