"""Global row numbering and running aggregates that avoid a single-partition window.

Rows are range-partitioned into slices of roughly equal size. A window runs within each slice, and
the offset from preceding slices comes from a table of per-slice totals. A skewed group simply
spans many slices.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    percentile,
    row_number,
    shiftright,
    struct,
    zeroifnull,
)

from auditloom.functions.columns import ColumnOrName, as_column
from auditloom.session import shuffle_partitions
from auditloom.sources.folders import stage

SLICE_COLUMN = "_slice"

_GROUP_COLUMN = "_group"
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
_MAX_RANGE_BOUNDS = 2**16

# A window buffers its whole slice, so limit slices to about 2**SLICE_BITS rows.
SLICE_BITS = 17


def _compute_range_bounds(ids_df: DataFrame) -> list[float]:
    """Compute range boundaries that split ids into slices of roughly equal size.

    Ids that fill at least half their range use equal-width ranges, so no slice exceeds twice its
    target size. Sparser ids are split at the quantiles of a bounded sample.
    """
    min_id, max_id, count = ids_df.agg(
        F.min("place"), F.max("place"), F.count("place")
    ).first()
    if not count:
        return [0.0]
    min_slices = _SLICES_PER_PARTITION * shuffle_partitions(ids_df.sparkSession)
    num_slices = max(min_slices, min(count >> SLICE_BITS, _MAX_RANGE_BOUNDS))
    if max_id - min_id <= 2 * count:
        return [
            min_id + (max_id - min_id) * i / num_slices for i in range(1, num_slices)
        ]
    sample_df = ids_df.sample(min(1.0, _SAMPLES_PER_SLICE * num_slices / count), seed=0)
    quantiles = expr(
        f"array({', '.join(f'{i / num_slices}D' for i in range(1, num_slices))})"
    )
    return sample_df.agg(percentile("place", quantiles)).first()[0] or [min_id]


def slice_by_id(
    df: DataFrame, id_column: str, like: DataFrame | None = None
) -> DataFrame:
    """Assign rows to slices by range of a mostly unique integer id, with nulls last.

    Boundaries are computed from the same column in ``like``, which defaults to ``df``. They only
    affect load balancing, so pass the source table when ``df`` is expensive to compute. Rows are
    neither staged nor shuffled.
    """
    id_value = as_column(id_column).cast("double")
    ids_df = (df if like is None else like).select(id_value.alias("place"))
    splits = sorted({-math.inf, *_compute_range_bounds(ids_df), math.inf})
    bucketizer = Bucketizer(splits=splits, inputCol="_place", outputCol=SLICE_COLUMN)
    input_df = df.withColumn("_place", coalesce(id_value, lit(math.inf)))
    return (
        bucketizer.transform(input_df)
        .drop("_place")
        .withColumn(SLICE_COLUMN, col(SLICE_COLUMN).cast("int"))
    )


def slice_by_sort(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Assign rows to slices by range of any sort key, ascending with nulls last.

    A slice is a run of consecutive rows in one sorted partition. Spark resamples range boundaries
    for every job, so the result is staged to keep slice assignments stable downstream.
    """
    sort_keys = [as_column(key).asc_nulls_last() for key in order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return stage(
        sorted_df.withColumn(
            SLICE_COLUMN, shiftright(monotonically_increasing_id(), SLICE_BITS)
        )
    )


def with_preceding_aggregates(
    sliced_df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and maxima per ``within`` group, excluding the current row.

    ``sliced_df`` must come from :func:`slice_by_id` or :func:`slice_by_sort` with the same ordering.
    For the first row of a group, sums are 0 and maxima are null.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = [(name, F.sum, value) for name, value in sums.items()]
    aggregates += [(name, F.max, value) for name, value in maxima.items()]
    # Wrap the group keys in a struct so the join is null-safe and reuses the window's partitioning.
    df = sliced_df.withColumn(_GROUP_COLUMN, struct(*within)) if within else sliced_df
    partition_keys = [_GROUP_COLUMN, SLICE_COLUMN] if within else [SLICE_COLUMN]

    preceding_frame = (Window.unboundedPreceding, -1)
    sort_keys = [as_column(key).asc_nulls_last() for key in order_by]
    row_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*sort_keys)
        .rowsBetween(*preceding_frame)
    )
    local_aggregates = struct(
        *(
            agg_fn(value).over(row_window).alias(name)
            for name, agg_fn, value in aggregates
        )
    )

    # A group has at most one total per slice. Without groups, all totals share one window partition.
    group_key = col(_GROUP_COLUMN) if within else col(SLICE_COLUMN) >= 0
    slice_window = (
        Window.partitionBy(group_key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(*preceding_frame)
    )
    offsets = struct(
        *(agg_fn(name).over(slice_window).alias(name) for name, agg_fn, _ in aggregates)
    )
    totals_df = df.groupBy(*partition_keys).agg(
        *(agg_fn(value).alias(name) for name, agg_fn, value in aggregates)
    )
    offsets_df = totals_df.select(*partition_keys, offsets.alias("_carried"))

    joined_df = df.withColumn("_local", local_aggregates).join(
        offsets_df, partition_keys, "left"
    )
    local_column = col("_local")
    offset_column = col("_carried")
    return joined_df.select(
        *map(as_column, sliced_df.columns),
        *(
            (zeroifnull(local_column[name]) + zeroifnull(offset_column[name])).alias(
                name
            )
            for name in sums
        ),
        *(
            greatest(local_column[name], offset_column[name]).alias(name)
            for name in maxima
        ),
    )


def with_global_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "sno"
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``."""
    return with_preceding_aggregates(
        slice_by_sort(df, order_by), order_by, {name: lit(1)}
    ).drop(SLICE_COLUMN)


def number_by_id(
    df: DataFrame,
    order_by: Sequence[str],
    like: DataFrame | None = None,
    name: str = "sno",
) -> DataFrame:
    """Like :func:`with_global_index` when the first sort key is a row id: one shuffle, no staging."""
    sliced_df = slice_by_id(df, order_by[0], like)
    return with_preceding_aggregates(sliced_df, order_by, {name: lit(1)}).drop(
        SLICE_COLUMN
    )


def number_rows(df: DataFrame, name: str = "sno") -> DataFrame:
    """Number a stored table by its unique ``row_id``, skipping the shuffle if ids are consecutive."""
    min_id, max_id, count = df.agg(
        F.min("row_id"), F.max("row_id"), F.count("*")
    ).first()
    if count and max_id - min_id + 1 == count:
        return df.withColumn(name, col("row_id") - min_id)
    return number_by_id(df, ["row_id"], name=name)


def sort_failures(failures_df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Number failures by ``row_id``, then ``rule_no``, with table rule failures last."""
    return number_by_id(failures_df, ["row_id", "rule_no"], like)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their one-based rank.

    Spark also applies the rank filter before the shuffle, so each task shuffles at most ``limit``
    rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= limit)
