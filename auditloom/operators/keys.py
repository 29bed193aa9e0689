"""Per-key deduplication, counts and cardinality checks. Each aggregates before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, when

from auditloom.functions.columns import as_column, case_when
from auditloom.operators.joins import enrich, count_rows_per_key

KEY_ROW_COUNT_COLUMN = "_key_rows"

# The join sides on which each cardinality requires unique keys.
_UNIQUE_SIDES = {
    "one_to_one": ("left", "right"),
    "one_to_many": ("left",),
    "many_to_one": ("right",),
    "many_to_many": (),
}


class CardinalityError(ValueError):
    """Raised when two tables violate the expected join cardinality."""


def dedupe_rows(
    df: DataFrame,
    columns: Sequence[str],
    row_id: str = "row_id",
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate on ``columns``, treating nulls as equal and keeping the lowest row id."""
    extra_aggregates = [
        measure.alias(name) for name, measure in (measures or {}).items()
    ]
    min_row_id = F.min(as_column(row_id)).alias(row_id)
    return df.groupBy(*map(as_column, columns)).agg(min_row_id, *extra_aggregates)


def count_distinct_per_key(
    df: DataFrame, key: str, value: str, within: Sequence[str] = ()
) -> DataFrame:
    """Count distinct non-null values per key as ``<value>_count``, excluding null keys.

    ``within`` names additional grouping columns, which may be null.
    """
    grouped = df.filter(as_column(key).isNotNull()).groupBy(
        *map(as_column, [*within, key])
    )
    return grouped.agg(count_distinct(as_column(value)).alias(f"{value}_count"))


def conflicting_keys(
    df: DataFrame, key: str, value: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return keys that have multiple distinct values, with ``<value>_count`` and their row count."""
    group_columns = [as_column(name) for name in (*within, key)]
    grouped = df.filter(as_column(key).isNotNull()).groupBy(
        *group_columns, as_column(value)
    )
    key_counts_df = (
        grouped.agg(count("*").alias(KEY_ROW_COUNT_COLUMN))
        .groupBy(*group_columns)
        .agg(
            count(as_column(value)).alias(f"{value}_count"),
            F.sum(KEY_ROW_COUNT_COLUMN).alias(KEY_ROW_COUNT_COLUMN),
        )
    )
    return key_counts_df.filter(as_column(f"{value}_count") > 1)


def find_single_value_violations(
    df: DataFrame, key: str, value: str, row_id: str = "row_id"
) -> DataFrame:
    """Return all rows whose key has multiple distinct values, adding ``<value>_count``."""
    return enrich(
        df,
        conflicting_keys(df, key, value),
        [key],
        "inner",
        [row_id],
        KEY_ROW_COUNT_COLUMN,
    ).drop(KEY_ROW_COUNT_COLUMN)


def key_cardinality(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Return ``left_rows``, ``right_rows`` and ``relation`` per ``key`` on either side, including null.

    The relation is ``no_right``, ``no_left``, or one of ``one_to_one`` ... ``many_to_many``.
    """
    side_cardinalities = [
        when(col(name) > 1, "many").otherwise("one")
        for name in ("left_rows", "right_rows")
    ]
    relation = case_when(
        (col("right_rows") == 0, "no_right"),
        (col("left_rows") == 0, "no_left"),
        otherwise=concat_ws("_to_", *side_cardinalities),
    )
    return count_rows_per_key(left, right, left_on, right_on).withColumn(
        "relation", relation
    )


def require_cardinality(cardinality_df: DataFrame, expected: str) -> None:
    """Raise :class:`CardinalityError` on duplicate keys where ``expected`` requires unique ones."""
    if expected not in _UNIQUE_SIDES:
        raise ValueError(
            f"Unknown relation {expected!r}; use one of {', '.join(_UNIQUE_SIDES)}"
        )
    duplicate_filter = " OR ".join(
        f"{side}_rows > 1" for side in _UNIQUE_SIDES[expected]
    )
    violation = (
        cardinality_df.filter(duplicate_filter).first() if duplicate_filter else None
    )
    if violation is not None:
        raise CardinalityError(
            f"Expected {expected}, but key {violation.key!r} has {violation.left_rows} rows on the left "
            f"and {violation.right_rows} on the right"
        )
