"""Column profiling: value statistics, type inference, formats and functional dependencies.

Columns are unpivoted to long format and counted per value. This takes one scan and one shuffle
regardless of the column count, and even a heavily skewed value aggregates to a single row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    struct,
    when,
)

from auditloom.functions import cells
from auditloom.functions.columns import all_null, as_column, case_when, quoted
from auditloom.functions.text import compact_key, value_shape
from auditloom.operators.frames import create_literal_table, unpivot_columns
from auditloom.sources.folders import stage

# Each unpivoted value is stored in the column matching its type to avoid losing precision.
_SLOT_TYPES = {
    "text": "string",
    "number": "double",
    "whole": "bigint",
    "moment": "timestamp_ntz",
}
_SLOT_BY_DATA_TYPE = {
    **dict.fromkeys(("float", "double"), "number"),
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "whole"),
    **dict.fromkeys(("date", "timestamp_ntz"), "moment"),
}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per ``column_name``, as ``cells``.

    Values are stored by type in ``number``, ``whole`` or ``moment``, falling back to ``text``.
    All four are null for missing values.
    """
    dtypes = dict(df.dtypes)

    def build_stack_entry(position: int, name: str) -> str:
        target_slot = _SLOT_BY_DATA_TYPE.get(dtypes[name], "text")
        casts = (
            f"CAST({quoted(name) if slot == target_slot else 'NULL'} AS {dtype})"
            for slot, dtype in _SLOT_TYPES.items()
        )
        return f"{position}, {', '.join(casts)}"

    slots = list(_SLOT_TYPES)
    stack_args = ", ".join(
        build_stack_entry(position, name) for position, name in enumerate(columns)
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (position, {', '.join(slots)})"
    )
    counts_df = unpivoted_df.groupBy("position", *slots).agg(count("*").alias("cells"))
    column_name = get(lit(list(columns)), "position").alias("column_name")
    return counts_df.select(column_name, *slots, "cells")


def profile_values(
    counts_df: DataFrame, group_by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Summarize :func:`value_counts`. Nulls and placeholders are counted but excluded from value stats."""
    is_missing = all_null(list(_SLOT_TYPES))
    is_placeholder = cells.is_placeholder("text")
    text = when(~is_placeholder, col("text"))
    number = coalesce("number", col("whole").cast("double"))
    most_frequent = F.min(
        when(text.isNotNull(), struct((-col("cells")).alias("rarity"), "text"))
    )

    def count_cells_if(condition: Column) -> Column:
        return F.sum(when(condition, col("cells")).otherwise(0))

    return counts_df.groupBy(*group_by).agg(
        F.sum("cells").alias("row_count"),
        count_cells_if(is_missing).alias("missing_count"),
        count_cells_if(is_placeholder).alias("placeholder_count"),
        count_if(~is_missing & ~is_placeholder).alias("distinct_count"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.max(length(text)).alias("max_length"),
        most_frequent.text.alias("top_value"),
        (-most_frequent.rarity).alias("top_count"),
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, with supporting counts.

    ``inferred_type`` ignores the placeholder. ``strict_type`` is the type that a loader unaware of
    the placeholder would infer.
    """
    value = col("value")
    # Add a null value for each column so that it appears in the result even if the table is empty.
    null_rows_df = create_literal_table(
        df.sparkSession, ([name] for name in columns), "column_name string"
    )
    unpivoted_df = unpivot_columns(df, columns).unionByName(
        null_rows_df, allowMissingColumns=True
    )
    # Most values are words, so check the first character to skip unnecessary regex matching.
    numeric = col("numeric")
    unpivoted_df = unpivoted_df.withColumn(
        "numeric", when(F.ascii(value) <= ord("9"), value)
    )
    counts_df = unpivoted_df.groupBy("column_name").agg(
        count_if(cells.is_placeholder(value)).alias("placeholders"),
        count_if(value != cells.PLACEHOLDER).alias("value_count"),
        count(cells.read_bigint(numeric)).alias("integer_count"),
        count_if(cells.is_full_match(numeric, cells.NUMBER_PATTERN)).alias(
            "number_count"
        ),
        count(cells.read_timestamp(numeric)).alias("date_count"),
    )
    value_count = col("value_count")
    inferred_type = case_when(
        (value_count == 0, "string"),
        (value_count == col("integer_count"), "bigint"),
        (value_count == col("number_count"), "double"),
        (value_count == col("date_count"), "timestamp"),
        otherwise="string",
    )
    strict_type = when(col("placeholders") > 0, "string").otherwise(inferred_type)
    return counts_df.withColumns(
        {"inferred_type": inferred_type, "strict_type": strict_type}
    )


def count_value_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the value formats in each string column, with each format's share and an example row id."""
    values_df = unpivot_columns(df, columns, keep=["row_id"]).dropna(subset="value")
    formats_df = stage(
        values_df.groupBy("column_name", value_shape("value").alias("shape")).agg(
            count("*").alias("row_count"), F.min("row_id").alias("first_row_id")
        )
    )
    totals_df = formats_df.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    joined_df = formats_df.join(broadcast(totals_df), "column_name")
    return joined_df.withColumn("share", col("row_count") / col("total")).drop("total")


def profile_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count functional dependency violations for every ordered pair of columns.

    Only rows where both values are non-null are compared. ``deviating_rows`` is the minimum number
    of rows to remove so that each key maps to one value.
    """
    # Duplicate records are common, so aggregate them before expanding into column pairs.
    compact_values = [compact_key(as_column(name).cast("string")) for name in columns]
    record_counts_df = df.groupBy(
        *(value.alias(f"v{i}") for i, value in enumerate(compact_values))
    ).count()
    pairs = [f"{a}, {b}, v{a}, v{b}" for a, b in combinations(range(len(columns)), 2)]
    pair_counts_df = (
        record_counts_df.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (a, b, va, vb)", "count"
        )
        .dropna()
        .groupBy("a", "b", "va", "vb")
        .agg(F.sum("count").alias("rows"))
    )
    key_counts_df = (
        pair_counts_df.selectExpr(
            "stack(2, a, b, va, b, a, vb) AS (key_no, value_no, key)", "rows"
        )
        .groupBy("key_no", "value_no", "key")
        .agg(F.sum("rows").alias("rows"), F.max("rows").alias("agreeing"))
    )
    stats_df = key_counts_df.groupBy("key_no", "value_no").agg(
        F.sum("rows").alias("compared_rows"),
        count("*").alias("key_count"),
        count_if(col("agreeing") < col("rows")).alias("conflicting_keys"),
        F.sum(col("rows") - col("agreeing")).alias("deviating_rows"),
    )
    all_pairs_df = create_literal_table(
        df.sparkSession,
        ((*key, *value) for key, value in permutations(enumerate(columns), 2)),
        "key_no int, key_column string, value_no int, value_column string",
    )
    join_keys = ["key_no", "value_no"]
    return (
        all_pairs_df.join(broadcast(stats_df), join_keys, "left")
        .drop(*join_keys)
        .fillna(0)
    )
