"""Learn data quality rules from historical loads and validate later loads against them.

- ``required``: a column that was almost always populated must not be null.
- ``range``: a numeric value must fall within its historical range, excluding outliers.
- ``allowed``: a string column dominated by a few values must contain only those values.

All thresholds are compared using integer arithmetic, and the bounds are exact order statistics.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    when,
)

from auditloom.functions.columns import is_in_strings
from auditloom.functions.dates import is_before
from auditloom.operators.frames import union_all, union_with_source
from auditloom.operators.ordering import slice_by_sort, with_preceding_aggregates
from auditloom.operators.profiles import value_counts
from auditloom.plans.profiling.columns import COLUMN
from auditloom.session import map_concurrently
from auditloom.sources.folders import resolve_output_folder, stage, write_table
from auditloom.sources.sheets import Sheet
from auditloom.sources.tables import read_sheets

MAX_MISSING_PERCENT = 1
RANGE_PER_MILLE = (1, 999)
MIN_VALUE_PERCENT = 1
MIN_ALLOWED_PERCENT = 95


def _count_history_values(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Compute value counts, reducing ID and date columns to null versus non-null."""
    value_columns = sheet.columns_of("string", "double")
    non_null_flags = {
        n: when(col(n).isNotNull(), 1) for n in sheet.columns if n not in value_columns
    }
    return value_counts(df.withColumns(non_null_flags), sheet.columns).drop("moment")


def _learn_ranges(counts_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    numeric_df = counts_df.filter("number IS NOT NULL").select(
        *COLUMN, "number", "cells"
    )
    sliced_df = slice_by_sort(numeric_df, [*COLUMN, "number"])
    cumulative_df = with_preceding_aggregates(
        sliced_df, ["number"], {"below": col("cells")}, within=COLUMN
    )
    scaled_cumulative_count = (col("below") + col("cells")) * 1000
    lower, upper = (
        F.min(when(scaled_cumulative_count >= col("filled") * per_mille, col("number")))
        for per_mille in RANGE_PER_MILLE
    )
    grouped = cumulative_df.join(totals_df, COLUMN).groupBy(*COLUMN)
    return grouped.agg(lower.alias("lower_bound"), upper.alias("upper_bound"))


def _learn_allowed_values(counts_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    strings_df = counts_df.filter("text IS NOT NULL").join(totals_df, COLUMN)
    # The 1% frequency threshold limits collect_list to 100 values per column.
    frequent_df = strings_df.filter(
        col("cells") * 100 >= col("filled") * MIN_VALUE_PERCENT
    )
    candidates_df = frequent_df.groupBy(*COLUMN, "filled").agg(
        sort_array(collect_list("text")).alias("allowed_values"),
        F.sum("cells").alias("cells"),
    )
    allowed_df = candidates_df.filter(
        col("cells") * 100 >= col("filled") * MIN_ALLOWED_PERCENT
    )
    return allowed_df.select(*COLUMN, "allowed_values")


def learn_rules(history: Mapping[Sheet, DataFrame]) -> DataFrame:
    """Learn up to three rules per column in a single pass over each table."""
    counts_by_table = {
        sheet.name: _count_history_values(df, sheet) for sheet, df in history.items()
    }
    counts_df = stage(union_with_source(counts_by_table, "table_name"))
    is_not_null = expr("text IS NOT NULL OR number IS NOT NULL OR whole IS NOT NULL")
    totals_df = counts_df.groupBy(*COLUMN).agg(
        F.sum("cells").alias("total"),
        F.sum(when(is_not_null, col("cells"))).alias("filled"),
    )
    missing_count = col("total") - col("filled")
    # Safe to broadcast: one row per column, regardless of table size.
    broadcast_totals_df = broadcast(totals_df)
    rules_by_kind = {
        "required": totals_df.filter(
            missing_count * 100 <= col("total") * MAX_MISSING_PERCENT
        ),
        "range": _learn_ranges(counts_df, broadcast_totals_df),
        "allowed": _learn_allowed_values(counts_df, broadcast_totals_df),
    }
    return union_with_source(rules_by_kind, "kind").select(
        *COLUMN, "kind", "lower_bound", "upper_bound", "allowed_values"
    )


def build_violation_condition(rule: Row) -> Column:
    """Build a predicate for rows that violate a learned rule. Nulls violate only ``required``."""
    value = col(rule.column_name)
    if rule.kind == "required":
        return value.isNull()
    if rule.kind == "range":
        return ~value.between(rule.lower_bound, rule.upper_bound)
    return ~is_in_strings(rule.column_name, rule.allowed_values)


def count_violations(
    rules_df: DataFrame, tables: Mapping[Sheet, DataFrame]
) -> DataFrame:
    """Add ``later_violations`` to stored rules in one aggregation per table, without reading history."""
    # There are only a few rules per column, so collect them and inline them in the query plan.
    rules = rules_df.collect()

    def count_sheet_violations(sheet: Sheet) -> DataFrame:
        sheet_rules = [rule for rule in rules if rule.table_name == sheet.name]
        totals_df = tables[sheet].agg(
            lit([rule.column_name for rule in sheet_rules])
            .cast("array<string>")
            .alias("column_name"),
            lit([rule.kind for rule in sheet_rules])
            .cast("array<string>")
            .alias("kind"),
            array(*(count_if(build_violation_condition(rule)) for rule in sheet_rules))
            .cast("array<bigint>")
            .alias("later_violations"),
        )
        exploded_counts = inline(arrays_zip(*totals_df.columns))
        return totals_df.select(lit(sheet.name).alias("table_name"), exploded_counts)

    counts_df = union_all(
        map_concurrently(rules_df.sparkSession, count_sheet_violations, tables)
    )
    return rules_df.join(counts_df, [*COLUMN, "kind"])


def learn_column_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_until: date = date(2024, 7, 1),
) -> DataFrame:
    """Learn and save rules from loads before ``history_until``, and count violations in later loads."""
    tables = read_sheets(spark, data_dir)
    is_history = is_before("loaded_at", history_until)
    learned_df = learn_rules(
        {sheet: df.filter(is_history) for sheet, df in tables.items()}
    )
    rules_df = write_table(
        learned_df, f"{resolve_output_folder(spark, output_dir)}/learned_rules"
    )
    return count_violations(
        rules_df, {sheet: df.filter(~is_history) for sheet, df in tables.items()}
    )
