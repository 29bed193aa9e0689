"""Column profiling, type inference and missing-value normalization for the five sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from auditloom.operators.frames import (
    create_literal_table,
    replace_missing_with_null,
    is_missing_value,
    unpivot_columns,
    union_all,
    union_with_source,
)
from auditloom.operators.profiles import infer_types, profile_values, value_counts
from auditloom.session import map_concurrently
from auditloom.sources.folders import resolve_output_folder, write_table
from auditloom.sources.sheets import PAYROLL, PLAYERS, SPORT_EVENTS, Sheet
from auditloom.sources.tables import (
    read_sheet,
    read_sheets,
    read_stored_sheet,
    find_sheets,
)

COLUMN = ["table_name", "column_name"]


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column: missing, placeholder and distinct counts, min/max and mode.

    Distinct counts are exact. Min and max are reported for numeric columns; length and mode for
    string columns. These statistics exclude missing values and placeholders.
    """
    tables = read_sheets(spark, data_dir)
    counts_by_table = {
        sheet.name: value_counts(df, sheet.columns) for sheet, df in tables.items()
    }
    # Add a zero count per column so that empty tables still appear in the result.
    zero_counts_df = create_literal_table(
        spark,
        ((sheet.name, name, 0) for sheet in tables for name in sheet.columns),
        "table_name string, column_name string, cells bigint",
    )
    return profile_values(
        union_all([union_with_source(counts_by_table, "table_name"), zero_counts_df]),
        COLUMN,
    )


def infer_column_types(
    spark: SparkSession,
    data_dir: str,
    sheets: Sequence[Sheet] = (PLAYERS, SPORT_EVENTS, PAYROLL),
) -> DataFrame:
    """Infer the data type of each string column, with and without placeholder values.

    ``inferred_type`` is the narrowest of ``bigint``, ``double``, ``timestamp`` and ``string`` that
    fits all non-placeholder values. ``strict_type`` also takes placeholders into account.
    """
    types_by_table = {
        sheet.name: infer_types(
            read_sheet(spark, data_dir, sheet), sheet.columns_of("string")
        )
        for sheet in sheets
    }
    return union_with_source(types_by_table, "table_name")


def count_missing_tokens(raw_df: DataFrame) -> DataFrame:
    """Count ``cells`` per column and missing-value token, excluding nulls."""
    token_exprs = {
        name: when(is_missing, col(name).cast("string"))
        for name, data_type in raw_df.dtypes
        if (is_missing := is_missing_value(name, data_type)) is not None
    }
    tokens_df = unpivot_columns(
        raw_df.withColumns(token_exprs), list(token_exprs)
    ).dropna()
    return tokens_df.groupBy("column_name", col("value").alias("token")).agg(
        count("*").alias("cells")
    )


def clean_missing_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the sheets with missing values set to null, and return replacement counts.

    The copies are written to ``<output_dir>/cleaned``, which any job can use as its input directory.
    """
    cleaned_dir = f"{resolve_output_folder(spark, output_dir)}/cleaned"

    def clean_sheet(sheet: Sheet) -> DataFrame:
        raw_df = read_stored_sheet(spark, data_dir, sheet)
        write_table(
            replace_missing_with_null(raw_df), f"{cleaned_dir}/{sheet.name}.parquet"
        )
        return count_missing_tokens(raw_df).select(
            lit(sheet.name).alias("table_name"), "*"
        )

    return union_all(map_concurrently(spark, clean_sheet, find_sheets(spark, data_dir)))
