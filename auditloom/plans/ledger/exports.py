"""Load trial balance CSV exports that are stored as one row per raw line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from auditloom.operators.ordering import (
    SLICE_COLUMN,
    slice_by_sort,
    with_preceding_aggregates,
)
from auditloom.sources.csv_lines import LOADED, parse_csv_lines
from auditloom.sources.folders import resolve_output_folder, write_table
from auditloom.sources.tables import read_table

EXPORTS_TABLE = "ledger_exports"

# Schema of an exported CSV line, in field order.
EXPORT_FIELDS = {
    "company_code": "bigint",
    "account_name": "string",
    "account_type": "string",
    "starting_balance": "bigint",
    "debit_balance": "double",
    "credit_balance": "double",
    "ending_balance": "double",
}


def _drop_header_rows(exports: DataFrame) -> DataFrame:
    return exports.filter("line_no != 1")


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each non-header line into typed columns and a parse ``status``."""
    return parse_csv_lines(_drop_header_rows(exports), "line_text", EXPORT_FIELDS)


def load_ledger_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines into a typed table and quarantine the rest with their raw text.

    Both are written in a single pass to ``<output_dir>/ledger_lines``, as the partitions
    ``destination=loaded`` and ``destination=quarantine``.
    """
    parsed_df = parse_exports(read_table(spark, data_dir, EXPORTS_TABLE))
    is_loaded = col("status") == LOADED
    routed_df = parsed_df.withColumns(
        {
            "line_text": when(~is_loaded, col("line_text")),
            "destination": when(is_loaded, LOADED).otherwise("quarantine"),
        }
    )
    path = f"{resolve_output_folder(spark, output_dir)}/ledger_lines"
    written_df = write_table(routed_df, path, partition_by=["destination"])
    return written_df.select("file_id", "line_no", "status", *EXPORT_FIELDS)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add 0-based row numbers: ``file_row`` within each file and ``row_id`` across all files."""
    sort_cols = ["file_id", "line_no"]
    numbered_df = with_preceding_aggregates(
        slice_by_sort(lines, sort_cols), sort_cols, {"row_id": lit(1)}
    )
    return with_preceding_aggregates(
        numbered_df, ["line_no"], {"file_row": lit(1)}, within=["file_id"]
    ).drop(SLICE_COLUMN)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable, consecutive IDs to all exported data lines so failures can reference them.

    Headers and empty lines are excluded. ``file_row`` is the 0-based index within a file, and
    ``row_id`` is the 0-based index across all files, ordered by ``file_id``.
    """
    exports = read_table(spark, data_dir, EXPORTS_TABLE)
    lines = (
        _drop_header_rows(exports)
        .filter("line_text != ''")
        .select("file_id", "line_no")
    )
    return number_lines(lines).select("file_id", "line_no", "file_row", "row_id")
