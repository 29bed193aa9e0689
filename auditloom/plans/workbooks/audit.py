"""Audit each workbook independently.

All files for a subject are audited in one batch rather than in a loop. ``file_id`` is added to
every key, so duplicate and account checks are scoped to a single file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bool_or,
    col,
    concat,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from auditloom.functions.cells import is_missing_token
from auditloom.functions.columns import case_when, null_as_false
from auditloom.operators.frames import union_all
from auditloom.operators.joins import enrich
from auditloom.operators.verdicts import contract_status, verdict
from auditloom.plans.overview.audits import SHEET_AUDITS
from auditloom.session import built_once, map_concurrently
from auditloom.sources.folders import resolve_output_folder, stage, write_table
from auditloom.sources.sheets import TRIAL_BALANCE, Sheet
from auditloom.sources.tables import read_workbook_files
from auditloom.sources.workbooks import (
    FILE_COLUMNS,
    HEADER_ROW,
    to_typed_sheet,
    filter_header_rows,
    parse_workbooks,
)

# Required trial balance workbook headers (matched exactly) and their expected cell types.
DECLARED_HEADERS = {
    "Company_Code": "whole number",
    "Account_Type": "text",
    "Starting_Balance": "whole number",
    "Debit_Balance": "number",
    "Credit_Balance": "number",
    "Ending_Balance": "number",
}


@built_once
def _rejection_reason() -> Column:
    """Derive a file's rejection reason from its header row; null if the file can be audited."""
    required_columns = case_when(
        *(
            (col("subject") == sheet.name, lit(list(audit.needs[sheet])))
            for sheet, audit in SHEET_AUDITS.items()
        )
    )
    missing_columns = array_except(required_columns, "cells.column_name")
    return case_when(
        (col("problem").isNotNull(), concat(lit("unreadable: "), "problem")),
        (required_columns.isNull(), "unknown subject"),
        (
            size(missing_columns) > 0,
            concat(lit("absent columns: "), array_join(missing_columns, ", ")),
        ),
    )


def validate_files(worksheet_df: DataFrame) -> DataFrame:
    """Return one row per file with its rejection ``reason``, which is null for valid files."""
    return filter_header_rows(worksheet_df).select(
        *FILE_COLUMNS, _rejection_reason().alias("reason")
    )


def audit_files(
    worksheet_df: DataFrame,
    report_writer: Callable[[Sheet, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per file and error; passing and rejected files get one row with a null error.

    ``report_writer`` is an optional callback that saves each subject's report and returns the copy.
    """
    files_df = validate_files(worksheet_df)
    rejected_df = files_df.dropna(subset="reason").select("file_id")
    valid_df = enrich(worksheet_df, rejected_df, ["file_id"], "left_anti", ["row_no"])

    def count_sheet_errors(sheet: Sheet) -> DataFrame:
        audit = SHEET_AUDITS[sheet]
        typed_df = (
            to_typed_sheet(valid_df, sheet)
            .withColumnRenamed("row_no", "row_id")
            .drop("subject")
        )
        report_df = audit.findings(typed_df, within=["file_id", "file_name"])
        return audit.error_counts(
            report_writer(sheet, report_df) if report_writer else report_df, ["file_id"]
        )

    errors_df = union_all(
        map_concurrently(worksheet_df.sparkSession, count_sheet_errors, SHEET_AUDITS)
    )
    has_errors = when(col("reason").isNull(), col("error").isNotNull())
    return files_df.join(errors_df, "file_id", "left").withColumns(
        {"status": verdict(has_errors), "error_count": zeroifnull("error_count")}
    )


def audit_workbook_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each submitted workbook independently, so an invalid file does not block the others.

    Writes the list of rejected files and one report per subject, in which ``row_id`` is the row's
    position in its source file.
    """
    base_dir = resolve_output_folder(spark, output_dir)
    worksheet_df = stage(
        parse_workbooks(read_workbook_files(spark, data_dir), plain_numbers=True)
    )
    write_table(
        validate_files(worksheet_df).dropna(subset="reason"),
        f"{base_dir}/unaudited_workbooks",
    )
    results_df = audit_files(
        worksheet_df,
        lambda sheet, report_df: write_table(
            report_df, f"{base_dir}/workbook_reports/{sheet.name}"
        ),
    )
    return results_df.select("file_id", "error", "status", "error_count")


def _summarize_declared_column(header: str, expected_type: str) -> Column:
    """Build a per-file aggregate counting missing values and type mismatches in a declared column."""
    cell = get("cells", array_position("own_headers", header).cast("int") - 1)
    is_data_row = col("row_no") > HEADER_ROW
    is_missing = cell.isNull() | is_missing_token(cell.cell_text)
    matches_type = cell.cell_kind == expected_type.removeprefix("whole ")
    if expected_type == "whole number":
        matches_type &= null_as_false(cell.cell_text.try_cast("double") % 1 == 0)
    has_header = bool_or(~is_data_row & cell.isNotNull())
    return struct(
        lit(header).alias("column_name"),
        when(has_header, count_if(is_data_row & is_missing)).alias("missing_cells"),
        when(has_header, count_if(is_data_row & ~is_missing & ~matches_type)).alias(
            "wrong_type_cells"
        ),
    )


def check_headers(worksheet_df: DataFrame) -> DataFrame:
    """Return one validation result per readable file and declared header, without type coercion."""
    unique_headers = transform(
        "cells", lambda cell: when(cell.first_of_header, cell.header)
    )
    readable_df = worksheet_df.filter("problem IS NULL").withColumn(
        "own_headers", unique_headers
    )
    column_summaries = array(
        *(_summarize_declared_column(*spec) for spec in DECLARED_HEADERS.items())
    )
    status = contract_status(
        absent=col("missing_cells").isNull(),
        wrong_type=col("wrong_type_cells") > 0,
        has_missing=col("missing_cells") > 0,
    )
    return (
        readable_df.groupBy("file_id")
        .agg(column_summaries.alias("columns"))
        .select("file_id", inline("columns"))
        .select(
            "file_id",
            "column_name",
            status.alias("status"),
            "missing_cells",
            "wrong_type_cells",
        )
    )


def workbook_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each trial balance workbook's declared columns for presence, type and completeness.

    Returns six rows per readable file. Headers must match exactly. ``status`` is the first
    applicable value of ``absent``, ``wrong_type``, ``has_missing`` and ``passed``.
    """
    files_df = read_workbook_files(spark, data_dir).filter(
        col("subject") == TRIAL_BALANCE.name
    )
    return check_headers(parse_workbooks(files_df))
