"""Audit all files for a subject as one table, tracking the source file and line of every row.

A row's source location is used as its ``row_id``. This lets the audits run unchanged, validates employee
accounts and payment lines across files, and avoids joining failures back to their source.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from auditloom.operators.frames import union_all, union_with_source
from auditloom.operators.joins import enrich
from auditloom.plans.ledger.exports import EXPORT_FIELDS, EXPORTS_TABLE, parse_exports
from auditloom.plans.overview.audits import SHEET_AUDITS
from auditloom.plans.workbooks.audit import validate_files
from auditloom.plans.workbooks.staging import get_latest_versions
from auditloom.session import map_concurrently, run_concurrently
from auditloom.sources.csv_files import read_csv_files
from auditloom.sources.csv_lines import LOADED
from auditloom.sources.folders import resolve_output_folder, stage, write_table
from auditloom.sources.inputs import find_table
from auditloom.sources.sheets import TRIAL_BALANCE, Sheet
from auditloom.sources.tables import read_table, read_workbook_files
from auditloom.sources.workbooks import (
    to_typed_sheet,
    filter_data_rows,
    filter_header_rows,
    parse_workbooks,
    read_workbook_folder,
)

# Line number of the first data row after the header.
_FIRST_LINE = 2


class Submissions(NamedTuple):
    """Valid rows from a set of files, keyed by subject, plus the rejected files and lines."""

    rows: dict[Sheet, DataFrame]
    left_out: DataFrame


def _place(source: str, line_no: Column) -> Column:
    return struct(
        lit(source).alias("source"),
        "file_id",
        line_no.cast("bigint").alias("line_no"),
        "file_name",
    )


def _submissions_from_worksheets(
    source: str, rows: DataFrame, files: DataFrame
) -> Submissions:
    """Split worksheet ``rows`` into valid and rejected. ``files`` has one row per file, with any rejection ``reason``."""
    invalid_files = stage(files.dropna(subset="reason"))
    valid_file_rows = enrich(
        rows, invalid_files.select("file_id"), ["file_id"], "left_anti", ["row_no"]
    )
    row_id = _place(source, col("row_no") + _FIRST_LINE).alias("row_id")
    rejected_files = invalid_files.select(
        _place(source, lit(None)).alias("row_id"), "reason"
    )
    rejected_lines = (
        filter_data_rows(valid_file_rows)
        .dropna(subset="problem")
        .select(row_id, col("problem").alias("reason"))
    )
    valid_rows = valid_file_rows.filter("problem IS NULL")
    typed_sheets = {
        sheet: to_typed_sheet(valid_rows, sheet).select(row_id, *sheet.columns)
        for sheet in SHEET_AUDITS
    }
    return Submissions(typed_sheets, union_all([rejected_files, rejected_lines]))


def load_workbook_submissions(files: DataFrame) -> Submissions:
    """Load the latest readable version of each file name, rejecting files that cannot be audited."""
    rows = stage(parse_workbooks(files, plain_numbers=True))
    latest = get_latest_versions(
        filter_header_rows(rows).filter("problem IS NULL")
    ).select("file_id", "versions")
    reason = coalesce("reason", when(isnull("versions"), "replaced by a later version"))
    validated_files = (
        validate_files(rows)
        .join(latest, "file_id", "left")
        .withColumn("reason", reason)
    )
    return _submissions_from_worksheets("xlsx", rows, validated_files)


def _load_export_submissions(spark: SparkSession, data_dir: str) -> Submissions:
    parsed = parse_exports(read_table(spark, data_dir, EXPORTS_TABLE))
    lines = stage(parsed.drop("line_text")).withColumn(
        "file_name", lit(None).cast("string")
    )
    row_id = _place("csv", col("line_no")).alias("row_id")
    is_loaded = col("status") == LOADED
    rejected = lines.filter(~is_loaded).select(row_id, col("status").alias("reason"))
    return Submissions(
        {TRIAL_BALANCE: lines.filter(is_loaded).select(row_id, *EXPORT_FIELDS)},
        rejected,
    )


def _load_submissions(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] | None
) -> list[Submissions]:
    if paths:
        workbooks = union_all(
            read_workbook_folder(spark, path, subject)
            for subject, path in paths.items()
        )
        lines = stage(
            union_all(
                read_csv_files(spark, path, subject) for subject, path in paths.items()
            )
        )
        return [
            load_workbook_submissions(workbooks),
            _submissions_from_worksheets("csv", lines, validate_files(lines)),
        ]
    exports = (
        [_load_export_submissions(spark, data_dir)]
        if find_table(spark, data_dir, EXPORTS_TABLE)
        else []
    )
    return [load_workbook_submissions(read_workbook_files(spark, data_dir)), *exports]


def trace_failures_to_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Audit each subject's workbooks and CSV files together, and return the file and line of every failure.

    Reads the xlsx and CSV files at the per-subject ``paths`` if given, otherwise the ``workbooks`` and
    ``ledger_exports`` tables. ``line_no`` matches the line number shown in a spreadsheet or editor.
    Writes one report per subject, ``left_out`` and ``error_counts`` under ``<output_dir>/traced``.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/traced"
    submissions = _load_submissions(spark, data_dir, paths)

    def write_report(sheet: Sheet) -> DataFrame:
        rows = union_all(
            submission.rows[sheet]
            for submission in submissions
            if sheet in submission.rows
        )
        findings = SHEET_AUDITS[sheet].findings(stage(rows))
        return write_table(
            findings.select("row_id.*", "*").drop("row_id"), f"{folder}/{sheet.name}"
        )

    reports = dict(
        zip(SHEET_AUDITS, map_concurrently(spark, write_report, SHEET_AUDITS))
    )
    counts = {
        sheet.name: SHEET_AUDITS[sheet].error_counts(report)
        for sheet, report in reports.items()
    }
    rejected = union_all(submission.left_out for submission in submissions).select(
        "row_id.*", "reason"
    )
    run_concurrently(
        spark,
        lambda: write_table(
            union_with_source(counts, "subject"), f"{folder}/error_counts"
        ),
        lambda: write_table(rejected, f"{folder}/left_out"),
    )
    failures = union_with_source(
        {sheet.name: report for sheet, report in reports.items()}, "subject"
    ).dropna(subset="error")
    return failures.select(
        "source", "file_id", "line_no", "rule_id", "subject", "file_name", "error"
    )
