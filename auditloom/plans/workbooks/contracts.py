"""Check contract coverage across workbooks, comparing every club's players with every club's events.

Per-file audits cannot run this check because players and events arrive in separate files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, struct

from auditloom.functions.columns import all_of
from auditloom.operators.joins import enrich
from auditloom.operators.verdicts import verdict
from auditloom.plans.players.contracts import (
    CONTRACT_AUDIT,
    compute_coverage_per_player,
    pair_count_aggs,
)
from auditloom.plans.workbooks.staging import get_latest_versions
from auditloom.sources.folders import stage
from auditloom.sources.sheets import PLAYERS, SPORT_EVENTS, Sheet
from auditloom.sources.tables import read_workbook_files
from auditloom.sources.workbooks import (
    to_typed_sheet,
    filter_header_rows,
    parse_workbooks,
)


def _get_current_files(worksheet_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the latest version with all required columns for each of a subject's file names."""
    has_required_columns = all_of(
        array_contains("cells.column_name", name)
        for name in CONTRACT_AUDIT.needs[sheet]
    )
    valid_df = filter_header_rows(worksheet_df).filter(
        (col("subject") == sheet.name) & has_required_columns
    )
    return get_latest_versions(valid_df).select("file_id", "file_name")


def _get_current_rows(worksheet_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return typed rows from the current files, with a composite ``row_id`` of file ID and row number."""
    files_df = _get_current_files(worksheet_df, sheet).select("file_id")
    typed_df = to_typed_sheet(
        enrich(worksheet_df, files_df, ["file_id"], "left_semi", ["row_no"]), sheet
    )
    return typed_df.select(struct("file_id", "row_no").alias("row_id"), *sheet.columns)


def audit_workbook_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the contracts in each current players workbook against all current event workbooks.

    For each file name, the current version is the latest one that is readable and has all required
    columns.
    """
    files_df = read_workbook_files(spark, data_dir).filter(
        col("subject").isin(PLAYERS.name, SPORT_EVENTS.name)
    )
    worksheet_df = stage(
        parse_workbooks(files_df, plain_numbers=True), partition_by=["subject"]
    )
    coverage_df = compute_coverage_per_player(
        _get_current_rows(worksheet_df, PLAYERS),
        _get_current_rows(worksheet_df, SPORT_EVENTS),
    )
    checked_count, failed_count = pair_count_aggs()
    counts_df = coverage_df.groupBy("player_row_id.file_id").agg(
        checked_count.alias("checked_pairs"), failed_count.alias("failed_pairs")
    )
    results_df = (
        _get_current_files(worksheet_df, PLAYERS)
        .join(counts_df, "file_id", "left")
        .fillna(0)
    )
    return results_df.withColumn("status", verdict(col("failed_pairs") > 0))
