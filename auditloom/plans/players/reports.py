"""Export the player report and rebuild it from stored failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from auditloom.operators.keys import CardinalityError, key_cardinality
from auditloom.operators.validation import (
    attach_failures,
    failure_cases,
    first_failure_per_row,
)
from auditloom.plans.players.audit import PLAYER_AUDIT, player_suite
from auditloom.sources.folders import resolve_output_folder, stage, write_table
from auditloom.sources.sheets import PLAYERS
from auditloom.sources.tables import read_sheet, write_report


def export_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the player report as CSV partitioned by rule, then read it back and return it.

    Passing rows go to the ``rule=passed`` partition. Any previous export is fully overwritten.
    """
    report = PLAYER_AUDIT.report(read_sheet(spark, data_dir, PLAYERS)).drop(
        "failure_no", "rule_no"
    )
    by_rule = report.withColumn("rule", coalesce("rule_id", lit("passed")))
    path = f"{resolve_output_folder(spark, output_dir)}/player_report_csv"
    exported = write_report(by_rule, path, "csv", partition_by=["rule"])
    return exported.select(
        "row_id",
        "rule_id",
        "error",
        "player_team",
        "player_notes_ar",
        "player_notes_en",
    )


def rebuild_report(df: DataFrame, stored_failures: DataFrame) -> DataFrame:
    """Join each row to its first stored failure and ``failure_count`` without re-evaluating any rules.

    Raises :class:`CardinalityError` if a row ID is duplicated or a failure has no matching row, for
    example when the failures were stored for a different version of the table.
    """
    first_failures = stage(first_failure_per_row(stored_failures))
    cardinality = key_cardinality(df, first_failures, "row_id", "row_id")
    if mismatch := cardinality.filter("left_rows != 1").first():
        raise CardinalityError(
            f"Row id {mismatch.key} is in the table {mismatch.left_rows} times"
        )
    return attach_failures(df, first_failures).fillna({"failure_count": 0})


def report_from_stored_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write player failures to a table, then build a one-error-per-row report from the stored failures.

    Returns one row per player, with the lowest-numbered failed rule and the total number of
    failed rules.
    """
    players = read_sheet(spark, data_dir, PLAYERS)
    path = f"{resolve_output_folder(spark, output_dir)}/player_failures"
    report = rebuild_report(
        players, write_table(failure_cases(players, player_suite()), path)
    )
    return report.select("row_id", "player_team", "rule_id", "error", "failure_count")
