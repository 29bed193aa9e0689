"""Quarantine invalid payroll rows so they do not reach downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from auditloom.functions.columns import case_when
from auditloom.operators.validation import validate
from auditloom.plans.payroll.audit import payroll_suite, build_payroll_units, row_suite
from auditloom.session import run_concurrently
from auditloom.sources.folders import resolve_output_folder, write_table
from auditloom.sources.sheets import PAYROLL
from auditloom.sources.tables import read_sheet


def route_rows(payroll: DataFrame) -> DataFrame:
    """Validate payroll and add ``failed_rules``, ``errors`` and ``destination`` columns."""
    destination = case_when(
        (row_suite().is_blank(payroll), "dropped"),
        (size("failures") > 0, "quarantine"),
        otherwise="clean",
    )
    return validate(build_payroll_units(payroll), payroll_suite()).select(
        *payroll.columns,
        col("failures.rule_id").alias("failed_rules"),
        col("failures.error").alias("errors"),
        destination.alias("destination"),
    )


def quarantine_payroll_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split payroll into clean rows and quarantined rows annotated with their failures.

    A single write to ``<output_dir>/routed_payroll`` produces the ``destination=clean`` and
    ``destination=quarantine`` partitions, so both always come from the same run. Blank rows go to
    ``destination=dropped``.
    """
    payroll = read_sheet(spark, data_dir, PAYROLL)
    path = f"{resolve_output_folder(spark, output_dir)}/routed_payroll"
    routed = write_table(route_rows(payroll), path, partition_by=["destination"])
    input_count, output_count = run_concurrently(spark, payroll.count, routed.count)
    if input_count != output_count:
        raise RuntimeError(
            f"Payroll has {input_count} rows, but {output_count} are clean, quarantined or dropped"
        )
    return routed.select("row_id", "destination", "failed_rules")
