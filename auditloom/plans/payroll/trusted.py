"""Build one trusted payroll row per employee and month, recording an outcome for every input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    size,
    struct,
    when,
)

from auditloom.functions.columns import case_when
from auditloom.operators.frames import union_all
from auditloom.operators.joins import enrich
from auditloom.operators.validation import validate
from auditloom.plans.payroll.audit import payroll_suite, build_payroll_units
from auditloom.plans.payroll.dates import repair_dates, build_repair_log
from auditloom.plans.payroll.fixes import (
    FIXES_TABLE,
    apply_edits,
    aggregate_fixes_per_row,
    rejected_fixes,
    init_fix_tracking_columns,
)
from auditloom.session import run_concurrently
from auditloom.sources.folders import resolve_output_folder, stage, write_table
from auditloom.sources.sheets import PAYROLL
from auditloom.sources.tables import read_sheet, read_table

_EMPLOYEE_PERIOD_KEY = ["empl_id", "pay_period"]
_MISSING_KEY_MESSAGE = "Employee or pay period is missing."


def with_superseded_by(payroll: DataFrame) -> DataFrame:
    """Add ``superseded_by``, the ID of the last-loaded row for the employee and month (null if not superseded)."""
    by_period = payroll.dropna(subset=_EMPLOYEE_PERIOD_KEY).groupBy(
        *_EMPLOYEE_PERIOD_KEY
    )
    latest = by_period.agg(
        F.max(struct("loaded_at", "row_id")).row_id.alias("latest"),
        count("*").alias("versions"),
    )
    joined = enrich(
        payroll,
        latest.filter("versions > 1"),
        _EMPLOYEE_PERIOD_KEY,
        counted_in="versions",
    )
    return joined.withColumn("superseded_by", nullif("latest", "row_id")).drop(
        "latest", "versions"
    )


def with_publish_outcome(payroll: DataFrame) -> DataFrame:
    """Validate payroll and add each row's ``outcome`` and any ``reasons`` for holding it.

    Cross-row rules are evaluated against the given rows only.
    """
    is_missing_key = isnull("empl_id") | isnull("pay_period")
    reasons = array_compact(
        array_append("failures.error", when(is_missing_key, _MISSING_KEY_MESSAGE))
    )
    validated = validate(build_payroll_units(payroll), payroll_suite()).select(
        *payroll.columns, reasons.alias("reasons")
    )
    return validated.withColumn(
        "outcome", case_when((size("reasons") > 0, "held"), otherwise="published")
    )


def build_trusted_payroll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply fixes, repair dates, deduplicate and validate payroll, then publish one row per employee and month.

    Returns one record per input row. ``outcome`` is ``deleted`` (by a fix), ``superseded`` (by a later row
    for the same month), ``held`` or ``published``. A published row is ``rescued`` if its raw version failed
    the audit. Writes ``published``, ``held``, ``invalid_fixes`` and ``unreadable_dates`` under
    ``<output_dir>/trusted_payroll``. Nothing is overwritten unless the outcome and input row counts match.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/trusted_payroll"
    payroll = read_sheet(spark, data_dir, PAYROLL)
    fixes = read_table(spark, data_dir, FIXES_TABLE)
    edits = stage(aggregate_fixes_per_row(fixes))
    corrected = stage(
        repair_dates(
            apply_edits(init_fix_tracking_columns(payroll), edits).select(
                *payroll.columns, "deleted"
            )
        )
    )
    versions = with_superseded_by(corrected.filter("NOT deleted").drop("deleted"))
    current = stage(
        with_publish_outcome(stage(versions.filter("superseded_by IS NULL"))),
        partition_by=["outcome"],
    )
    outcome_dfs = [
        current.select("row_id", "outcome", "superseded_by"),
        versions.dropna(subset="superseded_by").select(
            "row_id", lit("superseded").alias("outcome"), "superseded_by"
        ),
        corrected.filter("deleted").select("row_id", lit("deleted").alias("outcome")),
    ]
    raw_units = build_payroll_units(payroll)
    raw_failures = raw_units.filter(payroll_suite().breaks_any(raw_units)).select(
        "row_id", lit(True).alias("failed")
    )
    is_rescued = (col("outcome") == "published") & isnotnull("failed")
    outcomes = stage(
        union_all(outcome_dfs)
        .join(raw_failures, "row_id", "left")
        .withColumn("rescued", is_rescued)
        .drop("failed")
    )

    input_count, output_count = run_concurrently(spark, payroll.count, outcomes.count)
    if input_count != output_count:
        raise RuntimeError(
            f"Payroll has {input_count} rows, but {output_count} have an outcome"
        )
    published, held = (
        current.filter(col("outcome") == outcome) for outcome in ("published", "held")
    )
    invalid_fixes = rejected_fixes(fixes, edits.join(payroll, "row_id", "left_anti"))
    unparseable_dates = build_repair_log(corrected.filter("NOT deleted")).select(
        "row_id", "column_name", "raw_value"
    )
    run_concurrently(
        spark,
        lambda: write_table(
            published.select(payroll.columns), f"{folder}/published", ["pay_period"]
        ),
        lambda: write_table(held.select(*payroll.columns, "reasons"), f"{folder}/held"),
        lambda: write_table(invalid_fixes, f"{folder}/invalid_fixes"),
        lambda: write_table(unparseable_dates, f"{folder}/unreadable_dates"),
    )
    return outcomes
