"""Apply manual corrections to payroll.

Fixes are delivered at least once and may be out of order, so each corrected cell tracks the fix
that set it, and a deleted row leaves a tombstone with its ID. The merge takes the latest fix per
cell (last write wins) and is idempotent: an older fix never overwrites a newer one, and replaying
a fix has no effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    shiftleft,
    struct,
    when,
    zeroifnull,
)

from auditloom.functions.cells import null_if_missing
from auditloom.functions.columns import case_when, null_as_false, row_sum
from auditloom.operators.joins import enrich
from auditloom.plans.payroll.audit import (
    employee_suite,
    payroll_suite,
    build_payroll_units,
    row_suite,
)
from auditloom.sources.batches import KeyedTable
from auditloom.sources.folders import resolve_output_folder, stage
from auditloom.sources.intake import IngestionCheckpoint
from auditloom.sources.sheets import CONTACT_COLUMNS, PAYROLL
from auditloom.sources.tables import (
    get_incremental_sheet_source,
    get_incremental_table_source,
    read_sheet,
    read_table,
)

FIXES_TABLE = "payroll_fixes"

_FIX_SCHEMA = "struct<fixed_at: timestamp_ntz, fix_id: bigint, new_value: string>"


def _invalid_fix_reason() -> Column:
    """Return the reason a fix is malformed, or null if it is valid."""
    return case_when(
        (col("fix_kind") == "delete", None),
        (~col("fix_kind").eqNullSafe("set"), "unknown_kind"),
        (~null_as_false(col("target_column").isin(*CONTACT_COLUMNS)), "unknown_column"),
    )


def aggregate_fixes_per_row(fixes: DataFrame) -> DataFrame:
    """Aggregate valid fixes by ``row_id`` into a ``deletes`` flag and the latest fix per column."""
    is_set = col("fix_kind") == "set"
    fix = struct("fixed_at", "fix_id", null_if_missing("new_value")).cast(_FIX_SCHEMA)
    latest_fixes = [
        F.max(when(is_set & (col("target_column") == name), fix)).alias(f"{name}_edit")
        for name in CONTACT_COLUMNS
    ]
    valid_fixes = fixes.filter(_invalid_fix_reason().isNull())
    return valid_fixes.groupBy("row_id").agg(
        bool_or(~is_set).alias("deletes"), *latest_fixes
    )


def init_fix_tracking_columns(payroll: DataFrame) -> DataFrame:
    """Add null fix-tracking columns and a ``deleted`` flag set to false."""
    null_fix = lit(None).cast(_FIX_SCHEMA)
    tracking_columns = {f"{name}_fix": null_fix for name in CONTACT_COLUMNS}
    return payroll.withColumns({**tracking_columns, "deleted": lit(False)})


def apply_edits(payroll: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge the output of :func:`aggregate_fixes_per_row` into payroll.

    ``payroll`` must have the columns added by :func:`init_fix_tracking_columns`.
    """
    updates = {"deleted": col("deleted") | null_as_false(col("deletes"))}
    for name in CONTACT_COLUMNS:
        latest_fix = greatest(f"{name}_fix", f"{name}_edit")
        updates[f"{name}_fix"] = latest_fix
        updates[name] = when(latest_fix.isNull(), col(name)).otherwise(
            latest_fix.new_value
        )
    return (
        payroll.join(edits, "row_id", "left")
        .withColumns(updates)
        .select(*payroll.columns)
    )


def _redact_deleted_rows(df: DataFrame) -> DataFrame:
    """Null out the data columns of deleted rows so that no personal data is stored."""
    columns_to_redact = [
        name for name in df.columns if name not in ("row_id", "deleted")
    ]
    return df.withColumns(
        {name: when(~col("deleted"), col(name)) for name in columns_to_redact}
    )


class CorrectedPayroll:
    """A persisted copy of payroll with corrections applied, plus a table of rejected fixes.

    A fix that arrives before its target row stays in the rejected table and is applied when the
    row is ingested.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.intake = IngestionCheckpoint(spark, f"{folder}/fixed_payroll_intake")
        self.rows = KeyedTable(
            spark, f"{folder}/fixed_payroll", ["row_id"], sorted_by="row_id"
        )
        self.rejected = KeyedTable(spark, f"{folder}/rejected_fixes", ["fix_id"])

    def add_rows(self, batch_name: str, payroll: DataFrame) -> DataFrame:
        """Upsert new payroll rows with any pending fixes applied, and return them as stored."""
        new_rows = init_fix_tracking_columns(payroll)
        if self.rejected.batches(before=batch_name):
            unmatched_fixes = self.rejected.read(before=batch_name).filter(
                col("reason") == "unknown_row"
            )
            pending_fixes = stage(
                unmatched_fixes.join(payroll, "row_id", "left_semi").select(
                    unmatched_fixes.columns
                )
            )
            self.rejected.upsert(
                batch_name, pending_fixes.limit(0), remove=pending_fixes
            )
            new_rows = _redact_deleted_rows(
                apply_edits(new_rows, aggregate_fixes_per_row(pending_fixes))
            )
        self.rows.upsert(batch_name, new_rows)
        return new_rows

    def merge(self, batch_name: str, fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply a batch of fixes and return the affected rows before and after the update."""
        batch_name = f"fixes-{batch_name}"
        edits = stage(aggregate_fixes_per_row(fixes))
        before = stage(self.rows.lookup(edits.select("row_id"), before=batch_name))
        after = _redact_deleted_rows(apply_edits(before, edits))
        # Write rejected fixes first so that a row ingested between an interruption and the retry still gets its fixes.
        self.rejected.upsert(
            batch_name, rejected_fixes(fixes, edits.join(before, "row_id", "left_anti"))
        )
        self.rows.upsert(batch_name, after)
        return before, after

    def read(self) -> DataFrame:
        """Return the non-deleted rows with ``cells_set``, the number of cells set by a fix."""
        tracking_columns = [f"{name}_fix" for name in CONTACT_COLUMNS]
        cells_set = row_sum(
            col(name).isNotNull().cast("bigint") for name in tracking_columns
        )
        active_rows = self.rows.read().filter(~col("deleted"))
        return active_rows.withColumn("cells_set", cells_set).drop(
            *tracking_columns, "deleted"
        )


def rejected_fixes(fixes: DataFrame, unmatched_edits: DataFrame) -> DataFrame:
    """Return fixes that are malformed or whose ``row_id`` is in ``unmatched_edits``, with a ``reason``."""
    unmatched_ids = unmatched_edits.select("row_id", lit("unknown_row").alias("reason"))
    joined = enrich(fixes.distinct(), unmatched_ids, ["row_id"], spread_by=["fix_id"])
    return joined.withColumn(
        "reason", coalesce(_invalid_fix_reason(), "reason")
    ).dropna(subset="reason")


def apply_payroll_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrections into a persisted copy of payroll and store rejected fixes separately.

    Rerun with the same ``output_dir`` to process new payroll rows and fixes incrementally.
    """
    folder = resolve_output_folder(spark, output_dir)
    corrected_payroll = CorrectedPayroll(spark, folder)
    corrected_payroll.intake.take_in(
        get_incremental_sheet_source(spark, data_dir, PAYROLL),
        corrected_payroll.add_rows,
    )
    fixes = get_incremental_table_source(spark, data_dir, FIXES_TABLE, "fix_id")
    IngestionCheckpoint(spark, f"{folder}/fixes_intake").take_in(
        fixes, corrected_payroll.merge
    )
    return corrected_payroll.read().select("row_id", *CONTACT_COLUMNS, "cells_set")


def compare_audits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the failures in two versions of payroll and classify the outcome of each."""
    suite = payroll_suite()

    def compute_failure_bitmask(payroll: DataFrame, output_column: str) -> DataFrame:
        units = build_payroll_units(payroll)
        employee_bits = shiftleft(
            employee_suite().broken_bits(units), len(row_suite().rules)
        )
        return units.select(
            "row_id", employee_bits.bitwiseOR(col("broken_bits")).alias(output_column)
        )

    joined = compute_failure_bitmask(before, "was").join(
        compute_failure_bitmask(after, "now"), "row_id", "full"
    )
    bitmasks = joined.withColumn("ever", zeroifnull("was").bitwiseOR(zeroifnull("now")))
    failures = bitmasks.filter("ever != 0").withColumn(
        "rule_no", explode(suite.numbers_in("ever"))
    )
    failed_before, failed_after = (
        bit_get(name, col("rule_no") - 1) == 1 for name in ("was", "now")
    )
    outcome = case_when(
        (col("now").isNull(), "row_deleted"),
        (~failed_after, "resolved"),
        (failed_before, "persisting"),
        otherwise="introduced",
    )
    return failures.select(
        "row_id", suite.names["rule_id"].alias("rule_id"), outcome.alias("outcome")
    )


def compare_audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payroll audit failures before and after applying corrections.

    Returns one record per row and rule that failed in either run. ``outcome`` is ``persisting``,
    ``introduced``, ``resolved`` or ``row_deleted``. Correcting a bank account can change the outcome
    of the employee's other rows.
    """
    payroll = read_sheet(spark, data_dir, PAYROLL)
    edits = stage(aggregate_fixes_per_row(read_table(spark, data_dir, FIXES_TABLE)))
    return compare_audits(
        payroll,
        apply_edits(init_fix_tracking_columns(payroll), edits).filter(~col("deleted")),
    )
