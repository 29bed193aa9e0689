"""Run all six audits as one resumable job and summarize the status of their rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from auditloom.functions.dates import format_year_month, month_start
from auditloom.operators.frames import (
    create_literal_table,
    fingerprint,
    union_all,
    union_with_source,
)
from auditloom.operators.verdicts import ERROR, with_status
from auditloom.plans.audit import (
    FINISHED,
    INPUT_EXCEPTIONS,
    VERDICT_SCHEMA,
    Audit,
    AuditError,
    SheetAudit,
)
from auditloom.plans.events.audit import EVENT_AUDIT
from auditloom.plans.ledger.audit import LEDGER_AUDIT
from auditloom.plans.payments.audit import PAYMENT_AUDIT
from auditloom.plans.payroll.audit import PAYROLL_AUDIT
from auditloom.plans.players.audit import PLAYER_AUDIT
from auditloom.plans.players.contracts import CONTRACT_AUDIT
from auditloom.session import map_concurrently
from auditloom.sources import sheets
from auditloom.sources.folders import (
    is_complete,
    list_folder,
    resolve_output_folder,
    write_table,
)
from auditloom.sources.inputs import InputError, Inputs
from auditloom.sources.tables import read_sheet, read_stored_sheet

# Maps each sheet to the audit that validates it independently of other sheets.
SHEET_AUDITS = {
    sheets.SPORT_EVENTS: EVENT_AUDIT,
    sheets.PAYROLL: PAYROLL_AUDIT,
    sheets.PLAYERS: PLAYER_AUDIT,
    sheets.TRIAL_BALANCE: LEDGER_AUDIT,
    sheets.VENDOR_PAYMENTS: PAYMENT_AUDIT,
}

AUDITS = {audit.name: audit for audit in (*SHEET_AUDITS.values(), CONTRACT_AUDIT)}

_UNREADABLE = "unreadable"


def _get_audits(names: Sequence[str] | None) -> list[Audit]:
    names = list(dict.fromkeys(names or AUDITS))
    if unknown := [name for name in names if name not in AUDITS]:
        raise ValueError(f"Unknown audits {unknown}; choose among {list(AUDITS)}")
    return [AUDITS[name] for name in names]


def _require_report_folder(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but a previous report, since the whole directory is overwritten."""
    unexpected_files = [
        name
        for name in list_folder(spark, path)
        if not name.startswith(("part-", "_SUCCESS", "_temporary"))
    ]
    if unexpected_files or (
        is_complete(spark, path) and "rule_id" not in spark.read.parquet(path).columns
    ):
        raise ValueError(
            f"{path} holds something other than a report, which would be lost"
        )


def run_audits(
    spark: SparkSession,
    data_dir: str | Inputs,
    output_dir: str,
    names: Sequence[str] | None = None,
    report_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run audits concurrently, skipping those with up-to-date output, and return their verdicts.

    Once all of an audit's tables are written, a checkpoint records a fingerprint of all its input
    rows. While the fingerprint matches, the audit is marked ``reused`` and its tables are not
    rewritten, so the same call resumes an interrupted run or re-audits corrected data. An audit that
    could not be evaluated has a ``reason`` and is always retried. ``report_paths`` overrides the
    default report locations.
    """
    audits = _get_audits(names)
    read_cached = cache(partial(read_stored_sheet, spark, data_dir))
    for path in (report_paths or {}).values():
        _require_report_folder(spark, path)

    def fingerprint_sheet(sheet: sheets.Sheet) -> str:
        try:
            return f"{sheet.name}: {fingerprint(read_cached(sheet))}"
        except INPUT_EXCEPTIONS:
            return f"{sheet.name}: {_UNREADABLE}"

    required_sheets = list(
        dict.fromkeys(sheet for audit in audits for sheet in audit.needs)
    )
    fingerprints = dict(
        zip(
            required_sheets, map_concurrently(spark, fingerprint_sheet, required_sheets)
        )
    )

    def run_if_stale(audit: Audit) -> tuple:
        audit_dir = f"{output_dir}/{audit.name}"
        checkpoint_path = f"{audit_dir}/{FINISHED}"
        report_path = (report_paths or {}).get(audit.name, f"{audit_dir}/report")
        run_metadata = {
            "inputs": ", ".join(fingerprints[sheet] for sheet in audit.needs),
            "report_path": report_path,
        }
        if (
            _UNREADABLE not in run_metadata["inputs"]
            and is_complete(spark, checkpoint_path)
            and is_complete(spark, report_path)
        ):
            for *verdict, prev_inputs, prev_report_path in (
                spark.read.parquet(checkpoint_path)
                .filter(col("status") != ERROR)
                .take(1)
            ):
                if [prev_inputs, prev_report_path] == list(run_metadata.values()):
                    return *verdict, True
        try:
            verdict = audit.run_on(spark, read_cached, audit_dir, report_path).verdict
        except AuditError as error:
            verdict = error.verdict
        write_table(
            verdict.withColumns(
                {name: lit(value) for name, value in run_metadata.items()}
            ),
            checkpoint_path,
        )
        return *verdict.first(), False

    return create_literal_table(
        spark,
        map_concurrently(spark, run_if_stale, audits),
        f"{VERDICT_SCHEMA}, reused boolean",
    )


def audit_all_subjects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Run all audits, or the named ones, reusing results in ``output_dir`` if the input is unchanged."""
    return run_audits(
        spark, data_dir, resolve_output_folder(spark, output_dir), names
    ).drop("reason", "reused")


def suite_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and failure count of every rule in every audit, including passing rules.

    A rule whose table or column is missing gets status ``error`` and does not block other rules.
    """

    def get_rule_status(audit: Audit) -> DataFrame:
        try:
            return audit.rule_status(*audit.read(spark, data_dir))
        except (InputError, AnalysisException):
            unevaluated_rules = (
                (rule.rule_id, None, None) for rule in audit.status_suite().all_rules
            )
            schema = "rule_id string, checked_units bigint, failed_units bigint"
            return with_status(create_literal_table(spark, unevaluated_rules, schema))

    return union_all(map_concurrently(spark, get_rule_status, AUDITS.values()))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates by sheet and load month, with subtotals for each and a grand total.

    A unit is a row or a deduplicated payment, and fails if it has any error. Total rows use
    ``all`` as their subject or month.
    """

    def count_by_month(sheet: sheets.Sheet, audit: SheetAudit) -> DataFrame:
        units = audit.units(read_sheet(spark, data_dir, sheet))
        return units.groupBy(month_start("loaded_at").alias("month")).agg(
            count("*").alias("checked"),
            count_if(audit.suite().breaks_any(units)).alias("failed"),
        )

    monthly_counts = union_with_source(
        {s.name: count_by_month(s, audit) for s, audit in SHEET_AUDITS.items()},
        "subject",
    )
    totals = monthly_counts.cube("subject", "month").agg(
        F.sum("checked").alias("checked_units"), F.sum("failed").alias("failed_units")
    )
    return totals.filter("checked_units > 0").select(
        coalesce("subject", lit("all")).alias("subject"),
        coalesce(format_year_month("month"), lit("all")).alias("load_month"),
        "checked_units",
        "failed_units",
        expr("(checked_units - failed_units) / checked_units").alias("pass_rate"),
    )
