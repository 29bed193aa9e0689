"""Alternative views of audit findings that complement the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditloom.operators import checks
from auditloom.operators.frames import replace_missing_with_null
from auditloom.operators.ordering import sort_failures
from auditloom.operators.rules import (
    Suite,
    TableRule,
    custom_row_rule,
    custom_table_rule,
)
from auditloom.operators.validation import (
    annotate_all,
    annotate_first,
    failure_cases,
    first_failure_per_row,
    run_suites,
    validate,
)
from auditloom.operators.verdicts import check_contract, validate_groups, rule_status
from auditloom.plans.events.audit import event_suite
from auditloom.plans.ledger.audit import COLUMN_CONTRACT, ledger_suite
from auditloom.plans.payments.audit import PAYMENT_AUDIT, payment_suite
from auditloom.plans.payroll.audit import (
    count_accounts_per_employee,
    employee_suite,
    row_suite,
)
from auditloom.plans.players.audit import player_suite
from auditloom.sources.folders import resolve_output_folder
from auditloom.sources.sheets import (
    PAYROLL,
    PLAYERS,
    SPORT_EVENTS,
    TRIAL_BALANCE,
    VENDOR_PAYMENTS,
)
from auditloom.sources.tables import read_sheet, read_stored_sheet, write_report


def ledger_column_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored trial balance has its declared columns, with correct types and no nulls."""
    ledger_df = replace_missing_with_null(
        read_stored_sheet(spark, data_dir, TRIAL_BALANCE)
    )
    return check_contract(ledger_df, COLUMN_CONTRACT)


def complete_payment_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which invoice line columns are fully populated and therefore safe to use as join keys."""
    invoice_lines_df = read_sheet(spark, data_dir, VENDOR_PAYMENTS)
    rules = [
        TableRule(name, f"{name} has gaps", checks.column_complete(name))
        for name in invoice_lines_df.columns
    ]
    statuses_df = rule_status(invoice_lines_df, Suite("complete", [], rules))
    return statuses_df.selectExpr("rule_id AS column_name", "status")


def errors_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event with its failure count and concatenated error messages."""
    return validate(
        read_sheet(spark, data_dir, SPORT_EVENTS), event_suite()
    ).selectExpr(
        "row_id",
        "size(failures) AS failure_count",
        "array_join(failures.error, '; ') AS errors",
    )


def all_payment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failures for each payment, including those omitted from the standard report."""
    return failure_cases(PAYMENT_AUDIT.read_units(spark, data_dir), payment_suite())


def payroll_suite_failures(
    spark: SparkSession, data_dir: str, stop_on_failure: bool = False
) -> DataFrame:
    """Return row-level then employee-level failures, optionally stopping at the first failing suite."""
    payroll_df = read_sheet(spark, data_dir, PAYROLL)
    steps = [
        (payroll_df, row_suite()),
        (count_accounts_per_employee(payroll_df), employee_suite()),
    ]
    return run_suites(steps, ["row_id", "empl_id"], stop_on_failure)


def ledger_with_all_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger report with all errors for each row, so they can be corrected together."""
    report_df = annotate_all(read_sheet(spark, data_dir, TRIAL_BALANCE), ledger_suite())
    return report_df.select("row_id", "company_code", "gl_account", "rule_id", "error")


def events_with_first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per event, annotated with its first error, if any."""
    report_df = annotate_first(read_sheet(spark, data_dir, SPORT_EVENTS), event_suite())
    return report_df.select("row_id", "event_name", "rule_id", "error")


def player_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number player failures in row and rule order so they can be assigned for review in ranges."""
    players_df = read_sheet(spark, data_dir, PLAYERS)
    return sort_failures(failure_cases(players_df, player_suite()), like=players_df)


def first_payroll_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first violated row-level rule and the failure count for each failing payroll row."""
    return first_failure_per_row(
        failure_cases(read_sheet(spark, data_dir, PAYROLL), row_suite())
    )


def ledger_report_by_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Write the ledger report partitioned by fiscal period and return the written data."""
    report_df = annotate_first(
        read_sheet(spark, data_dir, TRIAL_BALANCE), ledger_suite()
    )
    path = f"{resolve_output_folder(spark, output_dir)}/ledger_report"
    return write_report(report_df.drop("rule_no"), path, file_format, ["fiscal_period"])


def lines_with_wrong_year(
    spark: SparkSession,
    data_dir: str,
    violation: str = "payment_year != year(payment_date)",
    message: str = "Payment year is not the year of the payment date.",
) -> DataFrame:
    """Return invoice lines that violate a custom rule defined as a SQL expression."""
    suite = Suite("custom", [custom_row_rule("YEAR", violation, message)])
    invoice_lines_df = read_sheet(spark, data_dir, VENDOR_PAYMENTS)
    return failure_cases(
        invoice_lines_df, suite, ["row_id", "payment_year", "payment_date"]
    ).drop("rule_no")


def pay_runs_with_repeated_staff(
    spark: SparkSession,
    data_dir: str,
    violation: str = "count(empl_id) > count(DISTINCT empl_id)",
    message: str = "An employee is paid twice in the month.",
) -> DataFrame:
    """Validate each company's monthly pay run against a rule defined as a SQL aggregate expression."""
    rule = custom_table_rule("ONCE", violation, message)
    payroll_df = read_sheet(spark, data_dir, PAYROLL)
    return validate_groups(payroll_df, ["company_description", "pay_period"], rule)
