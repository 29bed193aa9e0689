"""Payroll audit with nine row-level rules and one employee-level rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from auditloom.functions.columns import case_when, row_sum
from auditloom.operators.checks import (
    ISO_DATE_PATTERN,
    at_most,
    matches_format,
    not_null,
    reconciles,
)
from auditloom.operators.frames import project
from auditloom.operators.joins import enrich, null_safe_join
from auditloom.operators.keys import (
    KEY_ROW_COUNT_COLUMN,
    conflicting_keys,
    count_distinct_per_key,
)
from auditloom.operators.rules import Rule, Suite
from auditloom.operators.summaries import count_errors, with_chart_labels
from auditloom.operators.verdicts import rule_status
from auditloom.plans.audit import SheetAudit
from auditloom.session import built_once
from auditloom.sources.folders import stage
from auditloom.sources.sheets import (
    CONTACT_COLUMNS,
    PAYROLL,
    PAYROLL_DATE_COLUMNS,
    SALARY_COMPONENTS,
)
from auditloom.sources.tables import LINEAGE_COLUMNS, read_sheet

ACCOUNT_RULE = "HR10"

_CHECKED_COLUMNS = ("gross_salary", *CONTACT_COLUMNS, *PAYROLL_DATE_COLUMNS)


@built_once
def row_suite() -> Suite:
    """Return the row-level payroll rules, each with its message and chart label."""
    rules = [
        Rule(
            "HR1",
            "Calculated gross salary does not match with system gross salary.",
            reconciles(SALARY_COMPONENTS, "gross_salary"),
            "Calculated vs System Gross Salary Mismatch",
        ),
        Rule(
            "HR2",
            "Emirates ID cannot be empty.",
            not_null("emirates_id"),
            "Empty Emirates ID",
        ),
        Rule(
            "HR3",
            "Phone number should not be empty.",
            not_null("phone_number"),
            "Empty Phone Number",
        ),
        Rule(
            "HR4",
            "Email address should not be empty.",
            not_null("email_address"),
            "Empty Email Address",
        ),
        Rule(
            "HR5",
            "Bank name should not be empty.",
            not_null("bank_bankname"),
            "Empty Bank Name",
        ),
        Rule("HR6", "IBAN should not be empty.", not_null("iban"), "Empty IBAN"),
        Rule(
            "HR7",
            "Date of birth not in YYYY-MM-DD format.",
            matches_format("date_of_birith", ISO_DATE_PATTERN),
            "Date Format Incorrect - DOB",
        ),
        Rule(
            "HR8",
            "Joining date not in YYYY-MM-DD format.",
            matches_format("joining_date", ISO_DATE_PATTERN),
            "Date Format Incorrect - Joining Date",
        ),
        Rule(
            "HR9",
            "Emirates ID expiry date not in YYYY-MM-DD format.",
            matches_format("national_expiry_date", ISO_DATE_PATTERN),
            "Date Format Incorrect - EID Expiry",
        ),
    ]
    return Suite("payroll", rules, blank_columns=PAYROLL.columns)


@built_once
def employee_suite() -> Suite:
    """Return the employee-level suite, which checks that ``iban_count`` is at most one."""
    message = "One employee cannot have more than one account."
    return Suite("employees", [Rule(ACCOUNT_RULE, message, at_most("iban_count", 1))])


@built_once
def payroll_suite() -> Suite:
    """Combine the row and employee suites to validate the output of :func:`build_payroll_units`."""
    return row_suite().recorded_in("broken_bits").plus(*employee_suite().rules)


def count_accounts_per_employee(
    payroll: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    return count_distinct_per_key(payroll, "empl_id", "iban", within)


def build_payroll_units(payroll: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the ``broken_bits`` failure bitmask, and ``iban_count`` for employees with multiple accounts.

    Row-level rules are evaluated before the join, so jobs that only need the results can prune the
    thirty source columns first.
    """
    evaluated = payroll.withColumn("broken_bits", row_suite().broken_bits(payroll))
    conflicts = conflicting_keys(payroll, "empl_id", "iban", within)
    return enrich(
        evaluated, conflicts, [*within, "empl_id"], counted_in=KEY_ROW_COUNT_COLUMN
    ).drop(KEY_ROW_COUNT_COLUMN)


class PayrollAudit(SheetAudit):
    """Report all errors for each payroll row. The account rule flags all of an employee's rows."""

    name = "audit_payroll"
    needs = {PAYROLL: ("empl_id", *SALARY_COMPONENTS, *_CHECKED_COLUMNS)}

    def suite(self) -> Suite:
        return payroll_suite()

    def units(self, payroll: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        return build_payroll_units(payroll, within)

    def findings(self, payroll: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        return super().findings(payroll, within=within).drop("broken_bits")

    def report(self, payroll: DataFrame) -> DataFrame:
        with_gross_salary = payroll.withColumn(
            "calculated_gross_salary", row_sum(SALARY_COMPONENTS)
        )
        employee_columns = (
            "row_id",
            *LINEAGE_COLUMNS,
            "empl_id",
            "company_description",
            "calculated_gross_salary",
        )
        failure_columns = ("failure_no", "rule_no", "rule_id", "error")
        output_columns = [
            name
            for name in (*employee_columns, *_CHECKED_COLUMNS)
            if name in with_gross_salary.columns
        ]
        return project(
            self.findings(with_gross_salary), [*output_columns, *failure_columns]
        )

    def error_counts(
        self, report: DataFrame, by: Sequence[str] = (), sums: Sequence[str] = ()
    ) -> DataFrame:
        """Count rows per error message, or distinct employees for the account rule."""
        employee_key = when(col("rule_id") == ACCOUNT_RULE, col("empl_id")).alias(
            "employee"
        )
        sum_exprs = [F.sum(name).alias(name) for name in sums]
        partial_counts = report.groupBy(*by, "error", employee_key).agg(
            count("error").alias("count"), *sum_exprs
        )
        filtered_counts = (
            partial_counts if sums else partial_counts.dropna(subset="error")
        )
        count_expr = when(col("employee").isNull(), col("count")).otherwise(1)
        return filtered_counts.groupBy(*by, "error").agg(
            F.sum(count_expr).alias("error_count"), *sum_exprs
        )

    def summary(self, payroll: DataFrame) -> DataFrame:
        employee_errors = count_errors(
            count_accounts_per_employee(payroll), employee_suite()
        )
        return count_errors(payroll, row_suite()).unionByName(employee_errors)

    def rule_status(self, payroll: DataFrame) -> DataFrame:
        has_account_columns = {"empl_id", "iban"} <= set(payroll.columns)
        account_counts = (
            count_accounts_per_employee(payroll)
            if has_account_columns
            else payroll.limit(0)
        )
        statuses = rule_status(payroll, row_suite())
        return statuses.unionByName(rule_status(account_counts, employee_suite()))


PAYROLL_AUDIT = PayrollAudit()


def audit_payroll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit salaries, required fields, date formats and bank accounts, and write the report.

    Returns one row per input row and violated rule; passing rows appear once, with null error fields.
    """
    report = PAYROLL_AUDIT.run(spark, data_dir, output_dir).report
    return report.select(
        "row_id", "rule_id", "empl_id", "calculated_gross_salary", "error"
    )


def payroll_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payroll failures per rule and add short chart labels.

    Returns one row per violated rule. The account rule counts employees; all other rules count rows.
    """
    suite = payroll_suite()
    counts = PAYROLL_AUDIT.summary(read_sheet(spark, data_dir, PAYROLL))
    rule_no = array_position(lit([rule.message for rule in suite.rules]), col("error"))
    rule_id = suite.rule_id_of(rule_no.cast("int")).alias("rule_id")
    return with_chart_labels(counts, suite.labels).select(
        rule_id, "error", "label", "error_count"
    )


def run_gated_audit_by_company(payroll: DataFrame) -> DataFrame:
    """Audit each company separately, checking accounts only if all its rows pass the row-level rules."""
    company_key = ["company_description"]
    row_results = stage(
        payroll.groupBy(*company_key).agg(
            count("*").alias("row_count"),
            count_if(row_suite().breaks_any(payroll)).alias("failed_rows"),
        )
    )
    all_rows_passed = col("failed_rows") == 0
    eligible_rows = enrich(
        payroll,
        row_results.filter(all_rows_passed).select(*company_key),
        company_key,
        "left_semi",
    )
    account_counts = count_accounts_per_employee(eligible_rows, within=company_key)
    account_results = account_counts.groupBy(*company_key).agg(
        count_if(employee_suite().breaks_any(account_counts)).alias("failed_employees")
    )
    failed_employees = when(all_rows_passed, zeroifnull("failed_employees"))
    outcome = case_when(
        (~all_rows_passed, "rows_failed"),
        (failed_employees > 0, "accounts_failed"),
        otherwise="passed",
    )
    joined = null_safe_join(row_results, account_results, company_key, "left")
    return joined.withColumns(
        {"failed_employees": failed_employees, "outcome": outcome}
    )


def gated_payroll_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the row suite per company, then the employee suite for companies that pass.

    Returns one row per company; rows with a null company form their own group. ``failed_employees``
    is null if the employee suite was skipped. ``outcome`` is ``rows_failed``, ``accounts_failed`` or
    ``passed``.
    """
    return run_gated_audit_by_company(read_sheet(spark, data_dir, PAYROLL))
