"""Trial balance audit: validates the schema, company codes, and debit/credit balances by account type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from auditloom.operators.checks import (
    at_least,
    column_complete,
    equals_value,
    forbid_when,
)
from auditloom.operators.frames import replace_missing_with_null, union_all
from auditloom.operators.ordering import number_rows, sort_failures
from auditloom.operators.rules import Rule, Suite, TableRule
from auditloom.operators.summaries import rank_by_count
from auditloom.operators.validation import failure_cases
from auditloom.operators.verdicts import (
    check_contract,
    build_not_nullable_rules,
    rule_status,
)
from auditloom.plans.audit import SheetAudit
from auditloom.session import built_once
from auditloom.sources.sheets import TRIAL_BALANCE
from auditloom.sources.tables import clean_sheet, read_sheet

CONTROL_ACCOUNTS = "Other System/Control Accounts"
ACCOUNT_TYPES = ("Asset", "Liability", "Revenue", "Expense", "Equity", CONTROL_ACCOUNTS)

LOWEST_COMPANY_CODE = 1010

# Required trial balance columns and their data types. All are non-nullable.
COLUMN_CONTRACT = {
    "company_code": "bigint",
    "account_type": "string",
    "starting_balance": "bigint",
    "debit_balance": "double",
    "credit_balance": "double",
    "ending_balance": "double",
}


@built_once
def bookkeeping_suite() -> Suite:
    """Build the suite of bookkeeping rules. Debits are positive and credits are negative."""
    has_debit = col("debit_balance") > 0
    has_credit = col("credit_balance") < 0
    ending_balance = col("ending_balance")

    def forbid_balance(account_type: str, condition: Column) -> Column:
        return forbid_when(col("account_type") == account_type, condition)

    control_account_message = (
        "Other system/ control accounts should not have a balance."
    )
    rules = [
        Rule(
            "FI1",
            "Company code cannot be less than 1010",
            at_least("company_code", LOWEST_COMPANY_CODE),
        ),
        Rule(
            "FI3",
            "Starting balance cannot be less than or greater than 0.",
            equals_value("starting_balance", 0),
        ),
        Rule(
            "FI5",
            "Asset accounts cannot have credit side balances.",
            forbid_balance("Asset", has_credit),
        ),
        Rule(
            "FI6",
            "Liability accounts cannot have debit side balances.",
            forbid_balance("Liability", has_debit),
        ),
        Rule(
            "FI7",
            "Revenue accounts cannot have debit side balances.",
            forbid_balance("Revenue", has_debit),
        ),
        Rule(
            "FI8",
            "Expense accounts cannot have credit side balances.",
            forbid_balance("Expense", has_credit),
        ),
        Rule(
            "FI9",
            "Equity accounts cannot have debit side balances.",
            forbid_balance("Equity", has_debit),
        ),
        Rule(
            "FI10",
            control_account_message,
            forbid_balance(CONTROL_ACCOUNTS, ending_balance > 0),
        ),
        Rule(
            "FI11",
            control_account_message,
            forbid_balance(CONTROL_ACCOUNTS, ending_balance < 0),
        ),
    ]
    table_rules = [
        TableRule(
            "FI2", "Company code cannot be NULL", column_complete("company_code")
        ),
        TableRule(
            "FI4",
            "Starting balance cannot be null",
            column_complete("starting_balance"),
        ),
    ]
    return Suite("ledger", rules, table_rules, TRIAL_BALANCE.columns)


@built_once
def ledger_suite() -> Suite:
    """Return the bookkeeping rules followed by not-null rules for the required columns."""
    return bookkeeping_suite().plus(*build_not_nullable_rules(COLUMN_CONTRACT))


class LedgerAudit(SheetAudit):
    """Audit that reports each ledger row with its first error."""

    name = "audit_trial_balance"
    needs = {TRIAL_BALANCE: tuple(COLUMN_CONTRACT)}
    one_error_per_unit = True

    def suite(self) -> Suite:
        return ledger_suite()

    def report(self, ledger: DataFrame) -> DataFrame:
        return self.findings(number_rows(ledger))

    def status_suite(self) -> Suite:
        return bookkeeping_suite()

    def table_checks(self, raw_df: DataFrame) -> DataFrame:
        schema_results = check_contract(
            replace_missing_with_null(raw_df), COLUMN_CONTRACT
        )
        table_suite = Suite("ledger", [], self.suite().table_rules)
        rule_results = rule_status(clean_sheet(raw_df, TRIAL_BALANCE), table_suite)
        return union_all(
            [
                schema_results.withColumnRenamed("column_name", "check"),
                rule_results.select(col("rule_id").alias("check"), "status"),
            ]
        )


LEDGER_AUDIT = LedgerAudit()


def audit_trial_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit a trial balance and write a report with at most one error per row.

    Returns each row with its first failed rule, or nulls if it passes. ``sno`` is the 0-based row number.
    """
    report = LEDGER_AUDIT.run(spark, data_dir, output_dir).report
    return report.select("row_id", "sno", "rule_id", "error")


def ledger_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ledger errors by row count, counting only the first error of each row.

    The counts sum to the number of failing rows. Table-level rules are excluded, as they have no row.
    """
    return rank_by_count(
        LEDGER_AUDIT.summary(read_sheet(spark, data_dir, TRIAL_BALANCE))
    )


def ledger_failure_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all row-level ledger failures in row order, followed by table-level failures.

    Unlike the report, this includes every rule a row fails. Table-level failures have a null ``row_id``.
    """
    ledger = read_sheet(spark, data_dir, TRIAL_BALANCE)
    suite = ledger_suite()
    # Shuffle only row_id and rule_no; look up rule IDs and messages after the sort.
    failures = failure_cases(ledger, suite).select("row_id", "rule_no")
    sorted_failures = sort_failures(failures, like=ledger).withColumns(suite.names)
    return sorted_failures.select("sno", "row_id", "rule_id", "error")
