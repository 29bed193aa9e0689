"""Queries for rows that fail a single expectation, with the values needed to correct them.

Each job is a single scan of only its output columns. Blank rows are not exempt from these checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from auditloom.functions.columns import row_sum
from auditloom.operators import checks
from auditloom.operators.keys import find_single_value_violations
from auditloom.plans.events.audit import EVENT_DATES
from auditloom.plans.ledger.audit import LOWEST_COMPANY_CODE
from auditloom.plans.payments.audit import PAYMENT_DATES
from auditloom.plans.payroll.diagnostics import ROUNDING_TOLERANCE
from auditloom.plans.players.contracts import (
    CONTRACT_AUDIT,
    CONTRACT_TERM,
    PAIR_KEY,
    build_contract_pairs,
    filter_signed_players,
)
from auditloom.sources.sheets import (
    MEDAL_COLUMNS,
    PAYROLL,
    PLAYERS,
    SPORT_EVENTS,
    TRIAL_BALANCE,
    VENDOR_PAYMENTS,
)
from auditloom.sources.tables import read_sheet


def select_failing_rows(
    df: DataFrame, expectation: Column, *columns: Column | str
) -> DataFrame:
    """Select ``row_id`` and ``columns`` from the rows that fail ``expectation``."""
    return df.filter(~expectation).select("row_id", *columns)


def salaries_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payroll rows with a missing IBAN."""
    payroll_df = read_sheet(spark, data_dir, PAYROLL)
    return select_failing_rows(
        payroll_df, checks.not_null("iban"), "empl_id", "pay_period", "gross_salary"
    )


def rows_of_employees_with_several_accounts(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Each payroll row of an employee who has more than one account."""
    violations_df = find_single_value_violations(
        read_sheet(spark, data_dir, PAYROLL), "empl_id", "iban"
    )
    return violations_df.select("row_id", "empl_id", "pay_period", "iban", "iban_count")


def events_without_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose venue is the placeholder value."""
    events_df = read_sheet(spark, data_dir, SPORT_EVENTS)
    return select_failing_rows(
        events_df, checks.not_sentinel("event_venue"), "event_name", "event_start_date"
    )


def undated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose start and end dates are both null."""
    events_df = read_sheet(spark, data_dir, SPORT_EVENTS)
    return select_failing_rows(
        events_df, checks.not_all_null(EVENT_DATES), "event_name", "event_category_id"
    )


def events_without_medal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events where all four medal counts are placeholders."""
    events_df = read_sheet(spark, data_dir, SPORT_EVENTS)
    return select_failing_rows(
        events_df, checks.not_all_sentinel(MEDAL_COLUMNS), "event_name", "event_type"
    )


def events_without_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose medal and non-medal participant counts sum to zero."""
    events_df = read_sheet(spark, data_dir, SPORT_EVENTS)
    return select_failing_rows(
        events_df, checks.sum_not_zero(MEDAL_COLUMNS), "event_name", *MEDAL_COLUMNS
    )


def low_company_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows whose company code is missing or below the minimum valid code."""
    expectation = checks.at_least("company_code", LOWEST_COMPANY_CODE)
    ledger_df = read_sheet(spark, data_dir, TRIAL_BALANCE)
    return select_failing_rows(ledger_df, expectation, "company_code", "fiscal_period")


def lines_above_limit(
    spark: SparkSession, data_dir: str, limit: float = 50_000
) -> DataFrame:
    """Return invoice lines whose amount exceeds the approval limit."""
    invoice_lines_df = read_sheet(spark, data_dir, VENDOR_PAYMENTS)
    return select_failing_rows(
        invoice_lines_df, checks.at_most("line_amount", limit), "name_1", "line_amount"
    )


def opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows whose starting balance is not zero."""
    expectation = checks.equals_value("starting_balance", 0)
    ledger_df = read_sheet(spark, data_dir, TRIAL_BALANCE)
    return select_failing_rows(ledger_df, expectation, "gl_account", "starting_balance")


def unexplained_ending_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows where starting + debit + credit does not match the ending balance to the cent."""
    components = ("starting_balance", "debit_balance", "credit_balance")
    expectation = checks.reconciles(components, "ending_balance", ROUNDING_TOLERANCE)
    ledger_df = read_sheet(spark, data_dir, TRIAL_BALANCE)
    return select_failing_rows(
        ledger_df,
        expectation,
        row_sum(components).alias("calculated_balance"),
        "ending_balance",
    )


def credited_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset accounts with a credit balance."""
    expectation = checks.forbid_when(
        col("account_type") == "Asset", col("credit_balance") < 0
    )
    ledger_df = read_sheet(spark, data_dir, TRIAL_BALANCE)
    return select_failing_rows(ledger_df, expectation, "account_name", "credit_balance")


def lines_paid_before_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice lines whose payment date is before the invoice date."""
    invoice_lines_df = read_sheet(spark, data_dir, VENDOR_PAYMENTS).dropna(
        subset=list(PAYMENT_DATES)
    )
    expectation = checks.compare_columns("invoice_date", "<=", "payment_date")
    return select_failing_rows(invoice_lines_df, expectation, "name_1", *PAYMENT_DATES)


def misformatted_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose date of birth is missing or not in ``YYYY-MM-DD`` format."""
    expectation = checks.matches_format("player_dob", checks.ISO_DATE_PATTERN)
    return select_failing_rows(
        read_sheet(spark, data_dir, PLAYERS), expectation, "player_dob"
    )


def uncovered_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player-event pairs with all four dates set where the contract does not cover the event."""
    players_df, events_df = CONTRACT_AUDIT.read(spark, data_dir)
    pairs_df = build_contract_pairs(filter_signed_players(players_df), events_df)
    dated_pairs_df = pairs_df.select(*PAIR_KEY, *CONTRACT_TERM, *EVENT_DATES).dropna()
    return dated_pairs_df.filter(~checks.interval_covers(CONTRACT_TERM, EVENT_DATES))
