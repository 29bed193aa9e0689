"""Intermediate audit tables, exposed for inspection or downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from auditloom.functions.cells import MISSING_TOKENS, PLACEHOLDER, numeric_suffix
from auditloom.functions.columns import row_sum
from auditloom.functions.dates import elapsed_days
from auditloom.operators.frames import project
from auditloom.operators.joins import lookup_join
from auditloom.operators.keys import dedupe_rows
from auditloom.operators.ordering import with_global_index
from auditloom.plans.payments.audit import PAYMENT_DATES
from auditloom.plans.payroll.audit import count_accounts_per_employee
from auditloom.plans.payroll.fixes import FIXES_TABLE
from auditloom.plans.players import contracts
from auditloom.sources.inputs import require_table_path
from auditloom.sources.sheets import (
    PAYROLL,
    PLAYERS,
    SALARY_COMPONENTS,
    SPORT_EVENTS,
    TRIAL_BALANCE,
    VENDOR_PAYMENTS,
)
from auditloom.sources.tables import load_table, read_sheet, read_table, with_row_id


def events_without_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events for downstream use, replacing placeholders and other missing values with null."""
    path = require_table_path(spark, data_dir, SPORT_EVENTS.name, ["parquet"])
    return load_table(spark, path, missing_tokens=(*MISSING_TOKENS, PLACEHOLDER))


def numbered_fix_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each fix record by its position in the stored feed to distinguish duplicate deliveries."""
    return with_row_id(
        read_table(spark, data_dir, FIXES_TABLE).select("fix_id", "fixed_at")
    )


def payment_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the payroll columns needed for bank payments, omitting personal details."""
    column_mapping = {
        "row_id": "row_id",
        "bank": "bank_bankname",
        "account": "iban",
        "amount": "gross_salary",
    }
    return project(read_sheet(spark, data_dir, PAYROLL), column_mapping)


def players_in_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players in scope for the contract check: neither category nor signing is a placeholder."""
    signed_df = contracts.filter_signed_players(read_sheet(spark, data_dir, PLAYERS))
    return signed_df.select(
        "player_row_id", contracts.PLAYER_CATEGORY, *contracts.CONTRACT_DATES
    )


def calculated_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of each payroll row's salary components alongside its stored gross salary."""
    calculated_gross = row_sum(SALARY_COMPONENTS).alias("calculated_gross_salary")
    return read_sheet(spark, data_dir, PAYROLL).select(
        "row_id", calculated_gross, "gross_salary"
    )


def lines_per_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice lines by payment delay in whole days."""
    delay_days = elapsed_days(*PAYMENT_DATES).alias("payment_delays")
    invoice_lines_df = read_sheet(spark, data_dir, VENDOR_PAYMENTS)
    return invoice_lines_df.groupBy(delay_days).agg(count("*").alias("line_count"))


def term_code_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed days and line count per payment term code (``Z120`` parses as 20 days)."""
    grouped = read_sheet(spark, data_dir, VENDOR_PAYMENTS).groupBy("payt")
    return grouped.agg(
        numeric_suffix("payt").alias("po_payment_term"), count("*").alias("line_count")
    )


def events_of_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join players to events on category, keeping one row for each player with no events."""
    players_df, events_df = contracts.CONTRACT_AUDIT.read(spark, data_dir)
    join_inputs = contracts.prepare_players_for_join(
        players_df
    ), contracts.prepare_events_for_join(events_df)
    pairs_df = lookup_join(*join_inputs, contracts.CATEGORIES, contracts.PAIR_KEY)
    return pairs_df.select(
        *contracts.PAIR_KEY, "player_team", "event_name", "event_start_date"
    )


def account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct bank accounts per employee."""
    return count_accounts_per_employee(read_sheet(spark, data_dir, PAYROLL))


def distinct_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trial balance, recording each row's occurrence count in ``copies``."""
    ledger_df = read_sheet(spark, data_dir, TRIAL_BALANCE)
    return dedupe_rows(
        ledger_df, TRIAL_BALANCE.columns, measures={"copies": count("*")}
    )


def invoice_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number invoice lines consecutively, ordered by vendor and invoice date with nulls last."""
    sort_columns = ["name_1", "invoice_date", "row_id"]
    return with_global_index(
        read_sheet(spark, data_dir, VENDOR_PAYMENTS).select(*sort_columns), sort_columns
    )
