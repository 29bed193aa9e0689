"""Detect invalid, changed and shared payroll bank accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lag,
    lead,
    max_by,
    row_number,
    sort_array,
    struct,
)

from auditloom.functions.iban import iban_problem
from auditloom.functions.text import compact_key, identifier_form
from auditloom.operators.components import connected_components
from auditloom.operators.frames import unpivot_columns
from auditloom.operators.joins import enrich
from auditloom.operators.keys import find_single_value_violations
from auditloom.operators.rules import Rule, Suite, custom_row_rule
from auditloom.operators.validation import row_failures
from auditloom.sources.folders import stage
from auditloom.sources.sheets import PAYROLL
from auditloom.sources.tables import read_sheet

LINKING_COLUMNS = ("iban", "emirates_id")


def employees_with_several_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List employees with multiple accounts, along with their IBANs and row IDs.

    Only these employees' rows are collected, and each array must fit in one result row. If an ID may
    have millions of rows, use :func:`find_single_value_violations`, which returns individual rows.
    """
    violations = find_single_value_violations(
        read_sheet(spark, data_dir, PAYROLL), "empl_id", "iban"
    )
    return violations.groupBy("empl_id", "iban_count").agg(
        sort_array(collect_set("iban")).alias("ibans"),
        sort_array(collect_list("row_id")).alias("row_ids"),
    )


def build_account_intervals(payroll: DataFrame) -> DataFrame:
    """Return one row per run of pay periods in which an employee used the same account.

    Each period is first deduplicated to its most recently loaded record, so the window functions
    process one row per period regardless of how many rows an employee has.
    """
    latest_per_period = (
        payroll.dropna(subset=["empl_id", "pay_period", "iban"])
        .groupBy("empl_id", "pay_period")
        .agg(max_by("iban", struct("loaded_at", "row_id")).alias("iban"))
    )
    employee_window = Window.partitionBy("empl_id").orderBy("pay_period")
    iban_changed = ~lag("iban").over(employee_window).eqNullSafe(col("iban"))
    intervals = (
        latest_per_period.withColumn("changed", iban_changed)
        .withColumn("run", count_if("changed").over(employee_window))
        .groupBy("empl_id", "run", "iban")
        .agg(F.min("pay_period").alias("valid_from"), count("*").alias("period_count"))
    )
    account_window = Window.partitionBy("empl_id", "iban").orderBy("run")
    return intervals.select(
        "empl_id",
        "valid_from",
        lead("valid_from")
        .over(Window.partitionBy("empl_id").orderBy("run"))
        .alias("valid_to"),
        "iban",
        "period_count",
        (row_number().over(account_window) > 1).alias("used_before"),
    )


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each employee's account history to distinguish bank changes from brief payroll diversion.

    Returns one row per interval with the same account (SCD Type 2); missing months do not close an
    interval. ``valid_to`` is the start of the next interval, and ``used_before`` flags a return to an
    earlier account.
    """
    return build_account_intervals(read_sheet(spark, data_dir, PAYROLL))


def iban_rule(message: str = "IBAN has a wrong shape or wrong check digits.") -> Rule:
    """Build an example custom rule that validates IBANs; add it to any suite with :meth:`Suite.plus`."""
    return custom_row_rule("IBAN", iban_problem("iban").isNotNull(), message)


def custom_rule_iban_checksum(
    spark: SparkSession, data_dir: str, rule: Rule | None = None
) -> DataFrame:
    """List payroll rows that violate a custom account rule, which defaults to IBAN validation.

    ``reason`` is ``shape`` or ``checksum``, or the rule's message if the IBAN itself is valid.
    """
    suite = Suite("accounts", [rule or iban_rule()])
    output_columns = ("row_id", "empl_id", "iban")
    failures = row_failures(read_sheet(spark, data_dir, PAYROLL), suite, output_columns)
    return failures.select(
        *output_columns, coalesce(iban_problem("iban"), "error").alias("reason")
    )


def link_employees(payroll: DataFrame) -> DataFrame:
    """Find connected components of employees who share accounts or identity numbers.

    Each employee is linked only to the lowest employee ID sharing the identifier, so even a widely
    shared account produces one edge per employee rather than one per pair.
    """
    records = (
        payroll.select("empl_id", *LINKING_COLUMNS).dropna(subset="empl_id").distinct()
    )
    raw_identifiers = unpivot_columns(
        records, LINKING_COLUMNS, keep=["empl_id"]
    ).filter(col("value").rlike("[0-9]"))
    identifiers = stage(
        raw_identifiers.withColumn("value", compact_key(identifier_form("value")))
    )
    join_keys = ["column_name", "value"]
    shared_identifiers = (
        identifiers.groupBy(*join_keys)
        .agg(F.min("empl_id").alias("lowest"), F.max("empl_id").alias("highest"))
        .filter("lowest < highest")
    )
    edges = enrich(
        identifiers, shared_identifiers, join_keys, "inner", spread_by=["empl_id"]
    )
    members = connected_components(edges.select("empl_id", "lowest")).toDF(
        "empl_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return enrich(members, group_sizes, ["group_id"], spread_by=["empl_id"])


def linked_employee_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate or ghost employees that share accounts or identity numbers.

    Returns one row per employee in a group of two or more; ``group_id`` is the group's lowest employee
    ID. Matching ignores spaces and ASCII case, and excludes values with no digits.
    """
    return link_employees(read_sheet(spark, data_dir, PAYROLL))
