"""Ledger diagnostics: masked failures, sampled failure rates, and unbalanced books."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from auditloom.functions.columns import sum_or_zero
from auditloom.operators.rules import Suite, TableRule, custom_table_rule
from auditloom.operators.verdicts import validate_groups
from auditloom.plans.ledger.audit import bookkeeping_suite, ledger_suite
from auditloom.sources.sheets import TRIAL_BALANCE
from auditloom.sources.tables import read_sheet

MAX_BALANCE = 10**12


def count_masked_failures(df: DataFrame, suite: Suite) -> DataFrame:
    """Count rows for each pair of first failed rule and later failed rule that it masks."""
    failed_rules = df.select(suite.broken_numbers(df).alias("numbers"))
    rule_pairs = failed_rules.select(
        get("numbers", 0).alias("reported"),
        explode(F.slice("numbers", 2, len(suite.rules))).alias("hidden"),
    )
    counts = rule_pairs.groupBy("reported", "hidden").agg(count("*").alias("row_count"))
    return counts.select(
        suite.rule_id_of("reported").alias("reported_rule"),
        suite.rule_id_of("hidden").alias("hidden_rule"),
        "row_count",
    )


def hidden_ledger_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures omitted from the one-error-per-row report, by reported and masked rule.

    A row that fails three rules is counted in two output rows.
    """
    return count_masked_failures(
        read_sheet(spark, data_dir, TRIAL_BALANCE), ledger_suite()
    )


def estimate_failure_rates(
    df: DataFrame, suite: Suite, fraction: float, seed: int
) -> DataFrame:
    """Estimate each row-level rule's failure rate from a single Bernoulli sample.

    Rows are sampled with probability ``fraction`` using a seeded hash of ``row_id``, so the sample
    is independent of storage layout and task retries. Rules are evaluated on sampled rows only.
    """
    is_sampled = xxhash64(lit(seed), "row_id") / 2.0**64 + 0.5 < fraction
    failure_counts = [
        count_if(col("drawn") & is_failed) for is_failed in suite.breaks(df).values()
    ]
    totals = df.withColumn("drawn", is_sampled).agg(
        count("*").alias("total_rows"),
        count_if("drawn").alias("sample_rows"),
        array(*failure_counts).alias("failures"),
    )
    rule_counts = totals.select(
        "*", posexplode("failures").alias("position", "sample_failures")
    )
    return rule_counts.select(
        suite.rule_id_of(col("position") + 1).alias("rule_id"),
        "total_rows",
        "sample_rows",
        "sample_failures",
        try_divide("sample_failures", "sample_rows").alias("estimated_rate"),
    )


def sampled_failure_rates(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each ledger rule's failure rate from a random sample before running the full audit.

    Rules are evaluated independently on the same sample. Results are deterministic for a given seed.
    """
    ledger = read_sheet(spark, data_dir, TRIAL_BALANCE)
    return estimate_failure_rates(ledger, bookkeeping_suite(), fraction, seed)


def books_balance_rule(
    message: str = "Ending balances do not add to zero.",
) -> TableRule:
    """Build an example custom table rule. Such rules can reference ``cents`` and any ledger column."""
    return custom_table_rule("BOOKS", "sum(cents) != 0", message)


def evaluate_balance_rule(
    ledger: DataFrame, rule: TableRule, by: Sequence[str]
) -> DataFrame:
    """Evaluate a table rule per group, marking groups with an invalid ending balance ``incomplete``.

    Balances are summed as integer cents, so the total is exact regardless of row order.
    """
    balance = col("ending_balance")
    cents = when(F.abs(balance) <= MAX_BALANCE, F.round(balance * 100).cast("bigint"))
    measures = {
        "row_count": count("*"),
        "unusable_rows": count_if(col("cents").isNull()),
        "net_cents": sum_or_zero("cents").try_cast("bigint"),
    }
    group_results = validate_groups(
        ledger.withColumn("cents", cents.cast("decimal(18)")), by, rule, measures
    )
    status = when(col("unusable_rows") > 0, "incomplete").otherwise(col("status"))
    return group_results.withColumn("status", status)


def custom_rule_books_balance(
    spark: SparkSession,
    data_dir: str,
    rule: TableRule | None = None,
    by: Sequence[str] = ("company_code", "fiscal_period"),
) -> DataFrame:
    """Evaluate a custom table rule per company and month; by default, balances must sum to zero.

    ``net_cents`` is the exact sum of the ending balances. If any balance is null or out of range,
    ``status`` is ``incomplete`` regardless of the rule's result.
    """
    ledger = read_sheet(spark, data_dir, TRIAL_BALANCE)
    return evaluate_balance_rule(ledger, rule or books_balance_rule(), by).drop("error")
