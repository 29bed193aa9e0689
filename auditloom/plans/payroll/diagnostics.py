"""Diagnostic jobs for payroll validation failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    get,
    lit,
    transform,
    when,
    xxhash64,
)

from auditloom.functions.columns import case_when, row_sum
from auditloom.operators.ordering import top_n_per_group
from auditloom.operators.profiles import (
    profile_functional_dependencies,
    count_value_formats,
)
from auditloom.operators.validation import row_failures
from auditloom.plans.payroll.audit import payroll_suite, build_payroll_units, row_suite
from auditloom.sources.folders import stage
from auditloom.sources.sheets import (
    CONTACT_COLUMNS,
    PAYROLL,
    PAYROLL_DATE_COLUMNS,
    SALARY_COMPONENTS,
)
from auditloom.sources.tables import read_sheet

ROUNDING_TOLERANCE = 0.005

FORMATTED_COLUMNS = (*PAYROLL_DATE_COLUMNS, "emirates_id", "phone_number", "iban")
IDENTITY_COLUMNS = (
    "empl_id",
    "company_description",
    *CONTACT_COLUMNS,
    "date_of_birith",
)


def explain_salary_gaps(payroll: DataFrame) -> DataFrame:
    """Return the ``gap`` and most likely ``cause`` for each row that fails salary reconciliation."""
    amounts = payroll.withColumns(
        {
            "gap": col("gross_salary") - row_sum(SALARY_COMPONENTS),
            "parts": array(*SALARY_COMPONENTS),
        }
    )
    # Explode the failures instead of filtering on the rule, which would re-evaluate every column's cleaning logic.
    failures = row_failures(
        amounts, row_suite().only(["HR1"]), ["row_id", "gap", "parts"]
    )
    gap = when(F.abs("gap") < float("inf"), col("gap"))
    offsets_gap = transform(
        "parts", lambda amount: F.abs(gap + amount) < ROUNDING_TOLERANCE
    )
    omitted_component = get(
        lit(list(SALARY_COMPONENTS)), array_position(offsets_gap, True).cast("int") - 1
    )
    gaps = failures.select(
        "row_id",
        gap.alias("gap"),
        when(F.abs(gap) >= 1, omitted_component).alias("component"),
    )
    cause = case_when(
        (col("gap").isNull(), "missing_amount"),
        (F.abs("gap") < ROUNDING_TOLERANCE, "float_noise"),
        (F.abs("gap") < 1, "rounding"),
        (col("component").isNotNull(), "component_left_out"),
        otherwise="unexplained",
    )
    return gaps.select("row_id", "gap", cause.alias("cause"), "component")


def salary_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reconciliation failures by cause: missing amount, float error, rounding or omitted component.

    ``gap`` is the stored total minus the calculated total. A gap under half a cent is floating-point
    error, and one under a currency unit is rounding. For larger gaps, ``component`` is the first
    salary component whose amount offsets the gap.
    """
    return explain_salary_gaps(read_sheet(spark, data_dir, PAYROLL))


def sample_failures_per_rule(payroll: DataFrame, per_rule: int, seed: int) -> DataFrame:
    """Sample each rule's failing rows uniformly, without replacement.

    Rows are selected by a seeded hash of the rule and row ID, so the sample is deterministic
    regardless of storage layout or task retries.
    """
    units = build_payroll_units(payroll)
    failures = stage(
        row_failures(units, payroll_suite(), ["row_id", "empl_id"]).drop("error")
    )
    sample_hash = xxhash64(lit(seed), "rule_no", "row_id")
    sampled = top_n_per_group(
        failures, ["rule_id"], [sample_hash, "row_id"], per_rule, "example_no"
    )
    per_rule_totals = failures.groupBy("rule_id").agg(count("*").alias("failed_rows"))
    return sampled.join(broadcast(per_rule_totals), "rule_id").select(
        "rule_id", "example_no", "failed_rows", "row_id", "empl_id"
    )


def sample_failure_examples(
    spark: SparkSession, data_dir: str, per_rule: int = 20, seed: int = 0
) -> DataFrame:
    """Sample failing rows per payroll rule for manual review in place of the full report.

    Sampling is uniform and reproducible for a given seed. ``failed_rows`` is the rule's total
    failure count.
    """
    return sample_failures_per_rule(
        read_sheet(spark, data_dir, PAYROLL), per_rule, seed
    )


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the input formats of dates, ID numbers, phone numbers and bank accounts.

    In a format pattern, ``9``, ``A`` and ``a`` stand for ASCII digits and letters, and ``#`` for a
    non-ASCII digit. ``share`` is relative to the column's populated values.
    """
    return count_value_formats(read_sheet(spark, data_dir, PAYROLL), FORMATTED_COLUMNS)


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every pair of identity columns for a functional dependency to find candidate rules.

    ``deviating_rows`` is the minimum number of rows to remove for each key to map to one value,
    so a dependency holds if and only if it is 0.
    """
    return profile_functional_dependencies(
        read_sheet(spark, data_dir, PAYROLL), IDENTITY_COLUMNS
    )
