"""Table-level validation results by rule, group and contract column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from auditloom.functions.columns import as_column, case_when
from auditloom.operators.checks import not_null
from auditloom.operators.rules import Rule, Suite, TableRule

PASSED = "passed"
FAILED = "failed"
ERROR = "error"

# Error message for a null in a non-nullable column.
NOT_NULLABLE = "not_nullable"


def verdict(failed: Column) -> Column:
    """Map a boolean column to ``'failed'`` (true), ``'passed'`` (false) or ``'error'`` (null)."""
    return case_when((failed, FAILED), (~failed, PASSED), otherwise=ERROR)


def _can_resolve_rules(df: DataFrame, rules: Sequence[Rule]) -> bool:
    try:
        return df.select(*(rule.broken for rule in rules)).schema is not None
    except AnalysisException:
        return False


def filter_evaluable_rules(df: DataFrame, suite: Suite) -> Suite:
    """Return the suite without rules that reference a missing column or one of an incompatible type."""
    if _can_resolve_rules(df, suite.rules) and _can_resolve_rules(
        df, suite.table_rules
    ):
        return suite
    return suite.only(
        rule.rule_id for rule in suite.all_rules if _can_resolve_rules(df, [rule])
    )


def rule_status(df: DataFrame, suite: Suite) -> DataFrame:
    """Return ``rule_id, status, checked_units, failed_units`` for every rule, including passing ones.

    All counts come from one aggregation. A table rule treats the table as a single unit. A rule
    that cannot be evaluated gets status ``'error'`` and null counts, without blocking other rules.
    """
    evaluable_suite = filter_evaluable_rules(df, suite)
    row_count = count("*")
    table_count = lit(1)
    null_value = lit(None).cast("bigint")
    counts = {
        rule_id: (row_count, count_if(failed))
        for rule_id, failed in evaluable_suite.breaks(df).items()
    }
    counts |= {
        rule.rule_id: (table_count, rule.broken.cast("int"))
        for rule in evaluable_suite.table_rules
    }
    rule_ids = [rule.rule_id for rule in suite.all_rules]
    checked_counts, failed_counts = zip(
        *(counts.get(rule_id, (null_value, null_value)) for rule_id in rule_ids)
    )
    totals_df = df.agg(
        lit(rule_ids).alias("rule_id"),
        array(*checked_counts).cast("array<bigint>").alias("checked_units"),
        array(*failed_counts).cast("array<bigint>").alias("failed_units"),
    )
    return with_status(totals_df.select(inline(arrays_zip(*totals_df.columns))))


def with_status(counts_df: DataFrame) -> DataFrame:
    """Add a ``status`` column derived from ``failed_units`` to the per-rule counts."""
    status = verdict(col("failed_units") > 0).alias("status")
    return counts_df.select("rule_id", status, "checked_units", "failed_units")


def validate_groups(
    df: DataFrame,
    by: Sequence[str],
    rule: TableRule,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Evaluate a table rule per group, returning ``status``, ``error`` and any extra ``measures``."""
    measure_exprs = [measure.alias(name) for name, measure in (measures or {}).items()]
    return df.groupBy(*map(as_column, by)).agg(
        *measure_exprs,
        verdict(rule.broken).alias("status"),
        when(rule.broken, rule.message).alias("error"),
    )


def check_contract(df: DataFrame, contract: Mapping[str, str]) -> DataFrame:
    """Check that each contract column exists, has the expected SQL type and contains no nulls.

    Returns one row per column: ``column_name, expected_type, actual_type, missing_cells, status``.
    Values are not cast, and extra columns are allowed.
    """
    actual_types = dict(df.dtypes)

    def build_column_check(name: str, expected_type: str) -> Column:
        null_count = (
            count_if(as_column(name).isNull()) if name in actual_types else lit(None)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(expected_type).alias("expected_type"),
            lit(actual_types.get(name)).cast("string").alias("actual_type"),
            null_count.cast("bigint").alias("missing_cells"),
        )

    column_checks = array(
        *(
            build_column_check(name, expected_type)
            for name, expected_type in contract.items()
        )
    )
    status = contract_status(
        absent=col("actual_type").isNull(),
        wrong_type=col("actual_type") != col("expected_type"),
        has_missing=col("missing_cells") > 0,
    )
    results_df = df.agg(column_checks.alias("findings")).select(inline("findings"))
    return results_df.withColumn("status", status)


def contract_status(absent: Column, wrong_type: Column, has_missing: Column) -> Column:
    """Return a column's most severe contract violation, or ``'passed'`` if it has none."""
    return case_when(
        (absent, "absent"),
        (wrong_type, "wrong_type"),
        (has_missing, "has_missing"),
        otherwise=PASSED,
    )


def build_not_nullable_rules(contract: Mapping[str, str]) -> list[Rule]:
    """Build a row-level not-null rule (NN1, NN2, ...) for each contract column."""
    return [
        Rule(f"NN{i}", NOT_NULLABLE, not_null(name))
        for i, name in enumerate(contract, 1)
    ]
