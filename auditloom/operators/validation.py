"""Row-level validation against a rule suite.

Failures are computed inline and never joined back, so the row-level operators here are single
projections: they require no shuffle and support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_set,
    explode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from auditloom.functions.columns import as_column
from auditloom.operators.frames import union_with_source
from auditloom.operators.rules import Suite


def validate(rows: DataFrame, suite: Suite) -> DataFrame:
    """Add a ``failures`` array with a ``(rule_no, rule_id, error)`` struct for each failed rule."""

    def build_failure_struct(rule_no: Column) -> Column:
        return struct(
            rule_no.alias("rule_no"),
            suite.rule_id_of(rule_no).alias("rule_id"),
            suite.message_of(rule_no).alias("error"),
        )

    return rows.withColumn(
        "failures", transform(suite.broken_numbers(rows), build_failure_struct)
    )


def annotate_all(rows: DataFrame, suite: Suite) -> DataFrame:
    """Return one row per input row and failed rule. Passing rows appear once, with nulls.

    Adds ``rule_no``, ``rule_id``, ``error`` and ``failure_no``, the zero-based index of the failure
    within its input row, which lets consumers count input rows without a distinct.
    """
    failures = posexplode_outer(suite.broken_numbers(rows)).alias(
        "failure_no", "rule_no"
    )
    return rows.select("*", failures).withColumns(suite.names)


def annotate_first(rows: DataFrame, suite: Suite) -> DataFrame:
    """Add the ``rule_no``, ``rule_id`` and ``error`` of each row's first failure."""
    return rows.withColumn("rule_no", suite.first_broken_number(rows)).withColumns(
        suite.names
    )


def row_failures(
    rows: DataFrame, suite: Suite, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return one row per row-level failure, with the ``keep`` columns followed by the rule columns."""
    rule_no = explode(suite.broken_numbers(rows)).alias("rule_no")
    return rows.select(*map(as_column, keep), rule_no).withColumns(suite.names)


def find_table_failures(rows: DataFrame, suite: Suite) -> DataFrame:
    """Return one row per failed table rule, computed in a single aggregation."""
    numbered_rules = enumerate(suite.table_rules, len(suite.rules) + 1)
    failed_rule_numbers = array(
        *(when(rule.broken, rule_no) for rule_no, rule in numbered_rules)
    )
    failures_df = rows.agg(
        array_compact(failed_rule_numbers.cast("array<int>")).alias("broken")
    )
    return failures_df.select(explode("broken").alias("rule_no")).withColumns(
        suite.names
    )


def failure_cases(
    rows: DataFrame, suite: Suite, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return all failures for a suite. The ``keep`` columns are null for table-level failures."""
    failures_df = row_failures(rows, suite, keep)
    if not suite.table_rules:
        return failures_df
    return failures_df.unionByName(
        find_table_failures(rows, suite), allowMissingColumns=True
    )


def run_suites(
    steps: Iterable[tuple[DataFrame, Suite]],
    keep: Sequence[str] = ("row_id",),
    stop_on_failure: bool = False,
) -> DataFrame:
    """Run each ``(rows, suite)`` step and union the failures, adding a ``suite`` column.

    Each step retains the ``keep`` columns present in its table. With ``stop_on_failure``, a suite
    runs only if all previous suites passed; that check short-circuits on the first failing row.
    """
    failures_by_suite: dict[str, DataFrame] = {}
    last_failures_df = None
    for rows, suite in steps:
        if suite.name in failures_by_suite:
            raise ValueError(f"Two suites are named {suite.name!r}")
        if (
            stop_on_failure
            and last_failures_df is not None
            and not last_failures_df.isEmpty()
        ):
            break
        last_failures_df = failure_cases(
            rows, suite, [name for name in keep if name in rows.columns]
        )
        failures_by_suite[suite.name] = last_failures_df
    return union_with_source(failures_by_suite, "suite")


def first_failure_per_row(failures_df: DataFrame, key: str = "row_id") -> DataFrame:
    """Return the stored failure with the lowest rule number for each row, plus ``failure_count``.

    Duplicate failures are counted once. Table-level failures have no row key and are
    excluded.
    """
    return (
        failures_df.filter(as_column(key).isNotNull())
        .groupBy(as_column(key))
        .agg(
            F.min(struct("rule_no", "rule_id", "error")).alias("first"),
            size(collect_set("rule_no")).cast("bigint").alias("failure_count"),
        )
        .select(as_column(key), "first.*", "failure_count")
    )


def attach_failures(
    rows: DataFrame, failures_df: DataFrame, join_key: str = "row_id"
) -> DataFrame:
    """Rebuild a report by left-joining stored failures, without re-evaluating the rules."""
    return rows.join(failures_df, join_key, "left")
